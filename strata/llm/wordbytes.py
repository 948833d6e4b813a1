"""Words of many texts at once, as positions in one byte array.

Scoring and fingerprinting look at every word of a corpus. Looping over words in
Python would dominate their cost, so a slice of texts is kept as one UTF-8 byte
array and its words as start and end positions, which numpy handles in bulk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, so that memory depends on
# the longest single text and not on how many rows arrive together.
SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of a word: all but ASCII white space, or only letters and digits, where every
# byte of a character beyond ASCII counts as a letter.
SOLID = np.ones(256, dtype=bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets) for consecutive runs of rows.

    A run holds about ``limit`` bytes and at least one row; a null text is empty.
    Row ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                letters: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of the bytes marked in ``letters``.

    No word spans two texts. The third result holds, per text, the index of its
    first word, and at the end the number of words.
    """
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = letters[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts = solid[1:] & ~solid[:-1]
    starts[edges] = solid[edges + 1]
    ends = solid[:-1] & ~solid[1:]
    ends[edges] = solid[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every ``data[start:end]``, as Spark's ``xxhash64`` gives for text.

    Ranges of one length share their arithmetic, so they are hashed together.
    """
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) + 1,), "<u8", padded.data, 0, (1,))
    lengths = (ends - starts).astype(np.int64)
    order = np.argsort(lengths.astype(np.uint16) if lengths.max() < 65536 else lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    with np.errstate(over="ignore"):
        for size, rows in zip(sizes.tolist(), np.split(order, firsts[1:]), strict=True):
            out[rows] = _hash_equal_lengths(words, starts[rows], size, np.uint64(seed))
    return out


def _hash_equal_lengths(words: np.ndarray, at: np.ndarray, size: int, seed: np.uint64) -> np.ndarray:
    def mix(lane, value):
        return _rotate(lane + value * _P2, 31) * _P1

    zero, left = np.uint64(0), size
    if size >= 32:
        lanes = [np.full(len(at), s) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
        while left >= 32:
            lanes = [mix(lane, words[at + 8 * k]) for k, lane in enumerate(lanes)]
            at, left = at + 32, left - 32
        h = _rotate(lanes[0], 1) + _rotate(lanes[1], 7) + _rotate(lanes[2], 12) + _rotate(lanes[3], 18)
        for lane in lanes:
            h = (h ^ mix(zero, lane)) * _P1 + _P4
    else:
        h = np.full(len(at), seed + _P5)
    h += np.uint64(size)
    while left >= 8:
        h = _rotate(h ^ mix(zero, words[at]), 27) * _P1 + _P4
        at, left = at + 8, left - 8
    tail = words[at] if left else None
    if left >= 4:
        h = _rotate(h ^ (tail & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        tail, left = tail >> np.uint64(32), left - 4
    for _ in range(left):
        h = _rotate(h ^ (tail & np.uint64(0xFF)) * _P5, 11) * _P1
        tail = tail >> np.uint64(8)
    h ^= h >> np.uint64(33)
    h *= _P2
    h ^= h >> np.uint64(29)
    h *= _P3
    return h ^ (h >> np.uint64(32))
