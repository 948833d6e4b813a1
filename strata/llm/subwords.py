"""Byte-level BPE ids of many texts at once.

The split pattern of the vocabulary never joins a solid character with the white
space after it. Texts can therefore be cut before such white space, and each
distinct chunk needs encoding only once per slice of texts.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strata.llm.wordbytes import SOLID

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = ~SOLID
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True


class Vocabulary(NamedTuple):
    """A tiktoken encoding and the length in bytes of each of its ids."""

    encoding: object
    id_bytes: np.ndarray


def load_vocabulary(ranks_file: str) -> Vocabulary:
    """Read a rank file. A task loads it once for all its texts."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    name = os.path.basename(ranks_file)
    return Vocabulary(tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths)


def _ends_solid(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether byte ``at`` surely ends a character that is not white space.

    Characters of two bytes that start with 0xC3 are accented Latin letters. Others
    beyond ASCII are not told apart here; a text is just not cut after them.
    """
    return _VISIBLE[data[at]] | ((data[at] >= 128) & (data[np.maximum(at - 1, 0)] == 0xC3))


def encode_distinct(chunks: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each chunk, joined, and the position of each chunk's first id.

    Chunks that start with white space and end with a solid character are encoded
    in one call, for which the others are left out and encoded on their own.
    """
    encoding, id_bytes = vocabulary
    _, offsets, data = chunks.buffers()
    offsets = np.frombuffer(offsets, np.int64)[chunks.offset:chunks.offset + len(chunks) + 1]
    data = np.frombuffer(data, np.uint8)
    sizes = np.diff(offsets)
    plain = _SPACE[data[offsets[:-1]]] & _ends_solid(data, offsets[1:] - 1)
    ids = np.zeros(0, np.uint32)
    counts = np.zeros(len(chunks), np.int64)
    if plain.any():
        joined = data[np.repeat(plain, sizes)].tobytes().decode()
        ids = encoding.encode_to_numpy(joined, disallowed_special=())
        last = np.searchsorted(np.cumsum(id_bytes[ids]), np.cumsum(sizes[plain])) + 1
        counts[plain] = np.diff(last, prepend=0)
    odd = np.flatnonzero(~plain)
    single = [encoding.encode_ordinary(data[offsets[k]:offsets[k + 1]].tobytes().decode()) for k in odd]
    counts[odd] = [len(x) for x in single]
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(first[-1], np.uint32)
    of_plain = np.repeat(plain, counts)
    out[of_plain] = ids
    out[~of_plain] = np.concatenate([*single, []]).astype(np.uint32)
    return out, first


def encode_texts(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a slice, joined, and the position of each text's first id."""
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    spaces = np.flatnonzero(_SPACE[data[1:]]) + 1
    cuts = np.union1d(spaces[_ends_solid(data, spaces - 1)], offsets).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    ids, first = encode_distinct(coded.dictionary, vocabulary)
    which = coded.indices.to_numpy()
    counts = np.diff(first)[which]
    begin = np.concatenate([[0], np.cumsum(counts)])
    flat = ids[np.repeat(first[which] - begin[:-1], counts) + np.arange(begin[-1])]
    return flat, begin[np.searchsorted(cuts, offsets)]


def encode_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word with a space before it, joined, and the position of each word's first id."""
    sizes = ends - starts + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    if not len(starts):
        return np.zeros(0, np.uint32), begin
    joined = data[np.maximum(np.repeat(starts - 1 - begin[:-1], sizes) + np.arange(begin[-1]), 0)]
    joined[begin[:-1]] = 32
    ids = vocabulary.encoding.encode_to_numpy(joined.tobytes().decode(), disallowed_special=())
    last = np.searchsorted(np.cumsum(vocabulary.id_bytes[ids]), begin[1:]) + 1
    return ids, np.concatenate([[0], last])
