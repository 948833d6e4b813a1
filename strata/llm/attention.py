"""A small causal self-attention model over token classes, in numpy.

The model predicts the class of the next token from the tokens before it. Frequent
tokens are classes of their own, the others share a few. With a single layer, queries,
keys and values depend only on a token's class, so they are rows of small tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CLASSES = 257
START = CLASSES  # stands before the first token of a text
WIDTH = 16

# A window holds this many positions whose next token is scored, after so many that
# only give context. Windows overlap in the context, so each token is scored once.
SCORED = 32
CONTEXT = 16


# Bound of every parameter but the bias, which keeps exponentials within single precision.
LARGEST = np.float32(1.5)

LOG2E = np.float32(np.log2(np.e))
SCALE = np.float32(WIDTH ** -0.5)
BLOCK = 512  # rows of logits that fit into the cache of a processor core


class Model(NamedTuple):
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def new_model(class_share: np.ndarray, seed: int = 7) -> Model:
    """A model that starts from the overall share of each class."""
    random = np.random.default_rng(seed)
    tables = [random.normal(0, 0.3, (CLASSES + 1, WIDTH)).astype(np.float32) for _ in range(4)]
    return Model(*tables, np.zeros(CONTEXT + SCORED, np.float32),
                 random.normal(0, 0.1, (2 * WIDTH, CLASSES)).astype(np.float32),
                 np.maximum(np.log(class_share + 1e-8), -20).astype(np.float32))


def _lags() -> tuple[np.ndarray, np.ndarray]:
    """How far each key lies behind each query of a window, and which lie ahead."""
    lag = CONTEXT + np.arange(SCORED)[:, None] - np.arange(CONTEXT + SCORED)
    return np.maximum(lag, 0), lag < 0


def cut_windows(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every window over texts ``classes[bounds[i]:bounds[i + 1]]``.

    Returns positions (clipped), and which of them lie outside the text.
    """
    count = -(-np.diff(bounds) // SCORED)
    text = np.repeat(np.arange(len(count)), count)
    first = bounds[:-1][text] + SCORED * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    at = first[:, None] + np.arange(-CONTEXT, SCORED)
    absent = (at < bounds[:-1][text][:, None]) | (at >= bounds[1:][text][:, None])
    return np.clip(at, 0, max(len(classes) - 1, 0)), absent


def _add_rows(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    order = np.argsort(classes.astype(np.int16), kind="stable")
    count = np.bincount(classes, minlength=CLASSES + 1)
    there = np.flatnonzero(count)
    first = (np.cumsum(count) - count)[there]
    total = np.zeros((CLASSES + 1, rows.shape[1]), np.float32)
    # Numbers are added in pairs, as complex ones, which takes half the steps.
    total[there] = np.add.reduceat(rows.take(order, axis=0).view(np.complex64), first).view(np.float32)
    return total


class Places(NamedTuple):
    """What the network makes of the scored positions of some windows."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray  # with a last column of ones, which sums the weights
    weight: np.ndarray  # of each key for each query, not yet divided by their sum
    share: np.ndarray  # one divided by that sum
    seen: np.ndarray  # a row for each position, with a last column of ones for the bias


def _look(model: Model, windows: np.ndarray, absent: np.ndarray) -> Places:
    """Run the network over windows of classes.

    Exponentials are taken to base 2, which numpy computes twice as fast, so the small
    tables are scaled before their rows are spread over the positions.
    """
    lag, ahead = _lags()
    asked = windows[:, CONTEXT:]
    ones = np.ones((CLASSES + 1, 1), np.float32)
    query, key = (model.query * (LOG2E * SCALE)).take(asked, axis=0), model.key.take(windows, axis=0)
    value = np.hstack([model.value, ones]).take(windows, axis=0)
    weight = query @ key.transpose(0, 2, 1)
    weight += (model.distance * LOG2E)[lag]
    np.exp2(weight, out=weight)
    weight *= ~ahead
    cut = np.flatnonzero(absent.any(axis=1))
    weight[cut] *= ~absent[cut][:, None, :]
    mixed = weight @ value
    share = 1 / np.maximum(mixed[..., WIDTH:], np.float32(1e-30))
    seen = np.concatenate([mixed[..., :WIDTH] * share, np.hstack([model.own, ones]).take(asked, axis=0)], axis=-1)
    return Places(query, key, value, weight, share, seen.reshape(-1, 2 * WIDTH + 1))


def _blocks(model: Model, seen: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Logits of all classes, to base 2, for a block of rows at a time.

    The next block takes the place of the last one, which is still in the processor's cache.
    """
    table, room = np.vstack([model.out, model.bias]) * LOG2E, np.empty((BLOCK, CLASSES), np.float32)
    for first in range(0, len(seen), BLOCK):
        rows = seen[first:first + BLOCK]
        yield slice(first, first + len(rows)), np.matmul(rows, table, out=room[:len(rows)])


def _slopes(model: Model, windows: np.ndarray, target: np.ndarray, absent: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean loss of the scored positions, by parameter table.

    Divisors are applied to the narrow side of each product, never to a row of all classes.
    """
    query, key, value, weight, share, seen = _look(model, windows, absent)
    there, target, every = ~absent[:, CONTEXT:].ravel(), target.ravel(), np.ones(CLASSES, np.float32)
    to_seen, out, bias = np.empty((len(seen), 2 * WIDTH), np.float32), np.zeros_like(model.out.T), np.zeros_like(model.bias)
    for rows, slope in _blocks(model, seen):
        np.exp2(slope, out=slope)
        total = slope @ every
        slope[np.arange(len(slope)), target[rows]] -= total
        rate = there[rows] / (total * np.float32(there.sum()))
        to_seen[rows] = slope @ model.out.T * rate[:, None]
        out += slope.T @ (seen[rows, :-1] * rate[:, None])
        bias += rate @ slope

    mixed, to_mix = (rows[:, :WIDTH].reshape(*share.shape[:2], WIDTH) for rows in (seen, to_seen))
    to_value = np.empty((*share.shape[:2], WIDTH + 1), np.float32)
    np.multiply(to_mix, share, out=to_value[..., :WIDTH])
    to_value[..., WIDTH] = -np.einsum("nqw,nqw->nq", to_value[..., :WIDTH], mixed)
    to_score = to_value @ value.transpose(0, 2, 1)
    to_score *= weight

    by_asked = _add_rows(windows[:, CONTEXT:].ravel(), np.hstack([(to_score @ key).reshape(-1, WIDTH), to_seen[:, WIDTH:]]))
    by_seen = _add_rows(windows.ravel(), np.concatenate(
        [to_score.transpose(0, 2, 1) @ query, weight.transpose(0, 2, 1) @ to_value[..., :WIDTH]], axis=-1).reshape(-1, 2 * WIDTH))
    distance = np.bincount(_lags()[0].ravel(), to_score.sum(0).ravel(), len(model.distance))
    return [by_asked[:, :WIDTH] * SCALE, by_seen[:, :WIDTH] / LOG2E, by_seen[:, WIDTH:], by_asked[:, WIDTH:], distance, out.T, bias]


def train(model: Model, classes: np.ndarray, bounds: np.ndarray, passes: int = 1, begun: float = 0, ended: float = 1,
          seed: int = 7, batch: int = 64, rate: float = 0.01) -> Model:
    """Fit a copy of ``model`` by Adam; each pass uses every window of the texts once.

    ``begun`` and ``ended`` tell which part of the whole training this is: the steps
    become smaller in its second half.
    """
    if not len(classes):
        return Model(*(table.copy() for table in model))
    # All parameters lie in one array, the bias last, so that a step takes few calls.
    ends = np.cumsum([table.size for table in model])
    values = np.concatenate([table.ravel() for table in model])
    model = Model(*(part.reshape(table.shape) for part, table in zip(np.split(values, ends[:-1]), model, strict=True)))
    random = np.random.default_rng(seed)
    before = np.concatenate([[START], classes[:-1]])
    before[bounds[:-1]] = START
    at, absent = cut_windows(classes, bounds)
    batches = [rows for _ in range(passes) for rows in np.array_split(random.permutation(len(at)), -(-len(at) // batch))]
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step, rows in enumerate(batches, 1):
        slopes = _slopes(model, before[at[rows]], classes[at[rows][:, CONTEXT:]], absent[rows])
        slope = np.concatenate([part.ravel() for part in slopes], dtype=np.float32)
        done = begun + (ended - begun) * step / (len(batches) + 1)
        pace = rate * min(1, 2 * (1 - done)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
        first += 0.1 * (slope - first)
        second += 0.001 * (slope ** 2 - second)
        values -= pace * first / (np.sqrt(second) + 1e-8)
        np.clip(values[:ends[-2]], -LARGEST, LARGEST, out=values[:ends[-2]])
    return model


def score_tokens(model: Model, classes: np.ndarray, bounds: np.ndarray, group: np.ndarray,
                 batch: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of every class, given those before it in its text.

    The second result is that of any class of ``group`` (a mask) in the same place.
    """
    out, any_of_group = np.zeros(len(classes)), np.zeros(len(classes))
    if not len(classes):
        return out, any_of_group
    before = np.concatenate([[START], classes[:-1]])
    before[bounds[:-1]] = START
    at, absent = cut_windows(classes, bounds)
    every, grouped = np.ones(CLASSES, np.float32), group.astype(np.float32)
    for first in range(0, len(at), batch):
        rows = slice(first, first + batch)
        scored, there = at[rows, CONTEXT:].ravel(), ~absent[rows, CONTEXT:].ravel()
        for part, logits in _blocks(model, _look(model, before[at[rows]], absent[rows]).seen):
            own, inside = scored[part], there[part]
            picked = logits[np.arange(len(logits)), classes[own]]
            np.exp2(logits, out=logits)
            total = np.log2(logits @ every)
            out[own[inside]] = (picked - total)[inside]
            any_of_group[own[inside]] = (np.log2(np.maximum(logits @ grouped, np.float32(1e-30))) - total)[inside]
    return out / LOG2E, any_of_group / LOG2E
