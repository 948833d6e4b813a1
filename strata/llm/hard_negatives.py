"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every anchor is compared with every row, so the scalar products dominate the cost.
Components are small integers, and one 64-bit product can carry several of them: the
components of two or three rows are made nonnegative and laid side by side in separate
fields of one wide integer. Multiplying that by an anchor's component multiplies all of
them at once, and the exact scores are read from the fields of the sum.

Anchors and rows meet in blocks of bounded size, and each block keeps only its best
few matches, so no task sees more than one block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

ANCHORS_PER_BLOCK = 4096
ROWS_PER_BLOCK = 8192

# Anchors whose scores are held at once: 128 x 8192 numbers take 8 MB.
ANCHORS_AT_ONCE = 128

FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def quantise(vectors: pa.Array, scale: int = 256) -> np.ndarray:
    """Rows of floor(scale * x); vectors shorter than the longest are filled with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    values = values.astype(np.int64) if np.abs(values).max(initial=0) < 2 ** 62 else np.array([int(v) for v in values], object)
    filled = np.zeros((len(sizes), sizes.max(initial=0)), values.dtype)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = values
    return filled


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact scalar products of all anchors with all rows, several rows per multiplication.

    Uses 64-bit integers where a score has room in them, else Python's unbounded ones.
    """
    size = max(anchors.shape[1], rows.shape[1])
    largest = [int(np.abs(m).max(initial=0)) for m in (anchors, rows)]
    kind = np.int64 if 4 * size * largest[0] * largest[1] < 2 ** 62 else object
    anchors, rows = (np.pad(m, ((0, 0), (0, size - m.shape[1]))).astype(kind) for m in (anchors, rows))
    low_a, low_r = (int(min(m.min(initial=0), 0)) for m in (anchors, rows))
    anchors, rows = anchors - low_a, rows - low_r
    # No sum of products exceeds the product of the largest norms.
    squares = [int((m * m).sum(axis=1).max(initial=0)) for m in (anchors, rows)]
    width = (math.isqrt(squares[0] * squares[1]) + 1).bit_length()
    fields = 63 // width if kind == np.int64 else 8

    padded = np.concatenate([rows, np.zeros((-len(rows) % fields, size), kind)])
    wide = sum(padded[k::fields] << (k * width) for k in range(fields))
    sums = anchors @ wide.T
    scores = np.empty((len(anchors), len(padded)), kind)
    for k in range(fields):
        scores[:, k::fields] = (sums >> (k * width)) & ((1 << width) - 1)
    # Take back what making the components nonnegative has added.
    added = -low_r * anchors.sum(axis=1)[:, None] - low_a * rows.sum(axis=1) - size * low_a * low_r
    return scores[:, :len(rows)] - added


def _best(keys: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest allowed keys of each row."""
    if keys.shape[1] > count:
        columns = np.argpartition(np.where(allowed, keys, keys.min() - 1), -count, axis=1)[:, -count:]
    else:
        columns = np.broadcast_to(np.arange(keys.shape[1]), keys.shape)
    chosen = np.take_along_axis(allowed, columns, axis=1)
    return np.nonzero(chosen)[0], columns[chosen]


def _search(choose, count: int):
    """Compare a block of anchors with a block of rows and keep the best of each anchor.

    ``choose(anchors, rows, scores)`` yields (slot, allowed) for each search of an anchor.
    """
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = [field.split()[0] for field in FOUND.split(", ")]
        found = [pa.table([pa.array([], pa.int32() if n == "slot" else pa.int64()) for n in names], names)]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            ids, vectors = rows["id"].to_numpy(), quantise(rows["vector"].combine_chunks())
            for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
                own = anchors.slice(start, ANCHORS_AT_ONCE)
                scores = packed_scores(quantise(own["vector"].combine_chunks()), vectors)
                exact = scores if scores.dtype != object and np.abs(scores).max() < 2 ** 62 // len(ids) else scores.astype(object)
                keys = exact * len(ids) - np.arange(len(ids))  # of equal scores, the smaller id comes first
                for slot, allowed in choose(own, rows, scores):
                    at, column = _best(keys, allowed, count)
                    found.append(pa.table([pa.array(own["id"].to_numpy()[at], pa.int64()), pa.array(np.full(len(at), slot), pa.int32()),
                                           pa.array(ids[column], pa.int64()), pa.array(scores[at, column].tolist(), pa.int64())], names))
        return pa.concat_tables(found)
    return run


def _same_label(anchors: pa.Table, rows: pa.Table, scores: np.ndarray):
    same = anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()
    yield 0, same & (anchors["id"].to_numpy()[:, None] != rows["id"].to_numpy())


def _within(low: int, high: int):
    def choose(anchors: pa.Table, rows: pa.Table, scores: np.ndarray):
        other = anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()
        of_positives = anchors["positive_scores"].to_pylist()
        for slot in range(max(map(len, of_positives))):
            has = np.array([slot < len(s) for s in of_positives])
            score = np.array([s[slot] if slot < len(s) else 0 for s in of_positives], scores.dtype)
            least, most = -(-low * score // 100), high * score // 100
            yield slot, other & has[:, None] & (scores >= least[:, None]) & (scores <= most[:, None])
    return choose


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search) -> DataFrame:
    """Let every block of anchors meet every block of rows, each pair of blocks in one task."""
    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")

    def all_blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["anchor_block", "row_block"]
    left = anchors.select("*", block(blocks[0]).alias(keys[0]), all_blocks(blocks[1]).alias(keys[1]))
    right = rows.select("*", all_blocks(blocks[0]).alias(keys[0]), block(blocks[1]).alias(keys[1]))
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels within a band.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` marks the rows to search
    for. The score of two rows is the scalar product of their vectors in units of 1/256,
    rounded down. An anchor's positives are the ``positives`` highest-scoring other rows of
    its label. For each of them come the ``negatives`` highest-scoring rows of other labels
    whose score lies between ``low_percent`` and ``high_percent`` of the positive's score;
    ties go to the smaller ``vec_id``. A band below zero is empty.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null ``vec_id``, label or vector, or with a component
    that is null or not finite, take no part. Missing last components count as zero.
    Rows that repeat a ``vec_id`` are rows of their own but never match that id; as
    anchor, only the one with the least label and vector counts. An empty table gives no rows, and
    other columns are ignored. A returned score beyond 64 bits stops the job with an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    rows = valid.select(columns)
    anchors = (valid.where(anchor).select(columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least"))
               .select("id", "least.*"))
    blocks = (max(1, -(-anchors.count() // ANCHORS_PER_BLOCK)), max(1, -(-rows.count() // ROWS_PER_BLOCK)))

    nearest = _ranked(_in_blocks(anchors, rows, blocks, _search(_same_label, positives)), positives)
    own = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("own"))
    # Needed twice below, and each time it would cost a comparison of all rows.
    own = staged(own.select(F.col("anchor_id").alias("id"), F.col("own.id").alias("positive_ids"), F.col("own.score").alias("positive_scores")))
    searching = anchors.join(own, "id")
    found = _in_blocks(searching.drop("positive_ids"), rows, blocks, _search(_within(low_percent, high_percent), negatives))
    return (_ranked(found, negatives).join(own.withColumnRenamed("id", "anchor_id"), "anchor_id")
            .select("anchor_id", F.get("positive_ids", F.col("slot")).alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    F.get("positive_scores", F.col("slot")).alias("positive_score"), F.col("score").alias("negative_score")))
