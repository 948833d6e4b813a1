"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint holds one bit for each of 64 votes over a text's word shingles, so
texts that share most shingles differ in few bits. Fingerprints within a radius
are found with BK-trees, whose children are keyed by their distance to the parent:
a search follows only edges that can lead to a fingerprint within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.staging import staged
from strata.llm.wordbytes import LOWER, text_slices, word_bounds, xxh64

# A tree holds at most about this many fingerprints; a fuller shard is split and
# searched tree by tree.
TREE_SIZE = 2048


def shingle_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its lower-cased word shingles."""
    out = np.zeros(len(texts), np.uint64)
    for first, data, offsets in text_slices(texts, 1 << 20):
        starts, ends, words = word_bounds(data, offsets)
        if not len(starts):
            continue
        # Join the words of each text by single spaces.
        keep = np.zeros(len(data) + 1, np.int8)
        keep[starts] += 1
        np.subtract.at(keep, ends, 1)
        inside = np.cumsum(keep, dtype=np.int8)[:-1].astype(bool)
        joined = np.where(inside, LOWER[data], 32).astype(np.uint8)
        closing = ends[:-1][ends[:-1] < starts[1:]]
        inside[closing] = True
        position = np.concatenate([[0], np.cumsum(inside)])
        joined, starts, ends = joined[inside], position[starts], position[ends]

        count = np.diff(words)
        shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
        begin = np.concatenate([[0], np.cumsum(shingles)])
        at = np.arange(begin[-1]) - np.repeat(begin[:-1] - words[:-1], shingles)
        last = np.minimum(at + shingle, np.repeat(words[1:], shingles)) - 1
        hashes = xxh64(joined, starts[at], ends[last])

        full = np.flatnonzero(shingles)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        votes = np.add.reduceat(bits, begin[:-1][full], axis=0, dtype=np.int32)
        majority = np.packbits(2 * votes > shingles[full, None], axis=1)
        out[first + full] = majority.view(np.uint64).ravel()
    return out


def fingerprint_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = shingle_fingerprints(batch.column(1), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """Fingerprints in a tree whose edges carry the distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = (value, item, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = (value, item, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """Items whose value differs from ``value`` in at most ``radius`` bits."""
        found, stack = [], [self.root] if self.root else []
        while stack:
            other, item, children = stack.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                found.append(item)
            if children:
                for edge in range(max(distance - radius, 0), distance + radius + 1):
                    if edge in children:
                        stack.append(children[edge])
        return found


def _block_masks(radius: int) -> list[int]:
    """Masks of which any two fingerprints within the radius agree on at least one.

    The bits are cut into ``radius + 2`` blocks. Differing bits touch at most
    ``radius`` of them, so two blocks are equal; a mask holds one pair of blocks.
    """
    edges = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that keep ``mask`` and add one of ``radius + 1`` parts of the other bits.

    Fingerprints that agree on ``mask`` and lie within the radius agree on one part.
    """
    rest = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(rest[part::radius + 1]) for part in range(radius + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links(radius: int):
    """Search each shard's tree; emit one link per fingerprint that joins a group."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, tree, parent = None, BKTree(), {}

        def find(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        def links() -> pa.RecordBatch:
            pairs = [(x, root) for x in list(parent) if (root := find(x)) != x]
            return pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], schema=schema)

        for batch in batches:
            for mask, block, shard, query, value, node in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (mask, block, shard) != key:
                    if parent:
                        yield links()
                    key, tree, parent = (mask, block, shard), BKTree(), {}
                value &= (1 << 64) - 1
                if not query:
                    tree.add(value, node)
                    continue
                for other in tree.within(value, radius):
                    a, b = find(node), find(other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
        if parent:
            yield links()
    return run


def _blocks(nodes: DataFrame, masks: Column) -> DataFrame:
    """Each node once per mask, with the ``block`` of bits that it keeps, where others share it."""
    members = (nodes.select("fingerprint", "node", F.explode(masks).alias("mask"))
               .withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    sizes = members.groupBy("mask", "block").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes, ["mask", "block"])


def link_fingerprints(nodes: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that join all ``nodes`` within the radius of each other.

    ``nodes`` has distinct ``fingerprint`` values with a ``node`` number each. They
    are dealt into shards by the blocks of bits they share. A shard that holds more
    than ``tree_size`` is dealt once more, by further bits, and what is still too full
    then is split over several trees. Every fingerprint visits the trees of its
    shards, so a search never meets unrelated fingerprints.
    """
    masks = _block_masks(radius)
    literals = lambda values: F.array(*(F.lit(_signed(value)) for value in values))
    finer = F.create_map(*(part for mask in masks for part in (F.lit(_signed(mask)), literals(_finer_masks(mask, radius)))))
    coarse = staged(_blocks(nodes, literals(masks)))
    crowded = coarse.where(F.col("n") > tree_size)
    members = coarse.where(F.col("n") <= tree_size).unionByName(_blocks(crowded, finer[F.col("mask")]))

    trees = F.ceil(F.col("n") / tree_size).cast("int")
    placed = members.withColumn("trees", trees).withColumn("own", F.pmod(F.xxhash64("fingerprint"), "trees").cast("int"))
    # A fingerprint is stored in its own tree and looks for partners there and in
    # the later ones; the earlier trees' members come to it.
    visits = F.array_insert(F.transform(F.sequence("own", F.col("trees") - 1), lambda s: F.struct(s.alias("shard"), F.lit(True).alias("query"))),
                            1, F.struct(F.col("own").alias("shard"), F.lit(False).alias("query")))
    rows = placed.select("mask", "block", F.inline(visits), "fingerprint", "node")
    return (rows.repartition("mask", "block", "shard").sortWithinPartitions("mask", "block", "shard", "query")
            .select("mask", "block", "shard", "query", "fingerprint", "node")
            .mapInArrow(_links(radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that can be reached. A null or empty text has fingerprint zero and is
    linked like any other; repeated rows are returned as often as they occur; an
    empty table gives an empty result. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    prints = staged(fingerprint_documents(docs, shingle))
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    linked = connected_components(link_fingerprints(nodes, radius))
    named = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document: 3-word shingles, at most 2 bits apart."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
