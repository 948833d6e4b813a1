"""Lines that many documents share, removed from all but one of them.

Menus, licences and notices repeat across a corpus. Lines are compared by a 128-bit
hash. Their hashes are dealt to tasks by range and sorted by document, so a task reads
each line's documents one after another and needs to remember only the current line.
The result is a small compressed bitmap per document; texts are not moved to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.exact_duplicates import WHITE_SPACE
from strata.llm.staging import staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LINE = ["high", "low"]
DROPPED = "doc bigint, text_hash bigint, position int"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A to Z in lower case."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    # Changing case is much faster where all characters are ASCII.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, UPPER.lower()))


def _document(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-2 ** 63))


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _later_documents(copies: int):
    """Stream sorted lines and return those in documents after the first, for lines found in
    at least ``copies`` documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, doc, seen = None, None, 0  # the current line, its latest document, how many it had
        waiting: list[pa.RecordBatch] = []  # its rows until ``copies`` documents have been seen
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, docs = (batch.column(k).to_numpy() for k in range(3))
            new_line = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            goes_on = line == (high[0], low[0])
            new_doc = new_line | np.append(True, docs[1:] != docs[:-1])
            new_doc[0] = not (goes_on and doc == docs[0])
            starts, documents = np.flatnonzero(new_line), np.cumsum(new_doc)
            before = documents[starts] - new_doc[starts]
            before[0] -= seen if goes_on else 0
            run_of = np.cumsum(new_line) - 1
            ordinal = documents - before[run_of]
            totals = ordinal[np.append(starts[1:], len(docs)) - 1]

            rows = batch.select([2, 3, 4])
            if waiting and (not goes_on or totals[0] >= copies or len(starts) > 1):
                if goes_on and totals[0] >= copies:
                    yield from waiting
                waiting = []
            later = ordinal > 1
            yield rows.filter(pa.array(later & (totals[run_of] >= copies)))
            if totals[-1] < copies:
                waiting.append(rows.filter(pa.array(later & (run_of == len(starts) - 1))))
            line, doc, seen = (high[-1], low[-1]), docs[-1], totals[-1]
    return run


@F.pandas_udf(T.BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """A compressed bit per line, 0 for dropped ones; lines beyond its end are kept."""
    def bitmap(positions: np.ndarray) -> bytes:
        bits = np.ones((int(positions.max()) // 8 + 1) * 8, bool)
        bits[positions] = False
        return zlib.compress(np.packbits(bits).tobytes())
    return dropped.map(bitmap)


@F.pandas_udf(T.StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The text's lines that the bitmap keeps; null where the bitmap is null."""
    def kept(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
        return "\n".join(compress(text.split("\n"), chain(bits, repeat(1))))
    return pd.Series([kept(*row) for row in zip(text, keep, strict=True)], dtype=object)


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 20, copies: int = 3) -> DataFrame:
    """Find the lines of at least ``min_chars`` code points that ``copies`` or more documents hold.

    Lines are equal if they differ only in white space at their ends and in the case of A
    to Z. Only the document with the largest ``doc_id`` keeps such a line, as often as it
    holds it. Returns ``doc``, ``text_hash``, ``n_dropped`` and ``keep`` (see
    ``keep_bitmap``) for each document that loses lines. Rows that share a ``doc_id``
    count as one document, each with its own bitmap; a null ``doc_id`` comes before all
    others; a null text is empty; an empty table gives no rows; other columns are ignored.
    """
    lines = docs.select(_document(F.col("doc_id")).alias("doc"), _text_hash(F.col("text")).alias("text_hash"),
                        F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    # A line cannot grow by trimming, so short ones need no further work.
    keys = (lines.where(F.char_length("line") >= min_chars).withColumn("key", line_key(F.col("line")))
            .where(F.char_length("key") >= min_chars)
            .select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc", "text_hash", "position"))
    order = [*LINE, F.desc("doc"), "text_hash", "position"]
    ordered = staged(keys.repartitionByRange(*order).sortWithinPartitions(*order))

    # A line at the edge of a range may go on in the next one; a line that fills a third of
    # the corpus spans many. There are at most two such lines for each task.
    line = F.struct(*LINE)
    edges = (ordered.groupBy(F.spark_partition_id()).agg(F.array(F.min(line), F.max(line)).alias("edges"))
             .select(F.inline("edges")).distinct())
    totals = (ordered.join(F.broadcast(edges), LINE).groupBy(*LINE, "doc").agg(F.lit(1).alias("one"))
              .groupBy(*LINE).agg(F.count("one").alias("documents"), F.max("doc").alias("keeper")))
    totals = staged(totals)
    spanning = ordered.join(F.broadcast(totals), LINE).where((F.col("documents") >= copies) & (F.col("doc") != F.col("keeper")))
    inner = ordered.join(F.broadcast(totals), LINE, "left_anti").mapInArrow(_later_documents(copies), DROPPED)
    dropped = inner.union(spanning.select("doc", "text_hash", "position"))
    return (dropped.groupBy("doc", "text_hash").agg(F.collect_set("position").alias("dropped"))
            .select("doc", "text_hash", F.size("dropped").cast("long").alias("n_dropped"), keep_bitmap("dropped").alias("keep")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, copies: int = 3) -> DataFrame:
    """Every document (``doc_id``, ``text``) without the lines that ``repeated_line_bitmaps``
    drops, with ``n_lines`` before that and ``n_dropped``. A null text comes back empty."""
    bitmaps = repeated_line_bitmaps(docs, min_chars, copies)
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _document(F.col("doc_id")).alias("doc"),
                      _text_hash(F.col("text")).alias("text_hash"))
    joined = own.join(bitmaps, ["doc", "text_hash"], "left")
    kept = kept_lines(F.when(F.col("keep").isNotNull(), F.col("text")), F.col("keep"))
    return joined.select("doc_id", F.coalesce(kept, "text").alias("text"), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and dropped lines of every stored document, with a digest of what is kept."""
    kept = drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
