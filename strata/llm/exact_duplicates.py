"""Exact duplicates through an extendible-hash index on shared files.

The index maps the hash of each normalised text to the rows that carry it. Its
directory starts with one bucket and doubles: a bucket with too many hashes is
split on the next bit of the hash until every bucket is small enough. Texts are then
grouped by bucket, hash and bytes, so the rows of a bucket may lie in several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"

TWO_TO_64 = f"CAST('{2 ** 64}' AS DECIMAL(20, 0))"

# At most this many hashes whose texts need comparing are sent to every task
# (8 bytes each); more are joined by a shuffle.
BROADCAST_HASHES = 4_000_000


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the hash as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def build_directory(hashes: DataFrame, capacity: int) -> list[tuple[int, int]]:
    """Buckets (depth, prefix) that hold at most ``capacity`` distinct hashes each.

    ``hashes`` has one row per distinct ``hash``. Each round doubles the directory
    and counts only the buckets that were overfull. Distinct 64-bit hashes always
    separate, so the splitting ends.
    """
    buckets, depth, overfull = [], 0, None
    while True:
        counted = hashes
        if overfull is not None:
            counted = hashes.where(_prefix(depth - 1).isin(overfull))
        sizes = counted.groupBy(_prefix(depth).alias("prefix")).count().collect()
        buckets += [(depth, row["prefix"]) for row in sizes if row["count"] <= capacity]
        overfull = [row["prefix"] for row in sizes if row["count"] > capacity]
        if not overfull:
            return sorted(buckets)
        depth += 1


def _bucket(directory: list[tuple[int, int]]) -> Column:
    """The bucket that owns a hash: the directory entry at the depth that fits."""
    by_depth: dict[int, list[int]] = {}
    for depth, prefix in directory:
        by_depth.setdefault(depth, []).append(prefix)
    owner = F.lit(None).cast("string")
    for depth, prefixes in by_depth.items():
        found = F.concat_ws("/", F.lit(depth), _prefix(depth))
        owner = F.when(_prefix(depth).isin(prefixes), found).otherwise(owner)
    return owner


def duplicate_groups(docs: DataFrame, bucket_hashes: int | None = None) -> DataFrame:
    """Find the documents whose texts are equal when white space is ignored.

    Returns per row ``doc_id``, ``keep_id`` (the row of the group with the most code
    points, then the smallest ``doc_id``), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Null counts as empty, and empty texts
    form a group. Of rows that repeat a ``doc_id`` with an equal text, all carry
    ``kept`` alike. An empty table gives an empty result; other columns are ignored.

    ``bucket_hashes`` is the number of distinct hashes a bucket may hold; by default
    it grows with the corpus so that the directory keeps to some 2,000 entries.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        without_white_space(F.col("text")).alias("body")).withColumn("hash", F.xxhash64("body"))
    index = staged(texts.select("doc_id", "n_chars", "hash", F.unhex(F.sha2("body", 256)).alias("digest")))
    chains = staged(index.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1").select("hash"))
    shared = chains.count()
    directory = build_directory(chains, bucket_hashes or max(10_000, shared // 1000))

    # Only texts whose hash occurs again are compared. Their bytes are grouped
    # before they move, so copies of one text travel once per task.
    small = shared <= BROADCAST_HASHES
    candidates = texts.join(F.broadcast(chains) if small else chains, "hash", "left_semi")
    # The longest original first, then the smallest number, as one sortable value.
    rank = F.col("n_chars").cast("decimal(10,0)") * F.expr(TWO_TO_64) - F.col("doc_id")
    groups = (candidates.withColumn("bucket", _bucket(directory)).withColumn("rank", rank)
              .groupBy("bucket", "hash", "body").agg(F.max("rank").alias("best"), F.count("*").alias("group_size"))
              .select("hash", F.unhex(F.sha2("body", 256)).alias("digest"), "group_size",
                      _keeper("best").alias("keep_id")))
    joined = index.join(groups, ["hash", "digest"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                         (keep == F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _keeper(best: str) -> Column:
    """The ``doc_id`` inside the value ``n_chars * 2**64 - doc_id``."""
    remainder = F.pmod(F.col(best), unit := F.expr(TWO_TO_64))
    return F.when(2 * remainder > unit, unit - remainder).otherwise(-remainder).cast("long")


def exact_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact-duplicate group of every stored document, and the row that stays."""
    return duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
