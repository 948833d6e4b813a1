"""The corpus pipeline: from stored documents to packed training sequences.

``STAGES`` lists (name, function) pairs. A function takes the session, the documents
its predecessor kept and the folder of the stored tables. Each result is written to
the shared folder before the next stage reads it, so a lost executor repeats one
stage's tasks and not the pipeline.

A null text counts as an empty one in every stage. Rows that repeat a ``doc_id`` are
judged one by one, and an empty table stays empty. Columns other than ``doc_id`` and
``text`` pass through all stages but the last, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_duplicates import duplicate_groups
from strata.llm.mixing import QUALITY_TARGETS, mix_documents, quality_labels, take_at_rates
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.packing import pack_documents
from strata.llm.staging import staged
from strata.llm.toxicity import toxic_labels, toxicity_of
from strata.session import fresh_area


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the toxicity model rejects."""
    return docs.where(toxicity_of(F.col("text"), docs, toxic_labels(spark, sf_dir)) < 0.5)


def _drop_rows(docs: DataFrame, dropped_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Remove the rows of ``docs`` whose numbers ``dropped_of`` returns.

    It gets ``doc_id`` and ``text`` with a number for each row as ``doc_id``, since the
    documents' own may repeat or be missing. The numbers are stored with the rows, so they
    stay the same when tasks are repeated.
    """
    numbered = staged(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    dropped = dropped_of(numbered.select(F.col("row").alias("doc_id"), "document.text"))
    return numbered.join(dropped.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the longest before white space is ignored, then the first."""
    return _drop_rows(docs, lambda rows: duplicate_groups(rows).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicate texts."""
    return _drop_rows(docs, lambda rows: near_duplicate_groups(rows).where("component_id <> doc_id"))


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out low-quality documents until 97 % of the tokens are of high quality."""
    return take_at_rates(mix_documents(docs, quality_labels(spark, sf_dir), QUALITY_TARGETS, most=1))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_quality),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; return the packed sequences."""
    _, area = fresh_area(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{area}/{name}")
        docs = spark.read.parquet(f"{area}/{name}")
    return docs
