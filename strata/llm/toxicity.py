"""Toxicity of documents by a sparse linear model over word n-grams and skip-grams."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.linear_text import Settings, collect_examples, fit, score

# The model is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 8192


def held_out(part: int, doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the one part in ``part`` kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % part == 0


def toxicity_of(text: Column, docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS,
                settings: Settings = Settings()) -> Column:
    """The toxicity (0 to 1) of a text column, by a model fitted on the labelled ``docs``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Null and empty texts have no
    words and get the model's base rate. Without any labelled document all scores are
    near 0. Only the text enters a score.
    """
    model = fit(collect_examples(docs, labels, limit, settings.bits), settings)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, model, settings.bits))

    return toxicity(text)


def toxic_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of the documents that training may see: four parts in five."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return labels.where(~held_out(5)).select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from the stored labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    toxicity = toxicity_of(F.col("text"), docs, toxic_labels(spark, source_dir))
    scored = docs.select("doc_id", held_out(5).alias("held_out"), toxicity.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
