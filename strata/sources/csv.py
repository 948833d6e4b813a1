"""Headered CSV input, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _csv_options(schema: T.StructType | None, options: dict) -> dict:
    merged = {
        "header": "true",
        # With a declared schema, check the header's names against it, so a
        # file whose columns are reordered fails instead of swapping values.
        "enforceSchema": "false",
        # A value that does not fit its type is an error, not a silent NULL.
        "mode": "FAILFAST",
    }
    if schema is None:
        merged["inferSchema"] = "true"
    merged.update({k: str(v) for k, v in options.items()})
    return merged


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None,
             **options) -> DataFrame:
    """Read headered CSV. Without a schema the column types are inferred.

    Inference costs an extra pass over the input and turns text codes such as
    ``0812`` into numbers; pass a schema wherever one is known.
    """
    reader = spark.read.options(**_csv_options(schema, options))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(uri)


def infer_csv_schema(spark: SparkSession, uri: str, **options) -> T.StructType:
    """Column types inferred from the text of headered CSV files."""
    return read_csv(spark, uri, None, **options).schema


def stream_csv(spark: SparkSession, folder: str, schema: T.StructType | None = None,
               **options) -> DataFrame:
    """Read CSV files from a folder as they arrive, each file once.

    A file stream needs its schema up front: without one, it is inferred once
    from the files present now (the folder must not be empty).
    """
    if schema is None:
        schema = infer_csv_schema(spark, folder, **options)
    # A file moved into the folder keeps its old time stamp. With Spark's default limit
    # of a week it would be skipped, and rewritten old files would be read again.
    opts = {"maxFileAge": "36500d"} | _csv_options(schema, options)
    return spark.readStream.options(**opts).schema(schema).csv(folder)
