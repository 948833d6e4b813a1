"""Passenger returns of which only the latest delivery counts.

A file ``<name>_resend.csv`` is a new delivery of ``<name>.csv`` and replaces it as a
whole. The stored table has one partition per return, which each delivery overwrites:
a micro-batch that is repeated after a restart writes the same partitions again, so no
row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleaning import lower_label
from strata.sources.csv import stream_csv
from strata.streaming.passengers import PASSENGER_SCHEMA
from strata.streaming.refresh import path_exists

RETURN = "return_file"
RESENT = "endswith(batch_file, '_resend.csv')"


def current_returns(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored returns: ``airportname``, then the delivered columns other than ``airport``."""
    name = T.StructField("airportname", T.StringType())
    columns = [name, *(f for f in PASSENGER_SCHEMA.fields if f.name != "airport")]
    schema = T.StructType([*columns, T.StructField(RETURN, T.StringType())])
    stored = spark.read.schema(schema).parquet(table_path) if path_exists(spark, table_path) else spark.createDataFrame([], schema)
    return stored.select(*(f.name for f in columns), RETURN)


def store_returns(rows: DataFrame, table_path: str) -> None:
    """Overwrite the returns that ``rows`` deliver; an original never replaces its re-sent file."""
    original = F.regexp_replace("batch_file", r"_resend\.csv$", ".csv")
    keyed = rows.select(lower_label("airport").alias("airportname"), "*", original.alias(RETURN)).drop("airport")
    originals = keyed.where(f"NOT {RESENT}")
    # Only the partitions of originals that arrive now are read. Their names are those of
    # files that the query's driver has just listed, so they can be broadcast.
    stored = current_returns(rows.sparkSession, table_path).join(F.broadcast(originals.select(RETURN).distinct()), RETURN, "left_semi")
    resent = keyed.where(RESENT).select(RETURN).union(stored.where(RESENT).select(RETURN)).distinct()
    latest = keyed.where(RESENT).unionByName(originals.join(resent, RETURN, "left_anti"))
    (latest.hint("rebalance", RETURN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RETURN).parquet(table_path))


def refresh_returns(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> None:
    """Take in every file delivered since the last refresh, each once."""
    query = (stream_csv(spark, landing, PASSENGER_SCHEMA).writeStream
             .foreachBatch(lambda rows, _: store_returns(rows, table_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
