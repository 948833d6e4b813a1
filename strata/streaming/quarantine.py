"""Passenger returns checked row by row as they arrive: good rows are accepted, bad ones kept apart.

Every delivered row ends up in one of two tables. Quarantined rows carry the reasons for
which they were refused, so that the sender can correct them:

* ``airport``: no airport is named;
* ``month``: the month is missing or not 1 to 12;
* ``repeat``: the file already holds an equal row;
* ``total``: a total is missing, negative or less than its parts.

A micro-batch writes both tables to a folder named after its number. One that is repeated
after a restart replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.csv import stream_csv
from strata.streaming.passengers import PASSENGER_SCHEMA

ACCEPTED, QUARANTINED = "accepted", "quarantined"

FAULTS = {
    "airport": "coalesce(trim(airport), '') = ''",
    "month": "coalesce(month NOT BETWEEN 1 AND 12, true)",
    "repeat": "copy > 1",
    "total": "dom_pax_total IS NULL OR pax_total IS NULL OR least(dom_pax_total, int_pax_total, pax_total) < 0 "
             "OR pax_total < dom_pax_total + coalesce(int_pax_total, 0)",
}


def check_returns(rows: DataFrame) -> DataFrame:
    """The rows of whole files with the ``reasons`` against each, in alphabetical order.

    Equal rows are counted before they move, so a row that fills a file stays cheap.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    copies = counted.select(*rows.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    reasons = F.array(*(F.when(F.expr(fault), reason) for reason, fault in FAULTS.items()))
    return copies.select(*rows.columns, F.array_compact(reasons).alias("reasons"))


def refresh_checked_returns(spark: SparkSession, landing: str, location: str, checkpoint: str) -> None:
    """Check every file delivered since the last refresh, each once."""
    def store(rows: DataFrame, batch: int) -> None:
        table = F.when(F.size("reasons") == 0, ACCEPTED).otherwise(QUARANTINED)
        (check_returns(rows).withColumn("table", table).write.mode("overwrite").partitionBy("table")
         .parquet(f"{location}/batch={batch}"))

    query = (stream_csv(spark, landing, PASSENGER_SCHEMA).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def checked_returns(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The accepted or the quarantined rows, with their reasons."""
    columns = [*(f"{f.name} {f.dataType.simpleString()}" for f in PASSENGER_SCHEMA), "reasons array<string>"]
    stored = spark.read.schema(", ".join([*columns, "batch int", "table string"])).parquet(location)
    return stored.where(F.col("table") == table).drop("batch", "table")
