"""Catalog tables: namespaces, writes, annotations.

Tables are written in Parquet by default; ``format`` is a parameter so a
transactional format can be used where it is installed. A Parquet overwrite is
not atomic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(identifier: str) -> str:
    """Quote a possibly qualified name for SQL text."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in identifier.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(namespace: str | None, table: str) -> str:
    return f"{namespace}.{table}" if namespace else table


def table_location(location: str | None, table: str) -> str | None:
    """Where a table of a namespace stored at ``location`` lies (None: where the catalog puts it)."""
    return f"{location.rstrip('/')}/{table}" if location else None


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the namespace if absent. Tables are then named ``name.table``,
    so a shared session's current namespace is left alone."""
    ddl = f"CREATE NAMESPACE IF NOT EXISTS {quote(name)}"
    if location:
        ddl += f" LOCATION {_literal(location)}"
    spark.sql(ddl)
    return name


def annotate_table(spark: SparkSession, name: str, comment: str | None = None,
                   properties: Mapping[str, str] | None = None) -> None:
    """Attach a comment and table properties (such as a layer tag)."""
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {quote(name)} IS {_literal(comment)}")
    if properties:
        pairs = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({pairs})")


def spread_by_bucket(df: DataFrame, buckets: int, bucket_columns: Iterable[str], partition_by: Iterable[str]) -> DataFrame:
    """Deal rows to tasks by partition value and bucket.

    Each partition folder then gets one file per bucket. Adaptive execution splits what is
    too much for one task, which gives a large bucket several files.
    """
    marked = df.withColumn("_bucket", F.pmod(F.hash(*bucket_columns), F.lit(buckets)))
    return marked.hint("rebalance", *partition_by, "_bucket").drop("_bucket")


def bucket_spec(spark: SparkSession, name: str) -> tuple[int, list[str]] | None:
    """Number of buckets and bucket columns of a table, or None if it has no buckets."""
    described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE EXTENDED {quote(name)}").collect()}
    if "Num Buckets" not in described:
        return None
    return int(described["Num Buckets"]), [c.strip("`") for c in described["Bucket Columns"].strip("[]").split(", ")]


def replace_partitions(df: DataFrame, name: str, partition_by: Iterable[str]) -> None:
    """Let ``df`` replace those partitions of a stored table that it has rows for.

    A bucketed table keeps its buckets. Other partitions are not touched.
    """
    spark, partition_by = df.sparkSession, list(partition_by)
    spec = bucket_spec(spark, name)
    rows = spread_by_bucket(df, *spec, partition_by) if spec else df.hint("rebalance", *partition_by)
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.select(spark.table(name).columns).write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, name: str, mode: str = "overwrite",
                partition_by: Iterable[str] = (), format: str = "parquet",
                comment: str | None = None,
                properties: Mapping[str, str] | None = None,
                path: str | None = None,
                bucket_by: tuple[int, Iterable[str]] | None = None,
                rebalance: bool = True) -> str:
    """Store a DataFrame as a table: managed, or at ``path`` when given.

    ``mode="overwrite"`` replaces the rows; ``mode="error"`` creates the table
    and fails, leaving it untouched, if it exists. For a partitioned write the
    rows are first rebalanced on the partition columns: adaptive execution
    splits a large partition value over several tasks, so no value lands in
    one task and no task writes one small file per value. ``rebalance=False`` saves that
    shuffle: every task then writes a file for each value that it meets.

    ``bucket_by=(n, columns)`` also hashes rows into ``n`` buckets on
    ``columns``: later reads of the table are already partitioned on them, so
    grouping or de-duplicating on those columns needs no shuffle.
    """
    partition_by = list(partition_by)
    if mode not in ("overwrite", "error", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    spark = df.sparkSession
    if mode == "error" and spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    if bucket_by:
        buckets, bucket_columns = bucket_by[0], list(bucket_by[1])
        df = spread_by_bucket(df, buckets, bucket_columns, partition_by)
    elif partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(format).mode("errorifexists" if mode == "error" else mode)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_columns)
    if path:
        # A table at a fixed path can be replaced by any later job, even one
        # whose session has never seen the table.
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(name)
    except AnalysisException as exc:
        if mode == "error" and exc.getCondition() == "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise FileExistsError(f"table {name} already exists") from exc
        raise
    # An overwrite drops comments and properties, so attach them every time.
    annotate_table(spark, name, comment, properties)
    return name


def read_table(spark: SparkSession, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a stored table, optionally in a given column order.

    A partitioned Parquet table returns its partition columns last; naming the
    columns restores the order the table was written in.
    """
    df = spark.table(name)
    return df.select(*columns) if columns is not None else df


def table_annotation(spark: SparkSession, name: str) -> tuple[str | None, dict[str, str]]:
    """The table's comment and its user-set properties."""
    comment = spark.catalog.getTable(name).description
    props = {}
    for row in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect():
        # Spark adds bookkeeping properties of its own; keep the user's.
        if not row["key"].startswith(("spark.", "transient_", "option.")):
            props[row["key"]] = row["value"]
    return comment, props
