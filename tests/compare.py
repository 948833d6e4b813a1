"""Helpers comparing a Spark result with DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

# DuckDB type names and the Spark simple type names they correspond to.
DUCK_TO_SPARK = {
    "INTEGER": "int", "BIGINT": "bigint", "VARCHAR": "string", "BOOLEAN": "boolean",
    "DOUBLE": "double", "TIMESTAMP": "timestamp", "TIMESTAMP WITH TIME ZONE": "timestamp",
    "INTEGER[]": "array<int>", "BIGINT[]": "array<bigint>", "VARCHAR[]": "array<string>",
}


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def rows_of(spark_df):
    return [tuple(_norm(v) for v in row) for row in spark_df.collect()]


def spark_types(spark_df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]


def duck_result(con, sql: str):
    rel = con.sql(sql)
    types = [(name, DUCK_TO_SPARK.get(str(t), str(t))) for name, t in zip(rel.columns, rel.types)]
    return types, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Same column names, types and rows (as a multiset unless ``ordered``)."""
    types, expected = duck_result(con, sql)
    assert spark_types(spark_df) == types
    got = rows_of(spark_df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected)
    assert got == expected
