"""Category checks: every raw value of a column with its row count."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_profile(df: DataFrame, column: str, alias: str,
                  derived: Mapping[str, Callable[[Column], Column]] | None = None,
                  sums: Mapping[str, str] | None = None,
                  feed: str | None = None) -> DataFrame:
    """One row per distinct raw value (NULL its own row) with its row count.

    ``derived`` adds columns computed from the raw value (for instance its
    code); ``sums`` adds sums of measures; ``feed`` prefixes a feed name.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for alias_, measure in (sums or {}).items():
        aggs.append(F.sum(measure).alias(alias_))
    grouped = df.groupBy(F.col(column).alias(alias)).agg(*aggs)
    extra = [fn(F.col(alias)).alias(name) for name, fn in (derived or {}).items()]
    out = [alias, *extra, "rows", *(sums or {}).keys()]
    if feed is not None:
        out = [F.lit(feed).alias("feed"), *out]
    return grouped.select(*out)


def stacked_value_profile(df: DataFrame, columns: Sequence[str], feed: str,
                          code: Callable[[Column], Column]) -> DataFrame:
    """Profile several columns in one pass: rows are counted per combination of
    values, and only the combinations are unpivoted into (column, value) pairs."""
    combined = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    long = combined.unpivot(["rows"], list(columns), "flag_column", "raw_value")
    grouped = long.groupBy("flag_column", "raw_value").agg(F.sum("rows").alias("rows"))
    return grouped.select(F.lit(feed).alias("feed"), "flag_column", "raw_value",
                          code(F.col("raw_value")).alias("coded_value"), "rows")
