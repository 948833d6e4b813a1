"""Grouped sums, parallel-array breakdowns and their inverse.

A breakdown aggregates twice: first per (keys, category), where the partial
aggregation combines rows map-side before the shuffle, then once per key, so
each array holds one entry per category and its length is bounded by the
number of categories, never by the number of input rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[Column | str],
           measures: Mapping[str, Column | str]) -> DataFrame:
    """Sum measures per group; a measure may be a column name or an
    aggregate ``Column`` (for instance ``count_flag``). NULL keys form groups."""
    aggs = []
    for alias, measure in measures.items():
        if isinstance(measure, str):
            aggs.append(F.sum(measure).alias(alias))
        else:
            aggs.append(measure.alias(alias))
    return df.groupBy(*keys).agg(*aggs)


def pack_arrays(df: DataFrame, keys: Sequence[str], label: str, value: str,
                label_alias: str, value_alias: str, total_alias: str | None = None) -> DataFrame:
    """One row per key with parallel arrays of labels and values.

    Input rows must be distinct on (keys, label). Pairs are collected as
    structs, so a NULL label or value keeps its pairing, and sorted by label
    ascending with NULL first. ``total_alias`` adds the sum of the values.
    """
    pair = F.struct(F.col(label).alias("l"), F.col(value).alias("v"))
    aggs = [F.sort_array(F.collect_list(pair)).alias("_pairs")]
    if total_alias:
        aggs.append(F.sum(value).alias(total_alias))
    packed = df.groupBy(*keys).agg(*aggs)
    out = [*keys,
           F.col("_pairs.l").alias(label_alias),
           F.col("_pairs.v").alias(value_alias)]
    if total_alias:
        out.append(total_alias)
    return packed.select(*out)


def breakdown(df: DataFrame, keys: Sequence[str], category: Column | str,
              measure: Column | str | None, labels_alias: str, values_alias: str,
              total_alias: str) -> DataFrame:
    """Per key: the categories present, a value per category and the total.

    The value is the sum of ``measure`` per category, or the row count when
    ``measure`` is None. The total equals the sum of the array.
    """
    cat = F.col(category) if isinstance(category, str) else category
    value = F.count(F.lit(1)) if measure is None else F.sum(measure)
    per_category = df.groupBy(*keys, cat.alias("_category")).agg(value.alias("_value"))
    return pack_arrays(per_category, keys, "_category", "_value",
                       labels_alias, values_alias, total_alias)


def unpack_arrays(df: DataFrame, keep: Sequence[str], arrays: Mapping[str, str]) -> DataFrame:
    """Explode parallel arrays into one row per position.

    ``arrays`` maps an output name to an array column. Arrays are paired by
    position, the shorter padded with NULL; an empty or NULL pair of arrays
    gives no row.
    """
    zipped = F.arrays_zip(*[F.col(src).alias(out) for out, src in arrays.items()])
    return df.select(*keep, F.inline(zipped))


def with_group_total(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Attach each group's total of ``measure`` to its rows.

    The totals are aggregated (partially, map-side) and joined back on the
    keys; rows with a NULL key find no total and drop out, as in an inner
    equi-join. Unlike a window over the keys, a large group is never gathered
    into one task.
    """
    totals = df.groupBy(*keys).agg(F.sum(measure).alias(alias))
    return df.join(totals, on=list(keys), how="inner")
