"""Reconciling summaries of the same facts from different feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AGREE = "agree"


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str],
              left_measure: str, right_measure: str) -> DataFrame:
    """Inner join of two summaries on their keys and on a shared measure.

    Only keys present on both sides whose measures are equal survive; a NULL
    key never matches. Both inputs are per-key summaries, so the join's size is
    bounded by the number of keys.
    """
    condition = [left[k] == right[k] for k in keys]
    condition.append(left[left_measure] == right[right_measure])
    joined = left.join(right, on=condition, how="inner")
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [right[c] for c in right.columns if c not in keys]
    return joined.select(*[left[k] for k in keys], *rest_left, *rest_right)


def compare_sources(sources: Mapping[str, DataFrame], keys: Sequence[str],
                    status_alias: str = "status",
                    labels: Mapping[str, str] | None = None) -> DataFrame:
    """Put one value per key from each source side by side.

    Each source is a frame of ``keys`` plus one value column named as the
    source. Sources are stacked and grouped once (a NULL key matches only a
    NULL key), so there is one shuffle whatever the number of sources, and no
    chain of outer joins. A value is NULL where its source lacks the key.

    The status is ``agree`` when every source is present with equal values;
    otherwise it is ``differ``, or, when ``labels`` is given, the label of the
    one source present (``labels[name]``) or ``disagree`` when all are present.
    """
    names = list(sources)
    stacked = None
    for name, df in sources.items():
        part = df.select(*keys, F.lit(name).alias("_source"), F.col(name).cast("bigint").alias("_value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    grouped = stacked.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("_source") == n, F.col("_value"))).alias(n) for n in names],
        *[F.max(F.when(F.col("_source") == n, F.lit(1))).alias(f"_has_{n}") for n in names],
    )
    present = [F.col(f"_has_{n}").isNotNull() for n in names]
    all_present = present[0]
    for p in present[1:]:
        all_present = all_present & p
    all_equal = F.lit(True)
    for n in names[1:]:
        all_equal = all_equal & (F.col(n) == F.col(names[0]))
    if labels is None:
        status = F.when(all_present & all_equal, AGREE).otherwise("differ")
    else:
        status = F.when(all_present & all_equal, AGREE).when(all_present, "disagree")
        for n, p in zip(names, present):
            status = status.when(p, labels[n])
    return grouped.select(*keys, *names, status.alias(status_alias))
