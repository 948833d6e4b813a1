"""Even ranges of a sorted key, as a column.

A sweep over sorted rows can run in parallel once the rows are dealt into ranges and
each range knows what was open at its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges per shuffle partition, so that partitions come out even, and keys looked at
# per range to place its edge.
RANGES_PER_PARTITION = 4
KEYS_PER_RANGE = 32


def range_edges(keys: DataFrame) -> list:
    """Edges that cut the values of a one-column frame into ranges of similar size.

    Depends on the values alone: a sample is taken by their hash. Its size follows the
    number of shuffle partitions, not the data.
    """
    column = keys.columns[0]
    ranges = RANGES_PER_PARTITION * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chance = min(1.0, ranges * KEYS_PER_RANGE / max(keys.count(), 1))
    sampled = keys.where(F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int(chance * (1 << 30)) + 1).distinct()
    found = sorted(row[0] for row in sampled.collect() if row[0] is not None)
    return sorted({found[k * len(found) // ranges] for k in range(1, ranges)}) if found else []


def range_of(key: Column, edges: list) -> Column:
    """The number of edges at or below the key, by binary search."""
    if not edges:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(edges).bit_length()))]
    table = F.array(*map(F.lit, edges))

    def narrow(low: Column, step: Column) -> Column:
        return F.when(F.get(table, low + step - 1) <= key, low + step).otherwise(low)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), narrow)
