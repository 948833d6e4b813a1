"""Invariants checked on generated rows (small, with NULLs and repeats)."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.cleaning import leading_factor
from strata.operators.aggregates import breakdown, unpack_arrays
from strata.plans.crash_analytics import crash_totals, crashes, distinct_crashes

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

labels = st.one_of(st.none(), st.sampled_from(["17-24", "75-", "U", "", "Ä b", "a"]))
keys = st.sampled_from(["North", "north", "North ", None])
flag = st.sampled_from(["Y", "N", None])


@SETTINGS
@given(st.lists(st.tuples(keys, labels, st.integers(0, 50)), min_size=0, max_size=30))
def test_breakdown_unpacks_to_its_sums(spark, rows):
    df = spark.createDataFrame(rows, "k string, label string, n int")
    packed = breakdown(df, ["k"], "label", "n", "labels", "values", "total")
    for row in packed.collect():
        assert sum(row["values"]) == row["total"]
        assert row["labels"] == sorted(row["labels"], key=lambda v: (v is not None, v or ""))
    unpacked = unpack_arrays(packed, ["k"], {"label": "labels", "value": "values"}).collect()
    expected = defaultdict(int)
    for k, label, n in rows:
        expected[(k, label)] += n
    assert {(r["k"], r["label"]): r["value"] for r in unpacked} == dict(expected)


@SETTINGS
@given(st.lists(st.tuples(flag, flag, flag, flag, st.integers(0, 9)), min_size=1, max_size=30))
def test_leading_factor_conserves_crashes(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, n int")
    by_label = df.groupBy(leading_factor(["a", "b", "c", "d"]).alias("f")).agg(F.sum("n").alias("n"))
    assert sum(r["n"] for r in by_label.collect()) == sum(r[4] for r in rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 15), keys, st.integers(0, 3)), min_size=1, max_size=25),
       st.integers(1, 6))
def test_crash_counts_ignore_copies_and_partitioning(spark, crashes_rows, parts):
    # Each reference number has one fixed set of values; copies repeat it exactly.
    first = {}
    for ref, region, dead in crashes_rows:
        first.setdefault(ref, (ref, "Fatal" if dead else "Minor injury", 2020, region, dead))
    rows = [first[ref] for ref, _, _ in crashes_rows]
    df = spark.createDataFrame(
        rows, "crash_ref_number bigint, crash_severity string, crash_year int, loc_police_region string, "
              "count_casualty_fatality int").repartition(parts)
    assert distinct_crashes(df, ["loc_police_region"]).count() == len(first)
    totals = crash_totals(df, ["loc_police_region"], {"crashes": crashes(), "dead": "count_casualty_fatality"})
    expected_crashes = Counter(v[3] for v in first.values())
    expected_dead = Counter()
    for v in first.values():
        expected_dead[v[3]] += v[4]
    got = {r["loc_police_region"]: (r["crashes"], r["dead"]) for r in totals.collect()}
    assert got == {k: (expected_crashes[k], expected_dead[k]) for k in expected_crashes}
