"""Join and comparison operators on hand-built rows."""

from strata.operators.aggregates import with_group_total
from strata.operators.joins import compare_sources, reconcile


def test_group_total_drops_null_keys(spark):
    df = spark.createDataFrame([(2020, "A", 2), (2020, "A", 3), (2020, None, 4)], "y int, r string, n int")
    out = sorted(tuple(r) for r in with_group_total(df, ["y", "r"], "n", "total").collect())
    assert out == [(2020, "A", 2, 5), (2020, "A", 3, 5)]


def test_reconcile_keeps_matching_measures(spark):
    left = spark.createDataFrame([(1, "a", 7), (1, "b", 7), (1, None, 7)], "y int, r string, v bigint")
    right = spark.createDataFrame([(1, "a", 7), (1, "b", 6), (1, None, 7)], "y int, r string, w bigint")
    out = [tuple(r) for r in reconcile(left, right, ["y", "r"], "v", "w").collect()]
    assert out == [(1, "a", 7, 7)]


def test_compare_sources_matches_null_keys_and_labels(spark):
    a = spark.createDataFrame([(1, None, 5), (2, "x", 1)], "y int, r string, a bigint")
    b = spark.createDataFrame([(1, None, 5), (3, "z", 2)], "y int, r string, b bigint")
    out = {(r["y"], r["r"]): (r["a"], r["b"], r["status"])
           for r in compare_sources({"a": a, "b": b}, ["y", "r"], labels={"a": "a_only", "b": "b_only"}).collect()}
    assert out == {(1, None): (5, 5, "agree"), (2, "x"): (1, None, "a_only"), (3, "z"): (None, 2, "b_only")}
    plain = {r["status"] for r in compare_sources({"a": a, "b": b}, ["y", "r"]).collect()}
    assert plain == {"agree", "differ"}


def test_partition_and_bucket_sizing():
    from strata.session import bucket_count_for, shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
    assert [bucket_count_for(b) for b in (0, 100 * 1024 ** 3, 100 * 1024 ** 4)] == [1, 128, 65536]
