"""Stored tables: overwrite, create-only, partitions, comments and tags, plans."""

import pytest
from strata.sources.tables import ensure_namespace, table_annotation, write_table


@pytest.fixture
def namespace(spark, tmp_path):
    name = "t_" + "".join(ch for ch in tmp_path.name if ch.isalnum())
    return ensure_namespace(spark, name, f"file://{tmp_path}/ns")


def test_overwrite_replaces_rows_and_keeps_annotations(spark, namespace):
    df = spark.createDataFrame([(2020, "a"), (2021, "b")], "crash_year int, v string")
    name = f"{namespace}.t"
    for _ in range(2):
        write_table(df, name, partition_by=["crash_year"], comment="c", properties={"layer": "silver"})
    assert spark.table(name).count() == 2
    assert table_annotation(spark, name) == ("c", {"layer": "silver"})
    partitions = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert partitions == ["crash_year=2020", "crash_year=2021"]


def test_create_only_refuses_existing_table(spark, namespace):
    name = f"{namespace}.g"
    write_table(spark.createDataFrame([(1,)], "x int"), name, mode="error", comment="g", properties={"layer": "gold"})
    with pytest.raises(FileExistsError):
        write_table(spark.createDataFrame([(2,), (3,)], "x int"), name, mode="error")
    assert [r[0] for r in spark.table(name).collect()] == [1]


def test_gold_create_guard_refuses_second_create(spark, source_dir):
    from strata.plans.crash_gold import gold_table_create_guard
    rows = {(r["table_name"], r["attempt"]): (r["outcome"], r["rows"])
            for r in gold_table_create_guard(spark, source_dir).collect()}
    for table in ("fatality_agegroup_gold", "crash_vehiclestype_gold"):
        assert rows[(table, 1)][0] == "created" and rows[(table, 2)][0] == "refused"
        assert rows[(table, 1)][1] == rows[(table, 2)][1] > 0
