"""Cleaning expressions and small aggregates on hand-built rows with hand-worked answers."""

from pyspark.sql import functions as F

from strata.functions.cleaning import (code_gender, code_yes_no, count_flag, driver_gender_label,
                                       leading_factor, lower_label, normalize_band, sum_selected)
from strata.operators.aggregates import pack_arrays, unpack_arrays


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def mapped(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_age_band_is_textual(spark):
    df = one_column(spark, ["17 to 24", "75 and over", "Unknown", "unknown", "17-24", None, "75 And Over"])
    assert mapped(df, normalize_band("v")) == ["17-24", "75-", "U", "", "17-24", None, "75 A O"]


def test_gender_codes_have_no_fallback(spark):
    df = one_column(spark, ["Male", "Female", "male", "FEMALE", "Unknown", None])
    assert mapped(df, code_gender("v")) == ["M", "F", None, None, None, None]


def test_yes_no_codes(spark):
    df = one_column(spark, ["Yes", "No", "YES", "yes", "Unknown", None])
    assert mapped(df, code_yes_no("v")) == ["Y", "N", None, None, None, None]


def test_driver_label(spark):
    df = spark.createDataFrame([(0, "Y", "N"), (1, "N", "Y"), (2, "Y", "Y"), (3, "N", "N"), (4, "Y", None),
                                (5, None, "Y")], "i int, m string, f string")
    assert mapped(df, driver_gender_label("m", "f")) == ["M", "F", "Both", "Data Unavailable",
                                                         "Data Unavailable", "Data Unavailable"]


def test_leading_factor_priority(spark):
    df = spark.createDataFrame([(0, "Y", "Y", "N", "N"), (1, None, "Y", "Y", "N"), (2, "N", "N", "N", "N"),
                                (3, "N", "N", "N", "Y")], "i int, a string, b string, c string, d string")
    assert mapped(df, leading_factor(["a", "b", "c", "d"])) == ["Drink Driving", "Driver Speeding",
                                                                "Other Factors", "Defective Vehicle"]


def test_count_flag_rows_and_weighted(spark):
    df = spark.createDataFrame([("Y", 5), ("Y", 2), ("N", 9), (None, 4)], "flag string, crashes int")
    row = df.agg(count_flag("flag").alias("rows"), count_flag("flag", "crashes").alias("weighted")).collect()[0]
    assert (row["rows"], row["weighted"]) == (2, 7)
    none_set = df.where("flag = 'N'").agg(count_flag("flag"), count_flag("flag", "crashes")).collect()[0]
    assert tuple(none_set) == (0, 0)


def test_sum_selected_drops_unmapped(spark):
    df = spark.createDataFrame([("Fatal", 2, 5), ("Minor injury", 0, 0), ("Property damage only", 3, 3)],
                               "sev string, dead int, minor int")
    out = (df.groupBy("sev").agg(sum_selected("sev", {"Fatal": "dead", "Minor injury": "minor"}).alias("n"))
           .where(F.col("n").isNotNull()))
    assert sorted(tuple(r) for r in out.collect()) == [("Fatal", 2), ("Minor injury", 0)]


def test_pack_keeps_null_label_aligned(spark):
    df = spark.createDataFrame([("k", "17-24", 2), ("k", None, 1)], "k string, label string, n bigint")
    row = pack_arrays(df, ["k"], "label", "n", "labels", "values", "total").collect()[0]
    assert (row["labels"], row["values"], row["total"]) == ([None, "17-24"], [1, 2], 3)


def test_unpack_pads_and_skips_empty(spark):
    df = spark.createDataFrame([(1, ["x"], [1, 2]), (2, [], []), (3, None, [9])],
                               "id int, a array<string>, b array<bigint>")
    out = unpack_arrays(df, ["id"], {"label": "a", "value": "b"})
    # A NULL array zips to NULL, so that row gives nothing, like the empty pair.
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([(1, None, 2), (1, "x", 1)], key=repr)


def test_labels_are_lower_cased_letter_by_letter(spark):
    names = spark.createDataFrame([("ΟΔΟΣ",), ("İZMİR ",), (None,)], "name string")
    assert [r[0] for r in names.select(lower_label("name")).collect()] == ["οδοσ", "izmir ", None]
