"""Gold summaries and reports on hand-built silver rows."""

from strata.plans.crash_gold import fatal_crash_vehicles, fatalities_by_age, fatality_profile
from strata.plans.crash_reports import age_report, factor_report, severity_report

CASUALTY = ("crash_year int, crash_police_region string, casualty_severity string, casualty_group string, "
            "casulty_gender string, casualty_roadusertype string, casualty_count int")
VEHICLE = ("crash_year int, crash_police_region string, crash_severity string, motorcycle string, truck string, "
           "bus string, count_crashes int, count_casualty_fatality int")


def test_deaths_by_age_band(spark):
    rows = [(2020, "R", "Fatality", "17-24", "M", "Driver", 2), (2020, "R", "Fatality", "17-24", "F", "Driver", 1),
            (2020, "R", "Fatality", "75-", "M", "Driver", 4), (2020, "R", "Hospitalised", "17-24", "M", "Driver", 9),
            (2020, None, "Fatality", "17-24", "M", "Driver", 5)]
    out = fatalities_by_age(spark.createDataFrame(rows, CASUALTY)).collect()
    assert [tuple(r) for r in out] == [(2020, "R", ["17-24", "75-"], [3, 4], 7)]


def test_fatal_groups_without_deaths_are_dropped(spark):
    rows = [(2020, "R", "Fatal", "Y", "N", "N", 3, 0), (2020, "S", "Fatal", "Y", "N", "Y", 2, 1),
            (2020, "S", "Fatal", "N", "N", "Y", 4, 1), (2020, "S", "Minor injury", "Y", "Y", "Y", 5, 0)]
    out = fatal_crash_vehicles(spark.createDataFrame(rows, VEHICLE)).collect()
    assert [tuple(r) for r in out] == [(2020, "S", 1, 2, 0, 2, 6)]
    weighted = fatal_crash_vehicles(spark.createDataFrame(rows, VEHICLE), weighted=True).collect()
    assert [tuple(r) for r in weighted] == [(2020, "S", 2, 6, 0, 2, 6)]


def test_profile_keeps_only_agreeing_keys(spark):
    vehicles = spark.createDataFrame(
        [(2020, "A", 1, 0, 0, 7, 3), (2020, "B", 0, 0, 0, 7, 3), (2020, "C", 0, 0, 0, 5, 2)],
        "crash_year int, crash_police_region string, motorcycle_count bigint, bus_count bigint, "
        "truck_count bigint, fatality_count bigint, crashes_count bigint")
    ages = spark.createDataFrame(
        [(2020, "A", ["17-24"], [7], 7), (2020, "B", ["17-24"], [6], 6), (2020, "D", ["75-"], [1], 1)],
        "crash_year int, crash_police_region string, age_group array<string>, age_group_fatality array<bigint>, "
        "total_fatality_count bigint")
    out = fatality_profile(vehicles, ages).collect()
    assert [(r["crash_police_region"], r["total_fatality_count"]) for r in out] == [("A", 7)]


def test_age_report_years_and_order(spark):
    profile = spark.createDataFrame(
        [(2019, "A", 1, ["17-24"], [1], 0, 0, 0, 1), (2020, "A", 3, [None, "17-24"], [1, 2], 0, 0, 0, 1),
         (2021, "B", 2, ["17-24"], [2], 0, 0, 0, 1), (2021, "C", 5, ["17-24"], [5], 0, 0, 0, 1)],
        "crash_year int, crash_police_region string, total_fatality_count bigint, age_group array<string>, "
        "age_group_fatality array<bigint>, total_motorcycles_involved bigint, total_buses_involved bigint, "
        "total_trucks_involved bigint, total_crashes bigint")
    assert [tuple(r) for r in age_report(profile).collect()] == [(2021, "17-24", 7), (2020, None, 1),
                                                                  (2020, "17-24", 2)]


def test_severity_report_matches_class(spark):
    drivers = spark.createDataFrame(
        [(2019, "Fatal", 2, 5, 0, 0), (2020, "Minor injury", 0, 0, 0, 0), (2020, "Property damage only", 0, 0, 0, 0)],
        "crash_year int, crash_severity string, count_casualty_fatality int, count_casualty_hospitalised int, "
        "count_casualty_medicallytreated int, count_casualty_minorinjury int")
    assert sorted(tuple(r) for r in severity_report(drivers).collect()) == [(2019, "Fatal", 2),
                                                                           (2020, "Minor injury", 0)]


def test_factor_report_keeps_report_years(spark):
    factors = spark.createDataFrame(
        [(2019, "Fatal", "Y", "N", "N", "N", 1), (2020, "Fatal", "N", "Y", "N", "N", 2),
         (2020, "Fatal", None, "N", "N", "N", 3)],
        "crash_year int, crash_severity string, involving_drink_driving string, involving_driver_speeding string, "
        "involving_fatigued_driver string, involving_defective_vehicle string, count_crashes int")
    assert [tuple(r) for r in factor_report(factors).collect()] == [(2020, "Fatal", "Driver Speeding", 2),
                                                                     (2020, "Fatal", "Other Factors", 3)]
