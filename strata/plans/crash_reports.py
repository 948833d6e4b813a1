"""The four crash reports. Each returns a DataFrame; nothing is stored.

Reports read cleaned (silver) frames. Year filters are pushed to the scan: on a
stored silver table, partitioned by year, they prune directories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import driver_gender_label, leading_factor, sum_selected
from strata.operators.aggregates import unpack_arrays
from strata.plans.crash_gold import CRASHFATALITY_AGEVEH_GOLD_SQL, fatality_profile, gold_inputs
from strata.plans.crash_silver import clean_drivers, clean_factors
from strata.sources import feeds

REPORT_YEARS = (2020, 2021, 2022)

# Crash severity → driver-feed count of the casualty class matching it.
DRIVER_SEVERITY_COUNTS = {
    "Fatal": "count_casualty_fatality",
    "Hospitalisation": "count_casualty_hospitalised",
    "Medical treatment": "count_casualty_medicallytreated",
    "Minor injury": "count_casualty_minorinjury",
}

# Crash severity → crash-factor-feed count of the casualty class matching it.
FACTOR_SEVERITY_COUNTS = {
    "Fatal": "count_fatality",
    "Hospitalisation": "count_hospitalised",
    "Medical treatment": "count_medically_treated",
    "Minor injury": "count_minor_injury",
}

# Coded cause flags of the cleaned crash-factor table, in priority order.
SILVER_FACTOR_FLAGS = ["involving_drink_driving", "involving_driver_speeding",
                       "involving_fatigued_driver", "involving_defective_vehicle"]


def age_report(profile: DataFrame, years: Sequence[int] | None = REPORT_YEARS) -> DataFrame:
    """Deaths per year and age band from the reconciled fatality profile,
    newest year first, bands ascending with NULL first."""
    if years is not None:
        profile = profile.where(F.col("crash_year").isin(*years))
    pairs = unpack_arrays(profile, ["crash_year"],
                          {"age_group": "age_group", "fatality": "age_group_fatality"})
    return (pairs.groupBy("crash_year", "age_group")
            .agg(F.sum("fatality").alias("fatality"))
            .orderBy(F.desc("crash_year"), F.asc_nulls_first("age_group")))


def driver_report(drivers: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Crashes per year, region, severity and driver-gender label."""
    if years is not None:
        drivers = drivers.where(F.col("crash_year").isin(*years))
    label = driver_gender_label("involving_male_driver", "involving_female_driver")
    return (drivers.groupBy("crash_year", "crash_police_region", "crash_severity", label.alias("driver"))
            .agg(F.sum("count_crashes").alias("crash_count"))
            .orderBy(F.desc("crash_year"), F.desc("driver"),
                     F.asc_nulls_first("crash_police_region"), F.asc_nulls_first("crash_severity")))


def severity_report(crashes: DataFrame, counts: dict[str, str] = DRIVER_SEVERITY_COUNTS,
                    years: Sequence[int] | None = None) -> DataFrame:
    """Per year and crash severity, casualties of the class matching the
    severity. Severities with no matching class sum to NULL and are dropped."""
    if years is not None:
        crashes = crashes.where(F.col("crash_year").isin(*years))
    return (crashes.groupBy("crash_year", "crash_severity")
            .agg(sum_selected("crash_severity", counts).alias("casualty_count"))
            .where(F.col("casualty_count").isNotNull()))


def factor_report(factors: DataFrame, years: Sequence[int] | None = REPORT_YEARS) -> DataFrame:
    """Crashes per year, severity and leading factor, newest year first."""
    if years is not None:
        factors = factors.where(F.col("crash_year").isin(*years))
    factor = leading_factor(SILVER_FACTOR_FLAGS, set_value="Y")
    return (factors.groupBy("crash_year", "crash_severity", factor.alias("crash_factor"))
            .agg(F.sum("count_crashes").alias("crash_count"))
            .orderBy(F.desc("crash_year"), F.asc_nulls_first("crash_severity"),
                     F.asc_nulls_first("crash_factor")))


def report_fatalities_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per year (2020 to 2022) and age band from the reconciled profile."""
    by_vehicle, by_age = gold_inputs(spark, source_dir)
    return age_report(fatality_profile(by_vehicle, by_age))


def report_crashes_by_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes per year, region, severity and driver-gender label, all years."""
    return driver_report(clean_drivers(feeds.read_feed(spark, source_dir, feeds.DRIVER_INVOLVEMENT)))


def report_casualties_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casualties of the class matching each crash severity, per year, from the driver feed."""
    return severity_report(clean_drivers(feeds.read_feed(spark, source_dir, feeds.DRIVER_INVOLVEMENT)))


def report_crash_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes per year (2020 to 2022), severity and leading crash factor."""
    return factor_report(clean_factors(feeds.read_feed(spark, source_dir, feeds.CRASH_FACTORS)))


def factor_severity_casualties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casualties of the class matching each crash severity, per year, from the crash-factor feed."""
    return severity_report(feeds.read_feed(spark, source_dir, feeds.CRASH_FACTORS), FACTOR_SEVERITY_COUNTS)


# The same results stated in SQL (DuckDB, with each stored feed as a view under its name), for tests.


REPORT_FATALITIES_BY_AGE_SQL = f"""
WITH p AS ({CRASHFATALITY_AGEVEH_GOLD_SQL}),
pairs AS (SELECT crash_year, age_group[i] AS age_group, age_group_fatality[i] AS fatality
          FROM p, range(1, len(age_group) + 1) AS r(i) WHERE crash_year IN (2020, 2021, 2022))
SELECT crash_year, age_group, CAST(sum(fatality) AS BIGINT) AS fatality
FROM pairs GROUP BY ALL ORDER BY crash_year DESC, age_group ASC NULLS FIRST"""

REPORT_CRASHES_BY_DRIVER_SQL = """
SELECT crash_year, crash_police_region, crash_severity,
       CASE WHEN involving_male_driver = 'Yes' AND involving_female_driver = 'No' THEN 'M'
            WHEN involving_male_driver = 'No' AND involving_female_driver = 'Yes' THEN 'F'
            WHEN involving_male_driver = 'Yes' AND involving_female_driver = 'Yes' THEN 'Both'
            ELSE 'Data Unavailable' END AS driver,
       CAST(sum(count_crashes) AS BIGINT) AS crash_count
FROM driver_involvement GROUP BY ALL
ORDER BY crash_year DESC, driver DESC, crash_police_region ASC NULLS FIRST, crash_severity ASC NULLS FIRST"""

REPORT_CASUALTIES_BY_SEVERITY_SQL = """
SELECT crash_year, crash_severity, CAST(sum(CASE
         WHEN crash_severity = 'Fatal' THEN count_casualty_fatality
         WHEN crash_severity = 'Hospitalisation' THEN count_casualty_hospitalised
         WHEN crash_severity = 'Medical treatment' THEN count_casualty_medicallytreated
         WHEN crash_severity = 'Minor injury' THEN count_casualty_minorinjury END) AS BIGINT) AS casualty_count
FROM driver_involvement GROUP BY ALL HAVING casualty_count IS NOT NULL"""

FACTOR_SEVERITY_CASUALTIES_SQL = """
SELECT crash_year, crash_severity, CAST(sum(CASE
         WHEN crash_severity = 'Fatal' THEN count_fatality
         WHEN crash_severity = 'Hospitalisation' THEN count_hospitalised
         WHEN crash_severity = 'Medical treatment' THEN count_medically_treated
         WHEN crash_severity = 'Minor injury' THEN count_minor_injury END) AS BIGINT) AS casualty_count
FROM crash_factors GROUP BY ALL HAVING casualty_count IS NOT NULL"""

REPORT_CRASH_FACTORS_SQL = """
SELECT crash_year, crash_severity,
       CASE WHEN involving_drink_driving = 'Yes' THEN 'Drink Driving'
            WHEN involving_driver_speed = 'Yes' THEN 'Driver Speeding'
            WHEN involving_fatigued_driver = 'Yes' THEN 'Fatigued Driver'
            WHEN involving_defective_vehicle = 'Yes' THEN 'Defective Vehicle'
            ELSE 'Other Factors' END AS crash_factor,
       CAST(sum(count_crashes) AS BIGINT) AS crash_count
FROM crash_factors WHERE crash_year IN (2020, 2021, 2022) GROUP BY ALL
ORDER BY crash_year DESC, crash_severity ASC NULLS FIRST, crash_factor ASC NULLS FIRST"""
