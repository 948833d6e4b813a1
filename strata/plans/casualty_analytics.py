"""Analyses of the count feeds: casualties, restraint use, drivers and crash factors.

Each row of these feeds summarises a batch of crashes, so a category
combination recurs in many rows and only sums are meaningful. Every analysis
is one grouped aggregation (partial aggregation before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import code_gender, code_yes_no, count_flag, leading_factor, normalize_band
from strata.operators.aggregates import breakdown, sum_by
from strata.sources import feeds

FATALITY = "Fatality"


def band_share(casualties: DataFrame) -> DataFrame:
    """Deaths per year, region and normalised age band beside the year-region's
    total.

    The bands are aggregated first (map-side partial aggregation), so the
    window that adds the total sees at most one row per band of a year-region:
    one scan, no join, and no group larger than the number of bands.
    """
    deaths = casualties.where((F.col("casualty_severity") == FATALITY)
                              & F.col("crash_year").isNotNull()
                              & F.col("crash_police_region").isNotNull())
    per_band = sum_by(deaths, ["crash_year", "crash_police_region",
                               normalize_band("casualty_agegroup").alias("casualty_group")],
                      {"deaths": "casualty_count"})
    region = Window.partitionBy("crash_year", "crash_police_region")
    return per_band.withColumn("region_deaths", F.sum("deaths").over(region))


def casualty_band_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per year, region and age band with the year-region's total deaths."""
    return band_share(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES)).select(
        "crash_year", "crash_police_region", "casualty_group", "deaths", "region_deaths")


def road_user_casualties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casualties per year, road user type and casualty severity."""
    return sum_by(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES),
                  ["crash_year", "casualty_roadusertype", "casualty_severity"],
                  {"casualties": "casualty_count"})


def casualty_gender_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casualties per year, coded gender (M, F or NULL) and casualty severity."""
    return sum_by(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES),
                  ["crash_year", code_gender("casualty_gender").alias("gender"), "casualty_severity"],
                  {"casualties": "casualty_count"})


def restraint_use_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casualties and deaths per year, road user type and restraint or helmet use."""
    deaths = F.coalesce(F.sum(F.when(F.col("casualty_severity") == FATALITY, F.col("casualty_count"))),
                        F.lit(0)).cast("bigint")
    return sum_by(feeds.read_feed(spark, source_dir, feeds.RESTRAINT_USE),
                  ["crash_year", "casualty_road_user_type", "casualty_restraint_helmet_use"],
                  {"casualties": "casualty_count", "deaths": deaths})


def restraint_breakdown_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and casualty severity: restraint values, casualties per value, total."""
    return breakdown(feeds.read_feed(spark, source_dir, feeds.RESTRAINT_USE),
                     ["crash_year", "casualty_severity"], "casualty_restraint_helmet_use",
                     "casualty_count", "restraint", "restraint_casualties", "total_casualties")


# Driver-risk flags of the driver feed and the output column of each.
DRIVER_RISK_FLAGS = {
    "young_driver_crashes": "involving_young_driver_16_24",
    "senior_driver_crashes": "involving_senior_driver_60plus",
    "provisional_driver_crashes": "involving_provisional_driver",
    "overseas_licensed_crashes": "involving_overseas_licensed_driver",
    "unlicensed_driver_crashes": "involving_unlicensed_driver",
}


def driver_risk_flags_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes per year and region involving each driver-risk flag, weighted by crash counts."""
    return sum_by(feeds.read_feed(spark, source_dir, feeds.DRIVER_INVOLVEMENT),
                  ["crash_year", "crash_police_region"],
                  {"crashes": "count_crashes",
                   **{alias: count_flag(flag, "count_crashes", set_value="Yes")
                      for alias, flag in DRIVER_RISK_FLAGS.items()}})


FACTOR_CODES = {
    "drink_driving": "involving_drink_driving",
    "driver_speeding": "involving_driver_speed",
    "fatigued_driver": "involving_fatigued_driver",
    "defective_vehicle": "involving_defective_vehicle",
}


def crash_factor_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, deaths and casualties per year and combination of the four coded factors."""
    return sum_by(feeds.read_feed(spark, source_dir, feeds.CRASH_FACTORS),
                  ["crash_year", *[code_yes_no(src).alias(out) for out, src in FACTOR_CODES.items()]],
                  {"crashes": "count_crashes", "fatalities": "count_fatality",
                   "casualties": "count_all_casualties"})


def factor_casualty_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and casualties by class per year and leading crash factor."""
    return sum_by(feeds.read_feed(spark, source_dir, feeds.CRASH_FACTORS),
                  ["crash_year", leading_factor(set_value="Yes").alias("crash_factor")],
                  {"crashes": "count_crashes", "fatalities": "count_fatality",
                   "hospitalised": "count_hospitalised", "medically_treated": "count_medically_treated",
                   "minor_injuries": "count_minor_injury", "casualties": "count_all_casualties"})


def restraint_fatality_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per casualty by road user type and restraint or helmet use, all years.

    ``death_rate`` is deaths divided by casualties (NULL when there are none),
    so restraint categories can be compared across road user types.
    """
    deaths = F.coalesce(F.sum(F.when(F.col("casualty_severity") == FATALITY, F.col("casualty_count"))),
                        F.lit(0)).cast("bigint")
    totals = sum_by(feeds.read_feed(spark, source_dir, feeds.RESTRAINT_USE),
                    ["casualty_road_user_type", "casualty_restraint_helmet_use"],
                    {"casualties": "casualty_count", "deaths": deaths})
    rate = F.when(F.col("casualties") != 0, F.col("deaths").cast("double") / F.col("casualties"))
    return totals.withColumn("death_rate", rate)


def casualty_age_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crash year and normalised age band: casualties of every class,
    deaths, and deaths per casualty (NULL when the band has no casualties)."""
    casualties = feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES)
    deaths = F.coalesce(F.sum(F.when(F.col("casualty_severity") == FATALITY, F.col("casualty_count"))),
                        F.lit(0)).cast("bigint")
    totals = sum_by(casualties, ["crash_year", normalize_band("casualty_agegroup").alias("casualty_group")],
                    {"casualties": "casualty_count", "deaths": deaths})
    rate = F.when(F.col("casualties") != 0, F.col("deaths").cast("double") / F.col("casualties"))
    return totals.withColumn("death_rate", rate)


# The same results stated in SQL (DuckDB, with each stored feed as a view under its name), for tests.
RESTRAINT_FATALITY_RATE_SQL = """
WITH t AS (SELECT casualty_road_user_type, casualty_restraint_helmet_use,
                  CAST(sum(casualty_count) AS BIGINT) AS casualties,
                  CAST(coalesce(sum(casualty_count) FILTER (WHERE casualty_severity = 'Fatality'), 0) AS BIGINT) AS deaths
           FROM restraint_use GROUP BY ALL)
SELECT *, CASE WHEN casualties <> 0 THEN CAST(deaths AS DOUBLE) / casualties END AS death_rate FROM t"""

_BAND = "replace(regexp_replace(casualty_agegroup, '[a-z]', '', 'g'), '  ', '-')"

CASUALTY_BAND_SHARE_SQL = f"""
WITH b AS (SELECT crash_year, crash_police_region, {_BAND} AS casualty_group,
                  CAST(sum(casualty_count) AS BIGINT) AS deaths
           FROM crash_casualties
           WHERE casualty_severity = 'Fatality' AND crash_year IS NOT NULL AND crash_police_region IS NOT NULL
           GROUP BY ALL)
SELECT crash_year, crash_police_region, casualty_group, deaths,
       CAST(sum(deaths) OVER (PARTITION BY crash_year, crash_police_region) AS BIGINT) AS region_deaths
FROM b"""

ROAD_USER_CASUALTIES_SQL = """
SELECT crash_year, casualty_roadusertype, casualty_severity, CAST(sum(casualty_count) AS BIGINT) AS casualties
FROM crash_casualties GROUP BY ALL"""

CASUALTY_GENDER_BY_SEVERITY_SQL = """
SELECT crash_year, CASE WHEN casualty_gender = 'Male' THEN 'M' WHEN casualty_gender = 'Female' THEN 'F' END AS gender,
       casualty_severity, CAST(sum(casualty_count) AS BIGINT) AS casualties
FROM crash_casualties GROUP BY ALL"""

RESTRAINT_USE_SUMMARY_SQL = """
SELECT crash_year, casualty_road_user_type, casualty_restraint_helmet_use,
       CAST(sum(casualty_count) AS BIGINT) AS casualties,
       CAST(coalesce(sum(casualty_count) FILTER (WHERE casualty_severity = 'Fatality'), 0) AS BIGINT) AS deaths
FROM restraint_use GROUP BY ALL"""

RESTRAINT_BREAKDOWN_BY_SEVERITY_SQL = """
WITH per AS (SELECT crash_year, casualty_severity, casualty_restraint_helmet_use AS r,
                    CAST(sum(casualty_count) AS BIGINT) AS n FROM restraint_use GROUP BY ALL)
SELECT crash_year, casualty_severity, list(r ORDER BY r ASC NULLS FIRST) AS restraint,
       list(n ORDER BY r ASC NULLS FIRST) AS restraint_casualties, CAST(sum(n) AS BIGINT) AS total_casualties
FROM per GROUP BY ALL"""

DRIVER_RISK_FLAGS_BY_REGION_SQL = (
    "SELECT crash_year, crash_police_region, CAST(sum(count_crashes) AS BIGINT) AS crashes"
    + "".join(f", CAST(coalesce(sum(count_crashes) FILTER (WHERE {flag} = 'Yes'), 0) AS BIGINT) AS {alias}"
              for alias, flag in DRIVER_RISK_FLAGS.items())
    + " FROM driver_involvement GROUP BY ALL")

CRASH_FACTOR_COMBINATIONS_SQL = (
    "SELECT crash_year"
    + "".join(f", CASE WHEN {src} = 'Yes' THEN 'Y' WHEN {src} = 'No' THEN 'N' END AS {out}"
              for out, src in FACTOR_CODES.items())
    + ", CAST(sum(count_crashes) AS BIGINT) AS crashes, CAST(sum(count_fatality) AS BIGINT) AS fatalities,"
      " CAST(sum(count_all_casualties) AS BIGINT) AS casualties FROM crash_factors GROUP BY ALL")

FACTOR_CASUALTY_CLASSES_SQL = """
SELECT crash_year,
       CASE WHEN involving_drink_driving = 'Yes' THEN 'Drink Driving'
            WHEN involving_driver_speed = 'Yes' THEN 'Driver Speeding'
            WHEN involving_fatigued_driver = 'Yes' THEN 'Fatigued Driver'
            WHEN involving_defective_vehicle = 'Yes' THEN 'Defective Vehicle'
            ELSE 'Other Factors' END AS crash_factor,
       CAST(sum(count_crashes) AS BIGINT) AS crashes, CAST(sum(count_fatality) AS BIGINT) AS fatalities,
       CAST(sum(count_hospitalised) AS BIGINT) AS hospitalised,
       CAST(sum(count_medically_treated) AS BIGINT) AS medically_treated,
       CAST(sum(count_minor_injury) AS BIGINT) AS minor_injuries,
       CAST(sum(count_all_casualties) AS BIGINT) AS casualties
FROM crash_factors GROUP BY ALL"""

CASUALTY_AGE_RATES_SQL = f"""
WITH t AS (SELECT crash_year, {_BAND} AS casualty_group, CAST(sum(casualty_count) AS BIGINT) AS casualties,
                  CAST(coalesce(sum(casualty_count) FILTER (WHERE casualty_severity = 'Fatality'), 0) AS BIGINT) AS deaths
           FROM crash_casualties GROUP BY ALL)
SELECT *, CASE WHEN casualties <> 0 THEN CAST(deaths AS DOUBLE) / casualties END AS death_rate FROM t"""
