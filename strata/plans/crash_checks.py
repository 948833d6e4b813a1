"""Data-quality checks across the crash feeds.

Reconciliations stack per-feed summaries and group them once (see
``compare_sources``), so comparing four feeds costs one shuffle of small
partial aggregates, not a chain of outer joins. Profiles list every raw value
of a category column with its count, exposing spellings the cleaning
expressions do not recognise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import code_gender, code_yes_no, lower_label, normalize_band
from strata.operators.joins import compare_sources
from strata.operators.profiles import stacked_value_profile, value_profile
from strata.plans.crash_analytics import distinct_crashes
from strata.sources import feeds

KEYS = ["crash_year", "region", "crash_severity"]

# Casualty classes and the crash-location column counting each.
CASUALTY_CLASSES = {
    "Fatality": "count_casualty_fatality",
    "Hospitalised": "count_casualty_hospitalised",
    "Medically treated": "count_casualty_medicallytreated",
    "Minor injury": "count_casualty_minorinjury",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _with_region(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumnRenamed(feeds.REGION_COLUMN[feed], "region")


def crash_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes per year, region and severity in the four feeds that carry crashes."""
    def read(name: str) -> DataFrame:
        return _with_region(feeds.read_feed(spark, source_dir, name), name)

    locations = (distinct_crashes(read(feeds.CRASH_LOCATIONS), KEYS)
                 .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("from_locations")))
    summed = {alias: read(feed).groupBy(*KEYS).agg(F.sum("count_crashes").alias(alias))
              for alias, feed in (("from_vehicles", feeds.VEHICLE_INVOLVEMENT),
                                  ("from_factors", feeds.CRASH_FACTORS),
                                  ("from_drivers", feeds.DRIVER_INVOLVEMENT))}
    return compare_sources({"from_locations": locations, **summed}, KEYS)


def casualty_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casualties per year, region and class in the crash records and the two casualty feeds."""
    keys = ["crash_year", "region", "casualty_class"]
    crashes = distinct_crashes(_with_region(feeds.read_feed(spark, source_dir, feeds.CRASH_LOCATIONS),
                                            feeds.CRASH_LOCATIONS),
                               ["crash_year", "region", *CASUALTY_CLASSES.values()])
    totals = crashes.groupBy("crash_year", "region").agg(*[F.sum(src).alias(src) for src in CASUALTY_CLASSES.values()])
    from_locations = totals.select("crash_year", "region", F.inline(F.array(*[
        F.struct(F.lit(cls).alias("casualty_class"), F.col(src).alias("from_locations"))
        for cls, src in CASUALTY_CLASSES.items()]))).where(F.col("from_locations") > 0)

    def feed_sum(feed: str, alias: str) -> DataFrame:
        df = _with_region(feeds.read_feed(spark, source_dir, feed), feed)
        return (df.where(F.col("casualty_severity").isin(*CASUALTY_CLASSES))
                .groupBy("crash_year", "region", F.col("casualty_severity").alias("casualty_class"))
                .agg(F.sum("casualty_count").alias(alias)))

    return compare_sources({"from_locations": from_locations,
                            "from_casualties": feed_sum(feeds.CRASH_CASUALTIES, "from_casualties"),
                            "from_restraints": feed_sum(feeds.RESTRAINT_USE, "from_restraints")}, keys)


def null_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crash feed: rows, and rows lacking a year or a region."""
    parts = []
    for feed in feeds.CRASH_FEEDS:
        df = feeds.read_feed(spark, source_dir, feed)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col("crash_year").isNull()).alias("null_year_rows"),
                            F.count_if(F.col(feeds.REGION_COLUMN[feed]).isNull()).alias("null_region_rows"))
                     .select(F.lit(feed).alias("feed"), "rows", "null_year_rows", "null_region_rows"))
    return _union(parts)


def region_label_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every police-region spelling per crash feed, with its lower-cased form and rows."""
    return _union([
        value_profile(feeds.read_feed(spark, source_dir, feed), feeds.REGION_COLUMN[feed], "region_text",
                      derived={"region_lower": lower_label}, feed=feed)
        for feed in feeds.CRASH_FEEDS])


FLAG_FEEDS = (feeds.VEHICLE_INVOLVEMENT, feeds.CRASH_FACTORS, feeds.DRIVER_INVOLVEMENT)


def flag_recode_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value of every Yes/No flag in the three flag feeds, with its code and rows."""
    parts = []
    for feed in FLAG_FEEDS:
        df = feeds.read_feed(spark, source_dir, feed)
        flags = [c for c in df.columns if c.lower().startswith("involving_")]
        parts.append(stacked_value_profile(df, flags, feed, code_yes_no))
    return _union(parts)


def age_band_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw age label of the two casualty feeds with its normalised band, rows and casualties."""
    return _union([
        value_profile(feeds.read_feed(spark, source_dir, feed), "casualty_agegroup", "raw_agegroup",
                      derived={"band": normalize_band}, sums={"casualties": "casualty_count"}, feed=feed)
        for feed in (feeds.CRASH_CASUALTIES, feeds.RESTRAINT_USE)])


def gender_recode_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw gender value of the casualty feed with its code, rows and casualties."""
    return value_profile(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES), "casualty_gender",
                         "raw_gender", derived={"coded": code_gender}, sums={"casualties": "casualty_count"})


# The same results stated in SQL (DuckDB, with each stored feed as a view under its name), for tests.
CRASH_COUNT_RECONCILIATION_SQL = """
WITH s AS (
  SELECT crash_year, loc_police_region AS region, crash_severity, 'l' AS src, count(*) AS n
  FROM (SELECT DISTINCT ON (crash_ref_number) * FROM crash_locations) GROUP BY ALL
  UNION ALL SELECT crash_year, crash_police_region, crash_severity, 'v', sum(count_crashes) FROM vehicle_involvement GROUP BY ALL
  UNION ALL SELECT crash_year, crash_police_region, crash_severity, 'f', sum(count_crashes) FROM crash_factors GROUP BY ALL
  UNION ALL SELECT crash_year, crash_police_region, crash_severity, 'd', sum(count_crashes) FROM driver_involvement GROUP BY ALL),
g AS (SELECT crash_year, region, crash_severity,
             CAST(sum(n) FILTER (WHERE src = 'l') AS BIGINT) AS from_locations,
             CAST(sum(n) FILTER (WHERE src = 'v') AS BIGINT) AS from_vehicles,
             CAST(sum(n) FILTER (WHERE src = 'f') AS BIGINT) AS from_factors,
             CAST(sum(n) FILTER (WHERE src = 'd') AS BIGINT) AS from_drivers
      FROM s GROUP BY ALL)
SELECT *, CASE WHEN from_locations IS NOT NULL AND from_vehicles IS NOT NULL AND from_factors IS NOT NULL
                    AND from_drivers IS NOT NULL AND from_locations = from_vehicles
                    AND from_locations = from_factors AND from_locations = from_drivers
               THEN 'agree' ELSE 'differ' END AS status
FROM g"""

CASUALTY_COUNT_RECONCILIATION_SQL = """
WITH c AS (SELECT DISTINCT ON (crash_ref_number) * FROM crash_locations),
l AS (SELECT crash_year, region, casualty_class, sum(n) AS n FROM (
        SELECT crash_year, loc_police_region AS region, 'Fatality' AS casualty_class, count_casualty_fatality AS n FROM c
        UNION ALL SELECT crash_year, loc_police_region, 'Hospitalised', count_casualty_hospitalised FROM c
        UNION ALL SELECT crash_year, loc_police_region, 'Medically treated', count_casualty_medicallytreated FROM c
        UNION ALL SELECT crash_year, loc_police_region, 'Minor injury', count_casualty_minorinjury FROM c)
      GROUP BY ALL HAVING sum(n) > 0),
s AS (
  SELECT crash_year, region, casualty_class, 'l' AS src, n FROM l
  UNION ALL SELECT crash_year, crash_police_region, casualty_severity, 'c', sum(casualty_count) FROM crash_casualties
    WHERE casualty_severity IN ('Fatality', 'Hospitalised', 'Medically treated', 'Minor injury') GROUP BY ALL
  UNION ALL SELECT crash_year, crash_policeregion, casualty_severity, 'r', sum(casualty_count) FROM restraint_use
    WHERE casualty_severity IN ('Fatality', 'Hospitalised', 'Medically treated', 'Minor injury') GROUP BY ALL),
g AS (SELECT crash_year, region, casualty_class,
             CAST(sum(n) FILTER (WHERE src = 'l') AS BIGINT) AS from_locations,
             CAST(sum(n) FILTER (WHERE src = 'c') AS BIGINT) AS from_casualties,
             CAST(sum(n) FILTER (WHERE src = 'r') AS BIGINT) AS from_restraints
      FROM s GROUP BY ALL)
SELECT *, CASE WHEN from_locations IS NOT NULL AND from_casualties IS NOT NULL AND from_restraints IS NOT NULL
                    AND from_locations = from_casualties AND from_locations = from_restraints
               THEN 'agree' ELSE 'differ' END AS status
FROM g"""

NULL_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE crash_year IS NULL) AS BIGINT) AS null_year_rows, "
    f"CAST(count(*) FILTER (WHERE {feeds.REGION_COLUMN[feed]} IS NULL) AS BIGINT) AS null_region_rows FROM {feed}"
    for feed in feeds.CRASH_FEEDS)

REGION_LABEL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {feeds.REGION_COLUMN[feed]} AS region_text, "
    f"lower({feeds.REGION_COLUMN[feed]}) AS region_lower, CAST(count(*) AS BIGINT) AS rows FROM {feed} GROUP BY ALL"
    for feed in feeds.CRASH_FEEDS)

_FLAG_COLUMNS = {
    feeds.VEHICLE_INVOLVEMENT: ["involving_motorcycle_moped", "involving_truck", "involving_bus"],
    feeds.CRASH_FACTORS: ["involving_drink_driving", "involving_driver_speed", "involving_fatigued_driver",
                          "involving_defective_vehicle"],
    feeds.DRIVER_INVOLVEMENT: ["involving_male_driver", "involving_female_driver",
                               "involving_young_driver_16_24", "involving_senior_driver_60plus",
                               "involving_provisional_driver", "involving_overseas_licensed_driver",
                               "involving_unlicensed_driver"],
}

FLAG_RECODE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{col}' AS flag_column, {col} AS raw_value, "
    f"CASE WHEN {col} = 'Yes' THEN 'Y' WHEN {col} = 'No' THEN 'N' END AS coded_value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {feed} GROUP BY ALL"
    for feed, cols in _FLAG_COLUMNS.items() for col in cols)

AGE_BAND_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, casualty_agegroup AS raw_agegroup, "
    f"replace(regexp_replace(casualty_agegroup, '[a-z]', '', 'g'), '  ', '-') AS band, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST(sum(casualty_count) AS BIGINT) AS casualties FROM {feed} GROUP BY ALL"
    for feed in (feeds.CRASH_CASUALTIES, feeds.RESTRAINT_USE))

GENDER_RECODE_PROFILE_SQL = """
SELECT casualty_gender AS raw_gender,
       CASE WHEN casualty_gender = 'Male' THEN 'M' WHEN casualty_gender = 'Female' THEN 'F' END AS coded,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(casualty_count) AS BIGINT) AS casualties
FROM crash_casualties GROUP BY ALL"""
