"""Analyses of the crash-location feed (one row per crash, with exact copies).

A crash is one ``crash_ref_number``; rows sharing it are exact copies and
count once. Every analysis first keeps one row per crash, reading only the
columns it needs (the scan is pruned), then aggregates:

    scan → partial distinct → shuffle on the selected columns → distinct
         → partial aggregate → shuffle on group keys → aggregate

The first shuffle spreads evenly (reference numbers are near-unique) and both
aggregations are hash-based, with no sort. The
second carries one partial row per group and task, so even a group holding a
large share of all crashes (one street holds about a tenth) reaches its
reducer pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.aggregates import breakdown, with_group_total
from strata.sources import feeds

REF = "crash_ref_number"
FATAL = "Fatal"
HOSPITALISATION = "Hospitalisation"

# English month names in calendar order; their position is the month number.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def distinct_crashes(locations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per crash reference number, with the given columns.

    Copies of a crash are exact, so the distinct rows of (reference number,
    columns) are one per crash. This plans as a hash aggregate keyed on the
    selected columns; ``dropDuplicates([ref])`` would instead keep the first
    value of each text column, which Spark can only do by sorting.
    """
    needed = [REF] + [c for c in dict.fromkeys(columns) if c != REF]
    return locations.select(*needed).distinct()


def crashes() -> Column:
    return F.count(F.lit(1))


def fatal_crashes() -> Column:
    return F.count_if(F.col("crash_severity") == FATAL)


def crash_totals(locations: DataFrame, keys: Sequence[str],
                 measures: Mapping[str, Column | str],
                 needs: Sequence[str] = ()) -> DataFrame:
    """Aggregate distinct crashes per group.

    A string measure is summed (as ``bigint``); a Column is used as given, and
    ``needs`` names the columns such Columns read (``crash_severity`` is always
    kept).
    """
    summed = [m for m in measures.values() if isinstance(m, str)]
    one_per_crash = distinct_crashes(locations, [*keys, "crash_severity", *needs, *summed])
    aggs = [(F.sum(m).cast("bigint") if isinstance(m, str) else m).alias(alias)
            for alias, m in measures.items()]
    return one_per_crash.groupBy(*keys).agg(*aggs)


def _locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.read_feed(spark, source_dir, feeds.CRASH_LOCATIONS)


# Each analysis is a transform of a crash-location frame (the feed, or the
# stored roadcrash_silver table, whose buckets on the reference number, if it has
# any, let the de-duplication run without a shuffle) and a job reading the stored feed.


CASUALTY_CLASS_SUMS = {
    "fatalities": "count_casualty_fatality",
    "hospitalised": "count_casualty_hospitalised",
    "medically_treated": "count_casualty_medicallytreated",
    "minor_injuries": "count_casualty_minorinjury",
    "casualties": "count_casualty_total",
}


def by_year_region_severity(locations: DataFrame) -> DataFrame:
    """Crashes and casualties by class per year, police region and severity."""
    return crash_totals(locations,
                        ["crash_year", "loc_police_region", "crash_severity"],
                        {"crashes": crashes(), **CASUALTY_CLASS_SUMS})


def crashes_by_year_region_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and casualties by class per year, police region and severity."""
    return by_year_region_severity(_locations(spark, source_dir))


def month_number(month: Column | str) -> Column:
    """1 for 'January' through 12 for 'December'; NULL for any other text."""
    col = F.col(month) if isinstance(month, str) else month
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        expr = F.when(col == name, F.lit(number)) if expr is None else expr.when(col == name, F.lit(number))
    return expr


def monthly_trend(locations: DataFrame) -> DataFrame:
    """Crashes, fatal crashes, deaths and casualties per year and calendar month."""
    totals = crash_totals(locations, ["crash_year", "crash_month"],
                          {"crashes": crashes(), "fatal_crashes": fatal_crashes(),
                           "fatalities": "count_casualty_fatality", "casualties": "count_casualty_total"})
    return (totals.select("crash_year", "crash_month", month_number("crash_month").alias("month_number"),
                          "crashes", "fatal_crashes", "fatalities", "casualties")
            .orderBy("crash_year", "month_number"))


def crash_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, fatal crashes, deaths and casualties per year and calendar month."""
    return monthly_trend(_locations(spark, source_dir))


def hour_weekday_profile(locations: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and casualties per day of week and hour, over all years."""
    return crash_totals(locations, ["crash_day_of_week", "crash_hour"],
                        {"crashes": crashes(), "fatal_crashes": fatal_crashes(),
                         "casualties": "count_casualty_total"})


def crash_hour_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, fatal crashes and casualties per day of week and hour, over all years."""
    return hour_weekday_profile(_locations(spark, source_dir))


def conditions_by_severity(locations: DataFrame) -> DataFrame:
    """Crashes and casualties per lighting, surface and weather condition and severity."""
    return crash_totals(locations,
                        ["crash_lighting_condition", "crash_road_surface_condition",
                         "crash_atmospheric_condition", "crash_severity"],
                        {"crashes": crashes(), "fatalities": "count_casualty_fatality",
                         "casualties": "count_casualty_total"})


def crash_conditions_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and casualties per lighting, surface and weather condition and severity."""
    return conditions_by_severity(_locations(spark, source_dir))


def speed_zone_totals(locations: DataFrame) -> DataFrame:
    """Crashes, deaths and casualties per posted speed limit (text as given) and severity."""
    return crash_totals(locations, ["crash_speed_limit", "crash_severity"],
                        {"crashes": crashes(), "fatalities": "count_casualty_fatality",
                         "casualties": "count_casualty_total"})


def speed_zone_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, deaths and casualties per posted speed limit (text as given) and severity."""
    return speed_zone_totals(_locations(spark, source_dir))


def street_totals(locations: DataFrame) -> DataFrame:
    """Crashes, deaths and casualties per street, with first and last crash year."""
    return crash_totals(locations, ["crash_street"],
                        {"crashes": crashes(), "fatalities": "count_casualty_fatality",
                         "casualties": "count_casualty_total",
                         "first_year": F.min("crash_year"), "last_year": F.max("crash_year")},
                        needs=["crash_year"])


def street_crash_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, deaths and casualties per street, with first and last crash year."""
    return street_totals(_locations(spark, source_dir))


UNIT_SUMS = {
    "units_car": "count_unit_car", "units_motorcycle_moped": "count_unit_motorcycle_moped",
    "units_truck": "count_unit_truck", "units_bus": "count_unit_bus",
    "units_bicycle": "count_unit_bicycle", "units_pedestrian": "count_unit_pedestrian",
    "units_other": "count_unit_other",
}


def unit_totals_by_region(locations: DataFrame) -> DataFrame:
    """Crashes and units involved by type per year and police region."""
    return crash_totals(locations, ["crash_year", "loc_police_region"],
                        {"crashes": crashes(), **UNIT_SUMS})


def unit_involvement_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and units involved by type per year and police region."""
    return unit_totals_by_region(_locations(spark, source_dir))


def postcode_totals(locations: DataFrame) -> DataFrame:
    """Crashes, deaths and casualties per post code, kept as text."""
    return crash_totals(locations, ["loc_post_code"],
                        {"crashes": crashes(), "fatalities": "count_casualty_fatality",
                         "casualties": "count_casualty_total"})


def postcode_crash_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, deaths and casualties per post code, kept as text."""
    return postcode_totals(_locations(spark, source_dir))


def electorate_totals(locations: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and deaths per state electorate and year."""
    return crash_totals(locations, ["loc_state_electorate", "crash_year"],
                        {"crashes": crashes(), "fatal_crashes": fatal_crashes(),
                         "fatalities": "count_casualty_fatality"})


def electorate_crash_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, fatal crashes and deaths per state electorate and year."""
    return electorate_totals(_locations(spark, source_dir))


def suburb_breakdown(locations: DataFrame) -> DataFrame:
    """Per local government area and year: suburbs, crashes per suburb, total."""
    one_per_crash = distinct_crashes(
        locations.where(F.col("loc_local_government_area").isNotNull()),
        ["loc_local_government_area", "crash_year", "loc_suburb"])
    return breakdown(one_per_crash, ["loc_local_government_area", "crash_year"], "loc_suburb", None,
                     "suburbs", "suburb_crashes", "total_crashes")


def lga_suburb_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local government area and year: suburbs, crashes per suburb, total."""
    return suburb_breakdown(_locations(spark, source_dir))


def dca_breakdown(locations: DataFrame) -> DataFrame:
    """Per police region and year: crash movement groups, crashes per group, total."""
    one_per_crash = distinct_crashes(locations,
                                     ["loc_police_region", "crash_year", "crash_dca_group_description"])
    return breakdown(one_per_crash, ["loc_police_region", "crash_year"], "crash_dca_group_description",
                     None, "dca_groups", "dca_crashes", "total_crashes")


def dca_group_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per police region and year: crash movement groups, crashes per group, total."""
    return dca_breakdown(_locations(spark, source_dir))


def duplicate_references(locations: DataFrame) -> DataFrame:
    """Crash reference numbers held by two or more rows, with their copy count."""
    return (locations.groupBy(REF)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def crash_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash reference numbers held by two or more rows, with their copy count."""
    return duplicate_references(_locations(spark, source_dir))


def region_canonical_totals(locations: DataFrame) -> DataFrame:
    """Crashes and deaths per year and police region with spelling variants
    folded: the region is lower-cased and trailing spaces are removed. Each
    row lists the raw spellings folded into it (the NULL region is one row
    with no spellings).

    Crashes are counted once; the spellings are collected after a map-side
    partial aggregation, one entry per distinct spelling.
    """
    one_per_crash = distinct_crashes(locations, ["crash_year", "loc_police_region", "count_casualty_fatality"])
    region = F.rtrim(F.lower(F.col("loc_police_region")))
    return (one_per_crash.groupBy("crash_year", region.alias("region"))
            .agg(F.sort_array(F.collect_set("loc_police_region")).alias("spellings"),
                 F.count(F.lit(1)).alias("crashes"),
                 F.sum("count_casualty_fatality").cast("bigint").alias("fatalities")))


def region_canonical_crash_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and deaths per year and police region with case and trailing-space variants folded."""
    return region_canonical_totals(_locations(spark, source_dir))


def severity_shares(locations: DataFrame) -> DataFrame:
    """Per year and police region (text exact): crashes, fatal and
    hospitalisation crashes, and the shares of fatal and of serious (fatal or
    hospitalisation) crashes among all crashes."""
    totals = crash_totals(locations, ["crash_year", "loc_police_region"],
                          {"crashes": crashes(), "fatal_crashes": fatal_crashes(),
                           "hospitalisation_crashes": F.count_if(F.col("crash_severity") == HOSPITALISATION)})
    return totals.select(
        "*", (F.col("fatal_crashes") / F.col("crashes")).alias("fatal_share"),
        ((F.col("fatal_crashes") + F.col("hospitalisation_crashes")) / F.col("crashes")).alias("serious_share"))


def crash_severity_trend_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of fatal and serious crashes per year and police region, each crash counted once."""
    return severity_shares(_locations(spark, source_dir))


def black_spots(locations: DataFrame, places: int = 10) -> DataFrame:
    """The worst crash sites (suburb and street) of every local government area.

    Sites are ranked by their fatal and hospitalisation crashes, then by deaths; tied
    sites share a place and all stay. The area's crashes include those without a site.
    The areas' totals are joined, so that ranking an area needs no more than each task's
    worst sites in one place.
    """
    area, site = "loc_local_government_area", ["loc_suburb", "crash_street"]
    serious = locations.where(F.col("crash_severity").isin(FATAL, HOSPITALISATION) & F.col(area).isNotNull())
    sites = crash_totals(serious, [area, *site], {"serious_crashes": crashes(), "fatalities": "count_casualty_fatality"})
    worst_first = Window.partitionBy(area).orderBy(F.desc("serious_crashes"), F.desc("fatalities"))
    ranked = (with_group_total(sites, [area], "serious_crashes", "area_crashes")
              .where(F.col("loc_suburb").isNotNull() & F.col("crash_street").isNotNull())
              .withColumn("place", F.rank().over(worst_first)))
    return ranked.where(F.col("place") <= places).select(
        area, "place", *site, "serious_crashes", "fatalities", "area_crashes",
        (F.col("serious_crashes") / F.col("area_crashes")).alias("area_share"))


def black_spot_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten worst crash sites of every local government area."""
    return black_spots(_locations(spark, source_dir))


# The same results stated in SQL (DuckDB, with each stored feed as a view under its name), for tests.
_DISTINCT = "(SELECT DISTINCT ON (crash_ref_number) * FROM crash_locations)"


def _totals_sql(keys: str, measures: str, where: str = "") -> str:
    return f"SELECT {keys}, {measures} FROM {_DISTINCT} c {where} GROUP BY ALL"


_N = "CAST(count(*) AS BIGINT) AS crashes"
_FATAL_N = "CAST(count(*) FILTER (WHERE crash_severity = 'Fatal') AS BIGINT) AS fatal_crashes"
_DEATHS = "CAST(sum(count_casualty_fatality) AS BIGINT) AS fatalities"
_CASUALTIES = "CAST(sum(count_casualty_total) AS BIGINT) AS casualties"

CRASHES_BY_YEAR_REGION_SEVERITY_SQL = _totals_sql(
    "crash_year, loc_police_region, crash_severity",
    f"{_N}, {_DEATHS}, CAST(sum(count_casualty_hospitalised) AS BIGINT) AS hospitalised, "
    "CAST(sum(count_casualty_medicallytreated) AS BIGINT) AS medically_treated, "
    f"CAST(sum(count_casualty_minorinjury) AS BIGINT) AS minor_injuries, {_CASUALTIES}")

CRASH_MONTHLY_TREND_SQL = f"""
SELECT crash_year, crash_month,
       CAST(list_position(['January','February','March','April','May','June','July','August',
                           'September','October','November','December'], crash_month) AS INTEGER) AS month_number,
       {_N}, {_FATAL_N}, {_DEATHS}, {_CASUALTIES}
FROM {_DISTINCT} c GROUP BY ALL ORDER BY crash_year NULLS FIRST, month_number NULLS FIRST"""

CRASH_HOUR_WEEKDAY_PROFILE_SQL = _totals_sql("crash_day_of_week, crash_hour", f"{_N}, {_FATAL_N}, {_CASUALTIES}")

CRASH_CONDITIONS_BY_SEVERITY_SQL = _totals_sql(
    "crash_lighting_condition, crash_road_surface_condition, crash_atmospheric_condition, crash_severity",
    f"{_N}, {_DEATHS}, {_CASUALTIES}")

SPEED_ZONE_SEVERITY_SQL = _totals_sql("crash_speed_limit, crash_severity", f"{_N}, {_DEATHS}, {_CASUALTIES}")

STREET_CRASH_TOTALS_SQL = _totals_sql(
    "crash_street", f"{_N}, {_DEATHS}, {_CASUALTIES}, min(crash_year) AS first_year, max(crash_year) AS last_year")

UNIT_INVOLVEMENT_BY_REGION_SQL = _totals_sql(
    "crash_year, loc_police_region",
    _N + "".join(f", CAST(sum({src}) AS BIGINT) AS {alias}" for alias, src in UNIT_SUMS.items()))

POSTCODE_CRASH_TOTALS_SQL = _totals_sql("loc_post_code", f"{_N}, {_DEATHS}, {_CASUALTIES}")

ELECTORATE_CRASH_TOTALS_SQL = _totals_sql("loc_state_electorate, crash_year", f"{_N}, {_FATAL_N}, {_DEATHS}")


def _breakdown_sql(keys: str, category: str, labels: str, values: str, where: str = "") -> str:
    return f"""
WITH per AS (SELECT {keys}, {category} AS cat, CAST(count(*) AS BIGINT) AS n
             FROM {_DISTINCT} c {where} GROUP BY ALL)
SELECT {keys}, list(cat ORDER BY cat ASC NULLS FIRST) AS {labels},
       list(n ORDER BY cat ASC NULLS FIRST) AS {values}, CAST(sum(n) AS BIGINT) AS total_crashes
FROM per GROUP BY ALL"""


LGA_SUBURB_BREAKDOWN_SQL = _breakdown_sql(
    "loc_local_government_area, crash_year", "loc_suburb", "suburbs", "suburb_crashes",
    "WHERE loc_local_government_area IS NOT NULL")

DCA_GROUP_BREAKDOWN_SQL = _breakdown_sql(
    "loc_police_region, crash_year", "crash_dca_group_description", "dca_groups", "dca_crashes")

CRASH_DUPLICATE_CHECK_SQL = """
SELECT crash_ref_number, CAST(count(*) AS BIGINT) AS copies
FROM crash_locations GROUP BY ALL HAVING count(*) >= 2"""

REGION_CANONICAL_CRASH_TOTALS_SQL = f"""
SELECT crash_year, rtrim(lower(loc_police_region), ' ') AS region,
       coalesce(list_sort(list(DISTINCT loc_police_region) FILTER (WHERE loc_police_region IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS spellings,
       CAST(count(*) AS BIGINT) AS crashes, CAST(sum(count_casualty_fatality) AS BIGINT) AS fatalities
FROM {_DISTINCT} c GROUP BY ALL"""

CRASH_SEVERITY_TREND_BY_REGION_SQL = f"""
WITH t AS (SELECT crash_year, loc_police_region, {_N}, {_FATAL_N},
                  CAST(count(*) FILTER (WHERE crash_severity = 'Hospitalisation') AS BIGINT) AS hospitalisation_crashes
           FROM {_DISTINCT} c GROUP BY ALL)
SELECT *, CAST(fatal_crashes AS DOUBLE) / crashes AS fatal_share,
       CAST(fatal_crashes + hospitalisation_crashes AS DOUBLE) / crashes AS serious_share
FROM t"""

BLACK_SPOT_RANKING_SQL = """
WITH c AS (SELECT DISTINCT ON (crash_ref_number) * FROM crash_locations
           WHERE crash_severity IN ('Fatal', 'Hospitalisation') AND loc_local_government_area IS NOT NULL),
a AS (SELECT loc_local_government_area, count(*) AS area_crashes FROM c GROUP BY ALL),
s AS (SELECT loc_local_government_area, loc_suburb, crash_street, count(*) AS serious_crashes,
             CAST(sum(count_casualty_fatality) AS BIGINT) AS fatalities
      FROM c WHERE loc_suburb IS NOT NULL AND crash_street IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY loc_local_government_area
                                  ORDER BY serious_crashes DESC, fatalities DESC) AS INTEGER) AS place FROM s)
SELECT loc_local_government_area, place, loc_suburb, crash_street, serious_crashes, fatalities, area_crashes,
       serious_crashes / area_crashes AS area_share
FROM r JOIN a USING (loc_local_government_area) WHERE place <= 10"""
