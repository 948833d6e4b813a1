"""Road-safety scorecard per police region, drawn from all six crash feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import lower_label
from strata.plans.crash_analytics import crashes, distinct_crashes
from strata.sources import feeds

KEYS = ["crash_year", "region"]
INDICATORS = ["drink_driving_crashes", "young_driver_crashes", "motorcycle_crashes", "pedestrian_deaths", "unrestrained_deaths"]


def _sum_where(condition: Column, measure: str) -> Column:
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))


def region_safety_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, deaths and the main risk indicators per year and police region.

    Region names are merged across letter case and outer spaces. Each feed is summed on
    its own and the small sums are stacked and grouped once, so no feed is joined. A
    feed's columns are NULL where it has no row for the year and region, 0 where it has
    rows but none qualifies. ``fatalities_change`` compares with the year before.
    """
    def read(feed: str) -> DataFrame:
        region = F.trim(lower_label(feeds.REGION_COLUMN[feed]))
        return feeds.read_feed(spark, source_dir, feed).withColumn("region", region).where("region IS NOT NULL")

    def flagged(feed: str, flag: str, alias: str) -> DataFrame:
        return read(feed).groupBy(*KEYS).agg(_sum_where(F.col(flag) == "Yes", "count_crashes").alias(alias))

    def deaths(feed: str, column: str, value: str, alias: str) -> DataFrame:
        counted = (F.col("casualty_severity") == "Fatality") & (F.col(column) == value)
        return read(feed).groupBy(*KEYS).agg(_sum_where(counted, "casualty_count").alias(alias))

    parts = [
        distinct_crashes(read(feeds.CRASH_LOCATIONS), [*KEYS, "count_casualty_fatality"]).groupBy(*KEYS)
        .agg(crashes().alias("crashes"), F.sum("count_casualty_fatality").alias("fatalities")),
        flagged(feeds.CRASH_FACTORS, "involving_drink_driving", "drink_driving_crashes"),
        flagged(feeds.DRIVER_INVOLVEMENT, "involving_young_driver_16_24", "young_driver_crashes"),
        flagged(feeds.VEHICLE_INVOLVEMENT, "involving_motorcycle_moped", "motorcycle_crashes"),
        deaths(feeds.CRASH_CASUALTIES, "casualty_roadusertype", "Pedestrian", "pedestrian_deaths"),
        deaths(feeds.RESTRAINT_USE, "casualty_restraint_helmet_use", "Not restrained", "unrestrained_deaths"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    card = stacked.groupBy(*KEYS).agg(*(F.max(c).alias(c) for c in ("crashes", "fatalities", *INDICATORS)))
    year_before = Window.partitionBy("region").orderBy("crash_year").rangeBetween(-1, -1)
    change = F.when(F.col("crash_year").isNotNull(), F.col("fatalities") - F.max("fatalities").over(year_before))
    return card.select(*KEYS, "crashes", "fatalities", change.alias("fatalities_change"), *INDICATORS)


# The same result stated in SQL (DuckDB, with each stored feed as a view under its name), for tests.
REGION_SAFETY_SCORECARD_SQL = """
WITH l AS (SELECT crash_year, trim(lower(loc_police_region), ' ') AS region, count(*) AS crashes,
                  CAST(sum(count_casualty_fatality) AS BIGINT) AS fatalities
           FROM (SELECT DISTINCT ON (crash_ref_number) * FROM crash_locations) GROUP BY ALL),
f AS (SELECT crash_year, trim(lower(crash_police_region), ' ') AS region,
             CAST(sum(if(involving_drink_driving = 'Yes', count_crashes, 0)) AS BIGINT) AS n FROM crash_factors GROUP BY ALL),
d AS (SELECT crash_year, trim(lower(crash_police_region), ' ') AS region,
             CAST(sum(if(involving_young_driver_16_24 = 'Yes', count_crashes, 0)) AS BIGINT) AS n FROM driver_involvement GROUP BY ALL),
v AS (SELECT crash_year, trim(lower(crash_police_region), ' ') AS region,
             CAST(sum(if(involving_motorcycle_moped = 'Yes', count_crashes, 0)) AS BIGINT) AS n FROM vehicle_involvement GROUP BY ALL),
c AS (SELECT crash_year, trim(lower(crash_police_region), ' ') AS region,
             CAST(sum(if(casualty_severity = 'Fatality' AND casualty_roadusertype = 'Pedestrian', casualty_count, 0)) AS BIGINT) AS n
      FROM crash_casualties GROUP BY ALL),
r AS (SELECT crash_year, trim(lower(crash_policeregion), ' ') AS region,
             CAST(sum(if(casualty_severity = 'Fatality' AND casualty_restraint_helmet_use = 'Not restrained', casualty_count, 0)) AS BIGINT) AS n
      FROM restraint_use GROUP BY ALL),
k AS (SELECT crash_year, region FROM l UNION SELECT crash_year, region FROM f UNION SELECT crash_year, region FROM d
      UNION SELECT crash_year, region FROM v UNION SELECT crash_year, region FROM c UNION SELECT crash_year, region FROM r)
SELECT k.crash_year, k.region, l.crashes, l.fatalities, l.fatalities - b.fatalities AS fatalities_change,
       f.n AS drink_driving_crashes, d.n AS young_driver_crashes, v.n AS motorcycle_crashes,
       c.n AS pedestrian_deaths, r.n AS unrestrained_deaths
FROM k LEFT JOIN l ON k.region = l.region AND k.crash_year IS NOT DISTINCT FROM l.crash_year
LEFT JOIN l b ON k.region = b.region AND b.crash_year = k.crash_year - 1
LEFT JOIN f ON k.region = f.region AND k.crash_year IS NOT DISTINCT FROM f.crash_year
LEFT JOIN d ON k.region = d.region AND k.crash_year IS NOT DISTINCT FROM d.crash_year
LEFT JOIN v ON k.region = v.region AND k.crash_year IS NOT DISTINCT FROM v.crash_year
LEFT JOIN c ON k.region = c.region AND k.crash_year IS NOT DISTINCT FROM c.crash_year
LEFT JOIN r ON k.region = r.region AND k.crash_year IS NOT DISTINCT FROM r.crash_year
WHERE k.region IS NOT NULL"""
