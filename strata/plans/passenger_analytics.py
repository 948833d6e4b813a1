"""Batch analyses of the airport-passenger returns.

Airport names arrive in several spellings; ``airportname`` lower-cases every
letter (Unicode included) and keeps spaces, so case variants merge while
spacing variants stay apart. Sums skip NULLs and are NULL when every input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import lower_label
from strata.operators.aggregates import breakdown, sum_by
from strata.sources import feeds

PAX_SUMS = {"domestic": "dom_pax_total", "international": "int_pax_total", "total_passengers": "pax_total"}


def _passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.read_feed(spark, source_dir, feeds.AIRPORT_PASSENGERS)


def airport_monthly_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domestic, international and overall passengers per airport (case merged), year and month."""
    return sum_by(_passengers(spark, source_dir),
                  [lower_label("airport").alias("airportname"), "year", "month"], PAX_SUMS)


def airport_case_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports reached under two or more spellings that differ only in letter case.

    The set of spellings per airport is collected after a map-side partial
    aggregation; it holds one entry per distinct spelling.
    """
    named = _passengers(spark, source_dir).where(F.col("airport").isNotNull())
    return (named.groupBy(lower_label("airport").alias("airportname"))
            .agg(F.sort_array(F.collect_set("airport")).alias("spellings"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("spellings") >= 2))


def pax_component_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and month, how far overall passengers exceed domestic plus international."""
    pax = _passengers(spark, source_dir)
    compared = F.col("dom_pax_total").isNotNull() & F.col("pax_total").isNotNull()
    gap = F.col("pax_total") - F.col("dom_pax_total") - F.coalesce(F.col("int_pax_total"), F.lit(0))
    return pax.groupBy("year", "month").agg(
        F.count_if(compared).alias("compared_rows"),
        F.count_if(compared & (gap != 0)).alias("gap_rows"),
        F.coalesce(F.sum(F.when(compared, gap)), F.lit(0)).cast("bigint").alias("total_gap"))


def pax_month_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and month: delivered files carrying its rows, rows, first and last delivery."""
    return _passengers(spark, source_dir).groupBy("year", "month").agg(
        F.count_distinct("batch_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min("delivered_at").alias("first_delivery"),
        F.max("delivered_at").alias("last_delivery"))


def airport_month_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport and year: months present, passengers per month and the yearly total."""
    pax = _passengers(spark, source_dir).where(
        F.col("airport").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    named = pax.select(lower_label("airport").alias("airportname"), "year", "month", "pax_total")
    return breakdown(named, ["airportname", "year"], "month", "pax_total",
                     "months", "month_passengers", "total_passengers")


def airline_yearly_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers per airline and year, with the number of airports served."""
    return sum_by(_passengers(spark, source_dir), ["airline", "year"],
                  {**PAX_SUMS, "airports": F.count_distinct(lower_label("airport"))})


def pax_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late passenger rows arrive: per lag in months between the month a
    row reports and the month its file was delivered, the rows, files and
    overall passengers. Rows lacking a year or month have a NULL lag."""
    pax = _passengers(spark, source_dir)
    delivered = F.year("delivered_at") * 12 + F.month("delivered_at")
    lag = delivered - (F.col("year") * 12 + F.col("month"))
    return pax.groupBy(lag.alias("lag_months")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_file").alias("files"),
        F.sum("pax_total").alias("total_passengers"))


RESEND_SUFFIX = "_resend.csv"


def pax_resend_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per re-sent file (named ``<original>_resend.csv``): its rows, the rows of
    its original file, and how many re-sent rows repeat an original row.

    Rows are compared on every reported value (airport, year, month, airline and
    the three totals, NULLs equal) as multisets: a value repeated twice in the
    original matches at most two re-sent copies. Each row counts as an original under
    its own file, and a re-sent row also as a copy under the file it repeats, so one
    grouping compares both without a join.
    """
    pax = _passengers(spark, source_dir)
    values = ["airport", "year", "month", "airline", "dom_pax_total", "int_pax_total", "pax_total"]
    repeated = F.when(F.col("batch_file").endswith(RESEND_SUFFIX),
                      F.concat(F.expr(f"left(batch_file, length(batch_file) - {len(RESEND_SUFFIX)})"), F.lit(".csv")))
    roles = F.array_compact(F.array(
        F.struct(F.col("batch_file").alias("original_file"), F.lit(False).alias("resent")),
        F.when(repeated.isNotNull(), F.struct(repeated.alias("original_file"), F.lit(True).alias("resent")))))
    copies = (pax.select(*values, F.inline(roles)).groupBy("original_file", *values)
              .agg(F.count_if("resent").alias("n_resend"), F.count_if(~F.col("resent")).alias("n_original")))
    per_file = copies.groupBy("original_file").agg(
        F.sum("n_resend").alias("resend_rows"), F.sum("n_original").alias("original_rows"),
        F.sum(F.least("n_resend", "n_original")).alias("matched_rows")).where("resend_rows > 0")
    resend_file = F.concat(F.expr("left(original_file, length(original_file) - 4)"), F.lit(RESEND_SUFFIX))
    return per_file.select(resend_file.alias("resend_file"), "original_file", "resend_rows", "original_rows", "matched_rows")


def pax_airport_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airport's share of a month's overall passengers (airport names
    merged across letter case): the airport's total, the month's total and
    their ratio (NULL when the month's total is NULL or 0).

    The airport totals are aggregated first, so the window adding the month's
    total sees one row per airport of that month.
    """
    per_airport = sum_by(_passengers(spark, source_dir),
                         [lower_label("airport").alias("airportname"), "year", "month"],
                         {"total_passengers": "pax_total"})
    month = Window.partitionBy("year", "month")
    with_month = per_airport.withColumn("month_passengers", F.sum("total_passengers").over(month))
    share = F.when(F.col("month_passengers") != 0,
                   F.col("total_passengers").cast("double") / F.col("month_passengers"))
    return with_month.withColumn("share", share)


def airport_monthly_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns that never arrived: per airport (case merged) and year, the
    months between its first and last return of all years with no row.

    Only airports and years with a missing month have a row; a year without any
    return lists twelve. An airport's months are bounded by the years covered.
    """
    pax = _passengers(spark, source_dir).where(
        F.col("airport").isNotNull() & F.col("year").isNotNull() & F.col("month").between(1, 12))
    at = F.col("year") * 12 + F.col("month") - 1
    spans = (pax.groupBy(lower_label("airport").alias("airportname"))
             .agg(F.collect_set(at).alias("have"), F.min(at).alias("first"), F.max(at).alias("last")))
    missing = spans.select("airportname", F.explode(F.array_except(F.sequence("first", "last"), "have")).alias("at"))
    return (missing.groupBy("airportname", F.floor(F.col("at") / 12).cast("int").alias("year"))
            .agg(F.array_sort(F.collect_list(F.col("at") % 12 + 1)).alias("missing_months")))


def airline_route_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domestic and international shares of each airline's passengers per year.

    Only rows with both a domestic and an overall total count; a missing international
    total is then 0. Transit passengers are in neither share.
    """
    counts = F.col("dom_pax_total").isNotNull() & F.col("pax_total").isNotNull()
    sums = {"domestic": "dom_pax_total", "international": "int_pax_total", "total_passengers": "pax_total"}
    totals = _passengers(spark, source_dir).groupBy("airline", "year").agg(
        *(F.coalesce(F.sum(F.when(counts, F.col(column))), F.lit(0)).alias(name) for name, column in sums.items()))
    share = lambda part: F.try_divide(F.col(part).cast("double"), F.col("total_passengers")).alias(f"{part}_share")
    return totals.select("*", share("domestic"), share("international"))


def without_replaced_files(pax: DataFrame) -> DataFrame:
    """Leave out the rows of files that were delivered anew as ``<original>_resend.csv``."""
    replaced = (pax.where(F.col("batch_file").endswith(RESEND_SUFFIX)).select(
        F.concat(F.expr(f"left(batch_file, length(batch_file) - {len(RESEND_SUFFIX)})"), F.lit(".csv")).alias("batch_file"))
        .distinct())
    return pax.join(replaced, "batch_file", "left_anti")


def airport_moving_annual_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers of the twelve months ending with each month, and their growth over a year.

    Per airport (case and outer spaces ignored) every month from its first to its last
    return has a row, with 0 passengers where nothing was returned. The annual total is
    NULL for the first eleven months. Windows see one row per airport and month.
    """
    pax = without_replaced_files(_passengers(spark, source_dir)).where(
        F.col("airport").isNotNull() & F.col("month").between(1, 12))
    by_month = Window.partitionBy("airport").orderBy("at")
    returned = (pax.groupBy(F.trim(lower_label("airport")).alias("airport"), (F.col("year") * 12 + F.col("month") - 1).alias("at"))
                .agg(F.coalesce(F.sum("pax_total"), F.lit(0)).alias("returned"))
                .withColumn("last", F.coalesce(F.lead("at").over(by_month) - 1, "at")))
    months = returned.select("airport", "returned", F.posexplode(F.sequence("at", "last")).alias("gap", "at")).select(
        "airport", "at", F.when(F.col("gap") == 0, F.col("returned")).otherwise(0).alias("passengers"))
    annual = months.withColumn("annual_passengers", F.when(
        F.row_number().over(by_month) >= 12, F.sum("passengers").over(by_month.rowsBetween(-11, 0))))
    growth = F.try_divide(F.col("annual_passengers").cast("double"), F.lag("annual_passengers", 12).over(by_month)) - 1
    return annual.select("airport", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).alias("month"),
                         "passengers", "annual_passengers", growth.alias("annual_growth"))


# The same results stated in SQL (DuckDB, with each stored feed as a view under its name), for tests.
PAX_DELIVERY_LAG_SQL = """
SELECT CAST(year(timezone('UTC', delivered_at)) * 12 + month(timezone('UTC', delivered_at)) - (year * 12 + month)
            AS INTEGER) AS lag_months,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT batch_file) AS BIGINT) AS files,
       CAST(sum(pax_total) AS BIGINT) AS total_passengers
FROM airport_passengers GROUP BY ALL"""

PAX_RESEND_OVERLAP_SQL = """
WITH r AS (SELECT batch_file AS resend_file, left(batch_file, length(batch_file) - 11) || '.csv' AS original_file,
                  airport, year, month, airline, dom_pax_total, int_pax_total, pax_total, count(*) AS n_resend
           FROM airport_passengers WHERE ends_with(batch_file, '_resend.csv') GROUP BY ALL),
o AS (SELECT batch_file AS original_file, airport, year, month, airline, dom_pax_total, int_pax_total, pax_total,
             count(*) AS n_original FROM airport_passengers GROUP BY ALL),
m AS (SELECT r.resend_file, r.original_file, r.n_resend, least(r.n_resend, coalesce(o.n_original, 0)) AS n_matched
      FROM r LEFT JOIN o ON r.original_file = o.original_file
       AND r.airport IS NOT DISTINCT FROM o.airport AND r.year IS NOT DISTINCT FROM o.year
       AND r.month IS NOT DISTINCT FROM o.month AND r.airline IS NOT DISTINCT FROM o.airline
       AND r.dom_pax_total IS NOT DISTINCT FROM o.dom_pax_total
       AND r.int_pax_total IS NOT DISTINCT FROM o.int_pax_total AND r.pax_total IS NOT DISTINCT FROM o.pax_total),
f AS (SELECT resend_file, original_file, CAST(sum(n_resend) AS BIGINT) AS resend_rows,
             CAST(sum(n_matched) AS BIGINT) AS matched_rows FROM m GROUP BY ALL),
c AS (SELECT batch_file AS original_file, count(*) AS original_rows FROM airport_passengers GROUP BY ALL)
SELECT f.resend_file, f.original_file, f.resend_rows, CAST(coalesce(c.original_rows, 0) AS BIGINT) AS original_rows,
       f.matched_rows
FROM f LEFT JOIN c ON f.original_file = c.original_file"""

_SUMS = ("CAST(sum(dom_pax_total) AS BIGINT) AS domestic, CAST(sum(int_pax_total) AS BIGINT) AS international, "
         "CAST(sum(pax_total) AS BIGINT) AS total_passengers")

AIRPORT_MONTHLY_PASSENGERS_SQL = f"""
SELECT lower(airport) AS airportname, year, month, {_SUMS} FROM airport_passengers GROUP BY ALL"""

AIRPORT_CASE_VARIANTS_SQL = """
SELECT lower(airport) AS airportname, list_sort(list(DISTINCT airport)) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM airport_passengers WHERE airport IS NOT NULL GROUP BY ALL HAVING count(DISTINCT airport) >= 2"""

PAX_COMPONENT_GAP_SQL = """
SELECT year, month,
       CAST(count(*) FILTER (WHERE dom_pax_total IS NOT NULL AND pax_total IS NOT NULL) AS BIGINT) AS compared_rows,
       CAST(count(*) FILTER (WHERE dom_pax_total IS NOT NULL AND pax_total IS NOT NULL
                               AND pax_total - dom_pax_total - coalesce(int_pax_total, 0) <> 0) AS BIGINT) AS gap_rows,
       CAST(coalesce(sum(pax_total - dom_pax_total - coalesce(int_pax_total, 0))
                     FILTER (WHERE dom_pax_total IS NOT NULL AND pax_total IS NOT NULL), 0) AS BIGINT) AS total_gap
FROM airport_passengers GROUP BY ALL"""

PAX_MONTH_REVISIONS_SQL = """
SELECT year, month, CAST(count(DISTINCT batch_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows,
       min(delivered_at) AS first_delivery, max(delivered_at) AS last_delivery
FROM airport_passengers GROUP BY ALL"""

AIRPORT_MONTH_BREAKDOWN_SQL = """
WITH per AS (SELECT lower(airport) AS airportname, year, month, CAST(sum(pax_total) AS BIGINT) AS n
             FROM airport_passengers
             WHERE airport IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT airportname, year, list(month ORDER BY month) AS months, list(n ORDER BY month) AS month_passengers,
       CAST(sum(n) AS BIGINT) AS total_passengers
FROM per GROUP BY ALL"""

AIRLINE_YEARLY_PASSENGERS_SQL = f"""
SELECT airline, year, {_SUMS}, CAST(count(DISTINCT lower(airport)) AS BIGINT) AS airports
FROM airport_passengers GROUP BY ALL"""

PAX_AIRPORT_SHARE_SQL = """
WITH a AS (SELECT lower(airport) AS airportname, year, month, CAST(sum(pax_total) AS BIGINT) AS total_passengers
           FROM airport_passengers GROUP BY ALL),
m AS (SELECT *, CAST(sum(total_passengers) OVER (PARTITION BY year, month) AS BIGINT) AS month_passengers FROM a)
SELECT *, CASE WHEN month_passengers <> 0 THEN CAST(total_passengers AS DOUBLE) / month_passengers END AS share
FROM m"""

AIRPORT_MONTHLY_GAPS_SQL = """
WITH s AS (SELECT lower(airport) AS airportname, list(DISTINCT year * 12 + month - 1) AS have,
                  min(year * 12 + month - 1) AS first, max(year * 12 + month - 1) AS last
           FROM airport_passengers
           WHERE airport IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL),
g AS (SELECT airportname, unnest(list_filter(range(first, last + 1), lambda x: NOT list_contains(have, x))) AS slot FROM s)
SELECT airportname, CAST(slot // 12 AS INTEGER) AS year, list(CAST(slot % 12 + 1 AS INTEGER) ORDER BY slot) AS missing_months
FROM g GROUP BY ALL"""

AIRLINE_ROUTE_MIX_SQL = """
WITH c AS (SELECT *, dom_pax_total IS NOT NULL AND pax_total IS NOT NULL AS counts FROM airport_passengers),
s AS (SELECT airline, year, CAST(coalesce(sum(dom_pax_total) FILTER (WHERE counts), 0) AS BIGINT) AS domestic,
             CAST(coalesce(sum(int_pax_total) FILTER (WHERE counts), 0) AS BIGINT) AS international,
             CAST(coalesce(sum(pax_total) FILTER (WHERE counts), 0) AS BIGINT) AS total_passengers
      FROM c GROUP BY ALL)
SELECT *, CASE WHEN total_passengers <> 0 THEN CAST(domestic AS DOUBLE) / total_passengers END AS domestic_share,
       CASE WHEN total_passengers <> 0 THEN CAST(international AS DOUBLE) / total_passengers END AS international_share
FROM s"""

AIRPORT_MOVING_ANNUAL_TOTALS_SQL = """
WITH p AS (SELECT trim(lower(airport), ' ') AS airport, year * 12 + month - 1 AS slot, pax_total FROM airport_passengers
           WHERE airport IS NOT NULL AND month BETWEEN 1 AND 12
             AND regexp_replace(batch_file, '[.]csv$', '_resend.csv') NOT IN (
               SELECT batch_file FROM airport_passengers WHERE ends_with(batch_file, '_resend.csv'))),
m AS (SELECT airport, unnest(range(min(slot), max(slot) + 1)) AS slot FROM p GROUP BY airport),
s AS (SELECT m.airport, m.slot, CAST(coalesce(sum(pax_total), 0) AS BIGINT) AS passengers
      FROM m LEFT JOIN p ON m.airport = p.airport AND m.slot = p.slot GROUP BY ALL),
a AS (SELECT x.airport, x.slot, x.passengers, CASE WHEN count(*) = 12 THEN CAST(sum(y.passengers) AS BIGINT) END AS annual_passengers
      FROM s x JOIN s y ON x.airport = y.airport AND y.slot BETWEEN x.slot - 11 AND x.slot GROUP BY ALL)
SELECT a.airport, CAST(a.slot // 12 AS INTEGER) AS year, CAST(a.slot % 12 + 1 AS INTEGER) AS month, a.passengers, a.annual_passengers,
       CASE WHEN b.annual_passengers <> 0 THEN CAST(a.annual_passengers AS DOUBLE) / b.annual_passengers - 1 END AS annual_growth
FROM a LEFT JOIN a b ON a.airport = b.airport AND b.slot = a.slot - 12"""
