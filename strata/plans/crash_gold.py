"""Gold layer of the crash build: fatality summaries and their reconciliation.

* ``fatality_agegroup_gold``: deaths per year and region with a breakdown by
  age band (parallel arrays) and the total.
* ``crash_vehiclestype_gold``: fatal-crash rows per year and region flagged per
  vehicle type, with deaths and crashes.
* ``crashfatality_ageveh_gold``: the two combined where they agree on deaths.

The per-band totals are summed while packing, so the casualty silver table is
scanned once and no self-join is needed. Both gold inputs of the final join are
per-(year, region) summaries: their size is bounded by the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import count_flag
from strata.operators.aggregates import breakdown, unpack_arrays
from strata.operators.joins import compare_sources, reconcile
from strata.plans.crash_silver import clean_casualties, clean_vehicles
from strata.session import fresh_area, settled_area
from strata.sources import feeds
from strata.sources.tables import ensure_namespace, qualified, table_location, write_table

KEYS = ["crash_year", "crash_police_region"]
GOLD_PROPERTIES = {"layer": "gold"}

# Casualty class of a death, and crash severity of a fatal crash.
FATALITY = "Fatality"
FATAL = "Fatal"

GOLD_COMMENTS = {
    "fatality_agegroup_gold": "Deaths per crash year and police region, by age band",
    "crash_vehiclestype_gold": "Fatal crashes per crash year and police region, by vehicle type",
    "crashfatality_ageveh_gold": "Fatality profile where the vehicle and casualty feeds agree on deaths",
}


def fatalities_by_age(casualties: DataFrame) -> DataFrame:
    """Deaths per (year, region): bands ascending (NULL first), deaths per band, total.

    Rows with a NULL year or region are left out.
    """
    deaths = casualties.where((F.col("casualty_severity") == FATALITY)
                              & F.col("crash_year").isNotNull()
                              & F.col("crash_police_region").isNotNull())
    return breakdown(deaths, KEYS, "casualty_group", "casualty_count",
                     "age_group", "age_group_fatality", "total_fatality_count")


def fatal_crash_vehicles(vehicles: DataFrame, weighted: bool = False) -> DataFrame:
    """Per (year, region) of fatal crashes: flagged rows per vehicle type
    (or, ``weighted``, the crashes those rows hold), deaths and crashes.
    Groups whose deaths are not above 0 are left out."""
    fatal = vehicles.where(F.col("crash_severity") == FATAL)
    weight = "count_crashes" if weighted else None
    suffix = "crashes" if weighted else "count"
    names = {"motorcycle": f"motorcycle_{suffix}", "bus": f"bus_{suffix}", "truck": f"truck_{suffix}"}
    return (fatal.groupBy(*KEYS)
            .agg(*[count_flag(flag, weight).alias(alias) for flag, alias in names.items()],
                 F.sum("count_casualty_fatality").alias("fatality_count"),
                 F.sum("count_crashes").alias("crashes_count"))
            .where(F.col("fatality_count") > 0))


def fatality_profile(by_vehicle: DataFrame, by_age: DataFrame) -> DataFrame:
    """Join the two gold summaries on year, region and death total.

    Keys missing on either side, or whose totals differ, are dropped.
    """
    joined = reconcile(by_vehicle, by_age, KEYS, "fatality_count", "total_fatality_count")
    return joined.select(
        by_vehicle["crash_year"], by_vehicle["crash_police_region"],
        by_vehicle["fatality_count"].alias("total_fatality_count"),
        by_age["age_group"], by_age["age_group_fatality"],
        by_vehicle["motorcycle_count"].alias("total_motorcycles_involved"),
        by_vehicle["bus_count"].alias("total_buses_involved"),
        by_vehicle["truck_count"].alias("total_trucks_involved"),
        by_vehicle["crashes_count"].alias("total_crashes"),
    )


def fatality_audit(by_vehicle: DataFrame, by_age: DataFrame) -> DataFrame:
    """Every (year, region) of either summary with both death totals and a status."""
    return compare_sources(
        {"vehicle_fatalities": by_vehicle.select(*KEYS, F.col("fatality_count").alias("vehicle_fatalities")),
         "casualty_fatalities": by_age.select(*KEYS, F.col("total_fatality_count").alias("casualty_fatalities"))},
        KEYS, labels={"vehicle_fatalities": "vehicle_only", "casualty_fatalities": "casualty_only"})


def gold_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two gold summaries computed from the stored feeds (not stored)."""
    by_vehicle = fatal_crash_vehicles(clean_vehicles(feeds.read_feed(spark, source_dir, feeds.VEHICLE_INVOLVEMENT)))
    by_age = fatalities_by_age(clean_casualties(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES)))
    return by_vehicle, by_age


def write_gold(table: str, df: DataFrame, namespace: str | None, mode: str = "overwrite",
               location: str | None = None) -> str:
    """Store a gold table, under the namespace's ``location`` if given."""
    name = qualified(namespace, table)
    write_table(df, name, mode=mode, comment=GOLD_COMMENTS[table], properties=GOLD_PROPERTIES,
                path=table_location(location, table))
    return name


def build_gold(spark: SparkSession, casualties: DataFrame, vehicles: DataFrame,
               namespace: str | None, mode: str = "overwrite", location: str | None = None) -> dict[str, str]:
    """Store the three gold tables from cleaned casualty and vehicle frames.

    The final join reads the two stored summaries, so each stage starts from a
    written table rather than a long lineage.
    """
    age = write_gold("fatality_agegroup_gold", fatalities_by_age(casualties), namespace, mode, location)
    veh = write_gold("crash_vehiclestype_gold", fatal_crash_vehicles(vehicles), namespace, mode, location)
    profile = fatality_profile(spark.table(veh), spark.table(age))
    both = write_gold("crashfatality_ageveh_gold", profile, namespace, mode, location)
    return {"fatality_agegroup_gold": age, "crash_vehiclestype_gold": veh,
            "crashfatality_ageveh_gold": both}


AGEGROUP_COLUMNS = [*KEYS, "age_group", "age_group_fatality", "total_fatality_count"]
VEHICLES_COLUMNS = [*KEYS, "motorcycle_count", "bus_count", "truck_count", "fatality_count", "crashes_count"]
PROFILE_COLUMNS = [*KEYS, "total_fatality_count", "age_group", "age_group_fatality",
                   "total_motorcycles_involved", "total_buses_involved", "total_trucks_involved",
                   "total_crashes"]


def _gold_area(spark: SparkSession, source_dir: str, label: str = "gold") -> tuple[str, str]:
    namespace, location = settled_area(spark, label, source_dir)
    return ensure_namespace(spark, namespace, location), location


def fatality_agegroup_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return deaths per year and region with the age-band breakdown."""
    df = fatalities_by_age(clean_casualties(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES)))
    namespace, location = _gold_area(spark, source_dir)
    name = write_gold("fatality_agegroup_gold", df, namespace, location=location)
    return spark.table(name).select(*AGEGROUP_COLUMNS)


def crash_vehiclestype_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return fatal-crash rows per vehicle type, deaths and crashes per year and region."""
    df = fatal_crash_vehicles(clean_vehicles(feeds.read_feed(spark, source_dir, feeds.VEHICLE_INVOLVEMENT)))
    namespace, location = _gold_area(spark, source_dir)
    name = write_gold("crash_vehiclestype_gold", df, namespace, location=location)
    return spark.table(name).select(*VEHICLES_COLUMNS)


def crashfatality_ageveh_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three gold tables and return the reconciled fatality profile."""
    casualties = clean_casualties(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES))
    vehicles = clean_vehicles(feeds.read_feed(spark, source_dir, feeds.VEHICLE_INVOLVEMENT))
    namespace, location = _gold_area(spark, source_dir, "gold_layer")
    names = build_gold(spark, casualties, vehicles, namespace, location=location)
    return spark.table(names["crashfatality_ageveh_gold"]).select(*PROFILE_COLUMNS)


def fatal_crash_vehicles_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fatal crashes per year and region involving each vehicle type, counted as crashes."""
    return fatal_crash_vehicles(clean_vehicles(feeds.read_feed(spark, source_dir, feeds.VEHICLE_INVOLVEMENT)),
                                weighted=True)


def fatality_reconciliation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both death totals of every year-region of either gold summary, with agreement status."""
    by_vehicle, by_age = gold_inputs(spark, source_dir)
    return fatality_audit(by_vehicle, by_age)


def fatality_profile_unpacked(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reconciled fatality profile as one row per year, region and age band."""
    by_vehicle, by_age = gold_inputs(spark, source_dir)
    profile = fatality_profile(by_vehicle, by_age)
    rows = unpack_arrays(profile, [*KEYS, "total_fatality_count"],
                         {"age_group": "age_group", "fatality": "age_group_fatality"})
    return rows.select(*KEYS, "age_group", "fatality", "total_fatality_count")


def gold_table_create_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the two first gold tables only if absent, twice.

    The first create stores each table; the second must fail and leave the
    stored rows untouched. One row per table and attempt: table_name, attempt,
    outcome ('created' or 'refused') and the table's rows after the attempt.
    """
    namespace = ensure_namespace(spark, *fresh_area(spark, "gold"))
    casualties = clean_casualties(feeds.read_feed(spark, source_dir, feeds.CRASH_CASUALTIES))
    vehicles = clean_vehicles(feeds.read_feed(spark, source_dir, feeds.VEHICLE_INVOLVEMENT))
    frames = {"fatality_agegroup_gold": fatalities_by_age(casualties),
              "crash_vehiclestype_gold": fatal_crash_vehicles(vehicles)}
    results = []
    for attempt in (1, 2):
        for table, df in frames.items():
            try:
                write_gold(table, df, namespace, mode="error")
                outcome = "created"
            except FileExistsError:
                outcome = "refused"
            rows = spark.table(qualified(namespace, table)).count()
            results.append((table, attempt, outcome, rows))
    return spark.createDataFrame(results, "table_name string, attempt int, outcome string, rows bigint")


# The same results stated in SQL (DuckDB, with each stored feed as a view under its name), for tests.
_BAND = "replace(regexp_replace(casualty_agegroup, '[a-z]', '', 'g'), '  ', '-')"

FATALITY_AGEGROUP_GOLD_SQL = f"""
WITH bands AS (
  SELECT crash_year, crash_police_region, {_BAND} AS band, CAST(sum(casualty_count) AS BIGINT) AS deaths
  FROM crash_casualties
  WHERE casualty_severity = 'Fatality' AND crash_year IS NOT NULL AND crash_police_region IS NOT NULL
  GROUP BY ALL)
SELECT crash_year, crash_police_region,
       list(band ORDER BY band ASC NULLS FIRST) AS age_group,
       list(deaths ORDER BY band ASC NULLS FIRST) AS age_group_fatality,
       CAST(sum(deaths) AS BIGINT) AS total_fatality_count
FROM bands GROUP BY ALL"""

_VEHICLES = """
SELECT crash_year, crash_police_region,
       CAST(count(*) FILTER (WHERE involving_motorcycle_moped = 'Yes') AS BIGINT) AS motorcycle_count,
       CAST(count(*) FILTER (WHERE involving_bus = 'Yes') AS BIGINT) AS bus_count,
       CAST(count(*) FILTER (WHERE involving_truck = 'Yes') AS BIGINT) AS truck_count,
       CAST(sum(count_casualty_fatality) AS BIGINT) AS fatality_count,
       CAST(sum(count_crashes) AS BIGINT) AS crashes_count
FROM vehicle_involvement WHERE crash_severity = 'Fatal'
GROUP BY ALL HAVING sum(count_casualty_fatality) > 0"""

CRASH_VEHICLESTYPE_GOLD_SQL = _VEHICLES

CRASHFATALITY_AGEVEH_GOLD_SQL = f"""
WITH v AS ({_VEHICLES}), a AS ({FATALITY_AGEGROUP_GOLD_SQL})
SELECT v.crash_year, v.crash_police_region, v.fatality_count AS total_fatality_count,
       a.age_group, a.age_group_fatality,
       v.motorcycle_count AS total_motorcycles_involved, v.bus_count AS total_buses_involved,
       v.truck_count AS total_trucks_involved, v.crashes_count AS total_crashes
FROM v JOIN a ON v.crash_year = a.crash_year AND v.crash_police_region = a.crash_police_region
 AND v.fatality_count = a.total_fatality_count"""

FATAL_CRASH_VEHICLES_WEIGHTED_SQL = """
SELECT crash_year, crash_police_region,
       CAST(coalesce(sum(count_crashes) FILTER (WHERE involving_motorcycle_moped = 'Yes'), 0) AS BIGINT) AS motorcycle_crashes,
       CAST(coalesce(sum(count_crashes) FILTER (WHERE involving_bus = 'Yes'), 0) AS BIGINT) AS bus_crashes,
       CAST(coalesce(sum(count_crashes) FILTER (WHERE involving_truck = 'Yes'), 0) AS BIGINT) AS truck_crashes,
       CAST(sum(count_casualty_fatality) AS BIGINT) AS fatality_count,
       CAST(sum(count_crashes) AS BIGINT) AS crashes_count
FROM vehicle_involvement WHERE crash_severity = 'Fatal'
GROUP BY ALL HAVING sum(count_casualty_fatality) > 0"""

FATALITY_RECONCILIATION_AUDIT_SQL = f"""
WITH v AS ({_VEHICLES}), a AS ({FATALITY_AGEGROUP_GOLD_SQL})
SELECT coalesce(v.crash_year, a.crash_year) AS crash_year,
       coalesce(v.crash_police_region, a.crash_police_region) AS crash_police_region,
       v.fatality_count AS vehicle_fatalities, a.total_fatality_count AS casualty_fatalities,
       CASE WHEN v.crash_year IS NOT NULL AND a.crash_year IS NOT NULL
            THEN CASE WHEN v.fatality_count = a.total_fatality_count THEN 'agree' ELSE 'disagree' END
            WHEN v.crash_year IS NOT NULL THEN 'vehicle_only' ELSE 'casualty_only' END AS status
FROM v FULL JOIN a ON v.crash_year = a.crash_year
 AND v.crash_police_region IS NOT DISTINCT FROM a.crash_police_region"""

FATALITY_PROFILE_UNPACKED_SQL = f"""
WITH p AS ({CRASHFATALITY_AGEVEH_GOLD_SQL})
SELECT crash_year, crash_police_region, age_group[i] AS age_group, age_group_fatality[i] AS fatality,
       total_fatality_count
FROM p, range(1, len(age_group) + 1) AS r(i)"""
