"""The raw feeds: names, declared schemas and readers.

Six feeds describe road crashes (different extracts of the same crashes); the
seventh is a monthly airport-passenger return delivered as a stream of files.
Feeds are stored as ``<name>.parquet`` under a source folder, or delivered as
headered CSV, in which case the declared schemas below are used so that codes
such as post codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRASH_LOCATIONS = "crash_locations"
CRASH_CASUALTIES = "crash_casualties"
RESTRAINT_USE = "restraint_use"
VEHICLE_INVOLVEMENT = "vehicle_involvement"
CRASH_FACTORS = "crash_factors"
DRIVER_INVOLVEMENT = "driver_involvement"
AIRPORT_PASSENGERS = "airport_passengers"

CRASH_FEEDS = (CRASH_LOCATIONS, CRASH_CASUALTIES, VEHICLE_INVOLVEMENT,
               RESTRAINT_USE, CRASH_FACTORS, DRIVER_INVOLVEMENT)

# Column holding the police region in each crash feed.
REGION_COLUMN = {
    CRASH_LOCATIONS: "loc_police_region",
    CRASH_CASUALTIES: "crash_police_region",
    RESTRAINT_USE: "crash_policeregion",
    VEHICLE_INVOLVEMENT: "crash_police_region",
    CRASH_FACTORS: "crash_police_region",
    DRIVER_INVOLVEMENT: "crash_police_region",
}

_LOCATION_TEXT = (
    "crash_severity crash_year:int crash_month crash_day_of_week crash_hour:int crash_nature "
    "crash_type crash_street state_road_name loc_suburb loc_local_government_area "
    "crash_dca_group_description loc_abs_statistical_area_2 loc_abs_statistical_area_3 "
    "loc_abs_statistical_area_4 loc_post_code loc_police_division loc_police_district "
    "loc_police_region loc_queensland_transport_region loc_main_roads_region "
    "loc_state_electorate loc_federal_electorate crash_controlling_authority "
    "crash_roadway_feature crash_traffic_control crash_speed_limit "
    "crash_road_surface_condition crash_atmospheric_condition crash_lighting_condition "
    "count_casualty_fatality:int count_casualty_hospitalised:int "
    "count_casualty_medicallytreated:int count_casualty_minorinjury:int "
    "count_casualty_total:int count_unit_car:int count_unit_motorcycle_moped:int "
    "count_unit_truck:int count_unit_bus:int count_unit_bicycle:int "
    "count_unit_pedestrian:int count_unit_other:int"
)


def _schema(spec: str) -> T.StructType:
    """Build a schema from ``name[:type]`` words; the type defaults to string."""
    types = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
             "timestamp": T.TimestampType(), "string": T.StringType()}
    fields = []
    for word in spec.split():
        name, _, kind = word.partition(":")
        fields.append(T.StructField(name, types[kind or "string"], True))
    return T.StructType(fields)


FEED_SCHEMAS: dict[str, T.StructType] = {
    CRASH_LOCATIONS: _schema(
        "crash_ref_number:bigint " + _LOCATION_TEXT
        + " crash_longitude:double crash_latitude:double crash_street_intersecting"),
    CRASH_CASUALTIES: _schema(
        "crash_year:int crash_police_region casualty_severity casualty_agegroup "
        "casualty_gender casualty_roadusertype casualty_count:int"),
    RESTRAINT_USE: _schema(
        "crash_year:int crash_policeregion casualty_severity casualty_agegroup "
        "casualty_gender casualty_road_user_type casualty_restraint_helmet_use casualty_count:int"),
    VEHICLE_INVOLVEMENT: _schema(
        "crash_year:int crash_police_region crash_severity involving_motorcycle_moped "
        "involving_truck involving_bus count_crashes:int count_casualty_fatality:int"),
    CRASH_FACTORS: _schema(
        "crash_year:int crash_police_region crash_severity involving_drink_driving "
        "involving_driver_speed involving_fatigued_driver involving_defective_vehicle "
        "count_crashes:int count_fatality:int count_hospitalised:int "
        "count_medically_treated:int count_minor_injury:int count_all_casualties:int"),
    DRIVER_INVOLVEMENT: _schema(
        "crash_year:int crash_police_region crash_severity involving_male_driver "
        "involving_female_driver involving_young_driver_16_24 involving_senior_driver_60plus "
        "involving_provisional_driver involving_overseas_licensed_driver "
        "involving_unlicensed_driver count_crashes:int count_casualty_fatality:int "
        "count_casualty_hospitalised:int count_casualty_medicallytreated:int "
        "count_casualty_minorinjury:int count_casualty_all:int"),
    AIRPORT_PASSENGERS: _schema(
        "airport year:int month:int airline dom_pax_total:bigint int_pax_total:bigint "
        "pax_total:bigint batch_file delivered_at:timestamp"),
}


def feed_path(source_dir: str, name: str) -> str:
    """Location of a stored feed under a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored feed. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(feed_path(source_dir, name))

