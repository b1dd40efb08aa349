"""Fixed schemas of the stored tables and the names the grid feeds use.

Every table is read with an explicit schema, so a file written by a newer
collector with extra or retyped columns cannot silently change a job.
All measures are doubles and all clock times are naive (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


READINGS = _schema(
    ("reading_id", LongType()),
    ("zone_code", StringType()),
    ("site_id", LongType()),
    ("day", DateType()),
    ("feed", StringType()),
    ("seq", LongType()),
    ("effective_time", StringType()),
    ("field_name", StringType()),
    ("value", DoubleType()),
    ("received_at", TimestampNTZType()),
)

PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("zone_code", StringType()),
    ("site_id", LongType()),
    ("day", DateType()),
    ("feed", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

RECORDINGS = _schema(
    ("recording_id", LongType()),
    ("request", StringType()),
    ("wait_ms", LongType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

CLOCK_CHANGES = _schema(
    ("change_id", LongType()),
    ("kind", StringType()),
    ("starts_at", TimestampNTZType()),
    ("ends_at", TimestampNTZType()),
)

LEGACY_EMISSIONS = _schema(
    ("site_id", LongType()),
    ("time", StringType()),
    ("actual_demand", StringType()),
    ("interconnection", StringType()),
    ("solar", StringType()),
    ("wind", StringType()),
    ("co2emission", StringType()),
    ("renewable_contribution", StringType()),
    ("renewable_percentage", StringType()),
    ("interconnection_status", StringType()),
    ("source_file", StringType()),
)

SITES = _schema(
    ("site_id", LongType()),
    ("site_code", StringType()),
    ("zone_code", StringType()),
    ("site_name", StringType()),
    ("kind", StringType()),
    ("peak_demand_mw", DoubleType()),
    ("wind_mw", DoubleType()),
    ("solar_mw", DoubleType()),
    ("link_count", IntegerType()),
    ("commissioned", DateType()),
    ("retired", DateType()),
)

ZONES = _schema(
    ("zone_id", LongType()),
    ("zone_code", StringType()),
    ("zone_name", StringType()),
    ("operator_area", StringType()),
    ("opened", DateType()),
)

FEED_FIELDS = _schema(
    ("field_name", StringType()),
    ("feed", StringType()),
    ("column_name", StringType()),
    ("unit", StringType()),
    ("is_component", BooleanType()),
)

TABLE_SCHEMAS = {
    "grid_readings": READINGS,
    "feed_payloads": PAYLOADS,
    "feed_recordings": RECORDINGS,
    "clock_changes": CLOCK_CHANGES,
    "legacy_emissions": LEGACY_EMISSIONS,
    "grid_sites": SITES,
    "grid_zones": ZONES,
    "feed_fields": FEED_FIELDS,
}

# The four feeds a site reports each day, in alphabetical order.
FEEDS = ("co2", "demand", "generation", "interconnection")
# Feeds the basic and hourly tables are built from (no CO2).
BASIC_FEEDS = ("demand", "generation", "interconnection")

# Feed field names and the wide columns they become in the emissions table.
# The two per-link flows get no column there; only their net is kept.
EMISSIONS_FIELDS = {
    "SYSTEM_DEMAND": "actual_demand",
    "INTER_NET_ROI": "interconnection",
    "SOLAR_ACTUAL": "solar",
    "WIND_ACTUAL": "wind",
    "CO2_EMISSIONS": "co2emission",
}

# Feed field names and their wide columns in the basic and hourly tables.
BASIC_FIELDS = {
    "SOLAR_ACTUAL": "solar",
    "WIND_ACTUAL": "wind",
    "SYSTEM_DEMAND": "actual_demand",
    "INTER_EWIC": "inter_ewic",
    "INTER_GRNLK": "inter_grnlk",
    "INTER_NET_ROI": "interconnection",
}

EMISSIONS_MEASURES = list(EMISSIONS_FIELDS.values())
BASIC_MEASURES = list(BASIC_FIELDS.values())

EMISSIONS_COLUMNS = [
    "site_id", "day", "time",
    "actual_demand", "interconnection", "solar", "wind", "co2emission",
    "renewable_contribution", "renewable_percentage", "interconnection_status",
]

BASIC_COLUMNS = [
    "site_id", "day", "time",
    "solar", "wind", "actual_demand", "inter_ewic", "inter_grnlk", "interconnection",
    "hour", "renewable_ratio", "energy_status", "interconnection_status",
    "import_dependency", "sustainability_status",
]

EMISSIONS_TABLE = _schema(
    ("site_id", LongType()),
    ("day", DateType()),
    ("time", TimestampNTZType()),
    ("actual_demand", DoubleType()),
    ("interconnection", DoubleType()),
    ("solar", DoubleType()),
    ("wind", DoubleType()),
    ("co2emission", DoubleType()),
    ("renewable_contribution", DoubleType()),
    ("renewable_percentage", DoubleType()),
    ("interconnection_status", StringType()),
)

HOURLY_FILE = _schema(
    ("site_id", LongType()),
    ("day", DateType()),
    ("time", TimestampNTZType()),
    *[(c, DoubleType()) for c in BASIC_MEASURES],
    ("hour", IntegerType()),
    ("renewable_ratio", DoubleType()),
    ("energy_status", StringType()),
    ("interconnection_status", StringType()),
    ("import_dependency", DoubleType()),
    ("sustainability_status", StringType()),
)
