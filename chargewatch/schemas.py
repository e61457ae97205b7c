"""Column lists, types and declared text widths of every table."""

from __future__ import annotations

# Station landing table: (column, Spark type, declared text width or None).
EV_COLUMNS: list[tuple[str, str, int | None]] = [
    ("station_id", "bigint", None),
    ("uuid", "string", 100),
    ("operator_id", "int", None),
    ("operator_name", "string", 255),
    ("usage_type_id", "int", None),
    ("status_type_id", "int", None),
    ("number_of_points", "int", None),
    ("is_recently_verified", "boolean", None),
    ("date_created", "string", 30),
    ("date_last_verified", "string", 30),
    ("date_last_status_update", "string", 30),
    ("title", "string", 255),
    ("address_line1", "string", 255),
    ("address_line2", "string", 255),
    ("town", "string", 100),
    ("state_or_province", "string", 100),
    ("postcode", "string", 20),
    ("country_id", "int", None),
    ("country_iso_code", "string", 10),
    ("latitude", "double", None),
    ("longitude", "double", None),
    ("related_url", "string", 500),
    ("connection_id", "bigint", None),
    ("connection_type_id", "int", None),
    ("connection_type_name", "string", 255),
    ("connection_status_type_id", "int", None),
    ("level_id", "int", None),
    ("level_description", "string", 255),
    ("amps", "double", None),
    ("voltage", "double", None),
    ("power_kw", "double", None),
    ("current_type_id", "int", None),
    ("current_type_description", "string", 100),
    ("quantity", "int", None),
    ("is_operational", "boolean", None),
    ("lat_round", "double", None),
    ("lon_round", "double", None),
    ("data_quality_error", "boolean", None),
    ("valid_from", "string", 30),
    ("valid_to", "string", 30),
    ("is_current", "boolean", None),
]
EV_NAMES = [c for c, _, _ in EV_COLUMNS]

# Silver station snapshot: same columns, with real timestamps for the dates.
SILVER_TIMESTAMPS = ("date_created", "date_last_verified", "date_last_status_update", "valid_from", "valid_to")

WEATHER_COLUMNS: list[tuple[str, str, int | None]] = [
    ("lat_round", "double", None),
    ("lon_round", "double", None),
    ("temperature_c", "double", None),
    ("temperature_f", "double", None),
    ("condition", "string", 100),
    ("condition_description", "string", 255),
    ("wind_speed", "double", None),
    ("humidity", "double", None),
    ("ingested_at", "string", 50),
    ("processed_at", "string", 50),
]
WEATHER_NAMES = [c for c, _, _ in WEATHER_COLUMNS]

DIM_STATION_NAMES = [
    "station_id", "uuid", "operator_id", "operator_name", "usage_type_id", "number_of_points",
    "is_recently_verified", "title", "address_line1", "address_line2", "town", "state_or_province",
    "postcode", "country_id", "country_iso_code", "latitude", "longitude", "lat_round", "lon_round",
    "related_url", "date_created", "date_last_verified",
]

FCT_CONNECTOR_NAMES = [
    "station_id", "connection_id", "title", "address_line1", "town", "state_or_province", "postcode",
    "country_iso_code", "latitude", "longitude", "lat_round", "lon_round", "operator_name", "power_kw",
    "connection_type_name", "level_id", "is_operational", "date_last_status_update",
]
FCT_WEATHER_NAMES = ["temperature_c", "temperature_f", "condition", "condition_description", "wind_speed", "humidity"]
FCT_SCORE_NAMES = [
    "weather_zone_id", "weather_score", "temp_score", "wind_score", "power_score", "risk_score",
    "risk_band", "est_revenue_at_risk", "scored_at",
]
FCT_NAMES = FCT_CONNECTOR_NAMES + FCT_WEATHER_NAMES + FCT_SCORE_NAMES

HISTORY_COLUMNS: list[tuple[str, str]] = [
    ("station_id", "bigint"),
    ("connection_id", "bigint"),
    ("weather_zone_id", "string"),
    ("is_operational", "boolean"),
    ("risk_score", "int"),
    ("risk_band", "string"),
    ("est_revenue_at_risk", "double"),
    ("weather_score", "int"),
    ("temp_score", "int"),
    ("wind_score", "int"),
    ("power_score", "int"),
    ("condition", "string"),
    ("temperature_f", "double"),
    ("wind_speed", "double"),
    ("humidity", "double"),
    ("date_last_status_update", "string"),
    ("scored_at", "timestamp"),
]
HISTORY_NAMES = [c for c, _ in HISTORY_COLUMNS]

RISK_BANDS = ("High", "Medium", "Low")


def ddl(columns) -> str:
    """A DDL schema string from (name, type, ...) tuples."""
    return ", ".join(f"{c[0]} {c[1]}" for c in columns)
