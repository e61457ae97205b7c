"""Flatten parsed feed records into typed rows.

Stations: one row per object element of ``Connections`` (with its 0-based
position), or one placeholder row with null connector fields when the list
is missing, null, not a list or empty; a non-empty list without objects
gives no row. Station-level fields are extracted once per record, before
the explode. Weather: one row per current-conditions record, or none when
the record's shape is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chargewatch.functions import columns as C
from chargewatch.functions import json as J

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _long(v: Column, t: Column) -> Column:
    return J.integral(v, "bigint", t)


def _int(v: Column, t: Column) -> Column:
    return J.integral(v, "int", t)


def _date(v: Column, t: Column) -> Column:
    """ISO date-time text to UTC whole seconds; anything else null."""
    return F.when(t == "STRING", C.iso_seconds(F.try_variant_get(v, "$", "string")))


def _type(v: Column, t: Column) -> Column:
    return t


def _is_fifty(v: Column, t: Column) -> Column:
    return F.coalesce(t.rlike(_NUMBER) & (F.try_variant_get(v, "$", "double") == F.lit(50.0)), F.lit(False))


STATION_SPECS = [
    ("station_id", "$.ID", _long),
    ("uuid", "$.UUID", J.text),
    ("operator_id", "$.OperatorID", _int),
    ("operator_name", "$.OperatorInfo.Title", J.text),
    ("usage_type_id", "$.UsageTypeID", _int),
    ("status_type_id", "$.StatusTypeID", _int),
    ("number_of_points", "$.NumberOfPoints", _int),
    ("is_recently_verified", "$.IsRecentlyVerified", J.boolean),
    ("date_created", "$.DateCreated", _date),
    ("date_last_verified", "$.DateLastVerified", _date),
    ("date_last_status_update", "$.DateLastStatusUpdate", _date),
    ("title", "$.AddressInfo.Title", J.text),
    ("address_line1", "$.AddressInfo.AddressLine1", J.text),
    ("address_line2", "$.AddressInfo.AddressLine2", J.text),
    ("town", "$.AddressInfo.Town", J.text),
    ("state_or_province", "$.AddressInfo.StateOrProvince", J.text),
    ("postcode", "$.AddressInfo.Postcode", J.text),
    ("country_id", "$.AddressInfo.CountryID", _int),
    ("country_iso_code", "$.AddressInfo.Country.ISOCode", J.text),
    ("latitude", "$.AddressInfo.Latitude", J.number_or_text),
    ("longitude", "$.AddressInfo.Longitude", J.number_or_text),
    ("related_url", "$.AddressInfo.RelatedURL", J.text),
]
STATION_NAMES = [n for n, _, _ in STATION_SPECS]

CONNECTOR_SPECS = [
    ("connection_id", "$.ID", _long),
    ("connection_type_id", "$.ConnectionTypeID", _int),
    ("connection_type_name", "$.ConnectionType.FormalName", J.text),
    ("connection_status_type_id", "$.StatusTypeID", _int),
    ("level_id", "$.LevelID", _int),
    ("level_description", "$.Level.Description", J.text),
    ("amps", "$.Amps", J.number_or_text),
    ("voltage", "$.Voltage", J.number_or_text),
    ("power_kw", "$.PowerKW", J.number_or_text),
    ("current_type_id", "$.CurrentTypeID", _int),
    ("current_type_description", "$.CurrentType.Description", J.text),
    ("quantity", "$.Quantity", _int),
    ("_status_is_50", "$.StatusTypeID", _is_fifty),
]
CONNECTOR_NAMES = [n for n, _, _ in CONNECTOR_SPECS if not n.startswith("_")]


def connector_elements(v: Column) -> Column:
    """Array of (i, c) connector elements to explode, placeholder included."""
    conns = F.try_variant_get(v, "$.Connections", "array<variant>")
    indexed = F.transform(conns, lambda c, i: F.struct(i.alias("i"), c.alias("c")))
    objects = F.filter(indexed, lambda e: J.is_object(e["c"]))
    placeholder = F.array(F.struct(F.lit(None).cast("int").alias("i"), F.lit(None).cast("variant").alias("c")))
    return F.when(conns.isNull() | (F.size(conns) == 0), placeholder).otherwise(objects)


def station_rows(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten station records to connector rows with every Silver field.

    Adds ``element_index``; coordinates are zoned, and rows are flagged (not
    dropped) when the station id or a coordinate is missing or the power is
    negative.
    """
    keep = keep if keep is not None else ["file_path", "line_no", "landed_at"]
    stations = J.extract(recs, "_v", STATION_SPECS, keep + ["_v"])
    exploded = stations.select(*keep, *STATION_NAMES, F.explode(connector_elements(F.col("_v"))).alias("_e"))
    exploded = exploded.select(*keep, *STATION_NAMES, F.col("_e")["i"].alias("element_index"),
                               F.col("_e")["c"].alias("_c"))
    flat = J.extract(exploded, "_c", CONNECTOR_SPECS, keep + ["element_index"] + STATION_NAMES + ["_c"])
    is_operational = F.when(F.col("_c").isNotNull(), F.col("_status_is_50"))
    flagged = (F.col("station_id").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
               | F.coalesce(F.col("power_kw") < 0, F.lit(False)))
    return flat.select(
        *keep, "element_index", *STATION_NAMES, *CONNECTOR_NAMES,
        is_operational.alias("is_operational"),
        C.geo_zone("latitude").alias("lat_round"),
        C.geo_zone("longitude").alias("lon_round"),
        flagged.alias("data_quality_error"),
    )


# ------------------------------------------------------------------ weather

WEATHER_SPECS = [
    ("_t_main", "$.main", _type),
    ("_t_wind", "$.wind", _type),
    ("_t_list", "$.weather", _type),
    ("_t_first", "$.weather[0]", _type),
    ("_t_temp", "$.main.temp", _type),
    ("lat_round", "$._lat_round", J.number_or_text),
    ("lon_round", "$._lon_round", J.number_or_text),
    ("_temp", "$.main.temp", J.number),
    ("condition", "$.weather[0].main", J.text),
    ("condition_description", "$.weather[0].description", J.text),
    ("wind_speed", "$.wind.speed", J.number),
    ("humidity", "$.main.humidity", J.number),
    ("_ingested", "$._ingested_at", J.text),
]


def weather_rows(recs: DataFrame, keep: list[str] | None = None, observation: Observation | None = None) -> DataFrame:
    """Flatten current-conditions records; malformed records are skipped.

    A record is skipped when ``main`` or ``wind`` is present but not an
    object, ``weather`` is present but not a list, its first element is not
    an object, or ``main.temp`` is present but not a number. Rows without a
    zone key are dropped. ``observation`` gets the counts of records, skipped and dropped.
    """
    keep = keep if keep is not None else ["file_path", "line_no", "landed_at"]
    f = J.extract(recs, "_v", WEATHER_SPECS, keep)

    def not_object(t: str) -> Column:
        return F.col(t).isNotNull() & (F.substring(F.col(t), 1, 6) != "OBJECT")

    bad = (not_object("_t_main") | not_object("_t_wind")
           | (F.col("_t_list").isNotNull() & (F.substring(F.col("_t_list"), 1, 5) != "ARRAY"))
           | (F.substring(F.col("_t_list"), 1, 5) == "ARRAY") & not_object("_t_first")
           | (F.col("_t_temp").isNotNull() & ~F.col("_t_temp").rlike(_NUMBER)))
    bad = F.coalesce(bad, F.lit(False))
    zoned = F.col("lat_round").isNotNull() & F.col("lon_round").isNotNull()
    if observation is not None:
        f = f.observe(observation, F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("skipped"), F.count_if(~bad & ~zoned).alias("dropped"))
    t = F.col("_temp")
    return f.where(~bad & zoned).select(
        *keep, "lat_round", "lon_round",
        F.bround(t, 2).alias("temperature_c"),
        F.bround(t * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), 2).alias("temperature_f"),
        "condition", "condition_description", "wind_speed", "humidity",
        C.iso_instant(F.col("_ingested")).alias("ingested_at"),
    )
