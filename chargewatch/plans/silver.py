"""Silver: clean, flagged, deduplicated snapshots rebuilt from all of Bronze.

Stations: parse -> flatten and explode connectors -> coerce -> flag ->
newest row per (station_id, connection_id) -> validity stamp. Weather:
parse -> flatten (skipping malformed records) -> drop unzoned -> newest
reading per zone -> processing stamp. Each build has one shuffle, on its key.

Snapshots are written under ``snapshot_date=YYYY-MM-DD`` with dynamic
partition overwrite: a rerun replaces that date's snapshot, and an empty
result writes nothing, leaving earlier snapshots untouched.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.config import DEFAULT_RUN_TS, utc
from chargewatch.functions import columns as C
from chargewatch.functions import json as J
from chargewatch.operators.dedup import latest_per_key
from chargewatch.operators.numbering import numbered
from chargewatch.operators.flatten import station_rows, weather_rows
from chargewatch.session import path_exists, prepare, stored, work_dir
from chargewatch.sources import bronze
from chargewatch.sources.tables import read_table

log = logging.getLogger(__name__)

def station_order() -> list[Column]:
    """Newest status date first (nulls oldest); ties to the later landing."""
    return [F.col(c).desc_nulls_last()
            for c in ("date_last_status_update", "landed_at", "file_path", "line_no", "element_index")]


def weather_order() -> list[Column]:
    """Newest reading first (nulls oldest); ties to the later landing."""
    return [F.col(c).desc_nulls_last() for c in ("ingested_at", "landed_at", "file_path", "line_no")]

STATION_KEY = ["station_id", "connection_id"]
ZONE_KEY = ["lat_round", "lon_round"]


def _ts(run_ts: dt.datetime) -> Column:
    return F.lit(utc(run_ts)).cast("timestamp")


# ----------------------------------------------------------- transforms

def station_snapshot(station_lines: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The Silver station snapshot: one row per (station_id, connection_id)."""
    rows = station_rows(bronze.records(station_lines))
    newest = latest_per_key(rows, STATION_KEY, station_order())
    stamped = newest.withColumns({
        "valid_from": _ts(run_ts),
        "valid_to": F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    })
    return stamped.select(*schemas.EV_NAMES)


def weather_snapshot(weather_lines: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The Silver weather snapshot: the newest reading per zone."""
    rows = weather_rows(bronze.records(weather_lines))
    newest = latest_per_key(rows, ZONE_KEY, weather_order())
    return newest.withColumn("processed_at", _ts(run_ts)).select(*schemas.WEATHER_NAMES)


def connector_flags(station_lines: DataFrame) -> DataFrame:
    """Every landed record exploded to connectors, before deduplication."""
    rows = station_rows(bronze.records(station_lines), keep=["file_path", "line_no"])
    return rows.select("file_path", "line_no", F.col("element_index").cast("int"), "station_id", "connection_id",
                       "connection_status_type_id", "power_kw", "is_operational")


def readings(weather_lines: DataFrame) -> DataFrame:
    """Every landed weather reading as a flat row, without deduplication."""
    rows = weather_rows(bronze.records(weather_lines), keep=["file_path", "line_no"])
    return rows.select("file_path", "line_no", "lat_round", "lon_round", "ingested_at", "temperature_c",
                       "temperature_f", "condition", "condition_description", "wind_speed", "humidity")


def quarantine_rows(silver: DataFrame) -> DataFrame:
    """Flagged Silver rows with the reasons they were flagged, in fixed order."""
    reasons = F.array_compact(F.array(
        F.when(F.col("station_id").isNull(), F.lit("null_station_id")),
        F.when(F.col("latitude").isNull(), F.lit("null_latitude")),
        F.when(F.col("longitude").isNull(), F.lit("null_longitude")),
        F.when(F.coalesce(F.col("power_kw") < 0, F.lit(False)), F.lit("negative_power")),
    ))
    return silver.where(F.col("data_quality_error")).select(
        "station_id", "connection_id", reasons.alias("reasons"), "latitude", "longitude", "power_kw",
        "date_last_status_update")


def status_versions(station_lines: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Type 2 history: every distinct status version per connector with validity.

    One row per (station_id, connection_id, date_last_status_update), the
    latest landed; ``valid_to`` is the next version's date. ``more`` names further columns
    of the flattened rows to keep.
    """
    rows = station_rows(bronze.records(station_lines)).where(F.col("date_last_status_update").isNotNull())
    order = [F.col("landed_at").desc_nulls_last(), F.col("file_path").desc_nulls_last(),
             F.col("line_no").desc_nulls_last(), F.col("element_index").desc_nulls_last()]
    versions = latest_per_key(rows, STATION_KEY + ["date_last_status_update"], order)
    w = Window.partitionBy(*STATION_KEY).orderBy("date_last_status_update")
    out = versions.select(*STATION_KEY, F.col("date_last_status_update").alias("valid_from"),
                          F.lead("date_last_status_update").over(w).alias("valid_to"),
                          "connection_status_type_id", "is_operational", "power_kw", "data_quality_error", *more)
    return out.select(*STATION_KEY, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                      "connection_status_type_id", "is_operational", "power_kw", "data_quality_error", *more)


def status_changes(versions: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Versions whose operational state differs (null-safe) from the previous one.

    ``more`` names further columns of the versions to keep.
    """
    w = Window.partitionBy(*STATION_KEY).orderBy("valid_from")
    prev = versions.select(*STATION_KEY, "valid_from", "is_operational", *more,
                           F.lag("is_operational").over(w).alias("_prev"),
                           F.lag("valid_from").over(w).alias("_prev_at"))
    changed = prev.where(F.col("_prev_at").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("is_operational")))
    return changed.select(*STATION_KEY, F.col("valid_from").alias("changed_at"),
                          F.col("_prev").alias("from_operational"), F.col("is_operational").alias("to_operational"), *more)


def station_records(station_lines: DataFrame) -> DataFrame:
    """One row per record, with its id, its status date and the parsed record in ``_v``."""
    recs = bronze.records(station_lines)
    v = F.col("_v")
    dlsu = J.sub(v, "$.DateLastStatusUpdate")
    return recs.select("file_path", "line_no", "landed_at", "_v",
                       J.integral(J.sub(v, "$.ID")).alias("station_id"),
                       F.when(J.json_type(dlsu) == "STRING",
                              C.iso_seconds(F.try_variant_get(dlsu, "$", "string"))).alias("date_last_status_update"),
                       F.when(J.is_present(dlsu) & (J.json_type(dlsu) != "VOID"), J.raw_text(dlsu)).alias("_dlsu_raw"))


def newest_records(station_lines: DataFrame) -> DataFrame:
    """The newest record of each station, parsed in ``_v``: by status date, then by landing."""
    order = [F.col(c).desc_nulls_last() for c in ("date_last_status_update", "landed_at", "file_path", "line_no")]
    return latest_per_key(station_records(station_lines).where("station_id is not null"), ["station_id"], order)


def listed_connectors(station_lines: DataFrame) -> DataFrame:
    """Flattened rows of each station's newest record: what it lists now, unlike the snapshot."""
    return station_rows(newest_records(station_lines).select("file_path", "line_no", "landed_at", "_v"))


def late_updates(station_lines: DataFrame) -> DataFrame:
    """Records that landed after a newer version of the same station had landed.

    Pre-aggregates to one row per (station, landing time) before the
    per-station window, so a hot station's window holds one row per landed
    file rather than one per line.
    """
    recs = station_records(station_lines).where(
        F.col("station_id").isNotNull() & F.col("date_last_status_update").isNotNull())
    recs = stored(recs.select("station_id", "file_path", "line_no", "landed_at", "date_last_status_update"), "station_versions")
    per_landing = recs.groupBy("station_id", "landed_at").agg(F.max("date_last_status_update").alias("_m"))
    w = Window.partitionBy("station_id").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_landing.select("station_id", "landed_at", F.max("_m").over(w).alias("newest_seen"))
    joined = recs.join(seen, ["station_id", "landed_at"])
    return joined.where(F.col("newest_seen") > F.col("date_last_status_update")).select(
        "station_id", "file_path", "line_no", "landed_at", "date_last_status_update", "newest_seen")


def fetch_counts(station_lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations landed most often, with files, versions and landing span."""
    recs = station_records(station_lines).where(F.col("station_id").isNotNull())
    agg = recs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("file_path").alias("files"),
        F.countDistinct("_dlsu_raw").alias("versions"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    return agg.orderBy(F.col("records").desc(), F.col("station_id").asc()).limit(n)


DATE_FIELDS = ("DateCreated", "DateLastVerified", "DateLastStatusUpdate")


def bad_dates(station_lines: DataFrame) -> DataFrame:
    """Present, non-null date values that cannot be read as ISO instants."""
    recs = bronze.records(station_lines)
    v = F.col("_v")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), J.sub(v, f"$.{f}").alias("val")) for f in DATE_FIELDS])
    vals = recs.select("file_path", F.explode(fields).alias("_f")).select(
        "file_path", F.col("_f")["field"].alias("field"), F.col("_f")["val"].alias("val"))
    t = J.json_type(F.col("val"))
    parsable = (t == "STRING") & C.iso_instant(F.try_variant_get(F.col("val"), "$", "string")).isNotNull()
    bad = vals.where(F.col("val").isNotNull() & (t != "VOID") & ~parsable)
    return bad.groupBy("field", J.raw_text(F.col("val")).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("file_path").alias("example_file"))


def changed_since(station_lines: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Records whose status date is at or after ``since`` (all records when None)."""
    recs = station_records(station_lines)
    if since is not None:
        recs = recs.where(F.col("date_last_status_update") >= F.lit(utc(since)).cast("timestamp"))
    return recs.select("station_id", "date_last_status_update", "file_path", "line_no")


def zone_estimate(station_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct zones of flattened records, and exact records."""
    recs = bronze.records(station_lines)
    v = F.col("_v")
    conns = F.try_variant_get(v, "$.Connections", "array<variant>")
    gives_rows = conns.isNull() | (F.size(conns) == 0) | F.exists(conns, lambda c: J.is_object(c))
    lat = C.geo_zone(J.number_or_text(J.sub(v, "$.AddressInfo.Latitude")))
    lon = C.geo_zone(J.number_or_text(J.sub(v, "$.AddressInfo.Longitude")))
    zone = F.when(gives_rows & lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("a"), lon.alias("o")))
    return recs.agg(F.approx_count_distinct(zone, rsd).alias("approx_zones"),
                    F.count(F.lit(1)).alias("records"))


def daily_zone_weather(rows: DataFrame) -> DataFrame:
    """Daily weather summary per zone from every reading."""
    r = rows.where(F.col("ingested_at").isNotNull())
    return r.groupBy("lat_round", "lon_round", F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"), F.avg("temperature_c").alias("avg_temp_c"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.count_if(F.col("condition").isin("Thunderstorm", "Snow")).alias("severe_readings"))


def station_build_metrics(station_lines: DataFrame) -> DataFrame:
    """Counts of one Silver station build, one row per metric.

    The lines are parsed once: line counts are observed on the way to the aggregate over the
    flattened rows. Keys are counted as structs, so null key parts count as values, as in
    the build.
    """
    observed = Observation("station_lines")
    rows = station_rows(bronze.records(station_lines, observation=observed))
    flat = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("element_index").isNull()).alias("placeholders"),
                    F.count_if(F.col("data_quality_error")).alias("flagged"), F.countDistinct(F.struct(*STATION_KEY)).alias("kept")).first()
    lines, records = (observed.get.get(name, 0) for name in ("lines", "records"))
    files = station_lines.select("file_path").distinct().count()
    metrics = {"files_read": files, "lines_read": lines, "records": records, "lines_skipped": lines - records, "rows_flattened": flat.rows,
               "placeholder_rows": flat.placeholders, "rows_flagged": flat.flagged, "duplicates_removed": flat.rows - flat.kept, "rows_written": flat.kept}
    return station_lines.sparkSession.createDataFrame(list(metrics.items()), "metric string, value bigint")


# ------------------------------------------------------------------ sinks

def write_snapshot(df: DataFrame, root: str, run_ts: dt.datetime, fmt: str = "parquet",
                   observation: Observation | None = None) -> str:
    """Write ``df`` as the snapshot of ``run_ts``'s UTC date under ``root``.

    Replaces only that date's partition; an empty ``df`` writes nothing.
    JSON output keeps null fields and formats timestamps as ISO text.
    """
    day = utc(run_ts).strftime("%Y-%m-%d")
    out = df.withColumn("snapshot_date", F.lit(day))
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows_written"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date")
    if fmt == "json":
        ts_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"]
        out_json = out.withColumns({c: C.iso_text(c) for c in ts_cols})
        writer = out_json.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("snapshot_date").option("ignoreNullFields", "false")
        writer.json(root)
    else:
        writer.parquet(root)
    return f"{root.rstrip('/')}/snapshot_date={day}"


def read_snapshot(spark: SparkSession, root: str, run_ts: dt.datetime, schema_ddl: str,
                  fmt: str = "parquet") -> DataFrame:
    """Read one date's snapshot back (empty with ``schema_ddl`` if none exists)."""
    path = f"{root.rstrip('/')}/snapshot_date={utc(run_ts):%Y-%m-%d}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    if fmt == "json":
        return spark.read.schema(schema_ddl).json(path)
    return spark.read.parquet(path)


SILVER_EV_DDL = ", ".join(
    f"{c} {'timestamp' if c in schemas.SILVER_TIMESTAMPS else t}" for c, t, _ in schemas.EV_COLUMNS)
SILVER_WEATHER_DDL = ", ".join(
    f"{c} {'timestamp' if c in ('ingested_at', 'processed_at') else t}" for c, t, _ in schemas.WEATHER_COLUMNS)


def build_station_silver(spark: SparkSession, station_lines: DataFrame, silver_root: str,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild and write the Silver station snapshot; return it as written."""
    prepare(spark)
    read, flat, written = Observation("silver_ev_lines"), Observation("silver_ev_rows"), Observation("silver_ev_written")
    rows = station_rows(bronze.records(station_lines, observation=read))
    rows = rows.observe(flat, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("data_quality_error")).alias("flagged"))
    newest = latest_per_key(rows, STATION_KEY, station_order()).withColumns({
        "valid_from": _ts(run_ts), "valid_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True)})
    write_snapshot(newest.select(*schemas.EV_NAMES), f"{silver_root}/ev_stations", run_ts, observation=written)
    flattened, kept = flat.get.get("rows", 0), written.get.get("rows_written", 0)
    log.info("silver stations: read=%s records=%s flattened=%s flagged=%s deduplicated=%s written=%s", read.get.get("lines", 0),
             read.get.get("records", 0), flattened, flat.get.get("flagged", 0), flattened - kept, kept)
    return read_snapshot(spark, f"{silver_root}/ev_stations", run_ts, SILVER_EV_DDL)


def build_weather_silver(spark: SparkSession, weather_lines: DataFrame, silver_root: str,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild and write the Silver weather snapshot; return it as written."""
    prepare(spark)
    found, written = Observation("silver_weather_records"), Observation("silver_weather_written")
    rows = weather_rows(bronze.records(weather_lines), observation=found)
    newest = latest_per_key(rows, ZONE_KEY, weather_order()).withColumn("processed_at", _ts(run_ts))
    write_snapshot(newest.select(*schemas.WEATHER_NAMES), f"{silver_root}/weather", run_ts, observation=written)
    records, skipped, dropped = (found.get.get(name, 0) for name in ("records", "skipped", "dropped"))
    kept = written.get.get("rows_written", 0)
    log.info("silver weather: records=%s skipped=%s dropped=%s deduplicated=%s written=%s", records, skipped, dropped,
             records - skipped - dropped - kept, kept)
    return read_snapshot(spark, f"{silver_root}/weather", run_ts, SILVER_WEATHER_DDL)


# ------------------------------------------------------------------- jobs

def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name).select(*bronze.LINE_COLUMNS)


def silver_stations_build(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                          silver_root: str | None = None) -> DataFrame:
    """Rebuild the Silver station snapshot from all landed station lines."""
    root = silver_root or work_dir(spark, "silver")
    return build_station_silver(spark, _lines(spark, tables_dir, "station_lines"), root, run_ts)


def silver_weather_build(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                         silver_root: str | None = None) -> DataFrame:
    """Rebuild the Silver weather snapshot from all landed weather lines."""
    root = silver_root or work_dir(spark, "silver")
    return build_weather_silver(spark, _lines(spark, tables_dir, "weather_lines"), root, run_ts)


def quality_quarantine(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       silver_root: str | None = None) -> DataFrame:
    """Write flagged Silver rows with reasons next to the snapshot; return them.

    A rerun replaces the date's quarantine even when no row is flagged any more.
    """
    root = silver_root or work_dir(spark, "silver")
    silver = build_station_silver(spark, _lines(spark, tables_dir, "station_lines"), root, run_ts)
    path = f"{root}/ev_stations_quarantine/snapshot_date={utc(run_ts):%Y-%m-%d}"
    quarantine_rows(silver).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def flatten_connectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed station record exploded to connectors, before deduplication."""
    return connector_flags(_lines(spark, tables_dir, "station_lines"))


def weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed weather reading as a flat row."""
    return readings(_lines(spark, tables_dir, "weather_lines"))


def zone_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather summary per zone from every landed reading."""
    return daily_zone_weather(readings(_lines(spark, tables_dir, "weather_lines")))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run counts of the Silver station build."""
    return station_build_metrics(_lines(spark, tables_dir, "station_lines"))


def station_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of every station connector's status versions."""
    return status_versions(_lines(spark, tables_dir, "station_lines"))


def connector_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a connector's operational state between versions."""
    return status_changes(status_versions(_lines(spark, tables_dir, "station_lines")))


def late_station_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station versions that landed after a newer version had landed."""
    return late_updates(_lines(spark, tables_dir, "station_lines"))


def most_fetched_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 stations landed most often in the raw feed."""
    return fetch_counts(_lines(spark, tables_dir, "station_lines"))


def unparsable_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date values in station records that cannot be read as instants."""
    return bad_dates(_lines(spark, tables_dir, "station_lines"))


def changed_stations_since(spark: SparkSession, tables_dir: str,
                           since: dt.datetime | None = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Station records changed at or after ``since``."""
    return changed_since(_lines(spark, tables_dir, "station_lines"), since)


def approx_distinct_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct weather zones of the landed station records."""
    return zone_estimate(_lines(spark, tables_dir, "station_lines"))


def bronze_scan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file of both feeds: records, blank, unparsable, non-object lines."""
    lines = _lines(spark, tables_dir, "station_lines").unionByName(_lines(spark, tables_dir, "weather_lines"))
    return bronze.scan_audit(lines)


# ------------------------------------------------------- failed lookups

def missed_zones(weather_lines: DataFrame) -> DataFrame:
    """Per landed weather file, the zones seen in earlier files but absent from it.

    The lines are parsed once, into distinct (file, zone) rows. Landing times are numbered,
    and only the gaps between the times at which a zone is present (and after the last) are
    expanded, so no product of files and zones is formed.
    """
    v = F.col("_v")
    seen = bronze.records(weather_lines).select("file_path", "landed_at", J.number(J.sub(v, "$._lat_round")).alias("lat_round"),
                                                J.number(J.sub(v, "$._lon_round")).alias("lon_round"))
    seen = stored(seen.dropna(subset=ZONE_KEY).distinct(), "weather_zones_seen")
    files = weather_lines.select("file_path", "landed_at").distinct()
    times = numbered(files.select("landed_at").distinct(), [F.col("landed_at")], "k")
    files = stored(files.join(times, "landed_at"), "weather_files")
    last_k = files.agg(F.max("k")).first()[0]
    zone_k = seen.join(files.select("file_path", "k"), "file_path")
    w = Window.partitionBy(*ZONE_KEY).orderBy("k")
    times_of_zone = zone_k.select(*ZONE_KEY, "k").distinct()
    gaps = times_of_zone.select(*ZONE_KEY, (F.col("k") + 1).alias("start"), F.coalesce(F.lead("k").over(w) - 1, F.lit(last_k)).alias("end"))
    missing_k = gaps.where("start <= end").select(*ZONE_KEY, F.explode(F.sequence("start", "end")).alias("k"))
    columns = ["file_path", "landed_at", *ZONE_KEY]
    between = missing_k.join(files, "k").select(*columns)
    # files landed at the same time as a file that has the zone, after the zone's first time
    tied = times_of_zone.withColumn("first_k", F.min("k").over(Window.partitionBy(*ZONE_KEY))).where("k > first_k").join(files, "k")
    return between.unionByName(tied.select(*columns).join(seen.select("file_path", *ZONE_KEY), ["file_path", *ZONE_KEY], "left_anti").select(*columns))


FAILED_WEATHER_ZONES_SQL = """
WITH recs AS (
  SELECT file_path, landed_at, try_cast(json_extract(line, '$._lat_round') AS DOUBLE) AS lat_round,
         try_cast(json_extract(line, '$._lon_round') AS DOUBLE) AS lon_round,
         json_type(json_extract(line, '$._lat_round')) AS tla, json_type(json_extract(line, '$._lon_round')) AS tlo
  FROM weather_lines WHERE try(json_valid(line)) AND try(json_type(line::JSON)) = 'OBJECT'),
seen AS (SELECT DISTINCT file_path, landed_at, lat_round, lon_round FROM recs
         WHERE tla IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND tlo IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
files AS (SELECT DISTINCT file_path, landed_at FROM weather_lines),
zones AS (SELECT lat_round, lon_round, min(landed_at) AS first_at FROM seen GROUP BY lat_round, lon_round)
SELECT f.file_path, f.landed_at, z.lat_round, z.lon_round
FROM files f JOIN zones z ON z.first_at < f.landed_at
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.file_path = f.file_path AND s.lat_round = z.lat_round
                  AND s.lon_round = z.lon_round)"""


def failed_weather_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather run, zones known from earlier runs that got no reading."""
    return missed_zones(_lines(spark, tables_dir, "weather_lines"))
