"""Landing tables: typed, width-checked truncate-and-reload, and in-place repair.

A load replaces the whole landing table (overwrite), so loading twice gives
the same table. Text wider than its declared column is rejected: the row is
not loaded and each offending value is written to a rejects table with its
source file, column, value and reason.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.functions import columns as C
from chargewatch.operators.dedup import latest_per_key
from chargewatch.session import prepare, work_dir
from chargewatch.sources.tables import read_table

log = logging.getLogger(__name__)

REJECT_DDL = ("source_file string, station_id bigint, connection_id bigint, column_name string, value string, "
              "value_length int, width int, reason string")


def _texts(columns) -> list[tuple[str, int]]:
    return [(c, w) for c, _, w in columns if w is not None]


def too_wide(df: DataFrame, columns, id_cols: list[str]) -> DataFrame:
    """One row per (input row, column) whose text is longer than its width."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                               F.lit(w).alias("width")) for c, w in _texts(columns)])
    ids = [F.col(c) for c in id_cols]
    exploded = df.select(*ids, F.explode(cells).alias("_c")).select(*id_cols, "_c.*")
    exploded = exploded.withColumn("value_length", F.char_length("value"))
    return exploded.where(F.col("value_length") > F.col("width")).select(
        *id_cols, "column_name", "value", F.col("value_length").cast("int"), F.col("width").cast("int"),
        F.lit("value too long").alias("reason"))


def fits(columns) -> Column:
    """True when every text value fits its declared width."""
    ok = F.lit(True)
    for c, w in _texts(columns):
        ok = ok & F.coalesce(F.char_length(F.col(c).cast("string")) <= w, F.lit(True))
    return ok


def typed(df: DataFrame, columns) -> DataFrame:
    """The declared columns in order, cast to their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t, _ in columns])


def load_landing(df: DataFrame, columns, landing_path: str, rejects_path: str, id_cols: list[str]) -> DataFrame:
    """Truncate and reload a landing table from ``df``; write the rejects beside it.

    ``df`` may carry ``source_file``; it is kept in the rejects only.
    """
    spark = df.sparkSession
    src = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
    base = df.withColumn("source_file", src)
    rejects = too_wide(base, columns, ["source_file"] + id_cols)
    rejects.write.mode("overwrite").parquet(rejects_path)
    typed(base.where(fits(columns)), columns).write.mode("overwrite").parquet(landing_path)
    log.info("loaded %s; rejects in %s", landing_path, rejects_path)
    return spark.read.parquet(landing_path)


def _with_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    df = read_table(spark, tables_dir, name)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def station_landing_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the station landing table from a Silver snapshot, rejecting wide text."""
    prepare(spark)
    out = out_dir or work_dir(spark, "landing")
    return load_landing(_with_source(spark, tables_dir, "ev_stations"), schemas.EV_COLUMNS,
                        f"{out}/ev_stations", f"{out}/ev_stations_rejects", ["station_id", "connection_id"])


def weather_landing_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the weather landing table from a Silver weather snapshot."""
    prepare(spark)
    out = out_dir or work_dir(spark, "landing")
    return load_landing(_with_source(spark, tables_dir, "weather"), schemas.WEATHER_COLUMNS,
                        f"{out}/weather", f"{out}/weather_rejects", ["lat_round", "lon_round"])


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values a station landing load rejects because text is wider than its column."""
    ev = read_table(spark, tables_dir, "ev_stations")
    return too_wide(ev, schemas.EV_COLUMNS, ["station_id", "connection_id"])


LOAD_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT station_id, connection_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(length(CAST({c} AS VARCHAR)) AS INTEGER) AS value_length, {w} AS width, 'value too long' AS reason "
    f"FROM ev_stations WHERE length(CAST({c} AS VARCHAR)) > {w}"
    for c, _, w in schemas.EV_COLUMNS if w is not None)


# ------------------------------------------------------------------ repair

def station_repair_order() -> list[Column]:
    return [F.col("date_last_status_update").desc_nulls_last(), F.col("valid_from").desc_nulls_last()]


def weather_repair_order() -> list[Column]:
    return [C.iso_instant("ingested_at").desc_nulls_last(), C.iso_instant("processed_at").desc_nulls_last(),
            F.col("processed_at").desc_nulls_last()]


def newest_stations(ev: DataFrame) -> DataFrame:
    """Newest row per (station_id, connection_id), all 41 columns unchanged."""
    return latest_per_key(ev, ["station_id", "connection_id"], station_repair_order()).select(*schemas.EV_NAMES)


def newest_weather(weather: DataFrame) -> DataFrame:
    """Newest row per zone, the ten columns unchanged."""
    return latest_per_key(weather, ["lat_round", "lon_round"], weather_repair_order()).select(*schemas.WEATHER_NAMES)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def swap_in(spark: SparkSession, table_path: str, new_path: str) -> str:
    """Make ``new_path`` the table at ``table_path``; the old files are kept aside.

    The replaced version is renamed to a sibling folder and returned, so the
    caller decides when to drop it.
    """
    fs, old = _fs(spark, table_path)
    _, new = _fs(spark, new_path)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    kept = f"{table_path.rstrip('/')}.replaced-{stamp}-{uuid.uuid4().hex[:8]}"
    _, aside = _fs(spark, kept)
    if not fs.rename(old, aside):
        raise RuntimeError(f"could not move {table_path} aside")
    if not fs.rename(new, old):
        fs.rename(aside, old)
        raise RuntimeError(f"could not swap {new_path} into {table_path}")
    return kept


def repair_in_place(spark: SparkSession, table_path: str, repair) -> DataFrame:
    """Rewrite a doubly loaded table with ``repair`` and swap it in.

    Spark cannot overwrite a table it is reading, so the repaired rows go
    to a new folder beside the table first.
    """
    prepare(spark)
    staged = f"{table_path.rstrip('/')}.repair-{uuid.uuid4().hex[:8]}"
    repair(spark.read.parquet(table_path)).write.parquet(staged)
    kept = swap_in(spark, table_path, staged)
    log.info("repaired %s; previous version kept at %s", table_path, kept)
    return spark.read.parquet(table_path)
