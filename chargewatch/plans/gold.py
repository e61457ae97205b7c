"""Gold models: staging views, dimensions, the risk fact and the status history.

Dependency order: ``stg_ev`` and ``stg_weather`` (views over the landing
tables) feed ``dim_station``, ``dim_weather`` and ``fct_risk``; ``fct_risk``
is appended to the ``fact_station_status`` history.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.config import DEFAULT_RUN_TS, RunConfig, from_micros, utc
from chargewatch.functions import columns as C
from chargewatch.operators.dedup import latest_per_key
from chargewatch.session import complete_folders, path_exists, prepare, work_dir
from chargewatch.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- transforms

def staging_stations(ev: DataFrame) -> DataFrame:
    """Clean, current connector rows: every landing column but the flag."""
    keep = F.col("data_quality_error").eqNullSafe(False) & F.col("is_current").eqNullSafe(True)
    return ev.where(keep).select(*[c for c in schemas.EV_NAMES if c != "data_quality_error"])


def staging_weather(weather: DataFrame) -> DataFrame:
    """The ten weather landing columns, unfiltered and not deduplicated."""
    return weather.select(*schemas.WEATHER_NAMES)


def station_dimension(stg_ev: DataFrame) -> DataFrame:
    """One row per station from its most recently verified clean row."""
    order = [
        F.col("date_last_verified").desc_nulls_last(),
        F.col("valid_from").desc_nulls_last(),
        F.col("connection_id").asc_nulls_last(),
    ]
    return latest_per_key(stg_ev, ["station_id"], order).select(*schemas.DIM_STATION_NAMES)


def weather_dimension(weather: DataFrame) -> DataFrame:
    """One row per zone with its newest reading and the zone surrogate key."""
    order = [
        C.iso_instant("ingested_at").desc_nulls_last(),
        C.iso_instant("processed_at").desc_nulls_last(),
        F.col("processed_at").desc_nulls_last(),
    ]
    newest = latest_per_key(staging_weather(weather), ["lat_round", "lon_round"], order)
    return newest.select(C.zone_id().alias("weather_zone_id"), *schemas.WEATHER_NAMES)


def score_connectors(stg_ev: DataFrame, stg_weather: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Score every clean connector for outage risk.

    A left equi-join on the zone keys: unmatched connectors keep null weather
    and score the base weather points; a zone with several readings
    multiplies its connectors, as the landing tables are joined as loaded.
    The join strategy is left to adaptive execution, which broadcasts the
    weather side only when its measured size is under the broadcast limit
    and otherwise splits skewed zones of a sort-merge join.
    """
    t = cfg.tiers
    ev = stg_ev.select(*schemas.FCT_CONNECTOR_NAMES)
    wx = stg_weather.select("lat_round", "lon_round", *schemas.FCT_WEATHER_NAMES)
    joined = ev.join(wx, ["lat_round", "lon_round"], "left")
    parts = {
        "weather_score": C.weather_points(F.col("condition"), t),
        "temp_score": C.temp_points(F.col("temperature_f"), t),
        "wind_score": C.wind_points(F.col("wind_speed"), t),
        "power_score": C.power_points(F.col("power_kw"), t),
    }
    scored = joined.withColumns(parts)
    scored = scored.withColumn("risk_score", C.capped_score([F.col(k) for k in parts], t))
    scored = scored.withColumns({
        "weather_zone_id": C.zone_id(),
        "risk_band": C.band(F.col("risk_score"), t),
        "est_revenue_at_risk": C.revenue_at_risk(F.col("is_operational"), F.col("power_kw"), cfg.energy_rate),
        "scored_at": F.lit(utc(cfg.run_ts)).cast("timestamp"),
    })
    return scored.select(*schemas.FCT_NAMES)


def history_rows(fct: DataFrame) -> DataFrame:
    """The 17 history columns of risk-fact rows."""
    return fct.select(*[F.col(c).cast(t).alias(c) for c, t in schemas.HISTORY_COLUMNS])


# ------------------------------------------------------------------ history

class StatusHistory:
    """Append-only connector status history.

    The history is a base table (for example the table a warehouse export produced) plus a
    folder for each appended run. A run counts once its folder holds the marker that Spark
    writes last, so a stop half-way leaves nothing visible and the next try replaces it.
    """

    def __init__(self, spark: SparkSession, base_path: str | None, append_path: str):
        self.spark = spark
        self.base_path = base_path
        self.append_path = append_path.rstrip("/")

    def read(self) -> DataFrame:
        paths = [self.base_path] if self.base_path and path_exists(self.spark, self.base_path) else []
        paths += complete_folders(self.spark, f"{self.append_path}/run=*")
        parts = [history_rows(self.spark.read.parquet(path)) for path in paths[:1]]
        if len(paths) > 1:
            parts.append(history_rows(self.spark.read.parquet(*paths[1:])))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schemas.ddl(schemas.HISTORY_COLUMNS))

    def latest_scored_at(self) -> dt.datetime | None:
        return from_micros(self.read().agg(F.unix_micros(F.max("scored_at"))).first()[0])

    def append(self, fct: DataFrame, run_ts: dt.datetime) -> int:
        """Append the run's rows if ``run_ts`` is newer than the stored maximum.

        Every new row carries ``scored_at = run_ts``, so the strict ``scored_at > max`` rule
        is decided once; a rerun or a restart with the same ``run_ts`` appends nothing.
        Returns the number of rows added.
        """
        latest, run_ts = self.latest_scored_at(), utc(run_ts)
        if latest is not None and latest >= run_ts:
            log.info("history already holds %s; nothing appended", latest)
            return 0
        counted = Observation("history_append")
        rows = history_rows(fct).observe(counted, F.count(F.lit(1)).alias("n"))
        rows.write.mode("overwrite").parquet(f"{self.append_path}/run={run_ts:%Y%m%dT%H%M%S%f}")
        added = counted.get.get("n", 0)
        log.info("appended %d history rows for %s", added, run_ts)
        return added


# --------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, tables_dir, "ev_stations"), read_table(spark, tables_dir, "weather")


def risk_fact(spark: SparkSession, tables_dir: str, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The risk fact computed from the landing tables under ``tables_dir``."""
    ev, weather = _inputs(spark, tables_dir)
    return score_connectors(staging_stations(ev), staging_weather(weather), cfg)


def stg_ev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of clean, current station connector rows."""
    return staging_stations(read_table(spark, tables_dir, "ev_stations"))


def stg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the weather landing table."""
    return staging_weather(read_table(spark, tables_dir, "weather"))


def dim_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension from the station landing table."""
    return station_dimension(staging_stations(read_table(spark, tables_dir, "ev_stations")))


def dim_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather-zone dimension from the weather landing table."""
    return weather_dimension(read_table(spark, tables_dir, "weather"))


def fct_risk(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
             energy_rate: str = "0.35") -> DataFrame:
    """Risk fact: one scored row per clean connector and matching reading."""
    cfg = RunConfig(run_ts=utc(run_ts), energy_rate=energy_rate)
    return risk_fact(spark, tables_dir, cfg)


def history_append(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                   history_dir: str | None = None) -> DataFrame:
    """Append the current scoring run to the status history; return the history.

    The landed ``fact_station_status`` table is the read-only base of the
    history; new runs go to ``history_dir`` (a fresh folder under the shared
    checkpoint root when not given).
    """
    prepare(spark)
    history = StatusHistory(spark, table_path(tables_dir, "fact_station_status"),
                            history_dir or f"{work_dir(spark, 'history')}/fact_station_status_runs")
    history.append(risk_fact(spark, tables_dir, RunConfig(run_ts=utc(run_ts))), utc(run_ts))
    return history.read()


class GoldBuild:
    """Publishes all Gold models for one run, in dependency order."""

    def __init__(self, spark: SparkSession, ev: DataFrame, weather: DataFrame, out_dir: str,
                 cfg: RunConfig = RunConfig(), history_base: str | None = None):
        self.spark = prepare(spark)
        self.ev, self.weather = ev, weather
        self.out_dir = out_dir.rstrip("/")
        self.cfg = cfg
        self.history = StatusHistory(spark, history_base, f"{self.out_dir}/fact_station_status_runs")

    def path(self, model: str) -> str:
        return f"{self.out_dir}/{model}"

    def build(self) -> list[tuple[str, str, int]]:
        spark, cfg = self.spark, self.cfg
        ev, weather = self.ev, self.weather
        stg_e, stg_w = staging_stations(ev), staging_weather(weather)
        stg_e.createOrReplaceTempView("stg_ev")
        stg_w.createOrReplaceTempView("stg_weather")
        for name, df in (("dim_station", station_dimension(stg_e)), ("dim_weather", weather_dimension(weather)),
                         ("fct_risk", score_connectors(stg_e, stg_w, cfg))):
            df.write.mode("overwrite").parquet(self.path(name))
            spark.read.parquet(self.path(name)).createOrReplaceTempView(name)
        self.history.append(spark.read.parquet(self.path("fct_risk")), cfg.run_ts)
        self.history.read().createOrReplaceTempView("fact_station_status")
        kinds = [("stg_ev", "view"), ("stg_weather", "view"), ("dim_station", "table"),
                 ("dim_weather", "table"), ("fct_risk", "table"), ("fact_station_status", "incremental")]
        counts = [(m, k, spark.table(m).count()) for m, k in kinds]
        for m, k, n in counts:
            log.info("published %s %s with %d rows", k, m, n)
        return counts

    def models(self) -> dict[str, DataFrame]:
        names = ["stg_ev", "stg_weather", "dim_station", "dim_weather", "fct_risk", "fact_station_status"]
        return {n: self.spark.table(n) for n in names}


def gold_models_build(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      out_dir: str | None = None) -> DataFrame:
    """Build every Gold model in order and report (model, kind, row_count)."""
    prepare(spark)
    out = out_dir or work_dir(spark, "gold")
    ev, weather = _inputs(spark, tables_dir)
    build = GoldBuild(spark, ev, weather, out, RunConfig(run_ts=utc(run_ts)),
                      history_base=table_path(tables_dir, "fact_station_status"))
    counts = build.build()
    return spark.createDataFrame(counts, "model string, kind string, row_count bigint")
