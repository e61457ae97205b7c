"""One dated end-to-end run: feeds, Bronze, Silver, landing loads, Gold, checks, reports.

The stages run in the order the data needs: the station feed lands before
the Silver station build, Silver stations come before the weather lookup
(which needs their zones), both landing loads precede the Gold build, and
checks run after the models are published. One ``run_ts`` drives every
stamp and every dated path, so a rerun of the same run replaces its own
outputs and appends nothing twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.config import DEFAULT_RUN_TS, RunConfig, utc
from chargewatch.functions import columns as C
from chargewatch.plans import checks, reports, silver
from chargewatch.plans.gold import GoldBuild
from chargewatch.session import path_exists, prepare
from chargewatch.sources import bronze, feeds, landing
from chargewatch.plans.reports import lookup_zones

log = logging.getLogger(__name__)


@dataclass
class RunPaths:
    """Where one deployment keeps each layer (any Hadoop-compatible URI)."""

    bronze: str
    silver: str
    landing: str
    gold: str
    state: str


def silver_to_station_landing(snapshot: DataFrame) -> DataFrame:
    """Silver stations as landing rows: times as 'YYYY-MM-DDTHH:MM:SSZ' text."""
    return snapshot.withColumns({c: C.iso_text(c) for c in schemas.SILVER_TIMESTAMPS})


def silver_to_weather_landing(snapshot: DataFrame) -> DataFrame:
    """Silver weather as landing rows: reading time with microseconds, processing time to seconds."""
    return snapshot.withColumns({"ingested_at": C.iso_micros_text("ingested_at"),
                                 "processed_at": C.iso_text("processed_at")})


class DailyRun:
    """Runs every stage of one day for ``run_ts``.

    ``station_pages(since)`` returns fetched feed pages (page_offset,
    position, record) and ``weather_lookup(zones)`` returns (lat_round,
    lon_round, line) per zone; ``feeds.http_pages`` and
    ``feeds.http_weather`` are the live implementations. Earlier landings
    are read from ``station_archive``/``weather_archive`` (landed line
    tables) plus everything under the Bronze root.
    """

    def __init__(self, spark: SparkSession, paths: RunPaths, station_pages: Callable, weather_lookup: Callable,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, station_archive: DataFrame | None = None,
                 weather_archive: DataFrame | None = None, run_log_base: str | None = None,
                 history_base: str | None = None):
        self.spark = prepare(spark)
        self.paths, self.run_ts = paths, utc(run_ts)
        self.station_pages, self.weather_lookup = station_pages, weather_lookup
        self.station_archive, self.weather_archive = station_archive, weather_archive
        self.run_log = feeds.RunLog(spark, f"{paths.state}/run_log", run_log_base)
        self.history_base = history_base
        self.steps: list[tuple[str, str, int]] = []

    def _lines(self, feed: str, archive: DataFrame | None) -> DataFrame:
        root = f"{self.paths.bronze}/{feed}"
        parts = [archive.select(*bronze.LINE_COLUMNS)] if archive is not None else []
        if path_exists(self.spark, root):
            parts.append(bronze.read_ndjson(self.spark, root, root_prefix=self.paths.bronze))
        if not parts:
            return self.spark.createDataFrame([], "file_path string, line_no int, landed_at timestamp, line string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _step(self, name: str, status: str, rows: int) -> None:
        log.info("%s: %s (%d rows)", name, status, rows)
        self.steps.append((name, status, int(rows)))

    def run(self, fail_on_checks: bool = True) -> DataFrame:
        spark, p, ts = self.spark, self.paths, self.run_ts
        since = self.run_log.bookmark("ev_stations", ts)
        fetched = feeds.land_station_fetch(spark, self.station_pages(since), p.bronze, self.run_log, ts)
        self._step("station_feed", "truncated" if fetched.truncated else "landed", fetched.records.count())

        ev_silver = silver.build_station_silver(spark, self._lines("ev_stations", self.station_archive),
                                                p.silver, ts)
        self._step("silver_stations", "written", ev_silver.count())

        tagged = feeds.tag_readings(self.weather_lookup(lookup_zones(ev_silver)), ts)
        tagged = feeds.land_weather(spark, tagged, p.bronze, self.run_log, ts)
        self._step("weather_feed", "landed", tagged.where("fetched").count())

        wx_silver = silver.build_weather_silver(spark, self._lines("weather", self.weather_archive), p.silver, ts)
        self._step("silver_weather", "written", wx_silver.count())

        ev_land = landing.load_landing(silver_to_station_landing(ev_silver), schemas.EV_COLUMNS,
                                       f"{p.landing}/ev_stations", f"{p.landing}/ev_stations_rejects",
                                       ["station_id", "connection_id"])
        wx_land = landing.load_landing(silver_to_weather_landing(wx_silver), schemas.WEATHER_COLUMNS,
                                       f"{p.landing}/weather", f"{p.landing}/weather_rejects",
                                       ["lat_round", "lon_round"])
        self._step("landing_loads", "loaded", ev_land.count() + wx_land.count())

        build = GoldBuild(spark, ev_land, wx_land, p.gold, RunConfig(run_ts=ts), history_base=self.history_base)
        for model, kind, n in build.build():
            self._step(f"gold.{model}", kind, n)

        results = checks.run_checks(build.models())
        results.write.mode("overwrite").parquet(f"{p.gold}/check_results")
        results = spark.read.parquet(f"{p.gold}/check_results")
        failed = results.where(~F.col("passed")).count()
        self._step("checks", "failed" if failed else "passed", failed)

        fct = spark.table("fct_risk")
        for name, df in (("risk_by_band", reports.revenue_by_band(fct)),
                         ("risk_by_condition", reports.risk_per_condition(fct)),
                         ("revenue_totals", reports.headline_totals(fct))):
            df.write.mode("overwrite").parquet(f"{p.gold}/reports/{name}")
            self._step(f"report.{name}", "written", spark.read.parquet(f"{p.gold}/reports/{name}").count())
        summary = spark.createDataFrame(self.steps, "step string, status string, rows bigint")
        if failed and fail_on_checks:
            checks.raise_on_failure(results)
        return summary
