"""Feed ingestion: run-log bookmarks, paged station fetch, per-zone weather lookup.

The bookmark of a feed is the start time of its last run that landed
records (status ``success`` or ``truncated``); it lives in an append-only
run log, so "advancing the bookmark" is appending a run row after the
landing, and failed or empty runs never move it.

Fetching is pluggable. A page source returns a DataFrame of
(page_offset, position, record) rows; the live one calls an injected HTTP fetch
function on executors with ``mapInPandas``, so pages are fetched in parallel. The stop rules of a
serial pager (stop at an empty or short page, or once the landed count
reaches the cap, checked after each full page) are then applied to the
per-page counts.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.config import DEFAULT_RUN_TS, from_micros, utc
from chargewatch.functions import columns as C
from chargewatch.functions import json as J
from chargewatch.session import path_exists, prepare, stored

log = logging.getLogger(__name__)

RUN_LOG_DDL = ("run_id long, feed string, started_at timestamp, finished_at timestamp, status string, "
               "pages int")
LANDING_STATUSES = ("success", "truncated")
WEATHER_DEFAULT_LOOKBACK = dt.timedelta(days=7)


# --------------------------------------------------------------- bookmarks

def feed_bookmarks(runs: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current bookmark per feed and the number of runs started after it.

    A feed that never landed records has no bookmark, except ``weather``,
    which then looks back seven days from ``run_ts``.
    """
    landed = F.col("status").isin(*LANDING_STATUSES)
    marks = runs.groupBy("feed").agg(F.max(F.when(landed, F.col("started_at"))).alias("_mark"))
    default = F.when(F.col("feed") == "weather", F.lit(utc(run_ts) - WEATHER_DEFAULT_LOOKBACK).cast("timestamp"))
    marks = marks.select("feed", F.coalesce(F.col("_mark"), default).alias("last_ingestion_utc"))
    joined = runs.select("feed", "started_at").join(marks, "feed")
    after = F.col("last_ingestion_utc").isNull() | (F.col("started_at") > F.col("last_ingestion_utc"))
    counts = joined.groupBy("feed", "last_ingestion_utc").agg(F.count_if(after).alias("runs_since_bookmark"))
    return counts.select("feed", "last_ingestion_utc", "runs_since_bookmark")


INGESTION_BOOKMARKS_SQL = """
WITH m AS (
  SELECT feed, coalesce(max(started_at) FILTER (WHERE status IN ('success', 'truncated')),
                        CASE WHEN feed = 'weather' THEN TIMESTAMPTZ '2024-05-23 00:00:00+00' END) AS last_ingestion_utc
  FROM ingest_runs GROUP BY feed)
SELECT m.feed, m.last_ingestion_utc,
       count(*) FILTER (WHERE m.last_ingestion_utc IS NULL OR r.started_at > m.last_ingestion_utc)::BIGINT AS runs_since_bookmark
FROM m JOIN ingest_runs r ON r.feed = m.feed GROUP BY m.feed, m.last_ingestion_utc"""


def ingestion_bookmarks(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current ingestion bookmark per feed from the run log."""
    prepare(spark)
    return feed_bookmarks(spark.read.parquet(f"{tables_dir.rstrip('/')}/ingest_runs.parquet"), run_ts)


class RunLog:
    """Append-only log of feed runs: a read-only base table plus appended runs."""

    def __init__(self, spark: SparkSession, append_path: str, base_path: str | None = None):
        self.spark, self.append_path, self.base_path = spark, append_path, base_path

    def read(self) -> DataFrame:
        parts = []
        for path in (self.base_path, self.append_path):
            if not path or not path_exists(self.spark, path):
                continue
            df = self.spark.read.parquet(path)
            parts.append(df.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in RUN_LOG_DDL.split(", ")]))
        if not parts:
            return self.spark.createDataFrame([], RUN_LOG_DDL)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def bookmark(self, feed: str, run_ts: dt.datetime) -> dt.datetime | None:
        mark = feed_bookmarks(self.read().where(F.col("feed") == feed), run_ts)
        row = mark.select(F.unix_micros("last_ingestion_utc").alias("micros")).first()
        if row is not None:
            return from_micros(row.micros)
        return utc(run_ts) - WEATHER_DEFAULT_LOOKBACK if feed == "weather" else None

    def record(self, feed: str, run_ts: dt.datetime, status: str, pages: int | None) -> None:
        run_id = int(utc(run_ts).timestamp() * 1_000_000)
        now = dt.datetime.now(dt.timezone.utc)
        row = [(run_id, feed, utc(run_ts), now, status, pages)]
        self.spark.createDataFrame(row, RUN_LOG_DDL).write.mode("append").parquet(self.append_path)


def bronze_dir(bronze_root: str, feed: str, run_ts: dt.datetime) -> str:
    """Landing folder of one run: ``<feed>/YYYY/MM/DD/<feed>_<run>Z`` under the root."""
    t = utc(run_ts)
    return f"{bronze_root.rstrip('/')}/{feed}/{t:%Y/%m/%d}/{feed}_{t:%Y%m%dT%H%M%S}Z"


# ---------------------------------------------------------- station pages

PAGE_DDL = "page_offset int, position int, record string"

#: The position of the only row of a page whose request failed.
FAILED_PAGE = -1


def http_pages(spark: SparkSession, fetch: Callable[[int, int, dt.datetime | None], list[str]],
               since: dt.datetime | None, page_size: int = 100, cap: int | None = None, wave: int = 64) -> DataFrame:
    """Fetch pages with ``fetch(offset, limit, since)`` until the feed ends.

    ``fetch`` returns the page's raw JSON records as text and raises on a request error; a
    failed page is one row with a null record. Pages are requested in parallel, ``wave`` at
    a time, and each request is made once: its result is stored before anything reads it.
    Waves end at a short or failed page, or once ``cap`` records are asked for.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for offset in batch["page_offset"]:
                try:
                    rows = [(int(offset), i, rec) for i, rec in enumerate(fetch(int(offset), page_size, since))]
                except Exception:  # a failed request ends paging at this page
                    log.exception("the station feed failed at offset %d", offset)
                    rows = [(int(offset), FAILED_PAGE, None)]
                yield pd.DataFrame(rows, columns=["page_offset", "position", "record"])

    waves, first = [], 0
    last = None if cap is None else -(-cap // page_size)
    while last is None or first < last:
        end = first + wave if last is None else min(first + wave, last)
        offsets = spark.range(first, end, 1, end - first).select((F.col("id") * page_size).cast("int").alias("page_offset"))
        waves.append(stored(offsets.mapInPandas(run, PAGE_DDL), "station_pages"))
        full = waves[-1].groupBy("page_offset").agg(F.count("record").alias("n")).where(F.col("n") >= page_size).count()
        if full < end - first:
            break
        first = end
    return reduce(DataFrame.unionByName, waves)


@dataclass
class FetchResult:
    records: DataFrame
    pages: int
    truncated: bool
    failed: bool


def cut_pages(pages: DataFrame, page_size: int = 100, cap: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a serial pager's stop rules to fetched pages.

    Returns the kept records and a one-row-per-page summary with ``kept``, ``truncated``
    and ``failed`` flags. Pages are kept up to and including the first short page (an empty
    page lands nothing), never past a failed page, and, with a ``cap``, no page after the
    one that makes the landed count reach it. An error past the stopping page doesn't count.
    The window sees one row for each page.
    """
    most = pages.agg(F.max("page_offset")).first()[0]
    planned = pages.sparkSession.range(0 if most is None else most // page_size + 1).select((F.col("id") * page_size).cast("int").alias("page_offset"))
    counts = pages.groupBy("page_offset").agg(F.count("record").alias("n"), F.count_if(F.col("position") == FAILED_PAGE).alias("errors"))
    per_page = planned.join(counts, "page_offset", "left").fillna(0, ["n", "errors"])
    before = Window.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.max(((F.col("n") < page_size) | (F.col("errors") > 0)).cast("int")).over(before), F.lit(0)) == 1
    landed = F.coalesce(F.sum("n").over(before), F.lit(0))
    room = F.lit(True) if cap is None else landed < cap
    reached = F.lit(False) if cap is None else (landed + F.col("n") >= cap) & (F.col("n") == page_size)
    summary = per_page.select("page_offset", "n", (~ended & room).alias("asked"), reached.alias("reached"), (F.col("errors") > 0).alias("error"))
    summary = summary.select("page_offset", "n", (F.col("asked") & ~F.col("error")).alias("kept"),
                             (F.col("asked") & F.col("reached")).alias("truncated"), (F.col("asked") & F.col("error")).alias("failed"))
    kept = summary.where("kept").select("page_offset")
    return pages.where(F.col("position") >= 0).join(kept, "page_offset", "left_semi"), summary


def land_station_fetch(spark: SparkSession, pages: DataFrame, bronze_root: str, run_log: RunLog,
                       run_ts: dt.datetime = DEFAULT_RUN_TS, page_size: int = 100, cap: int | None = None) -> FetchResult:
    """Cut fetched pages, land the records in Bronze, then advance the bookmark.

    Data is written before state: the run row that moves the bookmark is appended only after
    a non-empty, complete landing; an empty fetch writes nothing, and a fetch that failed
    part-way lands the pages before the failure but logs the run as failed, so the bookmark
    stays. Without a ``cap`` all pages land. A fetch that a cap cut short is logged as
    truncated: give one only where the rest isn't wanted.
    """
    prepare(spark)
    pages = stored(pages, "station_pages")
    records, summary = cut_pages(pages, page_size, cap)
    stats = summary.agg(F.count_if("kept").alias("pages"), F.max("truncated").alias("truncated"), F.max("failed").alias("failed"),
                        F.sum(F.when(F.col("kept"), F.col("n"))).alias("records")).first()
    truncated, failed = bool(stats.truncated), bool(stats.failed)
    if not stats.records:
        run_log.record("ev_stations", run_ts, "failed" if failed else "empty", None)
        return FetchResult(spark.createDataFrame([], PAGE_DDL), 0, False, failed)
    out = bronze_dir(bronze_root, "ev_stations", run_ts)
    records.orderBy("page_offset", "position").select("record").write.mode("overwrite").text(out)
    run_log.record("ev_stations", run_ts, "failed" if failed else "truncated" if truncated else "success", int(stats.pages))
    if truncated:
        log.warning("station fetch reached the cap of %d records; raise it to fetch the rest", cap)
    log.info("landed %d station records in %s", stats.records, out)
    return FetchResult(records, int(stats.pages), truncated, failed)


def landed_records(result: FetchResult, run_ts: dt.datetime) -> DataFrame:
    """One row per landed record: page_offset, position, station_id, run_ts."""
    rows = result.records.withColumn("_w", J.parse_wrapped(F.col("record"))).withColumn("_id", J.sub(J.parsed_value(F.col("_w")), "$.ID"))
    return rows.select(F.col("page_offset").cast("int"), F.col("position").cast("int"), J.integral(F.col("_id")).alias("station_id"),
                       F.lit(utc(run_ts)).cast("timestamp").alias("run_ts"))


# ---------------------------------------------------------- weather lookup

WEATHER_RESULT_DDL = "lat_round double, lon_round double, fetched boolean, ingested_at timestamp, payload string"


def http_weather(zones: DataFrame, fetch: Callable[[float, float], str | None], calls_per_minute: int = 60,
                 parallelism: int = 8) -> DataFrame:
    """Look up current weather once per zone with ``fetch(lat, lon)`` on executors.

    Each task spends an equal share of the calls-per-minute budget, so the
    whole lookup respects the provider's rate limit; a failed lookup gives a
    null ``line``.
    """
    pause = 60.0 * parallelism / max(calls_per_minute, 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = []
            for lat, lon in zip(batch["lat_round"], batch["lon_round"]):
                try:
                    lines.append(fetch(float(lat), float(lon)))
                    time.sleep(pause)
                except Exception:  # the zone is reported as failed
                    lines.append(None)
            yield pd.DataFrame({"lat_round": batch["lat_round"], "lon_round": batch["lon_round"], "line": lines})

    return zones.repartition(parallelism).mapInPandas(run, "lat_round double, lon_round double, line string")


def tag_readings(found: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Tag each zone's raw response with its zone and the run time.

    ``found`` has lat_round, lon_round and the raw JSON ``line`` (null when
    the lookup failed). The payload is the response object with
    ``_lat_round``, ``_lon_round`` and ``_ingested_at`` set.
    """
    found = found.withColumn("_w", J.parse_wrapped(F.col("line"))).withColumn("_o", F.try_variant_get(J.parsed_value(F.col("_w")), "$", "map<string,variant>"))
    obj = F.col("_o")
    body = F.map_filter(obj, lambda k, v: ~k.isin("_lat_round", "_lon_round", "_ingested_at"))
    stamp = C.iso_micros_text(F.lit(utc(run_ts)).cast("timestamp"))
    tags = F.create_map(
        F.lit("_lat_round"), F.col("lat_round").cast("variant"),
        F.lit("_lon_round"), F.col("lon_round").cast("variant"),
        F.lit("_ingested_at"), stamp.cast("variant"))
    ok = obj.isNotNull()
    return found.select(
        "lat_round", "lon_round", ok.alias("fetched"),
        F.when(ok, F.lit(utc(run_ts)).cast("timestamp")).alias("ingested_at"),
        F.when(ok, F.to_json(F.map_concat(body, tags))).alias("payload"))


def land_weather(spark: SparkSession, tagged: DataFrame, bronze_root: str, run_log: RunLog,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Land fetched payloads in Bronze, report failed zones, then save the bookmark."""
    prepare(spark)
    tagged = stored(tagged, "weather_responses")
    stats = tagged.agg(F.count_if("fetched").alias("ok"), F.count_if(~F.col("fetched")).alias("failed")).first()
    if stats.failed:
        log.warning("%d weather zones failed lookup", stats.failed)
    if not stats.ok:
        run_log.record("weather", run_ts, "empty", None)
        return tagged
    out = bronze_dir(bronze_root, "weather", run_ts)
    tagged.where("fetched").orderBy("lat_round", "lon_round").select("payload").write.mode("overwrite").text(out)
    run_log.record("weather", run_ts, "success", None)
    return tagged
