"""What the landed feeds lack or changed: days without data, and new or altered fields."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.config import DEFAULT_RUN_TS, utc
from chargewatch.plans import silver
from chargewatch.session import prepare, stored
from chargewatch.sources import bronze
from chargewatch.sources.tables import read_table

_GAPS = "array<struct<feed:string,first_day:date,last_day:date>>"
_COUNTS = pa.schema({"feed": pa.string(), "path": pa.string(), "type": pa.string(), "records": pa.int64(), "first": pa.int64(), "last": pa.int64()})


def empty_days(feeds: dict[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Unbroken runs of days on which a feed landed no record, up to the last day that ends by ``run_ts``."""
    landed = [bronze.records(lines).select(F.lit(feed).alias("feed"), F.to_date("landed_at").alias("day")).distinct() for feed, lines in feeds.items()]
    days = stored(reduce(DataFrame.unionByName, landed), "landed_days")
    last = F.date_sub(F.to_date(F.lit(utc(run_ts)).cast("timestamp")), 1)
    calendar = days.agg(F.min("day").alias("first")).where(F.col("first") <= last).select(F.explode(F.sequence("first", last)).alias("day"))
    missing = calendar.select(F.explode(F.array(*map(F.lit, feeds))).alias("feed"), "day").join(days, ["feed", "day"], "left_anti")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("feed").orderBy("day")))
    return missing.withColumn("run", run).groupBy("feed", "run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).drop("run")


def outdated_stations(station_lines: DataFrame, weather_lines: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Each gap of a feed with the stations whose newest version had landed before it.

    Gaps are at most one for every other day, so all of them travel to the stations. A gap that
    no station predates has one row without a station.
    """
    before = F.col("landed_at") < F.lit(utc(run_ts)).cast("timestamp")
    station_lines = station_lines.where(before)
    gaps = stored(empty_days({"ev_stations": station_lines, "weather": weather_lines.where(before)}, run_ts), "feed_gaps")
    known = F.array(*(F.struct(*map(F.lit, gap)) for gap in gaps.select("feed", "first_day", "last_day").collect())).cast(_GAPS)
    stations = silver.newest_records(station_lines).select("station_id", "landed_at", "date_last_status_update")
    later = F.filter(known, lambda gap: F.col("landed_at") < gap["first_day"].cast("timestamp"))
    found = stored(stations.select(F.inline(later), "station_id", "landed_at", "date_last_status_update"), "outdated_stations")
    return found.unionByName(gaps.join(found, ["feed", "first_day"], "left_anti"), allowMissingColumns=True)


def feed_gap_report(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Days on which a feed landed nothing, with the stations whose data may be out of date."""
    prepare(spark)
    return outdated_stations(read_table(spark, tables_dir, "station_lines"), read_table(spark, tables_dir, "weather_lines"), run_ts)


def typed_paths(record: dict) -> set[tuple[str, str]]:
    """Every path in a record with the type found there; ``[]`` stands for any element of a list."""
    found, left = set(), list(record.items())
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            kind = "object"
            left += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[]", inner) for inner in value]
        else:
            kind = "null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number"
        found.add((path, kind))
    return found


def path_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For records as (feed, landed, record): one row for each path and type in a batch, however many records have it."""
    for batch in batches:
        records, first, last = Counter(), {}, {}
        for feed, landed, record in zip(*batch.columns, strict=True):
            feed, landed = feed.as_py(), landed.as_py()
            for path in typed_paths(json.loads(record.as_py())):
                key = (feed, *path)
                records[key] += 1
                if landed is not None:
                    first[key], last[key] = min(landed, first.get(key, landed)), max(landed, last.get(key, landed))
        rows = [(*key, n, first.get(key), last.get(key)) for key, n in records.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(_COUNTS.names, row, strict=True)) for row in rows], _COUNTS)


def field_types(lines: DataFrame) -> DataFrame:
    """Per feed every path and type in its records, with how many have it and when they landed."""
    rows = bronze.records(lines).select(F.split("file_path", "/")[0].alias("feed"), F.unix_micros("landed_at").alias("landed"), F.to_json("_v").alias("record"))
    found = rows.mapInArrow(path_counts, "feed string, path string, type string, records long, first long, last long")
    return found.groupBy("feed", "path", "type").agg(
        F.sum("records").alias("records"), F.timestamp_micros(F.min("first")).alias("first_landed"), F.timestamp_micros(F.max("last")).alias("last_landed"))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type found in the landed feeds, with first and last appearance."""
    prepare(spark)
    tables = (read_table(spark, tables_dir, name) for name in ("station_lines", "weather_lines", "partner_lines"))
    return field_types(reduce(DataFrame.unionByName, tables))
