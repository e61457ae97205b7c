"""Past scoring runs, rebuilt from what had landed by then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.config import RunConfig, utc
from chargewatch.functions import columns as C
from chargewatch.operators.dedup import latest_per_key
from chargewatch.plans import gold, silver
from chargewatch.session import prepare, stored, work_dir
from chargewatch.sources import bronze
from chargewatch.sources.tables import read_table


def daily_newest(rows: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows that were the newest of their key at the end of some day.

    Such a row counts from its ``landed_on`` up to the day before ``replaced_on``, or for good
    if that is null. Each key has one row a day before its days are put in order.
    """
    rows = latest_per_key(rows.withColumn("landed_on", F.to_date("landed_at")), [*key, "landed_on"], order)
    newer = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("replaced_on", F.min("landed_on").over(newer))
    return rows.where("landed_on is not null and (replaced_on is null or landed_on < replaced_on)")


def backfill(station_lines: DataFrame, weather_lines: DataFrame, days: list[dt.date], history_dir: str) -> DataFrame:
    """Score each day at the midnight that ends it, into a folder of its own; return these days.

    Lines are parsed and put in order once for all days. A day sees only lines that had landed
    before its end, so it doesn't depend on the other days, and a repeated backfill replaces it.
    """
    spark = station_lines.sparkSession
    stations = stored(daily_newest(silver.station_rows(bronze.records(station_lines)), silver.STATION_KEY, silver.station_order()), "landed_stations")
    weather = stored(daily_newest(silver.weather_rows(bronze.records(weather_lines)), silver.ZONE_KEY, silver.weather_order()), "landed_weather")
    paths = []
    for day in days:
        scored_at = utc(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        newest = F.lit(day).between(F.col("landed_on"), F.coalesce(F.date_sub("replaced_on", 1), F.lit(day)))
        ev = stations.where(newest).where("not data_quality_error").withColumn("date_last_status_update", C.iso_text("date_last_status_update"))
        rows = gold.score_connectors(ev, weather.where(newest), RunConfig(run_ts=scored_at))
        paths.append(f"{history_dir.rstrip('/')}/run={scored_at:%Y%m%dT%H%M%S%f}")
        gold.history_rows(rows).write.mode("overwrite").parquet(paths[-1])
    return spark.read.parquet(*paths)


def history_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2024, 5, 15), last_day: dt.date = dt.date(2024, 5, 21),
                     history_dir: str | None = None) -> DataFrame:
    """Fill the status history for days that it lacks."""
    prepare(spark)
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    return backfill(read_table(spark, tables_dir, "station_lines"), read_table(spark, tables_dir, "weather_lines"), days, history_dir or work_dir(spark, "backfill"))
