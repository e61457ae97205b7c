"""Severe-weather alerts from newly landed weather files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.config import DEFAULT_ENERGY_RATE, DEFAULT_TIERS
from chargewatch.operators.flatten import weather_rows
from chargewatch.plans.silver import ZONE_KEY
from chargewatch.session import prepare
from chargewatch.sources.landing import newest_stations
from chargewatch.streaming.silver_stream import WEATHER_STATE_COLS, NewestRows, run_stream

READING_KEY = [*ZONE_KEY, "ingested_at"]


def severe_onsets(readings: DataFrame) -> DataFrame:
    """Severe readings whose zone's previous reading wasn't severe."""
    severe = F.coalesce(F.col("condition").isin(*DEFAULT_TIERS.severe_conditions), F.lit(False))
    before = F.lag(severe).over(Window.partitionBy(*ZONE_KEY).orderBy("ingested_at"))
    rows = readings.select(*ZONE_KEY, F.col("ingested_at").alias("started_at"), "condition", severe.alias("severe"), F.coalesce(before, F.lit(False)).alias("before"))
    return rows.where("severe and not before").drop("severe", "before")


def with_exposure(onsets: DataFrame, ev: DataFrame, energy_rate: str = DEFAULT_ENERGY_RATE) -> DataFrame:
    """Add the connectors of the zone and the hourly revenue that they make."""
    ev = newest_stations(ev).where("not data_quality_error and is_current and connection_id is not null")
    revenue = F.round(F.coalesce("power_kw", F.lit(0)).cast("decimal(24,6)") * F.lit(energy_rate).cast("decimal(10,4)"), 2)
    zones = ev.groupBy(*ZONE_KEY).agg(F.count("*").alias("connectors"), F.sum(revenue).cast("double").alias("revenue_exposed"))
    return onsets.join(zones, ZONE_KEY, "left").fillna(0, ["connectors", "revenue_exposed"])


def stream_severe_weather(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, ev: DataFrame, files_per_batch: int = 8,
                          timeout_s: float | None = None) -> DataFrame:
    """Process newly landed weather files and return all alerts so far.

    The state keeps one row for each zone and time of reading, so an alert depends neither on
    how files are batched nor on a stop between batches, and a late file can still correct it.
    """
    prepare(spark)
    order = [F.col("file_path").desc(), F.col("line_no").desc()]
    state = NewestRows(spark, state_dir, lambda records: weather_rows(records).where("ingested_at is not null"), READING_KEY, order, WEATHER_STATE_COLS)
    run_stream(spark, source_dir, checkpoint, state, files_per_batch, timeout_s)
    return with_exposure(severe_onsets(state.current()), ev)
