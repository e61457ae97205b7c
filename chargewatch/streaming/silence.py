"""Alerts when a connector is absent from the feed for longer than ever before.

One small state for each connector says when it was last seen, its longest absence and how many
there were. Each batch of landed files takes the states of the last one further, all connectors
in one join, and raises an alert for every silence that has outlasted its limit by then, so not
only when the connector returns. States and alerts of a batch are written together as one part
of a table. A repeated batch replaces its own part: a stopped run loses and repeats no alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.config import DEFAULT_RUN_TS, utc
from chargewatch.operators.flatten import station_rows
from chargewatch.plans.silver import STATION_KEY
from chargewatch.session import path_exists, prepare
from chargewatch.sources import bronze
from chargewatch.streaming.silver_stream import LINES_DDL

#: A connector has a limit only after so many absences.
LEAST_INTERVALS = 3
#: Files that landed within this time of each other may come in any order.
DELAY = dt.timedelta(seconds=1)

_STATE = ["last_seen", "longest", "intervals", "alerted"]
#: Times are microseconds; ``alerts`` are those that the batch raised.
STATES_DDL = "station_id long, connection_id long, last_seen long, longest long, intervals long, alerted boolean, alerts array<struct<last_seen: long, alert_at: long>>"
_ALERTS = pa.list_(pa.struct([("last_seen", pa.int64()), ("alert_at", pa.int64())]))
_STATES = pa.schema([*((name, pa.int64()) for name in (*STATION_KEY, *_STATE[:3])), ("alerted", pa.bool_()), ("alerts", _ALERTS)])


def followed(times: list[int], state: tuple | None, least_intervals: int) -> tuple[tuple, list[tuple[int, int]]]:
    """The state after sightings at ``times``, and the silences that had outlasted their limit.

    Times are microseconds. Sightings no later than the last one change nothing.
    """
    alerts = []
    for time in sorted(set(times)):
        if state is None:
            state = (time, 0, 0, False)
        last, longest, intervals, alerted = state
        if time <= last:
            continue
        if intervals >= least_intervals and time - last > longest and not alerted:
            alerts.append((last, last + longest))
        state = (time, max(longest, time - last), intervals + 1, False)
    return state, alerts


def overdue(clock: Column, least_intervals: int = LEAST_INTERVALS) -> Column:
    """True for a state whose silence has outlasted its limit at ``clock``, without an alert so far."""
    return (F.col("intervals") >= least_intervals) & ~F.col("alerted") & (F.col("last_seen") + F.col("longest") < clock)


def alert() -> Column:
    """The alert on the present silence of a state."""
    return F.struct("last_seen", (F.col("last_seen") + F.col("longest")).alias("alert_at"))


def next_states(states: DataFrame, seen: DataFrame, clock: Column, least_intervals: int = LEAST_INTERVALS) -> DataFrame:
    """The states at ``clock``, after the sightings (station_id, connection_id, micros) in ``seen``."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for station, connector, times, *known in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                state, alerts = followed(times or [], None if known[0] is None else tuple(known), least_intervals)
                rows.append((station, connector, *state, [{"last_seen": last, "alert_at": at} for last, at in alerts]))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_STATES)
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _STATES, strict=True)], schema=_STATES)

    times = seen.where("micros is not null").groupBy(*STATION_KEY).agg(F.collect_set("micros").alias("times"))
    rows = times.join(states.select(*STATION_KEY, *_STATE), STATION_KEY, "full").select(*STATION_KEY, "times", *_STATE).mapInArrow(follow, STATES_DDL)
    due = F.coalesce(overdue(clock, least_intervals), F.lit(False))
    return rows.select(*STATION_KEY, *_STATE[:3], (F.col("alerted") | due).alias("alerted"), F.when(due, F.concat("alerts", F.array(alert()))).otherwise(F.col("alerts")).alias("alerts"))


def stream_silent_connectors(spark: SparkSession, source_dir: str, work_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, files_per_batch: int | None = 8, least_intervals: int = LEAST_INTERVALS) -> DataFrame:
    """Process newly landed station files and return all alerts due before ``run_ts``.

    ``source_dir`` holds files that landed before ``run_ts``. Those of one batch may come in any
    order, and batches follow the order of landing; without ``files_per_batch`` all new files are
    one batch. ``work_dir`` keeps the states, the alerts and the checkpoint between runs.
    """
    prepare(spark)
    table = f"{work_dir}/states"

    def add(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        clock = F.lit(newest).cast("long") - DELAY // dt.timedelta(microseconds=1)
        # dealt out before they are parsed; otherwise one task would parse a whole landed file
        rows = station_rows(bronze.records(batch.repartition("file_path", "line_no"))).where("station_id is not null and connection_id is not null")
        before = spark.read.schema(STATES_DDL).parquet(f"{table}/batch={batch_id - 1}") if batch_id else spark.createDataFrame([], STATES_DDL)
        states = next_states(before, rows.select(*STATION_KEY, F.unix_micros("landed_at").alias("micros")), clock, least_intervals)
        states.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    files = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    lines = spark.readStream.schema(LINES_DDL).options(recursiveFileLookup=True, **files).parquet(source_dir)
    lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    states = spark.read.schema(f"{STATES_DDL}, batch long").parquet(table) if path_exists(spark, table) else spark.createDataFrame([], f"{STATES_DDL}, batch long")
    last = states.agg(F.max("batch")).first()[0]
    run = F.unix_micros(F.lit(utc(run_ts)).cast("timestamp"))
    silent = states.where((F.col("batch") == F.lit(last)) & overdue(run, least_intervals)).select(*STATION_KEY, alert().alias("alert"))
    found = states.select(*STATION_KEY, F.explode("alerts").alias("alert")).unionByName(silent)
    return found.select(*STATION_KEY, *(F.timestamp_micros(f"alert.{name}").alias(name) for name in ("last_seen", "alert_at")))
