"""Keep the Silver snapshots current from newly landed files only.

A Structured Streaming file source picks up each landed file once, in any folder below the
source folder (landings are dated subfolders); its checkpoint records progress, so a restart
resumes without loss or double counting. ``foreachBatch`` flattens each micro-batch by the
batch rules and appends the newest row of each key in it to one table, so a batch costs what
it changes. Reading takes the newest row of each key. A replayed batch replaces its own part
of the table, and because the newest-row rule is a total order, neither replays nor batch
boundaries change the result.

The table keeps the tie-break columns (landed_at, file_path, line_no, element_index); the
published snapshot drops them and is stamped with the run time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.config import DEFAULT_RUN_TS, utc
from chargewatch.operators.dedup import latest_per_key
from chargewatch.operators.flatten import station_rows, weather_rows
from chargewatch.plans import silver
from chargewatch.session import path_exists, prepare
from chargewatch.sources import bronze

log = logging.getLogger(__name__)

LINES_DDL = "file_path string, line_no int, landed_at timestamp, line string"
STATION_STATE_COLS = [c for c in schemas.EV_NAMES if c not in ("valid_from", "valid_to", "is_current")] + [
    "landed_at", "file_path", "line_no", "element_index"]
WEATHER_STATE_COLS = [c for c in schemas.WEATHER_NAMES if c != "processed_at"] + ["landed_at", "file_path", "line_no"]


class NewestRows:
    """A table of flattened rows, written batch by batch, of which the newest per key count."""

    def __init__(self, spark: SparkSession, path: str, flatten: Callable[[DataFrame], DataFrame], keys: list[str], order: list[Column], columns: list[str]):
        self.spark, self.path, self.flatten, self.keys, self.order, self.columns = spark, path, flatten, keys, order, columns

    def _newest(self, lines: DataFrame) -> DataFrame:
        rows = self.flatten(bronze.records(lines.select(*bronze.LINE_COLUMNS))).select(*self.columns)
        return latest_per_key(rows, self.keys, self.order)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Write the newest rows of a micro-batch of lines as the partition of that batch.

        Lines are dealt out before they are parsed; otherwise one task would parse a whole landed file.
        """
        rows = self._newest(batch.repartition("file_path", "line_no")).withColumn("batch", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path)
        log.info("added batch %d to %s", batch_id, self.path)

    def current(self) -> DataFrame:
        """The newest row of each key over all batches; none before the first."""
        nothing = self._newest(self.spark.createDataFrame([], LINES_DDL))
        if not path_exists(self.spark, self.path):
            return nothing
        return latest_per_key(self.spark.read.schema(nothing.schema).parquet(self.path).select(*self.columns), self.keys, self.order)


def run_stream(spark: SparkSession, source_dir: str, checkpoint: str, rows: NewestRows, files_per_batch: int,
               timeout_s: float | None) -> None:
    """Add the lines of all files that are new since the last run."""
    stream = (spark.readStream.schema(LINES_DDL).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    query = (stream.writeStream.foreachBatch(rows.add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time; rerun to resume from the checkpoint")


def stream_station_silver(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                          run_ts: dt.datetime = DEFAULT_RUN_TS, files_per_batch: int = 8,
                          timeout_s: float | None = None) -> DataFrame:
    """Process newly landed station files into Silver; return the current snapshot."""
    prepare(spark)
    rows = NewestRows(spark, state_dir, station_rows, silver.STATION_KEY, silver.station_order(), STATION_STATE_COLS)
    run_stream(spark, source_dir, checkpoint, rows, files_per_batch, timeout_s)
    stamped = rows.current().withColumns({"valid_from": F.lit(utc(run_ts)).cast("timestamp"),
                                 "valid_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True)})
    return stamped.select(*schemas.EV_NAMES)


def stream_weather_silver(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                          run_ts: dt.datetime = DEFAULT_RUN_TS, files_per_batch: int = 8,
                          timeout_s: float | None = None) -> DataFrame:
    """Process newly landed weather files into Silver; return the current snapshot."""
    prepare(spark)
    rows = NewestRows(spark, state_dir, weather_rows, silver.ZONE_KEY, silver.weather_order(), WEATHER_STATE_COLS)
    run_stream(spark, source_dir, checkpoint, rows, files_per_batch, timeout_s)
    return rows.current().withColumn("processed_at", F.lit(utc(run_ts)).cast("timestamp")).select(*schemas.WEATHER_NAMES)
