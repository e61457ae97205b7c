"""Landed files against what the ingestion runs reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.session import prepare
from chargewatch.sources import bronze
from chargewatch.sources.feeds import LANDING_STATUSES
from chargewatch.sources.tables import read_table


def reconcile(lines: DataFrame, log: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each logged or landed file with the outcome, and one for each run that logged none."""
    found = bronze.scan_audit(lines).select("file_path", F.col("records").alias("found"))
    runs = runs.select("run_id", F.col("status").alias("run_status"))
    files = log.select("file_path", "run_id", F.col("records_landed").alias("records_logged"), F.lit(True).alias("logged")).join(found, "file_path", "full")
    outcome = (F.when(F.col("logged").isNull(), "unlogged").when(F.col("found").isNull(), "missing").when(F.col("records_logged").isNull(), "uncounted")
               .when(F.col("found") < F.col("records_logged"), "short").when(F.col("found") > F.col("records_logged"), "over").otherwise("match"))
    files = files.join(runs, "run_id", "left").select(
        "file_path", "run_id", "run_status", "records_logged", F.coalesce("found", F.lit(0)).cast("long").alias("records_found"), outcome.alias("outcome"))
    silent = runs.where(F.col("run_status").isin(*LANDING_STATUSES)).join(log, "run_id", "left_anti")
    nothing = F.lit(None).cast("long")
    return files.unionByName(silent.select(F.lit(None).cast("string").alias("file_path"), "run_id", "run_status", nothing.alias("records_logged"),
                                           nothing.alias("records_found"), F.lit("no log").alias("outcome")))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find lost, doubled and unlogged files of both feeds."""
    prepare(spark)
    lines = read_table(spark, tables_dir, "station_lines").unionByName(read_table(spark, tables_dir, "weather_lines"))
    return reconcile(lines, read_table(spark, tables_dir, "landing_log"), read_table(spark, tables_dir, "ingest_runs"))
