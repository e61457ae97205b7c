"""The 25 declared data-quality checks over the published Gold models.

not_null counts null values; unique counts rows whose non-null value occurs
more than once; accepted_values counts rows with a non-null value outside
the list. Each model is scanned once for all of its checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.config import DEFAULT_RUN_TS, RunConfig, utc
from chargewatch.plans.gold import GoldBuild
from chargewatch.session import prepare, work_dir
from chargewatch.sources.tables import read_table, table_path

NOT_NULL = {
    "stg_ev": ["station_id", "latitude", "longitude", "lat_round", "lon_round"],
    "stg_weather": ["lat_round", "lon_round", "temperature_f", "condition"],
    "dim_station": ["station_id", "latitude", "longitude"],
    "dim_weather": ["weather_zone_id", "temperature_f", "condition"],
    "fct_risk": ["station_id", "risk_score", "risk_band", "est_revenue_at_risk"],
    "fact_station_status": ["station_id", "risk_score", "scored_at"],
}
UNIQUE = {"dim_station": ["station_id"], "dim_weather": ["weather_zone_id"]}
ACCEPTED = {"fct_risk": {"risk_band": list(schemas.RISK_BANDS)}}

RESULT_DDL = "model string, column_name string, check string, failures bigint, passed boolean"


def model_checks(model: str, df: DataFrame) -> DataFrame:
    """Failures of every not_null and accepted_values check of one model, in one pass."""
    aggs, labels = [], []
    for c in NOT_NULL.get(model, []):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_{len(aggs)}"))
        labels.append((c, "not_null"))
    for c, values in ACCEPTED.get(model, {}).items():
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"_{len(aggs)}"))
        labels.append((c, "accepted_values"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', '{k}', _{i}" for i, (c, k) in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {pairs}) AS (column_name, check, failures)").select(
        F.lit(model).alias("model"), "column_name", "check", "failures")


def unique_check(model: str, df: DataFrame, column: str) -> DataFrame:
    dup = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("check"), "failures")


def run_checks(models: dict[str, DataFrame]) -> DataFrame:
    """All declared checks over ``models`` as (model, column, check, failures, passed)."""
    parts = [model_checks(m, models[m]) for m in NOT_NULL]
    parts += [unique_check(m, models[m], c) for m, cols in UNIQUE.items() for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


class ChecksFailed(RuntimeError):
    """Raised after publishing when a declared check fails."""


def raise_on_failure(results: DataFrame) -> None:
    """Fail the run when any check failed; published models stay published."""
    failed = results.where(~F.col("passed")).select("model", "column_name", "check", "failures").collect()
    if failed:
        raise ChecksFailed("; ".join(f"{r.model}.{r.column_name} {r.check}: {r.failures}" for r in failed))


def gold_checks_run(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    out_dir: str | None = None, fail_on_checks: bool = False) -> DataFrame:
    """Build the Gold models, then run the 25 declared checks over them.

    The results are stored first; with ``fail_on_checks`` a failed check then fails the run.
    """
    prepare(spark)
    ev, weather = read_table(spark, tables_dir, "ev_stations"), read_table(spark, tables_dir, "weather")
    out = out_dir or work_dir(spark, "gold")
    build = GoldBuild(spark, ev, weather, out, RunConfig(run_ts=utc(run_ts)),
                      history_base=table_path(tables_dir, "fact_station_status"))
    build.build()
    run_checks(build.models()).write.mode("overwrite").parquet(f"{out}/check_results")
    results = spark.read.parquet(f"{out}/check_results")
    if fail_on_checks:
        raise_on_failure(results)
    return results
