"""Analytics over the append-only connector status history.

The history can hold exact duplicate rows (a run that joined doubly loaded
inputs writes them twice); most analyses count such rows once, by a
distinct over all columns, which Spark aggregates partially on the map side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.functions import columns as C
from chargewatch.plans.gold import history_rows
from chargewatch.sources.tables import read_table

def band_rank() -> Column:
    """High over Medium over Low; unknown bands rank lowest."""
    b = F.col("risk_band")
    return F.when(b == "High", 3).when(b == "Medium", 2).when(b == "Low", 1).otherwise(0)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_rows(read_table(spark, tables_dir, "fact_station_status"))


def distinct_history(history: DataFrame) -> DataFrame:
    """Exact duplicate rows counted once."""
    return history.select(*schemas.HISTORY_NAMES).distinct()


# ----------------------------------------------------------- per condition

def outage_rate_by_condition(history: DataFrame) -> DataFrame:
    agg = distinct_history(history).groupBy("condition").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(C.offline()).alias("offline"),
        F.avg("est_revenue_at_risk").alias("avg_revenue_at_risk"),
        F.avg("temperature_f").alias("avg_temperature_f"),
        F.avg("wind_speed").alias("avg_wind_speed"),
    )
    return agg.select("condition", "connections", "offline",
                      (F.col("offline") / F.col("connections")).alias("offline_rate"),
                      "avg_revenue_at_risk", "avg_temperature_f", "avg_wind_speed")


WEATHER_OUTAGE_CORRELATION_SQL = """
SELECT condition, count(*)::BIGINT AS connections,
       count(*) FILTER (WHERE is_operational IS NOT TRUE)::BIGINT AS offline,
       (count(*) FILTER (WHERE is_operational IS NOT TRUE))::DOUBLE / count(*) AS offline_rate,
       avg(est_revenue_at_risk) AS avg_revenue_at_risk, avg(temperature_f) AS avg_temperature_f,
       avg(wind_speed) AS avg_wind_speed
FROM (SELECT DISTINCT * FROM fact_station_status) GROUP BY condition"""


def weather_outage_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rate and revenue at risk by weather condition over the whole history."""
    return outage_rate_by_condition(_history(spark, tables_dir))


# ------------------------------------------------------------------ per run

def duplicate_rows_per_run(history: DataFrame) -> DataFrame:
    rows = history.select(*schemas.HISTORY_NAMES)
    per_row = rows.groupBy(*schemas.HISTORY_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("scored_at", "station_id", "connection_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_run = per_key.groupBy("scored_at").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"))
    return per_run.select("scored_at", "rows", "distinct_rows", "distinct_keys",
                          (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


HISTORY_DUPLICATE_RUNS_SQL = """
SELECT a.scored_at, a.rows, b.distinct_rows, c.distinct_keys, a.rows - b.distinct_rows AS duplicate_rows
FROM (SELECT scored_at, count(*)::BIGINT AS rows FROM fact_station_status GROUP BY scored_at) a
JOIN (SELECT scored_at, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM fact_station_status) GROUP BY scored_at) b USING (scored_at)
JOIN (SELECT scored_at, count(*)::BIGINT AS distinct_keys FROM (SELECT DISTINCT scored_at, station_id, connection_id FROM fact_station_status) GROUP BY scored_at) c USING (scored_at)"""


def history_duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring run: rows, distinct rows, distinct keys and fan-out duplicates."""
    return duplicate_rows_per_run(_history(spark, tables_dir))


def trend_per_run(history: DataFrame) -> DataFrame:
    agg = distinct_history(history).groupBy("scored_at").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(C.offline()).alias("offline_connections"),
        C.sum_cents("est_revenue_at_risk").alias("total_revenue_at_risk"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count_if(F.col("risk_band") == "High").alias("high_band"),
    )
    return agg.orderBy("scored_at")


REVENUE_AT_RISK_TREND_SQL = """
SELECT scored_at, count(*)::BIGINT AS connections,
       count(*) FILTER (WHERE is_operational IS NOT TRUE)::BIGINT AS offline_connections,
       sum(CAST(est_revenue_at_risk AS DECIMAL(38,2)))::DOUBLE AS total_revenue_at_risk,
       avg(risk_score) AS avg_risk_score, count(*) FILTER (WHERE risk_band = 'High')::BIGINT AS high_band
FROM (SELECT DISTINCT * FROM fact_station_status) GROUP BY scored_at ORDER BY scored_at"""


def revenue_at_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at risk, offline connectors and mean risk per scoring run."""
    return trend_per_run(_history(spark, tables_dir))


def uptime_by_zone(history: DataFrame) -> DataFrame:
    rows = history.where(F.col("connection_id").isNotNull())
    per_connector = rows.groupBy("scored_at", "weather_zone_id", "station_id", "connection_id").agg(
        F.max(F.col("is_operational").eqNullSafe(True)).alias("_up"))
    agg = per_connector.groupBy("scored_at", "weather_zone_id").agg(
        F.count(F.lit(1)).alias("connectors"), F.count_if(F.col("_up")).alias("operational"))
    return agg.select("scored_at", "weather_zone_id", "connectors", "operational",
                      (F.col("operational") / F.col("connectors")).alias("uptime_share"))


CONNECTOR_UPTIME_BY_ZONE_SQL = """
SELECT scored_at, weather_zone_id, count(*)::BIGINT AS connectors,
       count(*) FILTER (WHERE up)::BIGINT AS operational,
       (count(*) FILTER (WHERE up))::DOUBLE / count(*) AS uptime_share
FROM (SELECT scored_at, weather_zone_id, station_id, connection_id, bool_or(is_operational IS TRUE) AS up
      FROM fact_station_status WHERE connection_id IS NOT NULL
      GROUP BY scored_at, weather_zone_id, station_id, connection_id)
GROUP BY scored_at, weather_zone_id"""


def connector_uptime_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of connectors operational per weather zone and scoring run."""
    return uptime_by_zone(_history(spark, tables_dir))


# ------------------------------------------------------------ per connector

def down_intervals(history: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive down runs per connector (gaps and islands)."""
    runs = history.where(F.col("connection_id").isNotNull()).groupBy("station_id", "connection_id", "scored_at").agg(
        F.max(C.offline()).alias("down"), F.max(C.cents("est_revenue_at_risk")).alias("revenue"))
    conn = ["station_id", "connection_id"]
    by_time = Window.partitionBy(*conn).orderBy("scored_at")
    by_state = Window.partitionBy(*conn, "down").orderBy("scored_at")
    islands = runs.withColumn("_island", F.row_number().over(by_time) - F.row_number().over(by_state))
    down = islands.where(F.col("down"))
    return down.groupBy(*conn, "_island").agg(
        F.min("scored_at").alias("started_at"), F.max("scored_at").alias("ended_at"),
        F.count(F.lit(1)).alias("runs"), F.sum("revenue").cast("double").alias("revenue_at_risk"),
    ).drop("_island")


OUTAGE_INTERVALS_SQL = """
WITH runs AS (
  SELECT station_id, connection_id, scored_at, bool_or(is_operational IS NOT TRUE) AS down,
         max(CAST(est_revenue_at_risk AS DECIMAL(38,2))) AS revenue
  FROM fact_station_status WHERE connection_id IS NOT NULL GROUP BY station_id, connection_id, scored_at),
isl AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, connection_id ORDER BY scored_at)
          - row_number() OVER (PARTITION BY station_id, connection_id, down ORDER BY scored_at) AS island
  FROM runs)
SELECT station_id, connection_id, min(scored_at) AS started_at, max(scored_at) AS ended_at,
       count(*)::BIGINT AS runs, sum(revenue)::DOUBLE AS revenue_at_risk
FROM isl WHERE down GROUP BY station_id, connection_id, island"""


def outage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive scoring runs in which a connector was down."""
    return down_intervals(_history(spark, tables_dir))


def band_transitions(history: DataFrame) -> DataFrame:
    rows = distinct_history(history).where(F.col("connection_id").isNotNull())
    per_run = rows.groupBy("station_id", "connection_id", "scored_at").agg(
        F.max_by("risk_band", band_rank()).alias("band"))
    w = Window.partitionBy("station_id", "connection_id").orderBy("scored_at")
    pairs = per_run.select(F.col("band").alias("from_band"), F.lead("band").over(w).alias("to_band"),
                           F.lead("scored_at").over(w).alias("_next"))
    return pairs.where(F.col("_next").isNotNull()).groupBy("from_band", "to_band").agg(
        F.count(F.lit(1)).alias("transitions"))


RISK_BAND_TRANSITIONS_SQL = """
WITH per_run AS (
  SELECT station_id, connection_id, scored_at,
         arg_max(risk_band, CASE risk_band WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END) AS band
  FROM (SELECT DISTINCT * FROM fact_station_status WHERE connection_id IS NOT NULL)
  GROUP BY station_id, connection_id, scored_at),
pairs AS (
  SELECT band AS from_band, lead(band) OVER w AS to_band, lead(scored_at) OVER w AS nxt
  FROM per_run WINDOW w AS (PARTITION BY station_id, connection_id ORDER BY scored_at))
SELECT from_band, to_band, count(*)::BIGINT AS transitions FROM pairs WHERE nxt IS NOT NULL GROUP BY from_band, to_band"""


def risk_band_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often connectors move between risk bands from one run to the next."""
    return band_transitions(_history(spark, tables_dir))


# ---------------------------------------------------------------- listings

def first_rows_by_station(history: DataFrame, n: int = 50) -> DataFrame:
    cols = ["station_id", "connection_id", "scored_at", "risk_score", "risk_band", "condition", "temperature_f",
            "is_operational", "est_revenue_at_risk"]
    order = [F.col("station_id").asc_nulls_last(), F.col("scored_at").desc(), F.col("connection_id").asc_nulls_last()]
    top = history.select(*cols).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


STATION_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY station_id ASC NULLS LAST, scored_at DESC, connection_id ASC NULLS LAST) AS INTEGER) AS rank,
       station_id, connection_id, scored_at, risk_score, risk_band, condition, temperature_f, is_operational, est_revenue_at_risk
FROM fact_station_status ORDER BY rank LIMIT 50"""


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 history rows by station, newest scoring run first."""
    return first_rows_by_station(_history(spark, tables_dir))


def revenue_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate revenue percentiles per band from a mergeable quantile sketch."""
    q = F.percentile_approx("est_revenue_at_risk", [0.5, 0.9, 0.99], accuracy)
    agg = history.groupBy("risk_band").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"),
                                           F.max("est_revenue_at_risk").alias("max_revenue"))
    return agg.select("risk_band", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"), "max_revenue")


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of revenue at risk per risk band over the history."""
    return revenue_quantiles(_history(spark, tables_dir))
