"""Reports over the risk fact and the dimensions.

Each report is a pure transform of the risk fact (or a dimension) plus a
job function ``name(spark, tables_dir)`` that reads the landing tables and
runs it. Money is summed as exact decimals; integer means are rounded half
up in integer arithmetic, so neither depends on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.config import DEFAULT_RUN_TS, GUIDE_TIERS, RunConfig, ScoringTiers, utc
from chargewatch.functions import columns as C
from chargewatch.plans import gold
from chargewatch.sources.tables import read_table


def _fct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.risk_fact(spark, tables_dir)


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based ``rank``.

    The limit runs as a distributed top-k (each partition keeps ``n``), so
    the single-partition numbering only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ------------------------------------------------------------ risk by band

def revenue_by_band(fct: DataFrame) -> DataFrame:
    return fct.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("stations"), C.mean_half_up("risk_score").alias("avg_risk_score"),
        C.sum_cents("est_revenue_at_risk").alias("total_revenue_at_risk")).orderBy(F.desc("avg_risk_score"))


def risk_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue at risk per risk band, with connector counts and mean score."""
    return revenue_by_band(_fct(spark, tables_dir))


# ------------------------------------------------------- risk by condition

def risk_per_condition(fct: DataFrame) -> DataFrame:
    return fct.groupBy("condition").agg(
        F.count(F.lit(1)).alias("station_connections"), C.mean_half_up("risk_score").alias("avg_risk_score"),
        C.mean_half_up("temperature_f").alias("avg_temp_f"), C.mean_half_up("wind_speed").alias("avg_wind_speed")).orderBy(F.desc("avg_risk_score"))


def risk_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk and weather averages per weather condition."""
    return risk_per_condition(_fct(spark, tables_dir))


# ---------------------------------------------------------- revenue totals

def headline_totals(fct: DataFrame) -> DataFrame:
    return fct.agg(
        F.round(F.sum(C.cents("est_revenue_at_risk")), 2).cast("double").alias("total_revenue_at_risk"),
        F.count(F.lit(1)).alias("total_station_connections"),
        F.count_if(C.offline()).alias("offline_connections"),
    )


def revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals: revenue at risk, scored connectors, offline connectors."""
    return headline_totals(_fct(spark, tables_dir))


# --------------------------------------------------------------- dashboard

def _with_conditions(fct: DataFrame, conditions: Sequence[str] | None) -> DataFrame:
    return fct.where(F.col("condition").isin(*conditions)) if conditions else fct


def revenue_card(fct: DataFrame, conditions: Sequence[str] | None = None) -> DataFrame:
    return _with_conditions(fct, conditions).agg(
        C.sum_cents("est_revenue_at_risk").alias("total_revenue_at_risk"),
        F.count(F.lit(1)).alias("connections"),
    )


def dashboard_revenue(spark: SparkSession, tables_dir: str, conditions: Sequence[str] | None = None) -> DataFrame:
    """Dashboard card: total revenue at risk under an optional condition filter."""
    return revenue_card(_fct(spark, tables_dir), conditions)


def risk_by_condition_card(fct: DataFrame, conditions: Sequence[str] | None = None) -> DataFrame:
    return _with_conditions(fct, conditions).groupBy("condition").agg(
        F.avg("risk_score").alias("avg_risk_score"), F.count(F.lit(1)).alias("connections"))


def dashboard_risk_by_condition(spark: SparkSession, tables_dir: str,
                                conditions: Sequence[str] | None = None) -> DataFrame:
    """Dashboard card: unrounded mean risk score per condition."""
    return risk_by_condition_card(_fct(spark, tables_dir), conditions)


def priority_list(fct: DataFrame, conditions: Sequence[str] | None = None) -> DataFrame:
    cols = ["station_id", "connection_id", "title", "town", "state_or_province", "condition", "temperature_f",
            "wind_speed", "risk_score", "risk_band", "est_revenue_at_risk"]
    return _with_conditions(fct, conditions).select(*cols).orderBy(
        F.col("risk_score").desc(), F.col("station_id").asc_nulls_last(), F.col("connection_id").asc_nulls_last())


def maintenance_priority(spark: SparkSession, tables_dir: str, conditions: Sequence[str] | None = None) -> DataFrame:
    """All scored connectors by risk with weather context, optionally by condition."""
    return priority_list(_fct(spark, tables_dir), conditions)


# ------------------------------------------------------------------ top-k

def highest_risk(fct: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("risk_score").desc(), F.col("station_id").asc_nulls_last(), F.col("connection_id").asc_nulls_last()]
    cols = ["station_id", "connection_id", "title", "town", "state_or_province", "condition", "temperature_f",
            "wind_speed", "risk_score", "risk_band", "est_revenue_at_risk"]
    return _ranked(fct.select(*cols), order, n).select(F.col("rank").cast("int"), *cols)


def top_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-scoring connector rows."""
    return highest_risk(_fct(spark, tables_dir))


def offline_by_revenue(fct: DataFrame) -> DataFrame:
    cols = ["station_id", "connection_id", "title", "town", "state_or_province", "power_kw", "condition",
            "risk_score", "est_revenue_at_risk"]
    return fct.where(C.offline()).select(*cols).orderBy(F.col("est_revenue_at_risk").desc())


def offline_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline or unknown connectors by revenue at risk, highest first."""
    return offline_by_revenue(_fct(spark, tables_dir))


# ---------------------------------------------------------------- by group

def reliability_by_operator(fct: DataFrame) -> DataFrame:
    agg = fct.groupBy("operator_name").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(C.offline()).alias("offline"),
        F.avg("risk_score").alias("avg_risk_score"),
        C.sum_cents("est_revenue_at_risk").alias("total_revenue_at_risk"),
    )
    return agg.select("operator_name", "connections", "offline",
                      (F.col("offline") / F.col("connections")).alias("offline_share"),
                      "avg_risk_score", "total_revenue_at_risk")


def operator_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator: connectors, share offline, mean risk and revenue at risk."""
    return reliability_by_operator(_fct(spark, tables_dir))


def risk_by_zone(fct: DataFrame, dim_weather: DataFrame) -> DataFrame:
    agg = fct.groupBy("weather_zone_id").agg(
        F.min("lat_round").alias("lat_round"),
        F.min("lon_round").alias("lon_round"),
        F.count(F.lit(1)).alias("connections"),
        F.countDistinct("station_id").alias("stations"),
        F.count_if(C.offline()).alias("offline"),
        F.avg("risk_score").alias("avg_risk_score"),
        C.sum_cents("est_revenue_at_risk").alias("total_revenue_at_risk"),
    )
    cond = dim_weather.select(F.col("weather_zone_id").alias("_zid"), "condition")
    return agg.join(cond, agg["weather_zone_id"] == cond["_zid"], "left").drop("_zid")


def zone_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather zone: connectors, stations, offline, mean risk, revenue, condition."""
    weather = read_table(spark, tables_dir, "weather")
    return risk_by_zone(_fct(spark, tables_dir), gold.weather_dimension(weather))


def regional_rollup(fct: DataFrame) -> DataFrame:
    keys = ["country_iso_code", "state_or_province", "town"]
    agg = fct.rollup(*keys).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("connections"),
        F.count_if(C.offline()).alias("offline"),
        C.sum_cents("est_revenue_at_risk").alias("total_revenue_at_risk"),
    )
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), *keys, "connections", "offline", "total_revenue_at_risk")


def revenue_rollup_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at risk and counts by country, state and town with subtotals."""
    return regional_rollup(_fct(spark, tables_dir))


def bands_per_operator(fct: DataFrame) -> DataFrame:
    """One column per band by conditional counts, so no pivot-value scan is needed."""
    return fct.groupBy("operator_name").agg(
        F.count_if(F.col("risk_band") == "High").alias("high"),
        F.count_if(F.col("risk_band") == "Medium").alias("medium"),
        F.count_if(F.col("risk_band") == "Low").alias("low"),
        F.count(F.lit(1)).alias("total"),
    )


def band_by_operator_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connector counts per operator in each risk band."""
    return bands_per_operator(_fct(spark, tables_dir))


def rescore(fct: DataFrame, tiers: ScoringTiers = GUIDE_TIERS) -> DataFrame:
    """Recompute score and band under other tiers, keeping the default ones."""
    parts = [C.weather_points(F.col("condition"), tiers), C.temp_points(F.col("temperature_f"), tiers),
             C.wind_points(F.col("wind_speed"), tiers), C.power_points(F.col("power_kw"), tiers)]
    score = C.capped_score(parts, tiers)
    return fct.select("station_id", "connection_id", "risk_score", "risk_band",
                      score.alias("guide_score"), C.band(score, tiers).alias("guide_band"))


def risk_rescore_guide_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every connector rescored under the guide's alternative tiers."""
    return rescore(_fct(spark, tables_dir))


def bands_outside_list(fct: DataFrame) -> DataFrame:
    bad = F.col("risk_band").isNotNull() & ~F.col("risk_band").isin(*schemas.RISK_BANDS)
    return fct.where(bad).groupBy("risk_band").agg(F.count(F.lit(1)).alias("row_count"))


def risk_band_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk band values outside High, Medium and Low."""
    return bands_outside_list(_fct(spark, tables_dir))


# ------------------------------------------------------------------- zones

def connectors_without_weather(stg_ev: DataFrame, weather: DataFrame) -> DataFrame:
    zones = weather.select("lat_round", "lon_round")
    missing = stg_ev.join(zones, ["lat_round", "lon_round"], "left_anti")
    return missing.select("station_id", "connection_id", "lat_round", "lon_round",
                          C.zone_id().alias("weather_zone_id"), "town")


def unzoned_connectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean connectors whose zone has no weather reading."""
    ev, weather = read_table(spark, tables_dir, "ev_stations"), read_table(spark, tables_dir, "weather")
    return connectors_without_weather(gold.staging_stations(ev), weather)


def coverage(dim_weather: DataFrame) -> DataFrame:
    return dim_weather.select("weather_zone_id", "lat_round", "lon_round", "condition", "temperature_f",
                              "wind_speed", "humidity").orderBy("lat_round", "lon_round")


def zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather zone with its current conditions, in coordinate order."""
    return coverage(gold.weather_dimension(read_table(spark, tables_dir, "weather")))


def stale_zones(dim_weather: DataFrame, run_ts: dt.datetime, max_age_hours: float) -> DataFrame:
    ts = C.iso_instant("ingested_at")
    run = F.lit(utc(run_ts)).cast("timestamp")
    age = (F.unix_micros(run) - F.unix_micros(F.col("ingested_at"))) / F.lit(3.6e9)
    out = dim_weather.select("weather_zone_id", "lat_round", "lon_round", ts.alias("ingested_at"))
    out = out.withColumn("age_hours", age)
    return out.where(F.col("ingested_at").isNull() | (F.col("age_hours") > F.lit(float(max_age_hours))))


def stale_weather_zones(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                        max_age_hours: float = 24.0) -> DataFrame:
    """Zones whose current reading is older than the freshness limit."""
    dim = gold.weather_dimension(read_table(spark, tables_dir, "weather"))
    return stale_zones(dim, run_ts, max_age_hours)


def lookup_zones(ev: DataFrame) -> DataFrame:
    """Sorted distinct zones of all station rows, flagged rows included."""
    has_keys = F.col("lat_round").isNotNull() & F.col("lon_round").isNotNull()
    lat = F.when(has_keys, F.col("lat_round") + F.lit(0.0)).otherwise(C.geo_zone("latitude"))
    lon = F.when(has_keys, F.col("lon_round") + F.lit(0.0)).otherwise(C.geo_zone("longitude"))
    zones = ev.select(lat.alias("lat_round"), lon.alias("lon_round")).dropna()
    return zones.distinct().orderBy("lat_round", "lon_round")


DISTINCT_ZONES_SQL = """
SELECT DISTINCT
  CASE WHEN lat_round IS NOT NULL AND lon_round IS NOT NULL THEN lat_round + 0.0 ELSE round_even(latitude * 10, 0) / 10 + 0.0 END AS lat_round,
  CASE WHEN lat_round IS NOT NULL AND lon_round IS NOT NULL THEN lon_round + 0.0 ELSE round_even(longitude * 10, 0) / 10 + 0.0 END AS lon_round
FROM ev_stations
WHERE (lat_round IS NOT NULL AND lon_round IS NOT NULL) OR (latitude IS NOT NULL AND longitude IS NOT NULL)
ORDER BY lat_round, lon_round"""


def distinct_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct weather zones of every station row, for the weather lookup."""
    return lookup_zones(read_table(spark, tables_dir, "ev_stations"))


# --------------------------------------------------------- landing quality

def impossible_coordinates(ev: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    bad = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | F.isnan(lat) | F.isnan(lon)
    return ev.where(F.coalesce(bad, F.lit(False))).select(
        "station_id", "connection_id", "latitude", "longitude", "data_quality_error")


OUT_OF_RANGE_COORDINATES_SQL = """
SELECT station_id, connection_id, latitude, longitude, data_quality_error FROM ev_stations
WHERE coalesce(latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
               OR isnan(latitude) OR isnan(longitude), false)"""


def out_of_range_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rows whose coordinates are present but impossible."""
    return impossible_coordinates(read_table(spark, tables_dir, "ev_stations"))


def most_repeated(df: DataFrame, keys: list[str], n: int = 10, nulls_first: bool = True) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    order = [F.col("row_count").desc()] + [
        (F.col(k).asc_nulls_first() if nulls_first else F.col(k).asc_nulls_last()) for k in keys]
    return counts.orderBy(*order).limit(n)


DUPLICATE_ZONE_KEYS_SQL = """
SELECT lat_round, lon_round, count(*)::BIGINT AS row_count FROM weather GROUP BY lat_round, lon_round
HAVING count(*) > 1 ORDER BY row_count DESC, lat_round ASC NULLS FIRST, lon_round ASC NULLS FIRST LIMIT 10"""


def duplicate_zone_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated zone keys of the weather landing table."""
    return most_repeated(read_table(spark, tables_dir, "weather"), ["lat_round", "lon_round"])


DUPLICATE_CONNECTOR_KEYS_SQL = """
SELECT station_id, connection_id, count(*)::BIGINT AS row_count FROM ev_stations GROUP BY station_id, connection_id
HAVING count(*) > 1 ORDER BY row_count DESC, station_id ASC NULLS FIRST, connection_id ASC NULLS FIRST LIMIT 10"""


def duplicate_connector_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated station-connector keys of the station landing table."""
    return most_repeated(read_table(spark, tables_dir, "ev_stations"), ["station_id", "connection_id"])


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column in one pass, one row per column."""
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(names))
    long = wide.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, null_count)", "_rows AS row_count")
    return long.select("column_name", "null_count", "row_count",
                       (F.col("null_count") / F.col("row_count")).alias("null_share"))


def null_counts_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every column of the station landing table."""
    return null_profile(read_table(spark, tables_dir, "ev_stations"))


def repeated_dimension_keys(dim_station: DataFrame, dim_weather: DataFrame) -> DataFrame:
    def repeated(df: DataFrame, model: str, key: str) -> DataFrame:
        g = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        return g.where(F.col("occurrences") > 1).select(
            F.lit(model).alias("model"), F.col(key).cast("string").alias("key_value"), "occurrences")
    return repeated(dim_station, "dim_station", "station_id").unionByName(
        repeated(dim_weather, "dim_weather", "weather_zone_id"))


def unique_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension key values that occur more than once."""
    ev, weather = read_table(spark, tables_dir, "ev_stations"), read_table(spark, tables_dir, "weather")
    return repeated_dimension_keys(gold.station_dimension(gold.staging_stations(ev)), gold.weather_dimension(weather))


# ---------------------------------------------------------------- sketches

def power_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of power per level with a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries after the shuffle; the rank error is at most
    ``n / accuracy``, and every answer is a value of the group.
    """
    rows = ev.where(F.col("power_kw").isNotNull() & ~F.isnan("power_kw"))
    q = F.percentile_approx("power_kw", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("level_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("level_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of connector power per charging level."""
    return power_quantiles(read_table(spark, tables_dir, "ev_stations"))


# ------------------------------------------------------------ layer counts

def layer_row_counts(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Row counts of both landing tables and the four Gold tables after a build.

    The history count is the stored rows plus the run's rows when the run is
    newer than the stored maximum, so nothing is written to count it.
    """
    ev, weather = read_table(spark, tables_dir, "ev_stations"), read_table(spark, tables_dir, "weather")
    history = gold.history_rows(read_table(spark, tables_dir, "fact_station_status"))
    cfg = RunConfig(run_ts=utc(run_ts))
    stg = gold.staging_stations(ev)
    fct = gold.score_connectors(stg, gold.staging_weather(weather), cfg)

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    hist = history.agg(F.count(F.lit(1)).alias("h"), F.max("scored_at").alias("m"))
    fct_n = fct.agg(F.count(F.lit(1)).alias("f"))
    run = F.lit(utc(run_ts)).cast("timestamp")
    after = hist.crossJoin(fct_n).select(
        F.lit("fact_station_status").alias("table_name"),
        (F.col("h") + F.when(F.col("m").isNull() | (run > F.col("m")), F.col("f")).otherwise(0)).alias("row_count"))
    parts = [n(ev, "ev_stations"), n(weather, "weather"), n(gold.station_dimension(stg), "dim_station"),
             n(gold.weather_dimension(weather), "dim_weather"), n(fct, "fct_risk"), after]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
