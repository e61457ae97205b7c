"""Revenue at risk over time: what late updates change in past figures, and next week's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.config import DEFAULT_ENERGY_RATE, DEFAULT_RUN_TS, utc
from chargewatch.functions import columns as C
from chargewatch.operators.flatten import station_rows
from chargewatch.plans import silver
from chargewatch.session import stored
from chargewatch.sources import bronze
from chargewatch.sources.tables import read_table

#: Smoothing weights to choose from.
WEIGHTS = [i / 10 for i in range(1, 10)]


def _cents_at_risk(energy_rate: str) -> Column:
    """Hourly revenue at risk of a flattened row as an exact decimal; flagged rows are never scored."""
    priced = C.cents(C.revenue_at_risk(F.col("is_operational"), F.col("power_kw"), energy_rate))
    return F.when(F.col("data_quality_error"), F.lit(0).cast(C.MONEY)).otherwise(priced)


def _by_day(rows: DataFrame, appears: Column, name: str) -> DataFrame:
    """Per connector and day on which rows appear, the revenue of the newest row up to that day."""
    newest = F.max(F.struct("date_last_status_update", "landed_at", "file_path", "line_no", "element_index", "cents"))
    days = rows.groupBy(*silver.STATION_KEY, F.to_date(appears).alias("day")).agg(newest.alias("row"))
    so_far = Window.partitionBy(*silver.STATION_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(*silver.STATION_KEY, "day", F.max("row").over(so_far)["cents"].alias(name))


def restated_days(rows: DataFrame, first_day: dt.date, last_day: dt.date, run_ts: dt.datetime = DEFAULT_RUN_TS, energy_rate: str = DEFAULT_ENERGY_RATE) -> DataFrame:
    """Per day the revenue at risk as reported at its end and as known at ``run_ts``.

    ``rows`` are flattened connector rows. The reported figure rests on rows that had landed by
    then; the restated one on those whose status date lies before the day's end, however late
    they landed. Each connector's revenue is followed once through all days: only the days on
    which it changes are kept, and the changes are added up.
    """
    run = F.lit(utc(run_ts)).cast("timestamp")
    rows = stored(rows.select(*silver.STATION_KEY, "date_last_status_update", "landed_at", "file_path", "line_no", "element_index", _cents_at_risk(energy_rate).alias("cents")), "priced_rows")
    dated = F.col("date_last_status_update").isNotNull()
    reported = _by_day(rows, F.col("landed_at"), "reported")
    restated = _by_day(rows.where(~dated | (F.col("landed_at") < run)), F.coalesce("date_last_status_update", "landed_at"), "restated")
    days = reported.unionByName(restated, allowMissingColumns=True).groupBy(*silver.STATION_KEY, "day").agg(F.max("reported").alias("reported"), F.max("restated").alias("restated"))
    order = Window.partitionBy(*silver.STATION_KEY).orderBy("day")
    known = lambda name: F.coalesce(F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0).cast(C.MONEY))
    days = days.select(*silver.STATION_KEY, "day", known("reported").alias("reported"), known("restated").alias("restated"))
    days = days.withColumn("differs", (F.col("reported") != F.col("restated")).cast("long"))
    change = lambda name: (F.col(name) - F.coalesce(F.lag(name).over(order), F.lit(0))).alias(name)
    names = ["reported", "restated", "differs"]
    changes = days.select("day", *map(change, names)).groupBy(F.greatest("day", F.lit(first_day)).alias("day")).agg(*(F.sum(name).alias(name) for name in names))
    calendar = rows.sparkSession.range((last_day - first_day).days + 1).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    total = lambda name: F.coalesce(F.sum(name).over(up_to), F.lit(0))
    return calendar.join(changes, "day", "left").select("day", total("reported").cast("double").alias("reported_revenue"), total("restated").cast("double").alias("restated_revenue"),
                                                        total("differs").cast("long").alias("connectors_changed"))


def revenue_restatement(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2024, 3, 1), last_day: dt.date = dt.date(2024, 5, 29), run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """How far each past day's reported revenue at risk moves once late station updates are in."""
    return restated_days(station_rows(bronze.records(read_table(spark, tables_dir, "station_lines"))), first_day, last_day, run_ts)


def zone_series(versions: DataFrame, first_day: dt.date, last_day: dt.date, energy_rate: str = DEFAULT_ENERGY_RATE) -> DataFrame:
    """Per zone its revenue at risk at each midnight, in order; ``versions`` hold their zones.

    A version adds its revenue at the first midnight it covers and takes it away at the first
    one that it doesn't. Zones of which no version covers a midnight are left out.
    """
    days = (last_day - first_day).days
    first = F.lit(utc(dt.datetime.combine(first_day, dt.time()))).cast("timestamp")
    midnight = lambda time: F.greatest(F.ceil((F.unix_micros(time) - F.unix_micros(first)) / 86_400_000_000), F.lit(0))
    rows = versions.where("connection_id is not null and not data_quality_error").withColumns({
        "cents": _cents_at_risk(energy_rate), "start": midnight(F.col("valid_from")), "end": F.when(F.col("valid_to").isNull(), days + 1).otherwise(midnight(F.col("valid_to")))})
    rows = rows.where((F.col("start") < F.col("end")) & (F.col("start") <= days))
    steps = F.inline(F.array(F.struct(F.col("start").alias("day"), F.col("cents").alias("cents")), F.struct(F.col("end").alias("day"), (-F.col("cents")).alias("cents"))))
    changes = rows.select(*silver.ZONE_KEY, steps).groupBy(*silver.ZONE_KEY, "day").agg(F.sum("cents").alias("cents"))
    changes = changes.groupBy(*silver.ZONE_KEY).agg(F.collect_list(F.struct("day", "cents")).alias("changes"))
    up_to = lambda day: F.aggregate(F.filter("changes", lambda c: c["day"] <= day), F.lit(0).cast(C.MONEY), lambda total, c: (total + c["cents"]).cast(C.MONEY))
    return changes.select(*silver.ZONE_KEY, F.transform(F.sequence(F.lit(0), F.lit(days)), lambda day: up_to(day).cast("double")).alias("series"))


def smoothed(series: DataFrame, hours: int = 168) -> DataFrame:
    """Forecast each zone's revenue for the coming ``hours`` by simple exponential smoothing.

    Of all weights the one whose daily forecasts had the least squared errors is used.
    """
    start = F.struct(F.col("series")[0].alias("level"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("sizes"))

    def fitted(weight: float) -> Column:
        def step(state: Column, value: Column) -> Column:
            error = value - state["level"]
            return F.struct((state["level"] + weight * error).alias("level"), (state["squares"] + error * error).alias("squares"), (state["sizes"] + F.abs(error)).alias("sizes"))

        end = F.aggregate(F.slice("series", F.lit(2), F.size("series")), start, step)
        return F.transform(F.array(end), lambda s: F.struct(s["squares"].alias("squares"), F.lit(weight).alias("weight"), s["level"].alias("level"), s["sizes"].alias("sizes")))[0]

    best = F.array_min(F.array(*map(fitted, WEIGHTS)))
    rows = series.select(*silver.ZONE_KEY, F.size("series").alias("days"), best.alias("best"))
    return rows.select(*silver.ZONE_KEY, "best.weight", (F.col("best.level") * hours).alias("revenue_next_week"), F.try_divide(F.col("best.sizes"), F.col("days") - 1).alias("mean_abs_error"))


def revenue_risk_forecast(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2024, 3, 1), run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Next week's revenue at risk for each zone, with the error such forecasts had so far."""
    lines = read_table(spark, tables_dir, "station_lines").where(F.col("landed_at") < F.lit(utc(run_ts)).cast("timestamp"))
    return smoothed(zone_series(silver.status_versions(lines, more=silver.ZONE_KEY), first_day, utc(run_ts).date()))
