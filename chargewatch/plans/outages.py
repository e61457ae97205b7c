"""How outages spread and how long they last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.config import DEFAULT_RUN_TS, utc
from chargewatch.operators.running import covering, running_sums
from chargewatch.plans import silver
from chargewatch.plans.versions import outage_starts
from chargewatch.session import stored
from chargewatch.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def spread(outages: DataFrame, minutes: int = 60) -> DataFrame:
    """Add to each outage how many others of its zone start within ``minutes`` of it.

    An outage is counted wherever its own span, so long before and after its start, covers
    another start. Spans of one station that overlap are merged into sessions, so each station
    counts once. Outages without a zone keep null counts.
    """
    reach = minutes * 60_000_000
    outages = stored(outages, "outage_starts").withColumn("at", F.unix_micros("changed_at"))
    zoned = F.col("lat_round").isNotNull() & F.col("lon_round").isNotNull()
    placed = outages.where(zoned)
    spans = placed.select(*silver.ZONE_KEY, (F.col("at") - reach).alias("start"), (F.col("at") + reach).alias("end"))
    in_turn = Window.partitionBy(*silver.ZONE_KEY, "station_id").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(in_turn) > 2 * reach, F.lit(True)).cast("int")
    sessions = placed.withColumn("new", apart).withColumn("session", F.sum("new").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = sessions.groupBy(*silver.ZONE_KEY, "station_id", "session").agg((F.min("at") - reach).alias("start"), (F.max("at") + reach).alias("end"))
    counted = covering(placed, {"other_outages": spans, "other_stations": sessions.drop("station_id", "session")}, silver.ZONE_KEY, DAY_MICROS)
    counted = counted.withColumns({name: F.col(name) - 1 for name in ("other_outages", "other_stations")})
    return counted.unionByName(outages.where(~zoned), allowMissingColumns=True).drop("at")


def outage_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every outage the others in its zone within an hour, to tell grid failures from single faults."""
    return spread(outage_starts(silver.status_versions(read_table(spark, tables_dir, "station_lines"), more=silver.ZONE_KEY)))


def outage_durations(versions: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One row for each outage: its operator, how long it lasted, and whether it has ended.

    ``versions`` hold the operator's name. What is still out of operation lasts until ``run_ts``.
    """
    run = F.lit(utc(run_ts)).cast("timestamp")
    rows = versions.where(F.col("connection_id").isNotNull() & (F.col("valid_from") < run))
    key = Window.partitionBy(*silver.STATION_KEY)
    before = F.lag("is_operational").over(key.orderBy("valid_from"))
    working = F.when(F.col("is_operational"), F.col("valid_from"))
    repaired = F.last(working, ignorenulls=True).over(key.orderBy(F.col("valid_from").desc()).rowsBetween(Window.unboundedPreceding, 0))
    starts = rows.withColumns({"before": before, "repaired_at": repaired}).where("not is_operational and coalesce(before, true)")
    lasted = F.unix_micros(F.coalesce("repaired_at", run)) - F.unix_micros("valid_from")
    return starts.select("operator_name", lasted.alias("micros"), F.col("repaired_at").isNotNull().alias("repaired"))


def median_repair(outages: DataFrame) -> DataFrame:
    """Per operator the median of the time to repair, by the product-limit estimate.

    At each duration at which outages ended by repair, the share not yet repaired falls by the
    part of those then still open. Outages that are open count up to the time seen so far.
    """
    ends = stored(outages.groupBy("operator_name", "micros").agg(F.count_if("repaired").alias("repairs"), F.count_if(~F.col("repaired")).alias("still_open")), "outage_durations")
    day, key = F.floor(F.col("micros") / DAY_MICROS), ["operator_name"]
    at_risk = running_sums(ends, key, -day, [F.col("micros").desc()], {"at_risk": F.col("repairs") + F.col("still_open")})
    # the logarithm of zero is undefined; a share this small stands for it
    fall = F.when(F.col("repairs") == F.col("at_risk"), F.lit(-1e3)).otherwise(F.log1p(-F.col("repairs") / F.col("at_risk")))
    curve = running_sums(at_risk, key, day, [F.col("micros")], {"unrepaired": fall})
    reached = F.exp("unrepaired") <= 0.5 + 1e-9
    return curve.groupBy("operator_name").agg(F.sum(F.col("repairs") + F.col("still_open")).alias("outages"), F.sum("still_open").alias("still_open"),
                                              (F.min(F.when(reached, F.col("micros"))) / 3.6e9).alias("median_hours"))


def repair_time_by_operator(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Median hours to repair per network operator, with outages that are still open."""
    versions = silver.status_versions(read_table(spark, tables_dir, "station_lines"), more=["operator_name"])
    return median_repair(outage_durations(versions, run_ts))


def rate_shifts(outages: DataFrame, first_day: dt.date, last_day: dt.date, least_gain: float = 8.0) -> DataFrame:
    """Per zone the day from which outages came at another rate, if one rate explains them worse.

    For every possible day the log-likelihood of a constant rate before and another one from
    then on is compared with that of a single rate. It is greatest next to a day with outages,
    so only those days are tried. A gain of 8 comes by chance in less than one zone in a hundred.
    """
    length = (last_day - first_day).days + 1
    day = F.datediff(F.to_date("changed_at"), F.lit(first_day))
    days = outages.where("lat_round is not null and lon_round is not null").groupBy(*silver.ZONE_KEY, day.alias("day")).agg(F.count("*").alias("n")).where(F.col("day").between(0, length - 1))
    zone = Window.partitionBy(*silver.ZONE_KEY)
    rows = days.withColumns({"total": F.sum("n").over(zone), "seen": F.sum("n").over(zone.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))})
    cuts = F.inline(F.array(F.struct(F.col("day").alias("cut"), (F.col("seen") - F.col("n")).alias("before")), F.struct((F.col("day") + 1).alias("cut"), F.col("seen").alias("before"))))
    rows = rows.select(*silver.ZONE_KEY, "total", cuts).where(F.col("cut").between(1, length - 1)).withColumn("after", F.col("total") - F.col("before"))
    explained = lambda count, over: F.when(count > 0, count * F.log(count / over)).otherwise(0.0)
    gain = explained(F.col("before"), F.col("cut")) + explained(F.col("after"), length - F.col("cut")) - explained(F.col("total"), F.lit(length))
    best = rows.groupBy(*silver.ZONE_KEY).agg(F.max(F.struct(gain.alias("gain"), (-F.col("cut")).alias("low"), "before", "after")).alias("best")).where(F.col("best.gain") >= least_gain)
    cut = -F.col("best.low")
    return best.select(*silver.ZONE_KEY, F.date_add(F.lit(first_day), cut).alias("changed_on"), (F.col("best.before") / cut).alias("daily_before"),
                       (F.col("best.after") / (length - cut)).alias("daily_after"), F.col("best.gain").alias("gain"))


def outage_rate_shifts(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2024, 3, 1), last_day: dt.date = dt.date(2024, 5, 29)) -> DataFrame:
    """When a zone's rate of outages changed for good, to see where the grid or the hardware got worse."""
    versions = silver.status_versions(read_table(spark, tables_dir, "station_lines"), more=silver.ZONE_KEY)
    return rate_shifts(outage_starts(versions), first_day, last_day)
