"""Scalar column functions: rounding, zone keys, instants, money and scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargewatch.config import DEFAULT_TIERS, GUIDE_TIERS
from chargewatch.functions import columns as C
from chargewatch.session import prepare


def one(spark, expr_col, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr_col.alias("y")).first().y


def test_geo_zone_rounds_ties_to_even_without_negative_zero(spark):
    rows = spark.createDataFrame([(40.25,), (40.35,), (40.45,), (-0.04,), (None,)], "x double")
    got = [r.y for r in rows.select(C.geo_zone("x").alias("y")).collect()]
    assert got[:3] == [40.2, 40.4, 40.4]
    assert got[3] == 0.0 and str(got[3]) == "0.0"
    assert got[4] is None


def test_zone_id_is_md5_of_one_decimal_text(spark):
    df = spark.createDataFrame([(40.7, -74.0), (-0.0, 0.0), (None, 1.0)], "lat double, lon double")
    got = [r.z for r in df.select(C.zone_id("lat", "lon").alias("z")).collect()]
    assert got[0] == "d5082103fb9ce118bc78a3362ae41d38"
    assert got[1] == one(spark, F.md5(F.lit("0.0,0.0")), 1, "int")
    assert got[2] is None


def test_iso_instants_parse_offsets_and_reject_other_text(spark):
    vals = ["2024-01-01T10:00:00.9+02:00", "2024-01-01 10:00:00", "2024-01-01T10:00:00Z", "2024-01-01",
            "01/02/2024", "n/a", " 2024-01-01T10:00:00Z", "2024-02-30T00:00:00Z"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.t for r in df.select(C.iso_seconds("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 8, 0, 0)
    assert got[1] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert got[2] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert got[3:] == [None] * 5


def test_revenue_is_exact_decimal_rounded_half_up(spark):
    df = spark.createDataFrame([(False, 62.5), (None, None), (True, 150.0), (False, 0.1)], "op boolean, kw double")
    got = [r.r for r in df.select(C.revenue_at_risk(F.col("op"), F.col("kw"), "0.35").alias("r")).collect()]
    assert got == [21.88, 0.0, 0.0, 0.04]


def test_score_bounds_are_strict(spark):
    t = DEFAULT_TIERS
    df = spark.createDataFrame([(95.0, 20.0, 50.0), (95.1, 20.1, 50.1), (19.9, None, None)], "f double, w double, p double")
    got = df.select(C.temp_points(F.col("f"), t).alias("t"), C.wind_points(F.col("w"), t).alias("w"),
                    C.power_points(F.col("p"), t).alias("p")).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0), (20, 20, 10), (20, 0, 0)]


def test_weather_points_are_case_sensitive(spark):
    df = spark.createDataFrame([("Thunderstorm",), ("Snow",), ("Rain",), ("rain",), ("Drizzle",), (None,)], "c string")
    got = [r.s for r in df.select(C.weather_points(F.col("c"), DEFAULT_TIERS).alias("s")).collect()]
    assert got == [40, 40, 20, 10, 10, 10]


def test_bands_and_guide_tiers(spark):
    df = spark.createDataFrame([(20,), (30,), (50,), (60,)], "s int")
    assert [r.b for r in df.select(C.band(F.col("s"), DEFAULT_TIERS).alias("b")).collect()] == [
        "Low", "Medium", "Medium", "High"]
    assert [r.b for r in df.select(C.band(F.col("s"), GUIDE_TIERS).alias("b")).collect()] == [
        "Medium", "Medium", "High", "High"]
    kw = spark.createDataFrame([(150.0,), (150.5,), (50.5,), (float("nan"),), (None,)], "p double")
    assert [r.p for r in kw.select(C.power_points(F.col("p"), GUIDE_TIERS).alias("p")).collect()] == [20, 30, 20, 0, 0]


def test_mean_half_up_is_exact(spark):
    # 0.9499999 over many rows must not become 1.0, as it does when the division rounds first
    rows = spark.range(9_999_999).select((F.col("id") < 9_499_998).cast("int").alias("x"))
    assert rows.agg(C.mean_half_up("x")).first()[0] == 0.9
    small = lambda *values: spark.createDataFrame([(v,) for v in values], "x double").agg(C.mean_half_up("x")).first()[0]
    assert (small(0.25), small(-0.25), small(1.0, 2.1), small(None), small(0.1, 0.2)) == (0.3, -0.3, 1.6, None, 0.2)


def test_shuffled_rows_are_dealt_out_in_small_parts(spark):
    """Repeated text takes many times its shuffled size in memory, so a task must not get too much of it."""
    prepare(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
