"""A whole daily run over made-up feeds, and the repair and load of weather."""

from __future__ import annotations

import datetime as dt
import json

from chargewatch import schemas
from chargewatch.plans.pipeline import DailyRun, RunPaths
from chargewatch.sources import feeds, landing
from tests.test_small_tables import WEATHER, rows, unordered

RUN = dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc)


def station(i):
    return json.dumps({"ID": i, "DateLastStatusUpdate": "2024-05-29T00:00:00Z", "AddressInfo": {"Latitude": i % 3, "Longitude": 2},
                       "Connections": [{"ID": i, "StatusTypeID": 100, "PowerKW": 10}]})


def conditions(lat, lon):
    if lat == 2:
        raise OSError("no answer")
    return json.dumps({"main": {"temp": -10}, "weather": [{"main": "Snow"}], "wind": {"speed": 1}})


def test_all_changed_stations_and_earlier_files_reach_the_reports(spark, scratch_dir):
    many = [station(i) for i in range(5130)]
    earlier = spark.createDataFrame([(station(9999),)], "value string")
    earlier.coalesce(1).write.text(f"{scratch_dir}/made")
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir}/made")
    fs = files.getFileSystem(spark._jsc.hadoopConfiguration())
    part = next(s.getPath() for s in fs.listStatus(files) if s.getPath().getName().startswith("part-"))
    old = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir}/bronze/ev_stations/2024/05/01/old.json")
    fs.mkdirs(old.getParent())
    assert fs.rename(part, old)

    paths = RunPaths(*(f"{scratch_dir}/{name}" for name in ("bronze", "silver", "landing", "gold", "state")))
    asked = []

    def pages(since):
        asked.append(since)
        return feeds.http_pages(spark, lambda offset, limit, _: many[offset:offset + limit], since)

    run = DailyRun(spark, paths, pages, lambda zones: feeds.http_weather(zones, conditions, calls_per_minute=600_000), RUN)
    steps = {r.step: (r.status, r.rows) for r in run.run(fail_on_checks=False).collect()}
    assert steps["station_feed"] == ("landed", 5130) and steps["silver_stations"] == ("written", 5131)
    assert steps["weather_feed"] == ("landed", 2) and steps["gold.fct_risk"] == ("table", 5131)
    totals = spark.read.parquet(f"{scratch_dir}/gold/reports/revenue_totals").first()
    assert (totals.total_revenue_at_risk, totals.offline_connections) == (5131 * 3.5, 5131)
    assert asked == [None] and run.run_log.bookmark("ev_stations", RUN) == RUN


def test_weather_table_is_loaded_and_repaired(spark, scratch_dir):
    weather = spark.createDataFrame([*WEATHER, WEATHER[0], (5.0, 5.0, 1.0, 33.8, "x" * 101, "wide", 1.0, 1.0, None, None)], schemas.ddl(schemas.WEATHER_COLUMNS))
    weather.write.parquet(f"{scratch_dir}/weather.parquet")
    for _ in range(2):
        loaded = landing.weather_landing_load(spark, scratch_dir, out_dir=f"{scratch_dir}/out")
        assert unordered(loaded) == sorted([*WEATHER, WEATHER[0]], key=str)
    assert rows(spark.read.parquet(f"{scratch_dir}/out/weather_rejects"), "lat_round", "column_name", "value_length") == [(5.0, "condition", 101)]
    repaired = landing.repair_in_place(spark, f"{scratch_dir}/out/weather", landing.newest_weather)
    assert unordered(repaired) == sorted([WEATHER[0], WEATHER[1], WEATHER[3]], key=str)


def test_repair_keeps_the_newest_connector_row(spark):
    names = ["station_id", "connection_id", "date_last_status_update", "valid_from"]
    made = [(1, 1, "2024-01-02", "b"), (1, 1, "2024-01-03", "a"), (1, 1, None, "z"), (1, None, None, "a"), (1, None, None, "b")]
    ev = spark.createDataFrame([tuple((dict.fromkeys(schemas.EV_NAMES) | dict(zip(names, m, strict=True))).values()) for m in made], schemas.ddl(schemas.EV_COLUMNS))
    assert unordered(landing.newest_stations(ev), *names) == [(1, 1, "2024-01-03", "a"), (1, None, None, "b")]
