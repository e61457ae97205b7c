"""Jobs over successive station versions, with made-up lines and results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.plans import backfill, silver
from chargewatch.sources import bronze, reconciliation
from chargewatch.streaming import alerts
from tests.test_small_tables import STATIONS, UTC, rows, unordered

LINE_DDL = "file_path string, line_no int, landed_at timestamp, line string"


def at(day, hour=0, month=5):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def landed(spark, records, file="f"):
    """Lines of (landed_at, record), one a line, in one made-up file."""
    return spark.createDataFrame([(file, i, when, json.dumps(record)) for i, (when, record) in enumerate(records)], LINE_DDL)


def record(station_id, date, place=(1.0, 2.0), connections=((7, 50, 10.0),)):
    return {"ID": station_id, "DateLastStatusUpdate": date.isoformat(), "AddressInfo": {"Latitude": place[0], "Longitude": place[1]},
            "Connections": [{"ID": i, "StatusTypeID": status, "PowerKW": power} for i, status, power in connections]}


def times(df, *names):
    return df.withColumns({n: F.date_format(n, "MM-dd HH") for n in names})


def test_backfill_sees_only_what_had_landed(spark, scratch_dir):
    stations = landed(spark, [(at(1, 5), record(1, at(1))), (at(2, 5), record(1, at(1, 1), connections=[(7, 100, 10.0)]))])
    reading = {"main": {"temp": 0}, "weather": [{"main": "Snow"}], "wind": {"speed": 1}, "_lat_round": 1.0, "_lon_round": 2.0, "_ingested_at": "2024-04-01T00:00:00+00:00"}
    weather = landed(spark, [(at(3), reading)], "w")
    days = [dt.date(2024, 5, d) for d in (1, 2, 3)]
    for _ in range(2):
        found = times(backfill.backfill(stations, weather, days, scratch_dir), "scored_at")
        assert unordered(found, "scored_at", "is_operational", "condition", "est_revenue_at_risk") == [
            ("05-02 00", True, None, 0.0), ("05-03 00", False, None, 3.5), ("05-04 00", False, "Snow", 3.5)]


def test_reconciliation(spark):
    lines = spark.createDataFrame([(f, i, at(1), "{}") for f, n in (("match", 2), ("short", 1), ("over", 3), ("uncounted", 1), ("unlogged", 1)) for i in range(n)], LINE_DDL)
    log = spark.createDataFrame([("match", 1, 2), ("short", 1, 2), ("over", 2, 2), ("uncounted", 9, None), ("missing", 1, 2)], "file_path string, run_id long, records_landed long")
    runs = spark.createDataFrame([(1, "success"), (2, "failed"), (3, "truncated"), (4, "failed")], "run_id long, status string")
    found = {(r.file_path, r.run_id): (r.run_status, r.records_logged, r.records_found, r.outcome) for r in reconciliation.reconcile(lines, log, runs).collect()}
    assert found == {("match", 1): ("success", 2, 2, "match"), ("short", 1): ("success", 2, 1, "short"), ("over", 2): ("failed", 2, 3, "over"), ("uncounted", 9): (None, None, 1, "uncounted"),
                     ("missing", 1): ("success", 2, 0, "missing"), ("unlogged", None): (None, None, 1, "unlogged"), (None, 3): ("truncated", None, None, "no log")}


def test_severe_weather_alerts(spark, scratch_dir):
    reading = lambda hour, condition: (at(1), {"main": {"temp": 0}, "weather": [{"main": condition}], "_lat_round": 1.0, "_lon_round": 2.0, "_ingested_at": at(1, hour).isoformat()})
    ev = spark.createDataFrame(STATIONS, schemas.ddl(schemas.EV_COLUMNS))
    for i, part in enumerate([[reading(1, "Snow"), reading(5, "Thunderstorm")], [reading(3, "Rain"), reading(4, "snow")], [reading(6, "Snow"), reading(6, "Snow")]]):
        landed(spark, part, f"w{i}").coalesce(1).write.parquet(f"{scratch_dir}/landed/{i}")
        found = alerts.stream_severe_weather(spark, f"{scratch_dir}/landed", f"{scratch_dir}/state", f"{scratch_dir}/chk", ev)
    # 7.2 kW and 150 kW at 35 cents; flagged and past rows don't count
    assert sorted(rows(times(found, "started_at"))) == [(1.0, 2.0, "05-01 01", "Snow", 2, 55.02), (1.0, 2.0, "05-01 05", "Thunderstorm", 2, 55.02)]


def test_records_can_be_read_as_chosen_fields(spark):
    lines = spark.createDataFrame([("f", i, at(1), line) for i, line in enumerate(['{"ID":1,"Level":{"ID":2,"x":3},"y":4}', '{"ID":"5","Level":6}', "[7]", '{"ID":8} {}'])], LINE_DDL)
    found = bronze.records(lines, to="struct<ID: variant, Level: struct<ID: variant>>")
    assert unordered(found.select(F.to_json("_v.ID").alias("id"), F.to_json("_v.Level.ID").alias("level")), "id", "level") == [('"5"', None), ("1", "2")]
