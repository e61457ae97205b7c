"""Bronze parsing and Silver builds: hand-built odd lines and a brute-force oracle.

Every feed line written in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from chargewatch.plans import silver
from chargewatch.sources import bronze
from tests import brute_force as ref

LANDED = dt.datetime(2024, 2, 1, 0, 0, 0)


def lines_df(spark, lines, path="ev_stations/2024/02/01/f.json", landed=LANDED):
    rows = [(path, i + 1, landed, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, landed_at timestamp, line string")


def flat(spark, lines):
    return silver.connector_flags(lines_df(spark, lines)).orderBy("line_no", "element_index").collect()


def test_junk_and_non_objects_give_no_rows(spark):
    assert flat(spark, ["", "   ", "{not json", "42", '[{"ID":1}]', "null", '"text"', '{"ID":1'] ) == []


def test_line_kinds_are_counted_per_file(spark):
    lines = ["", "{bad", "42", "[1]", '{"ID":1}', '{"ID":2,"x":NaN}', '{"ID":3,"ID":4}', '{"a":1} tail']
    audit = bronze.scan_audit(lines_df(spark, lines)).first()
    assert (audit.lines, audit.blank, audit.unparsable, audit.non_object, audit.records) == (8, 1, 2, 2, 3)
    assert audit.feed == "ev_stations"


def test_placeholders_and_connector_elements(spark):
    rows = flat(spark, [
        "{}",
        '{"ID":1}',
        '{"ID":2,"Connections":null}',
        '{"ID":3,"Connections":[]}',
        '{"ID":4,"Connections":[3,null]}',
        '{"ID":5,"Connections":[{}]}',
        '{"ID":6,"Connections":{"ID":9}}',
        '{"ID":7,"Connections":[5,{"ID":70,"StatusTypeID":50},{"ID":71,"StatusTypeID":"50"}]}',
    ])
    got = [(r.station_id, r.element_index, r.connection_id, r.is_operational) for r in rows]
    assert got == [(None, None, None, None), (1, None, None, None), (2, None, None, None), (3, None, None, None),
                   (5, 0, None, False), (6, None, None, None), (7, 1, 70, True), (7, 2, 71, False)]


def test_numbers_text_and_nan(spark):
    rows = flat(spark, [
        '{"ID":1,"Connections":[{"ID":1,"PowerKW":"7.2"},{"ID":2,"PowerKW":"x"},{"ID":3,"PowerKW":-1},'
        '{"ID":4,"PowerKW":0},{"ID":5,"PowerKW":NaN},{"ID":6.0,"PowerKW":50.5,"StatusTypeID":50.0},{"ID":7.5}]}',
    ])
    got = [(r.connection_id, r.power_kw, r.is_operational) for r in rows]
    assert got == [(1, 7.2, False), (2, None, False), (3, -1.0, False), (4, 0.0, False), (5, None, False),
                   (6, 50.5, True), (None, None, False)]


def test_repeated_keys_keep_the_last_value(spark):
    rows = flat(spark, ['{"ID":1,"ID":2,"Connections":[{"ID":5}]}'])
    assert [(r.station_id, r.connection_id) for r in rows] == [(2, 5)]


def test_silver_flags_zones_dates_and_newest_version(spark):
    lines = [
        '{"ID":1,"DateLastStatusUpdate":"2024-01-02T08:00:00Z","AddressInfo":{"Title":"Depot","Latitude":40.71,'
        '"Longitude":-74.01},"Connections":[{"ID":10,"StatusTypeID":50,"PowerKW":7.2},'
        '{"ID":11,"StatusTypeID":100,"PowerKW":150}]}',
        '{"ID":1,"DateLastStatusUpdate":"2024-01-01T10:00:00.9+02:00","AddressInfo":{"Latitude":40.25,'
        '"Longitude":-0.04},"Connections":[{"ID":10,"StatusTypeID":100}]}',
        '{"ID":1,"DateLastStatusUpdate":null,"AddressInfo":{"Latitude":1,"Longitude":1},"Connections":[{"ID":10}]}',
        '{"ID":2,"AddressInfo":"somewhere","Connections":[{"ID":20,"PowerKW":-5}]}',
        '{"ID":3,"DateLastStatusUpdate":"bad","AddressInfo":{"Latitude":"40.35","Longitude":"n/a"}}',
    ]
    snap = silver.station_snapshot(lines_df(spark, lines)).orderBy("station_id", "connection_id").collect()
    by_key = {(r.station_id, r.connection_id): r for r in snap}
    assert set(by_key) == {(1, 10), (1, 11), (2, 20), (3, None)}
    r10 = by_key[(1, 10)]
    assert r10.date_last_status_update == dt.datetime(2024, 1, 2, 8, 0, 0) and r10.is_operational is True
    assert (r10.lat_round, r10.lon_round, r10.data_quality_error) == (40.7, -74.0, False)
    assert by_key[(1, 11)].is_operational is False
    r20 = by_key[(2, 20)]
    assert r20.title is None and r20.data_quality_error is True
    r3 = by_key[(3, None)]
    assert (r3.latitude, r3.lat_round, r3.longitude, r3.is_operational) == (40.35, 40.4, None, None)
    assert r3.data_quality_error is True and r3.date_last_status_update is None
    assert all(r.is_current and r.valid_to is None for r in snap)


def test_older_flagged_rows_lose_to_newer(spark):
    lines = [
        '{"ID":1,"DateLastStatusUpdate":"2024-01-01T00:00:00Z","AddressInfo":{"Latitude":1,"Longitude":1},'
        '"Connections":[{"ID":10}]}',
        '{"ID":1,"DateLastStatusUpdate":"2024-01-03T00:00:00Z","AddressInfo":{"Latitude":null,"Longitude":1},'
        '"Connections":[{"ID":10}]}',
    ]
    snap = silver.station_snapshot(lines_df(spark, lines)).collect()
    assert len(snap) == 1 and snap[0].data_quality_error is True


def test_weather_skip_rules_and_first_element(spark):
    lines = [
        '{"weather":[],"main":{"temp":1},"_lat_round":1.0,"_lon_round":1.0}',
        '{"weather":[{"main":"Rain","description":"r"},{"main":"Snow"}],"main":{"temp":-10,"humidity":80},'
        '"wind":{"speed":21},"_lat_round":40.7,"_lon_round":-74.0,"_ingested_at":"2024-02-01T00:00:05.250000+00:00"}',
        '{"weather":[{"main":"x"}],"main":{"temp":"12"},"_lat_round":2.0,"_lon_round":2.0}',
        '{"weather":[{"main":"x"}],"main":{},"_lat_round":3.0,"_lon_round":3.0}',
        '{"weather":{"main":"x"},"_lat_round":4.0,"_lon_round":4.0}',
        '{"weather":[null],"_lat_round":5.0,"_lon_round":5.0}',
        '{"main":"hot","_lat_round":6.0,"_lon_round":6.0}',
        '{"weather":[{"main":"x"}],"main":{"temp":1}}',
        '{"main":{"temp":1},"_lat_round":"7.0","_lon_round":7.0}',
    ]
    rows = silver.readings(lines_df(spark, lines, path="weather/x.json")).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 4, 9]
    assert rows[0].condition is None
    r = rows[1]
    assert (r.condition, r.temperature_c, r.temperature_f, r.wind_speed, r.humidity) == ("Rain", -10.0, 14.0, 21.0, 80.0)
    assert r.ingested_at == dt.datetime(2024, 2, 1, 0, 0, 5, 250000)
    assert rows[2].temperature_c is None and rows[3].lat_round == 7.0


def _nulls_first(t):
    return tuple((x is not None, x) for x in t)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_station_silver_matches_brute_force(spark, data_root, scale):
    tbl = spark.read.parquet(f"{data_root}/{scale}/station_lines.parquet")
    lines = [(r.file_path, r.line_no, r.landed_at, r.line) for r in tbl.collect()]
    expected = {(r["station_id"], r["connection_id"]): r for r in ref.silver_stations(lines)}
    got = {(r.station_id, r.connection_id): r.asDict() for r in silver.station_snapshot(tbl).collect()}
    assert set(got) == set(expected)
    cols = [c for c in got[next(iter(got))] if c not in ("valid_from", "valid_to", "is_current")]
    bad = [(k, c, got[k][c], expected[k][c]) for k in got for c in cols if not _close(got[k][c], expected[k][c])]
    assert bad == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flattened_rows_match_brute_force(spark, data_root, scale):
    tbl = spark.read.parquet(f"{data_root}/{scale}/station_lines.parquet")
    lines = [(r.file_path, r.line_no, r.landed_at, r.line) for r in tbl.collect()]
    cols = ["file_path", "line_no", "element_index", "station_id", "connection_id", "connection_status_type_id",
            "power_kw", "is_operational"]
    expected = sorted(tuple(r[c] for c in cols) for r in ref.station_rows(lines))
    got = sorted(tuple(r) for r in silver.connector_flags(tbl).select(*cols).collect())
    assert sorted(got, key=_nulls_first) == sorted(expected, key=_nulls_first)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weather_silver_matches_brute_force(spark, data_root, scale):
    tbl = spark.read.parquet(f"{data_root}/{scale}/weather_lines.parquet")
    lines = [(r.file_path, r.line_no, r.landed_at, r.line) for r in tbl.collect()]
    expected = {(r["lat_round"], r["lon_round"]): r for r in ref.silver_weather(lines)}
    got = {(r.lat_round, r.lon_round): r.asDict() for r in silver.weather_snapshot(tbl).collect()}
    assert set(got) == set(expected)
    cols = ["temperature_c", "temperature_f", "condition", "condition_description", "wind_speed", "humidity",
            "ingested_at"]
    bad = [(k, c, got[k][c], expected[k][c]) for k in got for c in cols if not _close(got[k][c], expected[k][c])]
    assert bad == []


def test_snapshot_write_replaces_its_date_and_skips_empty(spark, scratch_dir):
    run = dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    silver.write_snapshot(df, scratch_dir, run)
    silver.write_snapshot(df.limit(1), scratch_dir, run)
    assert silver.read_snapshot(spark, scratch_dir, run, "x int").count() == 1
    silver.write_snapshot(df.where("x > 5"), scratch_dir, run)
    assert silver.read_snapshot(spark, scratch_dir, run, "x int").count() == 1
    other = dt.datetime(2024, 5, 31, tzinfo=dt.timezone.utc)
    silver.write_snapshot(df, scratch_dir, other)
    assert silver.read_snapshot(spark, scratch_dir, run, "x int").count() == 1
    assert spark.read.parquet(scratch_dir).where(F.col("snapshot_date") == "2024-05-31").count() == 2


def test_each_line_is_parsed_once_in_the_plan(spark, data_root):
    tbl = spark.read.parquet(f"{data_root}/sf0.001/weather_lines.parquet")
    plan = silver.readings(tbl)._jdf.queryExecution().executedPlan().toString()
    # one strict parse, plus the retry that only runs for lines holding a bare NaN
    assert plan.count("parseJson") + plan.count("try_parse_json") <= 2
    station_plan = silver.station_snapshot(spark.read.parquet(
        f"{data_root}/sf0.001/station_lines.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert station_plan.count("parseJson") + station_plan.count("try_parse_json") <= 2


def test_run_metrics_agree_with_the_build(spark, data_root):
    tbl = spark.read.parquet(f"{data_root}/odd/station_lines.parquet")
    m = {r.metric: r.value for r in silver.station_build_metrics(tbl).collect()}
    assert m["lines_read"] == tbl.count()
    assert m["records"] + m["lines_skipped"] == m["lines_read"]
    assert m["rows_flattened"] == silver.connector_flags(tbl).count()
    assert m["rows_written"] == silver.station_snapshot(tbl).count()
    assert m["duplicates_removed"] == m["rows_flattened"] - m["rows_written"]


def test_json_snapshot_round_trips_with_nulls(spark, data_root, scratch_dir):
    run = dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc)
    snap = silver.station_snapshot(spark.read.parquet(f"{data_root}/odd/station_lines.parquet"), run)
    silver.write_snapshot(snap, scratch_dir, run, fmt="json")
    back = silver.read_snapshot(spark, scratch_dir, run, silver.SILVER_EV_DDL, fmt="json")
    assert back.columns == snap.columns
    assert back.exceptAll(snap).count() == 0 and snap.exceptAll(back).count() == 0
    text = spark.read.text(f"{scratch_dir}/snapshot_date=2024-05-30").first().value
    assert '"valid_to":null' in text and '"valid_from":"2024-05-30T00:00:00Z"' in text
