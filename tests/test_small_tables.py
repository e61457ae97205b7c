"""Jobs over small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.plans import checks, gold, history, models, reports, silver
from chargewatch.plans.gold import StatusHistory

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 5, 30, tzinfo=UTC)


def station(station_id, connection_id, zone, power, operational, operator, verified="2024-01-01T00:00:00Z", title="t", **more):
    row = dict.fromkeys(schemas.EV_NAMES) | {
        "station_id": station_id, "connection_id": connection_id, "lat_round": zone[0], "lon_round": zone[1], "latitude": zone[0], "longitude": zone[1],
        "power_kw": power, "is_operational": operational, "operator_name": operator, "date_last_verified": verified, "title": title,
        "data_quality_error": False, "is_current": True, "valid_from": "2024-05-29T00:00:00Z", "country_iso_code": "US", "level_id": 2}
    return tuple((row | more).values())


STATIONS = [
    station(1, 10, (1.0, 2.0), 7.2, True, "A", title="old"),
    station(1, 11, (1.0, 2.0), 150.0, False, "A", verified="2024-02-01T00:00:00Z", title="new", postcode="x" * 21),
    station(2, 20, (3.0, 4.0), None, None, "B"),
    station(3, None, (9.0, 9.0), 60.0, False, None),
    station(4, 40, (1.0, 2.0), -1.0, False, "A", data_quality_error=True),
    station(5, 50, (1.0, 2.0), 10.0, False, "A", is_current=False),
]
WEATHER = [
    (1.0, 2.0, -10.0, 14.0, "Snow", "snow", 21.0, 80.0, "2024-05-30T00:00:00.000000+00:00", "2024-05-30T00:00:00Z"),
    (3.0, 4.0, 35.6, 96.0, "Rain", "rain", 5.0, 50.0, "2024-05-29T12:00:00.000000+02:00", "2024-05-30T00:00:00Z"),
    (3.0, 4.0, 10.0, 50.0, "rain", "old", None, 50.0, "2024-05-29T11:00:00.000000+02:00", "2024-05-30T00:00:00Z"),
    (7.0, 8.0, 20.0, 68.0, "Clear", "clear", 1.0, 40.0, None, "2024-05-30T00:00:00Z"),
]


def past(run_day, station_id, connection_id, operational, revenue, band="Low"):
    row = dict.fromkeys(schemas.HISTORY_NAMES) | {
        "station_id": station_id, "connection_id": connection_id, "weather_zone_id": "z", "is_operational": operational, "risk_score": 10, "risk_band": band,
        "est_revenue_at_risk": revenue, "weather_score": 10, "temp_score": 0, "wind_score": 0, "power_score": 0, "scored_at": dt.datetime(2024, 5, run_day, tzinfo=UTC)}
    return tuple(row.values())


HISTORY = [past(28, 1, 10, True, 0.0), past(29, 1, 10, False, 2.5), past(29, 1, 10, False, 2.5), past(29, 2, 20, None, 100.0, "High")]


def line(minute, record, file="ev_stations/a.json"):
    return file, minute, dt.datetime(2024, 5, 1, 0, minute, tzinfo=UTC), record if isinstance(record, str) else json.dumps(record)


def version(station_id, date, status=50, **more):
    return {"ID": station_id, "DateLastStatusUpdate": date, "AddressInfo": {"Latitude": 1, "Longitude": 2}, "Connections": [{"ID": 7, "StatusTypeID": status}]} | more


LINES = [
    line(1, version(1, "2024-04-01T00:00:00Z")),
    line(2, version(1, "2024-05-03 00:00:00", 100)),
    line(3, version(1, "2024-05-02T00:00:00.9Z"), "ev_stations/b.json"),
    line(4, version(2, " 2024-05-02T00:00:00Z ", DateCreated="n/a")),
    line(5, version(None, None, AddressInfo={"Latitude": "7.2d", "Longitude": 2})),
    line(6, '{"ID":1}{"ID":2}'), line(7, '{"ID":3} x'), line(8, "42 abc"), line(9, "[1]"), line(10, " "), line(11, "null"),
    line(12, '{"ID":3,"AddressInfo":{"Title":"a,NaN,b","Latitude":NaN}}'),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = "file_path string, line_no int, landed_at timestamp, line string"
    for name, rows, ddl in (
            ("ev_stations", STATIONS, schemas.ddl(schemas.EV_COLUMNS)), ("weather", WEATHER, schemas.ddl(schemas.WEATHER_COLUMNS)),
            ("fact_station_status", HISTORY, schemas.ddl(schemas.HISTORY_COLUMNS)), ("station_lines", LINES, lines)):
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def unordered(df, *columns):
    return sorted(rows(df, *columns), key=str)


SCORED = [(1, 10, 80, "High", 0.0), (1, 11, 90, "High", 52.5), (2, 20, 40, "Medium", 0.0), (2, 20, 10, "Low", 0.0), (3, None, 20, "Low", 21.0)]


def test_staging_and_dimensions(spark, tables):
    assert unordered(gold.stg_ev(spark, tables), "station_id", "connection_id") == [(1, 10), (1, 11), (2, 20), (3, None)]
    assert "data_quality_error" not in gold.stg_ev(spark, tables).columns
    assert unordered(gold.stg_weather(spark, tables)) == sorted(WEATHER, key=str)
    assert unordered(gold.dim_station(spark, tables), "station_id", "title") == [(1, "new"), (2, "t"), (3, "t")]
    assert unordered(gold.dim_weather(spark, tables), "lat_round", "condition") == [(1.0, "Snow"), (3.0, "Rain"), (7.0, "Clear")]


def test_scores(spark, tables):
    assert unordered(gold.fct_risk(spark, tables), "station_id", "connection_id", "risk_score", "risk_band", "est_revenue_at_risk") == sorted(SCORED, key=str)
    guide = unordered(reports.risk_rescore_guide_tiers(spark, tables), "connection_id", "guide_score", "guide_band")
    assert guide == sorted([(10, 80, "High"), (11, 100, "High"), (20, 40, "High"), (20, 10, "Low"), (None, 30, "Medium")], key=str)


def test_risk_reports(spark, tables):
    assert rows(reports.risk_by_band(spark, tables)) == [("High", 2, 85.0, 52.5), ("Medium", 1, 40.0, 0.0), ("Low", 2, 15.0, 21.0)]
    assert rows(reports.risk_by_condition(spark, tables)) == [
        ("Snow", 2, 85.0, 14.0, 21.0), ("Rain", 1, 40.0, 96.0, 5.0), (None, 1, 20.0, None, None), ("rain", 1, 10.0, 50.0, None)]
    assert rows(reports.revenue_totals(spark, tables)) == [(73.5, 5, 4)]
    assert rows(reports.dashboard_revenue(spark, tables)) == [(73.5, 5)]
    assert rows(reports.dashboard_revenue(spark, tables, ["Rain"])) == [(0.0, 1)]
    assert unordered(reports.dashboard_risk_by_condition(spark, tables, ["Snow"])) == [("Snow", 85.0, 2)]
    by_risk = [(1, 11, 90), (1, 10, 80), (2, 20, 40), (3, None, 20), (2, 20, 10)]
    assert rows(reports.maintenance_priority(spark, tables), "station_id", "connection_id", "risk_score") == by_risk
    assert rows(reports.top_risk(spark, tables), "rank", "station_id", "connection_id", "risk_score") == [(i + 1, *r) for i, r in enumerate(by_risk)]
    assert rows(reports.offline_revenue(spark, tables), "station_id", "est_revenue_at_risk") == [(1, 52.5), (3, 21.0), (2, 0.0), (2, 0.0)]


def test_reports_by_group(spark, tables):
    assert unordered(reports.operator_reliability(spark, tables)) == sorted([("A", 2, 1, 0.5, 85.0, 52.5), ("B", 2, 2, 1.0, 25.0, 0.0), (None, 1, 1, 1.0, 20.0, 21.0)], key=str)
    zones = unordered(reports.zone_risk_summary(spark, tables), "lat_round", "connections", "stations", "offline", "avg_risk_score", "total_revenue_at_risk", "condition")
    assert zones == [(1.0, 2, 1, 1, 85.0, 52.5, "Snow"), (3.0, 2, 1, 2, 25.0, 0.0, "Rain"), (9.0, 1, 1, 1, 20.0, 21.0, None)]
    region = unordered(reports.revenue_rollup_by_region(spark, tables))
    assert region == sorted([(0, None, None, None, 5, 4, 73.5)] + [(level, "US", None, None, 5, 4, 73.5) for level in (1, 2, 3)], key=str)
    assert unordered(reports.band_by_operator_pivot(spark, tables)) == sorted([("A", 2, 0, 0, 2), ("B", 0, 1, 1, 2), (None, 0, 0, 1, 1)], key=str)
    assert rows(reports.unzoned_connectors(spark, tables), "station_id", "lat_round") == [(3, 9.0)]
    assert rows(reports.zone_coverage(spark, tables), "lat_round", "condition") == [(1.0, "Snow"), (3.0, "Rain"), (7.0, "Clear")]
    assert rows(reports.stale_weather_zones(spark, tables), "lat_round", "age_hours") == [(7.0, None)]
    assert rows(reports.stale_weather_zones(spark, tables, max_age_hours=10), "lat_round", "age_hours") == [(3.0, 14.0), (7.0, None)]


def test_accepted_and_unique_values(spark, tables):
    assert rows(reports.risk_band_accepted_values(spark, tables)) == rows(reports.unique_key_violations(spark, tables)) == []
    bad = spark.createDataFrame([("High",), ("high",), (None,)], "risk_band string")
    assert rows(reports.bands_outside_list(bad)) == [("high", 1)]
    found = {(r.column_name, r.check): r.failures for r in checks.model_checks("fct_risk", bad.selectExpr("1L station_id", "1 risk_score", "risk_band", "1D est_revenue_at_risk")).collect()}
    assert found[("risk_band", "accepted_values")] == 1 and found[("risk_band", "not_null")] == 1
    twice = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "station_id long")
    assert rows(reports.repeated_dimension_keys(twice, twice.selectExpr("cast(station_id as string) weather_zone_id"))) == [("dim_station", "1", 2), ("dim_weather", "1", 2)]


def test_profiles_and_quantiles(spark, tables):
    nulls = {r[0]: tuple(r[1:]) for r in rows(reports.null_counts_profile(spark, tables))}
    assert len(nulls) == 41 and nulls["power_kw"] == (1, 6, 1 / 6) and nulls["uuid"] == (6, 6, 1.0)
    assert rows(reports.approx_power_quantiles(spark, tables)) == [(2, 5, 10.0, 150.0, 150.0)]
    assert unordered(history.approx_revenue_quantiles(spark, tables)) == [("High", 1, 100.0, 100.0, 100.0, 100.0), ("Low", 3, 2.5, 2.5, 2.5, 2.5)]


def test_gold_build_and_counts(spark, tables, scratch_dir):
    built = {r.model: (r.kind, r.row_count) for r in gold.gold_models_build(spark, tables, out_dir=f"{scratch_dir}/a").collect()}
    assert built == {"stg_ev": ("view", 4), "stg_weather": ("view", 4), "dim_station": ("table", 3), "dim_weather": ("table", 3), "fct_risk": ("table", 5), "fact_station_status": ("incremental", 9)}
    counts = dict(rows(reports.layer_row_counts(spark, tables)))
    assert counts == {"ev_stations": 6, "weather": 4, "dim_station": 3, "dim_weather": 3, "fct_risk": 5, "fact_station_status": 9}
    results = checks.gold_checks_run(spark, tables, out_dir=f"{scratch_dir}/b", fail_on_checks=True)
    assert results.count() == 25 and results.where("not passed").count() == 0


def test_failed_check_fails_the_run_after_storing_results(spark, tables, scratch_dir):
    bad = f"{scratch_dir}/tables"
    spark.read.parquet(f"{tables}/weather.parquet").withColumn("condition", F.lit(None).cast("string")).write.parquet(f"{bad}/weather.parquet")
    for name in ("ev_stations", "fact_station_status"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(checks.ChecksFailed, match="stg_weather.condition"):
        checks.gold_checks_run(spark, bad, out_dir=f"{scratch_dir}/gold", fail_on_checks=True)
    assert spark.read.parquet(f"{scratch_dir}/gold/check_results").where("not passed").count() == 2


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_history_in_any_local_time(spark, tables, scratch_dir, monkeypatch, zone):
    import time

    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        log = StatusHistory(spark, f"{tables}/fact_station_status.parquet", f"{scratch_dir}/h")
        last = dt.datetime(2024, 5, 29, tzinfo=UTC)
        assert log.latest_scored_at() == last
        later = last + dt.timedelta(hours=6)
        fct = gold.fct_risk(spark, tables, later)
        assert (log.append(fct, last), log.append(fct, later), log.append(fct, later)) == (0, 5, 0)
        assert log.read().count() == 9
    finally:
        monkeypatch.undo()
        time.tzset()


def test_half_written_history_run_does_not_count(spark, tables, scratch_dir):
    log = StatusHistory(spark, None, f"{scratch_dir}/h")
    fct = gold.fct_risk(spark, tables)
    # a made-up stop: files without the marker that Spark writes last
    fct.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/h/run=20240530T000000000000")
    assert log.read().count() == 0 and log.append(fct, RUN) == 5 and log.read().count() == 5


def test_lines_must_be_one_whole_value(spark, tables):
    found = rows(silver.bronze.scan_audit(spark.read.parquet(f"{tables}/station_lines.parquet")).orderBy("file_path"), "lines", "records", "blank", "unparsable", "non_object")
    assert found == [(11, 5, 1, 3, 2), (1, 1, 0, 0, 0)]
    titles = rows(silver.silver_stations_build(spark, tables).where("title is not null"), "title", "latitude")
    assert titles == [("a,NaN,b", None)]


def test_station_versions(spark, tables):
    day = lambda d, m=5: dt.datetime(2024, m, d)
    versions = silver.station_scd2_history(spark, tables).where("station_id = 1").orderBy("valid_from")
    text = [F.col(c).cast("string") for c in ("valid_from", "valid_to")]
    assert rows(versions, *text, "is_current", "is_operational") == [
        (str(day(1, 4)), str(day(2)), False, True), (str(day(2)), str(day(3)), False, True), (str(day(3)), None, True, False)]
    assert rows(silver.connector_status_changes(spark, tables), F.col("changed_at").cast("string"), "from_operational", "to_operational") == [(str(day(3)), True, False)]
    late = silver.late_station_updates(spark, tables)
    assert rows(late, "station_id", "line_no", F.col("newest_seen").cast("string")) == [(1, 3, str(day(3)))]
    assert unordered(silver.changed_stations_since(spark, tables), "station_id", "line_no") == [(1, 2), (1, 3)]
    assert silver.changed_stations_since(spark, tables, None).count() == 6


def test_raw_line_reports(spark, tables):
    assert rows(silver.most_fetched_stations(spark, tables), "station_id", "records", "files", "versions") == [(1, 3, 2, 3), (2, 1, 1, 1), (3, 1, 1, 0)]
    assert unordered(silver.unparsable_dates(spark, tables)) == [("DateCreated", "n/a", 1, "ev_stations/a.json"), ("DateLastStatusUpdate", " 2024-05-02T00:00:00Z ", 1, "ev_stations/a.json")]
    assert rows(silver.approx_distinct_zones(spark, tables)) == [(1, 6)]


def test_quarantine_is_replaced_even_by_nothing(spark, tables, scratch_dir):
    flagged = silver.quality_quarantine(spark, tables, silver_root=scratch_dir)
    assert unordered(flagged, "station_id", "reasons") == [(3, ["null_latitude", "null_longitude"]), (None, ["null_station_id", "null_latitude"])]
    clean = f"{scratch_dir}/clean"
    spark.read.parquet(f"{tables}/station_lines.parquet").where("line_no = 1").write.parquet(f"{clean}/station_lines.parquet")
    assert silver.quality_quarantine(spark, clean, silver_root=scratch_dir).count() == 0


def test_daily_weather_of_a_zone(spark):
    # made-up readings of one zone
    found = [(1.0, 2.0, dt.datetime(2024, 5, 1, 23, tzinfo=UTC), 10.0, "Snow", 3.0), (1.0, 2.0, dt.datetime(2024, 5, 1, 1, tzinfo=UTC), None, "snow", None),
             (1.0, 2.0, dt.datetime(2024, 5, 1, 2, tzinfo=UTC), 20.0, "Thunderstorm", 9.0), (1.0, 2.0, None, 99.0, "Snow", 99.0)]
    frame = spark.createDataFrame(found, "lat_round double, lon_round double, ingested_at timestamp, temperature_c double, condition string, wind_speed double")
    assert rows(silver.daily_zone_weather(frame)) == [(1.0, 2.0, dt.date(2024, 5, 1), 3, 10.0, 20.0, 15.0, 9.0, 2)]


def outcomes(spark, cells):
    """History rows, one for each (weather points, wind points, offline) and count."""
    made = [(w, v, off) for (w, v, off), n in cells.items() for _ in range(n)]
    row = lambda i, w, v, off: tuple((dict(zip(schemas.HISTORY_NAMES, past(1, i, i, not off, 0.0), strict=True)) | {"weather_score": w, "wind_score": v}).values())
    return spark.createDataFrame([row(i, *r) for i, r in enumerate(made)], schemas.ddl(schemas.HISTORY_COLUMNS))


def test_calibration_has_the_exact_weights(spark):
    # odds of 1 in 4 at 10 points and 4 in 1 at 20: the slope is ln(16) / 10
    history_ = outcomes(spark, {(10, 0, True): 10, (10, 0, False): 40, (20, 0, True): 40, (20, 0, False): 10})
    found = dict(rows(models.calibrate(history_)))
    assert found["weather_score"] == pytest.approx(math.log(16) / 10, abs=1e-6) and found["wind_score"] is None and found["rows"] == 100


@pytest.mark.parametrize("cells", [
    {(10, 0, True): 5, (20, 0, False): 5},
    {(10, 0, True): 5, (10, 0, False): 5, (20, 20, False): 5, (20, 20, True): 3},
    {(10, 0, True): 5}], ids=["separated", "collinear", "one state"])
def test_calibration_fails_without_a_maximum(spark, cells):
    with pytest.raises(models.NoMaximum):
        models.calibrate(outcomes(spark, cells))


def test_outage_model_beats_the_base_rate(spark, data_root):
    history_ = spark.read.parquet(f"{data_root}/sf0.1/fact_station_status.parquet")
    chances = {(r.station_id, r.connection_id): r.p_offline for r in models.outage_prediction_model(spark, f"{data_root}/sf0.1").collect()}
    last = history_.agg(F.max("scored_at").alias("scored_at"))
    truth = {(r.station_id, r.connection_id): r.y for r in models.connector_runs(history_).join(last, "scored_at").collect()}
    assert chances.keys() == truth.keys()
    base = sum(truth.values()) / len(truth)
    loss = lambda p, y: -math.log(p if y else 1 - p)
    assert sum(loss(chances[k], y) for k, y in truth.items()) < sum(loss(base, y) for y in truth.values())
    ranked = sorted(truth, key=chances.get)
    places = [i for i, k in enumerate(ranked) if truth[k]]
    area = (sum(places) - len(places) * (len(places) - 1) / 2) / (len(places) * (len(truth) - len(places)))
    assert area > 0.7
