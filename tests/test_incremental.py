"""History appends, feed paging and bookmarks, landing loads, repairs, checks, streaming."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from chargewatch import schemas
from chargewatch.plans import checks, gold, models, silver
from chargewatch.plans.gold import StatusHistory
from chargewatch.sources import feeds, landing
from chargewatch.streaming import silver_stream
from chargewatch.streaming.silver_stream import stream_station_silver, stream_weather_silver

RUN = dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc)


def test_history_append_is_strict_and_idempotent(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    fct = gold.risk_fact(spark, tables)
    n_new = fct.count()
    empty = StatusHistory(spark, None, f"{scratch_dir}/h1")
    assert empty.append(fct, RUN) == n_new
    assert empty.append(fct, RUN) == 0
    assert empty.append(fct, RUN - dt.timedelta(days=1)) == 0
    assert empty.read().count() == n_new
    based = StatusHistory(spark, f"{tables}/fact_station_status.parquet", f"{scratch_dir}/h2")
    stored = spark.read.parquet(f"{tables}/fact_station_status.parquet").count()
    based.append(fct, RUN)
    based.append(fct, RUN)
    assert based.read().count() == stored + n_new


# Made-up station records for the paging tests; not real feed data.
FAKE = [json.dumps({"ID": i, "DateLastStatusUpdate": "2024-05-01T00:00:00Z"}) for i in range(250)]


def pages_from(records, fail_offsets=()):
    def fetch(offset, limit, since):
        if offset in fail_offsets:
            raise IOError("feed unavailable")
        return records[offset:offset + limit]
    return fetch


def test_paging_stops_at_short_page_and_cap(spark, scratch_dir):
    log = feeds.RunLog(spark, f"{scratch_dir}/log")
    full = feeds.land_station_fetch(spark, feeds.http_pages(spark, pages_from(FAKE), None, 100, 5000),
                                    f"{scratch_dir}/b1", log, RUN)
    assert full.records.count() == 250 and not full.truncated
    assert log.bookmark("ev_stations", RUN) == RUN
    capped = feeds.land_station_fetch(spark, feeds.http_pages(spark, pages_from(FAKE), None, 100, 150),
                                      f"{scratch_dir}/b2", feeds.RunLog(spark, f"{scratch_dir}/log2"), RUN, 100, 150)
    assert capped.records.count() == 200 and capped.truncated


def test_failed_page_lands_earlier_pages_and_keeps_bookmark(spark, scratch_dir):
    log = feeds.RunLog(spark, f"{scratch_dir}/log")
    res = feeds.land_station_fetch(spark, feeds.http_pages(spark, pages_from(FAKE, {100}), None, 100, 5000),
                                   f"{scratch_dir}/b", log, RUN)
    assert res.failed and res.records.count() == 100
    assert log.bookmark("ev_stations", RUN) is None
    assert spark.read.text(feeds.bronze_dir(f"{scratch_dir}/b", "ev_stations", RUN)).count() == 100


def test_empty_fetch_writes_nothing(spark, scratch_dir):
    log = feeds.RunLog(spark, f"{scratch_dir}/log")
    res = feeds.land_station_fetch(spark, feeds.http_pages(spark, pages_from([]), None, 100, 5000),
                                   f"{scratch_dir}/b", log, RUN)
    assert res.records.count() == 0
    assert log.bookmark("ev_stations", RUN) is None
    assert log.bookmark("weather", RUN) == RUN - dt.timedelta(days=7)


def test_weather_tags_replace_zone_and_time(spark):
    found = spark.createDataFrame([(40.7, -74.0, '{"main":{"temp":1},"_lat_round":1.0}'), (1.0, 2.0, None)],
                                  "lat_round double, lon_round double, line string")
    rows = {r.lat_round: r for r in feeds.tag_readings(found, RUN).collect()}
    payload = json.loads(rows[40.7].payload)
    assert payload["_lat_round"] == 40.7 and payload["_lon_round"] == -74.0
    assert payload["_ingested_at"] == "2024-05-30T00:00:00.000000+00:00" and payload["main"] == {"temp": 1}
    assert rows[1.0].fetched is False and rows[1.0].payload is None


def test_landing_load_rejects_wide_text_and_is_idempotent(spark, data_root, scratch_dir):
    ev = spark.read.parquet(f"{data_root}/sf0.001/ev_stations.parquet").limit(3)
    wide = ev.limit(1).withColumn("postcode", F.lit("x" * 21))
    src = ev.unionByName(wide)
    for _ in range(2):
        out = landing.load_landing(src, schemas.EV_COLUMNS, f"{scratch_dir}/t", f"{scratch_dir}/r",
                                   ["station_id", "connection_id"])
    assert out.count() == ev.where(landing.fits(schemas.EV_COLUMNS)).count()
    rejects = spark.read.parquet(f"{scratch_dir}/r").where("column_name = 'postcode' AND value_length = 21")
    assert rejects.count() == 1 and rejects.first().reason == "value too long"


def test_repair_keeps_newest_row_and_no_helper_column(spark, data_root, scratch_dir):
    path = f"{scratch_dir}/ev"
    spark.read.parquet(f"{data_root}/sf0.01/ev_stations.parquet").write.parquet(path)
    repaired = landing.repair_in_place(spark, path, landing.newest_stations)
    assert repaired.columns == schemas.EV_NAMES
    keys = repaired.groupBy("station_id", "connection_id").count()
    assert keys.where("count > 1").count() == 0


def test_checks_fail_on_broken_models(spark):
    ddl = "station_id bigint, latitude double, longitude double, lat_round double, lon_round double"
    broken = spark.createDataFrame([(None, 1.0, 1.0, 1.0, 1.0), (1, None, 1.0, 1.0, 1.0)], ddl)
    dim = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (None, 3.0, 3.0)],
                                "station_id bigint, latitude double, longitude double")
    res = {(r.model, r.column_name, r.check): r.failures
           for r in checks.model_checks("stg_ev", broken).unionByName(
               checks.unique_check("dim_station", dim, "station_id")).collect()}
    assert res[("stg_ev", "station_id", "not_null")] == 1
    assert res[("stg_ev", "latitude", "not_null")] == 1
    assert res[("dim_station", "station_id", "unique")] == 2


def test_calibration_solves_the_score_equations(spark, data_root):
    hist = spark.read.parquet(f"{data_root}/sf0.1/fact_station_status.parquet")
    coef = {r.term: r.coefficient for r in models.risk_weight_calibration(spark, f"{data_root}/sf0.1").collect()}
    rows = models.labelled_history(gold.history_rows(hist)).select("y", *models.SCORE_TERMS).toPandas()
    terms = [t for t in models.SCORE_TERMS if coef[t] is not None]
    x = np.hstack([np.ones((len(rows), 1)), rows[terms].to_numpy(float)])
    beta = np.array([coef["intercept"]] + [coef[t] for t in terms])
    p = 1 / (1 + np.exp(-(x @ beta)))
    assert np.max(np.abs(x.T @ (rows["y"].to_numpy() - p))) < 1e-4 * len(rows)
    assert coef["rows"] == len(rows)


def test_stream_equals_batch_build(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/station_lines.parquet")
    lines.repartition(5, "file_path").write.parquet(f"{scratch_dir}/landed")
    streamed = stream_station_silver(spark, f"{scratch_dir}/landed", f"{scratch_dir}/state",
                                     f"{scratch_dir}/chk", RUN, files_per_batch=2, timeout_s=600)
    batch = silver.station_snapshot(lines, RUN)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_resumes_after_a_stop_without_loss_or_double_counting(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/station_lines.parquet")
    first = lines.where(F.col("landed_at") < F.lit("2024-04-15").cast("timestamp"))
    later = lines.where(F.col("landed_at") >= F.lit("2024-04-15").cast("timestamp"))
    first.write.parquet(f"{scratch_dir}/landed/part_a")
    args = (f"{scratch_dir}/landed", f"{scratch_dir}/state", f"{scratch_dir}/chk", RUN)
    stream_station_silver(spark, *args, files_per_batch=1, timeout_s=600)
    later.write.parquet(f"{scratch_dir}/landed/part_b")
    resumed = stream_station_silver(spark, *args, files_per_batch=1, timeout_s=600)
    batch = silver.station_snapshot(lines, RUN)
    assert resumed.exceptAll(batch).count() == 0 and batch.exceptAll(resumed).count() == 0


def test_weather_stream_equals_batch_build_after_each_stop(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/weather_lines.parquet")
    for i, rows in enumerate(lines.randomSplit([1.0] * 5, 3)):
        rows.coalesce(1).write.parquet(f"{scratch_dir}/landed/{i}")
        out = stream_weather_silver(spark, f"{scratch_dir}/landed", f"{scratch_dir}/state", f"{scratch_dir}/chk", RUN, files_per_batch=1, timeout_s=600)
    batch = silver.weather_snapshot(lines, RUN)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_a_batch_writes_only_what_it_changes(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/station_lines.parquet")
    state = silver_stream.NewestRows(spark, f"{scratch_dir}/state", silver.station_rows, silver.STATION_KEY, silver.station_order(), silver_stream.STATION_STATE_COLS)
    assert state.current().count() == 0
    state.add(lines, 0)
    before = sorted(map(str, state.current().collect()))
    one = lines.where("line_no = 1").limit(1)
    state.add(one, 1)
    state.add(one, 1)
    state.add(lines.limit(0), 2)
    assert 0 < spark.read.parquet(f"{scratch_dir}/state/batch=1").count() <= silver.station_rows(silver.bronze.records(one)).count()
    assert sorted(map(str, state.current().collect())) == before


def test_pages_are_requested_once_and_errors_past_the_end_do_not_count(spark, scratch_dir):
    calls = f"{scratch_dir}/calls"

    def fetch(offset, limit, since):
        with open(calls, "a") as log:
            log.write(f"{offset}\n")
        if offset > 200:
            raise OSError("past the end")
        return FAKE[offset:offset + limit]

    log = feeds.RunLog(spark, f"{scratch_dir}/log")
    res = feeds.land_station_fetch(spark, feeds.http_pages(spark, fetch, None, wave=5), f"{scratch_dir}/b", log, RUN)
    assert res.records.count() == 250 and not res.failed and log.bookmark("ev_stations", RUN) == RUN
    with open(calls) as asked:
        assert sorted(map(int, asked)) == [0, 100, 200, 300, 400]


def test_fetch_without_a_cap_lands_everything(spark, scratch_dir):
    many = [json.dumps({"ID": i}) for i in range(5650)]  # made-up records
    log = feeds.RunLog(spark, f"{scratch_dir}/log")
    res = feeds.land_station_fetch(spark, feeds.http_pages(spark, pages_from(many), None, wave=30), f"{scratch_dir}/b", log, RUN)
    assert res.pages == 57 and not res.truncated
    assert sorted(r.value for r in spark.read.text(feeds.bronze_dir(f"{scratch_dir}/b", "ev_stations", RUN)).collect()) == sorted(many)


def test_landed_text_and_json_files_are_read_in_line_order(spark, scratch_dir):
    spark.createDataFrame([(f'{{"ID":{i}}}',) for i in range(50)], "value string").coalesce(1).write.text(f"{scratch_dir}/a/x")
    with open(f"{scratch_dir}/a/y.json", "w") as out:
        out.write('{"ID":1}\n{"ID":2}\n')
    lines = silver.bronze.read_ndjson(spark, f"{scratch_dir}/a").orderBy("file_path", "line_no").collect()
    assert [r.line for r in lines] == [f'{{"ID":{i}}}' for i in range(50)] + ['{"ID":1}', '{"ID":2}']
    assert lines[-1].file_path == "y.json"


def test_weather_response_with_nan_is_a_reading(spark):
    found = spark.createDataFrame([(1.0, 2.0, '{"main":{"temp":NaN},"name":"a,NaN"}')], "lat_round double, lon_round double, line string")
    row = feeds.tag_readings(found, RUN).first()
    assert row.fetched and json.loads(row.payload)["name"] == "a,NaN"


def test_a_landed_file_is_parsed_by_many_tasks(spark, scratch_dir):
    plans = []

    def flatten(records):
        plans.append(records._jdf.queryExecution().analyzed().toString())
        return records.select("file_path", "line_no")

    lines = spark.createDataFrame([("a", 1, None, "{}")], silver_stream.LINES_DDL).coalesce(1)
    silver_stream.NewestRows(spark, f"{scratch_dir}/rows", flatten, ["line_no"], [F.col("file_path")], ["file_path", "line_no"]).add(lines, 0)
    assert "RepartitionByExpression" in plans[0]
