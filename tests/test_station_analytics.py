"""Outages, places and revenue over whole tables, against plain-Python statements of each question."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from chargewatch.plans import outages, revenue
from chargewatch.streaming.silence import followed, stream_silent_connectors
from tests import brute_force as ref

RUN = dt.datetime(2024, 5, 30)
HOUR = dt.timedelta(hours=1)
KEY = ("station_id", "connection_id")
LANDED = ("landed_at", "file_path", "line_no")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def lines(spark, tables, name="station_lines"):
    return [(r.file_path, r.line_no, r.landed_at, r.line) for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


def key_of(row):
    return tuple(row[name] for name in KEY)


def versions(rows):
    """Versions by connector in date order, each with the date of the next."""
    found = defaultdict(list)
    dated = [row for row in rows if row["date_last_status_update"]]
    for row in sorted(ref.newest(dated, [*KEY, "date_last_status_update"], [*LANDED, "element_index"]), key=lambda r: r["date_last_status_update"]):
        found[key_of(row)].append(row)
    for own in found.values():
        for row, after in zip(own, [*own[1:], None], strict=True):
            row["valid_to"] = after and after["date_last_status_update"]
    return found


def newest_record_rows(all_lines):
    """Flattened rows of the newest record of each station."""
    records = []
    for path, number, landed, line in all_lines:
        record = ref.parse(line)
        if record is not None and ref.integral(ref.get(record, "ID")) is not None:
            records.append({"station_id": ref.integral(record["ID"]), "date": ref.instant(ref.get(record, "DateLastStatusUpdate")), "landed_at": landed, "file_path": path, "line_no": number, "line": line})
    best = ref.newest(records, ["station_id"], ["date", *LANDED])
    return best, ref.station_rows([(r["file_path"], r["line_no"], r["landed_at"], r["line"]) for r in best])


def possible(row):
    return row["latitude"] is not None and row["longitude"] is not None and abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180


def metres(lat, lon, to_lat, to_lon):
    lat, lon, to_lat, to_lon = map(math.radians, (lat, lon, to_lat, to_lon))
    part = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(part)))


def apart(a, b):
    return metres(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def cents(row):
    if row["is_operational"] or row["data_quality_error"]:
        return Decimal(0)
    return (Decimal(repr(row["power_kw"] or 0.0)) * Decimal("0.35")).quantize(Decimal("0.01"), ROUND_HALF_UP)


def ordered(rows):
    return sorted((tuple(row) for row in rows), key=lambda row: [(value is not None, value) for value in row])


def test_outage_spread(spark, tables):
    found = []
    for own in versions(ref.station_rows(lines(spark, tables))).values():
        for before, row in zip(own, own[1:], strict=False):
            if before["is_operational"] != row["is_operational"] and row["is_operational"] is False:
                found.append((row["station_id"], row["connection_id"], row["date_last_status_update"], row["lat_round"], row["lon_round"]))
    expected = []
    for one in found:
        if None in one[3:]:
            expected.append((*one, None, None))
            continue
        near = [other for other in found if other is not one and other[3:] == one[3:] and abs(other[2] - one[2]) <= HOUR]
        expected.append((*one, len(near), len({other[0] for other in near} - {one[0]})))
    assert ordered(outages.outage_spread(spark, tables).collect()) == ordered(expected)


def test_close_outages_are_counted_across_midnight(spark):
    """Made-up starts of outages in one zone, as hours from midnight."""
    starts = [(1, -0.5), (2, 0.25), (2, 0.5), (3, 0.5), (4, 1.5), (None, 1.5), (None, 2.5), (5, 9.0)]
    rows = [(station, i, dt.datetime(2024, 5, 2) + HOUR * hour, 1.0, 2.0) for i, (station, hour) in enumerate(starts)]
    rows.append((6, 99, dt.datetime(2024, 5, 2), None, 2.0))
    got = outages.spread(spark.createDataFrame(rows, "station_id long, connection_id long, changed_at timestamp, lat_round double, lon_round double"))
    counts = {row.connection_id: (row.other_outages, row.other_stations) for row in got.collect()}
    for i, (station, hour) in enumerate(starts):
        near = [other for j, (other, at) in enumerate(starts) if j != i and abs(at - hour) <= 1]
        assert counts[i] == (len(near), len(set(near) - {station})), i
    assert counts[99] == (None, None)


def test_repair_times(spark, tables):
    ended = defaultdict(list)
    for own in versions(ref.station_rows(lines(spark, tables))).values():
        own = [row for row in own if row["connection_id"] is not None and row["date_last_status_update"] < RUN]
        start = None
        for row in own:
            if row["is_operational"] and start:
                ended[start["operator_name"]].append((row["date_last_status_update"] - start["date_last_status_update"], True))
                start = None
            elif not row["is_operational"] and not start:
                start = row
        if start:
            ended[start["operator_name"]].append((RUN - start["date_last_status_update"], False))
    expected = []
    for operator, times in ended.items():
        share, median = Fraction(1), None
        for length in sorted({length for length, repaired in times if repaired}):
            share *= 1 - Fraction(times.count((length, True)), sum(other >= length for other, _ in times))
            if share <= Fraction(1, 2):
                median = length / HOUR
                break
        expected.append((operator, len(times), sum(not repaired for _, repaired in times), median))
    got, expected = ordered(outages.repair_time_by_operator(spark, tables).collect()), ordered(expected)
    assert [row[:3] for row in got] == [row[:3] for row in expected]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in expected])


def matched(own, partner, max_m):
    """Goes through all pairs in order and takes those that are still free."""
    pairs, taken = [], []
    for a, row in own.items():
        for b, other in partner.items():
            names = [name and name.strip().lower() for name in (row["operator_name"], other["operator_name"])]
            if apart(row, other) <= max_m:
                pairs.append((not (names[0] is not None and names[0] == names[1]), round(apart(row, other)), a, b))
    for other, distance, a, b in sorted(pairs):
        if all(a != pair[0] and b != pair[1] for pair in taken):
            taken.append((a, b, distance, not other))
    return taken


def test_restated_revenue(spark, tables):
    rows, expected = ref.station_rows(lines(spark, tables)), []
    order = ["date_last_status_update", *LANDED, "element_index"]
    days = [dt.date(2024, 3, 20) + dt.timedelta(days=i) for i in range(30)]
    for day in days:
        cutoff = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        seen = [row for row in rows if row["landed_at"] < cutoff]
        known = [row for row in rows if (row["landed_at"] < RUN and row["date_last_status_update"] < cutoff if row["date_last_status_update"] else row["landed_at"] < cutoff)]
        reported, restated = ({key_of(row): cents(row) for row in ref.newest(state, KEY, order)} for state in (seen, known))
        changed = sum(reported.get(key, 0) != restated.get(key, 0) for key in {*reported, *restated})
        expected.append((day, float(sum(reported.values())), float(sum(restated.values())), changed))
    assert ordered(revenue.revenue_restatement(spark, tables, days[0], days[-1]).collect()) == expected


def test_forecasts(spark, tables):
    first, series = dt.datetime(2024, 3, 1), defaultdict(lambda: [Decimal(0)] * 91)
    for own in versions(ref.station_rows([line for line in lines(spark, tables) if line[2] < RUN])).values():
        for row in own:
            covered = [i for i in range(91) if row["date_last_status_update"] <= first + dt.timedelta(days=i) < (row["valid_to"] or dt.datetime.max)]
            if row["connection_id"] is not None and not row["data_quality_error"]:
                for i in covered:
                    series[row["lat_round"], row["lon_round"]][i] += cents(row)
    got = {tuple(row[:2]): tuple(row[2:]) for row in revenue.revenue_risk_forecast(spark, tables).collect()}
    assert got.keys() == series.keys()
    for zone, values in series.items():
        best = None
        for weight in [i / 10 for i in range(1, 10)]:
            level, errors = float(values[0]), []
            for value in values[1:]:
                errors.append(float(value) - level)
                level += weight * errors[-1]
            squares = sum(error * error for error in errors)
            if best is None or squares < best[0]:
                best = (squares, weight, level * 168, sum(map(abs, errors)) / len(errors))
        assert got[zone] == pytest.approx(best[1:])


def silent(times, run, least=3):
    """Every silence that outlasts all before it, for sightings at ``times``."""
    alerts, longest = [], 0
    for i, (last, after) in enumerate(zip(times, [*times[1:], math.inf], strict=True)):
        if i >= least and last + longest < min(after, run):
            alerts.append((last, last + longest))
        longest = max(longest, after - last)
    return alerts


def test_silence_needs_a_limit_and_outlasts_it():
    times = [0, 5, 6, 8, 13, 14, 20, 21, 40]
    assert silent(times, 1000) == [(14, 19), (21, 27), (40, 59)] and silent(times, 59) == [(14, 19), (21, 27)]
    for cut in range(len(times)):
        state, first = followed(times[:cut], None, 3)
        state, second = followed([*times[max(cut - 1, 0):]][::-1], state, 3)
        assert first + second == [(14, 19), (21, 27)] and state == (40, 19, 8, False)


def test_silent_connectors_are_found_while_files_land(spark, tables, scratch_dir):
    """Files land one by one; the stream stops once in between and is asked twice at the end."""
    seen = defaultdict(set)
    micros = lambda time: (time - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    all_lines = [line for line in lines(spark, tables) if line[2] < RUN]
    for row in ref.station_rows(all_lines):
        if None not in key_of(row):
            seen[key_of(row)].add(micros(row["landed_at"]))
    expected = sorted((*key, *alert) for key, times in seen.items() for alert in silent(sorted(times), micros(RUN)))
    frame = spark.read.parquet(f"{tables}/station_lines.parquet")
    landings, got = sorted({line[2] for line in all_lines}), []
    parts = [landings[i:i + len(landings) // 3 + 1] for i in range(0, len(landings), len(landings) // 3 + 1)]
    for number, part in enumerate(parts):
        frame.where(frame.landed_at.between(part[0], part[-1])).coalesce(1).write.parquet(f"{scratch_dir}/landed/{number}")
        clock = RUN if part is parts[-1] else part[-1]
        for _ in range(1 + (part is parts[-1])):
            found = stream_silent_connectors(spark, f"{scratch_dir}/landed", f"{scratch_dir}/work", clock.replace(tzinfo=dt.timezone.utc), files_per_batch=1)
            got.append(sorted((row.station_id, row.connection_id, micros(row.last_seen), micros(row.alert_at)) for row in found.collect()))
            due = [alert for alert in expected if alert[3] < micros(clock)]
            assert got[-1] == due


def test_silences_do_not_depend_on_the_order_of_files_in_a_batch(spark, scratch_dir):
    """Made-up landings of a station, the last ones first, with one batch for all files of a run."""
    hours, start = [0, 5, 6, 8, 13, 14, 20, 21, 40], dt.datetime(2024, 5, 1)
    line = '{"ID": 1, "Connections": [{"ID": 11}]}'
    for number, part in enumerate((hours[:5], hours[5:])):
        for hour in reversed(part):
            rows = [(f"{hour}.json", 1, start + dt.timedelta(hours=hour), line)]
            spark.createDataFrame(rows, "file_path string, line_no int, landed_at timestamp, line string").write.parquet(f"{scratch_dir}/landed/{number}/{hour}")
        found = stream_silent_connectors(spark, f"{scratch_dir}/landed", f"{scratch_dir}/work", start + dt.timedelta(hours=100), files_per_batch=None)
    got = sorted(tuple((time - start) // dt.timedelta(hours=1) for time in row[2:]) for row in found.collect())
    assert got == silent(hours, 100) == [(14, 19), (21, 27), (40, 59)]


def test_rate_shifts_are_the_likeliest_of_all_days(spark):
    """Made-up outages: a zone that gets worse, one that gets better, a steady one and a single outage."""
    first, length = dt.date(2024, 3, 1), 60
    days = {(1.0, 1.0): [*range(0, 40, 9), *range(40, 60), *range(41, 60)], (2.0, 1.0): [*range(20)] * 2, (3.0, 1.0): list(range(0, 60, 2)), (4.0, 1.0): [59]}
    rows = [(*zone, dt.datetime.combine(first, dt.time(5)) + dt.timedelta(days=day)) for zone, own in days.items() for day in own]
    rows += [(None, 1.0, rows[0][2]), (4.0, 1.0, dt.datetime(2024, 2, 1))]
    frame = spark.createDataFrame(rows, "lat_round double, lon_round double, changed_at timestamp")
    part = lambda count, over: count * math.log(count / over) if count else 0
    expected = {}
    for zone, own in days.items():
        counts = {cut: sum(day < cut for day in own) for cut in range(1, length)}
        gain = {cut: part(n, cut) + part(len(own) - n, length - cut) - part(len(own), length) for cut, n in counts.items()}
        cut = max(gain, key=gain.get)
        expected[zone] = (first + dt.timedelta(days=cut), pytest.approx(counts[cut] / cut), pytest.approx((len(own) - counts[cut]) / (length - cut)), pytest.approx(gain[cut]))
    got = lambda **least: {tuple(row[:2]): tuple(row[2:]) for row in outages.rate_shifts(frame, first, first + dt.timedelta(days=length - 1), **least).collect()}
    assert got(least_gain=0.0) == expected
    assert got().keys() == {(1.0, 1.0), (2.0, 1.0)} and expected[1.0, 1.0][0] == dt.date(2024, 4, 10)
