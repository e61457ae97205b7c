"""Gaps and fields of the landed feeds, against plain-Python statements over whole tables."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from chargewatch.sources import feed_audit
from tests import brute_force as ref
from tests.test_station_analytics import RUN, lines, newest_record_rows, ordered

DAY = dt.timedelta(days=1)


def gaps_and_stations(stations, weather, run):
    stations, weather = ([line for line in feed if line[2] < run] for feed in (stations, weather))
    days = {feed: {line[2].date() for line in rows if ref.parse(line[3]) is not None} for feed, rows in (("ev_stations", stations), ("weather", weather))}
    newest, rows = newest_record_rows(stations)[0], []
    for feed, own in days.items():
        day, gaps = min(set().union(*days.values())), []
        while dt.datetime.combine(day, dt.time()) + DAY <= run:
            if day not in own:
                if gaps and gaps[-1][1] == day - DAY:
                    gaps[-1][1] = day
                else:
                    gaps.append([day, day])
            day += DAY
        for first, last in gaps:
            old = [(row["station_id"], row["landed_at"], row["date"]) for row in newest if row["landed_at"] < dt.datetime.combine(first, dt.time())]
            rows += [(feed, first, last, *station) for station in old or [(None, None, None)]]
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("run", [RUN, RUN + 5 * DAY, dt.datetime(2024, 3, 20, 12)])
def test_gaps(spark, data_root, scale, run):
    tables = f"{data_root}/{scale}"
    expected = gaps_and_stations(lines(spark, tables), lines(spark, tables, "weather_lines"), run)
    assert ordered(feed_audit.feed_gap_report(spark, tables, run.replace(tzinfo=dt.timezone.utc)).collect()) == ordered(expected)


def test_paths_of_a_made_up_record():
    record = {"a": [{"b": 1}, {"b": None}, [True, []]], "": {"": "x"}, "c.d": 1.5}
    assert feed_audit.typed_paths(record) == {
        ("a", "array"), ("a[]", "object"), ("a[].b", "number"), ("a[].b", "null"), ("a[]", "array"), ("a[][]", "boolean"), ("a[][]", "array"),
        ("", "object"), (".", "string"), ("c.d", "number")}


def test_a_task_passes_on_paths_not_records():
    """Records made up for the test."""
    records = pa.RecordBatch.from_pydict({"feed": ["a"] * 1000, "landed": [*range(999), None], "record": ['{"x": {"y": 1}}'] * 1000})
    rows = [tuple(row.values()) for batch in feed_audit.path_counts(iter([records])) for row in batch.to_pylist()]
    assert sorted(rows) == [("a", "x", "object", 1000, 0, 998), ("a", "x.y", "number", 1000, 0, 998)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fields(spark, data_root, scale):
    found = {}
    for name in ("station_lines", "weather_lines", "partner_lines"):
        for path, _, landed, line in lines(spark, f"{data_root}/{scale}", name):
            record = ref.parse(line)
            for key in flattened(record) if record is not None else ():
                found.setdefault((path.split("/")[0], *key), []).append(landed)
    got = {tuple(row[:3]): tuple(row[3:]) for row in feed_audit.feed_schema_drift(spark, f"{data_root}/{scale}").collect()}
    assert got == {key: (len(times), min(times), max(times)) for key, times in found.items()}


def flattened(value, path=None):
    """Paths and types of a value, by recursion."""
    names = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
    found = set() if path is None else {(path, names[type(value)])}
    inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    return found.union(*(flattened(v, p) for p, v in inner))
