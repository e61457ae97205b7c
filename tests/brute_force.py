"""Plain-Python statement of the Silver rules, used as a brute-force oracle in tests.

Row by row with the standard ``json`` module: duplicate keys keep the last
value, a bare NaN is read as null, only JSON objects are records.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def parse(line):
    if line is None or not line.strip():
        return None
    try:
        v = json.loads(line, parse_constant=lambda c: None if c == "NaN" else float(c))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def get(obj, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(obj, list) or len(obj) <= p:
                return None
            obj = obj[p]
        else:
            if not isinstance(obj, dict) or p not in obj:
                return None
            obj = obj[p]
    return obj


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def integral(x, bits=64):
    if not is_num(x):
        return None
    if isinstance(x, float):
        if not math.isfinite(x) or not x.is_integer():
            return None
        x = int(x)
    lim = 2 ** (bits - 1)
    return x if -lim <= x < lim else None


def number(x):
    if not is_num(x):
        return None
    x = float(x)
    return None if math.isnan(x) else x


def number_or_text(x):
    if isinstance(x, str):
        try:
            if "_" in x:
                return None
            x = float(x.strip())
        except ValueError:
            return None
        return None if math.isnan(x) else x
    return number(x)


def text(x):
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if is_num(x):
        return json.dumps(x)
    return None


def boolean(x):
    return x if isinstance(x, bool) else None


def instant(x, micros=False):
    if not isinstance(x, str) or not ISO.match(x):
        return None
    s = x.replace(" ", "T", 1)
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", s)
    frac = (m.group(2) or "")[:7]
    try:
        t = dt.datetime.fromisoformat(m.group(1) + frac + m.group(3))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t if micros else t.replace(microsecond=0)


def zone(x):
    """One decimal as numpy rounds it: scale, round half to even, unscale."""
    return None if x is None else float(np.round(x, 1)) + 0.0


def station_rows(lines):
    """lines: iterable of (file_path, line_no, landed_at, line)."""
    out = []
    for fp, ln, landed, line in lines:
        r = parse(line)
        if r is None:
            continue
        a = get(r, "AddressInfo")
        st = dict(
            station_id=integral(get(r, "ID")), uuid=text(get(r, "UUID")),
            operator_id=integral(get(r, "OperatorID"), 32), operator_name=text(get(r, "OperatorInfo", "Title")),
            usage_type_id=integral(get(r, "UsageTypeID"), 32), status_type_id=integral(get(r, "StatusTypeID"), 32),
            number_of_points=integral(get(r, "NumberOfPoints"), 32),
            is_recently_verified=boolean(get(r, "IsRecentlyVerified")),
            date_created=instant(get(r, "DateCreated")), date_last_verified=instant(get(r, "DateLastVerified")),
            date_last_status_update=instant(get(r, "DateLastStatusUpdate")),
            title=text(get(a, "Title")), address_line1=text(get(a, "AddressLine1")),
            address_line2=text(get(a, "AddressLine2")), town=text(get(a, "Town")),
            state_or_province=text(get(a, "StateOrProvince")), postcode=text(get(a, "Postcode")),
            country_id=integral(get(a, "CountryID"), 32), country_iso_code=text(get(a, "Country", "ISOCode")),
            latitude=number_or_text(get(a, "Latitude")), longitude=number_or_text(get(a, "Longitude")),
            related_url=text(get(a, "RelatedURL")),
        )
        conns = r.get("Connections")
        if not isinstance(conns, list) or len(conns) == 0:
            elems = [(None, None)]
        else:
            elems = [(i, c) for i, c in enumerate(conns) if isinstance(c, dict)]
        for i, c in elems:
            status = get(c, "StatusTypeID")
            row = dict(st, file_path=fp, line_no=ln, landed_at=landed, element_index=i,
                       connection_id=integral(get(c, "ID")),
                       connection_type_id=integral(get(c, "ConnectionTypeID"), 32),
                       connection_type_name=text(get(c, "ConnectionType", "FormalName")),
                       connection_status_type_id=integral(status, 32), level_id=integral(get(c, "LevelID"), 32),
                       level_description=text(get(c, "Level", "Description")),
                       amps=number_or_text(get(c, "Amps")), voltage=number_or_text(get(c, "Voltage")),
                       power_kw=number_or_text(get(c, "PowerKW")),
                       current_type_id=integral(get(c, "CurrentTypeID"), 32),
                       current_type_description=text(get(c, "CurrentType", "Description")),
                       quantity=integral(get(c, "Quantity"), 32),
                       is_operational=None if c is None else (is_num(status) and float(status) == 50.0))
            row["lat_round"], row["lon_round"] = zone(row["latitude"]), zone(row["longitude"])
            row["data_quality_error"] = (row["station_id"] is None or row["latitude"] is None
                                         or row["longitude"] is None
                                         or (row["power_kw"] is not None and row["power_kw"] < 0))
            out.append(row)
    return out


def newest(rows, keys, order):
    """order: list of column names, each compared descending with None oldest."""
    best = {}
    for r in rows:
        k = tuple(r[c] for c in keys)
        rank = tuple((0, 0) if r[c] is None else (1, r[c]) for c in order)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [r for _, r in best.values()]


def silver_stations(lines):
    order = ["date_last_status_update", "landed_at", "file_path", "line_no", "element_index"]
    return newest(station_rows(lines), ["station_id", "connection_id"], order)


def weather_rows(lines):
    out = []
    for fp, ln, landed, line in lines:
        r = parse(line)
        if r is None:
            continue
        main, wind, wl = r.get("main", {}), r.get("wind", {}), r.get("weather", [])
        if ("main" in r and not isinstance(main, dict)) or ("wind" in r and not isinstance(wind, dict)):
            continue
        if "weather" in r and not isinstance(wl, list):
            continue
        if isinstance(wl, list) and wl and not isinstance(wl[0], dict):
            continue
        if isinstance(main, dict) and "temp" in main and not is_num(main["temp"]):
            continue
        temp = number(get(main, "temp"))
        first = wl[0] if isinstance(wl, list) and wl else {}
        lat, lon = number_or_text(r.get("_lat_round")), number_or_text(r.get("_lon_round"))
        if lat is None or lon is None:
            continue
        out.append(dict(file_path=fp, line_no=ln, landed_at=landed, lat_round=lat, lon_round=lon,
                        temperature_c=None if temp is None else round(temp, 2),
                        temperature_f=None if temp is None else round(temp * 9 / 5 + 32, 2),
                        condition=text(first.get("main")), condition_description=text(first.get("description")),
                        wind_speed=number(get(wind, "speed")), humidity=number(get(main, "humidity")),
                        ingested_at=instant(r.get("_ingested_at"), micros=True)))
    return out


def silver_weather(lines):
    return newest(weather_rows(lines), ["lat_round", "lon_round"], ["ingested_at", "landed_at", "file_path", "line_no"])
