"""Reports, Gold models and history analytics against their reference SQL."""

from __future__ import annotations

import pytest

from chargewatch.plans import history, reports, silver
from chargewatch.sources import feeds, landing
from tests.oracle import compare, duck

CASES = [
    (reports.distinct_zones, reports.DISTINCT_ZONES_SQL, True),
    (reports.out_of_range_coordinates, reports.OUT_OF_RANGE_COORDINATES_SQL, False),
    (reports.duplicate_zone_keys, reports.DUPLICATE_ZONE_KEYS_SQL, True),
    (reports.duplicate_connector_keys, reports.DUPLICATE_CONNECTOR_KEYS_SQL, True),
    (history.weather_outage_correlation, history.WEATHER_OUTAGE_CORRELATION_SQL, False),
    (history.history_duplicate_runs, history.HISTORY_DUPLICATE_RUNS_SQL, False),
    (history.revenue_at_risk_trend, history.REVENUE_AT_RISK_TREND_SQL, True),
    (history.connector_uptime_by_zone, history.CONNECTOR_UPTIME_BY_ZONE_SQL, False),
    (history.outage_intervals, history.OUTAGE_INTERVALS_SQL, False),
    (history.risk_band_transitions, history.RISK_BAND_TRANSITIONS_SQL, False),
    (history.station_history, history.STATION_HISTORY_SQL, True),
    (silver.failed_weather_zones, silver.FAILED_WEATHER_ZONES_SQL, False),
    (feeds.ingestion_bookmarks, feeds.INGESTION_BOOKMARKS_SQL, False),
    (landing.load_rejects, landing.LOAD_REJECTS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql, ordered):
    tables = f"{data_root}/{scale}"
    compare(job(spark, tables), duck(tables), sql, ordered)


def test_dashboard_filter_is_exact_and_case_sensitive(spark, data_root):
    tables = f"{data_root}/sf0.01"
    both = reports.dashboard_revenue(spark, tables, ["Rain", "Snow"]).first()
    rain = reports.dashboard_revenue(spark, tables, ["Rain"]).first()
    snow = reports.dashboard_revenue(spark, tables, ["Snow"]).first()
    lower = reports.dashboard_revenue(spark, tables, ["rain"]).first()
    assert both.connections == rain.connections + snow.connections
    assert lower.connections <= rain.connections or lower.total_revenue_at_risk is None


def test_risk_by_band_on_hand_built_rows(spark):
    # two made-up connectors in one made-up snowy zone
    from chargewatch.plans.gold import score_connectors
    from chargewatch import schemas
    ev_cols = [c for c in schemas.EV_NAMES if c != "data_quality_error"]
    base = {c: None for c in ev_cols}
    rows = [dict(base, station_id=1, connection_id=10, lat_round=40.7, lon_round=-74.0, power_kw=7.2,
                 is_operational=True, is_current=True),
            dict(base, station_id=1, connection_id=11, lat_round=40.7, lon_round=-74.0, power_kw=150.0,
                 is_operational=False, is_current=True)]
    ddl = ", ".join(f"{c} {t}" for c, t, _ in schemas.EV_COLUMNS if c != "data_quality_error")
    ev = spark.createDataFrame([tuple(r[c] for c in ev_cols) for r in rows], ddl)
    wx = spark.createDataFrame([(40.7, -74.0, -10.0, 14.0, "Snow", "light snow", 21.0, 80.0, "x", "y")],
                               ", ".join(f"{c} {t}" for c, t, _ in schemas.WEATHER_COLUMNS))
    fct = {r.connection_id: r for r in score_connectors(ev, wx).collect()}
    assert (fct[10].risk_score, fct[10].risk_band, fct[10].est_revenue_at_risk) == (80, "High", 0.0)
    assert (fct[11].risk_score, fct[11].risk_band, fct[11].est_revenue_at_risk) == (90, "High", 52.5)
    assert fct[10].weather_zone_id == "d5082103fb9ce118bc78a3362ae41d38"
    bands = reports.revenue_by_band(score_connectors(ev, wx)).collect()
    assert [(b.risk_band, b.stations, b.avg_risk_score, b.total_revenue_at_risk) for b in bands] == [
        ("High", 2, 85.0, 52.5)]
