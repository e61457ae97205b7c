"""Run parameters: run time, energy rate and the risk-scoring tiers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default scoring run time used when a caller passes none.
DEFAULT_RUN_TS = dt.datetime(2024, 5, 30, 0, 0, 0, tzinfo=dt.timezone.utc)

# Dollars per kWh used to price an hour of lost charging.
DEFAULT_ENERGY_RATE = "0.35"


@dataclass(frozen=True)
class ScoringTiers:
    """Points that make up a connector's risk score.

    ``power_tiers`` is a list of (threshold_kw, points) checked from the
    highest threshold down; the first strict ``power_kw > threshold`` wins.
    Bands are (lower bound, name) pairs, highest first; anything below the
    last bound is ``Low``.
    """

    severe_conditions: tuple[str, ...] = ("Thunderstorm", "Snow")
    severe_points: int = 40
    rain_conditions: tuple[str, ...] = ("Rain",)
    rain_points: int = 20
    base_weather_points: int = 10
    hot_above_f: float = 95.0
    cold_below_f: float = 20.0
    temp_points: int = 20
    wind_above: float = 20.0
    wind_points: int = 20
    power_tiers: tuple[tuple[float, int], ...] = ((50.0, 10),)
    score_cap: int = 100
    bands: tuple[tuple[int, str], ...] = ((60, "High"), (30, "Medium"))
    lowest_band: str = "Low"


# The scoring in production use: +10 above 50 kW, bands at 60 and 30.
DEFAULT_TIERS = ScoringTiers()

# The alternative tiers described in the modelling guide: +30 above 150 kW,
# +20 above 50 kW, bands at 40 and 20.
GUIDE_TIERS = ScoringTiers(
    power_tiers=((150.0, 30), (50.0, 20)),
    bands=((40, "High"), (20, "Medium")),
)


@dataclass(frozen=True)
class RunConfig:
    """One frozen set of parameters for a run, so results are repeatable."""

    run_ts: dt.datetime = DEFAULT_RUN_TS
    energy_rate: str = DEFAULT_ENERGY_RATE
    tiers: ScoringTiers = field(default_factory=ScoringTiers)


def utc(ts: dt.datetime | str | None) -> dt.datetime | None:
    """Normalise a datetime or ISO text to an aware UTC datetime."""
    if ts is None:
        return None
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def from_micros(micros: int | None) -> dt.datetime | None:
    """Microseconds since 1970 as an aware UTC datetime.

    Collected timestamps come in the local time of the driver; their microseconds don't.
    """
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
