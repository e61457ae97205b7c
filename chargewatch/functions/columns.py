"""Scalar column functions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargewatch.config import ScoringTiers

# ISO-8601 date-time text: date, 'T' or a space, time, optional fraction,
# optional 'Z' or +-HH:MM offset (none means UTC).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

MONEY = "decimal(38,2)"


def geo_zone(c: Column | str) -> Column:
    """Round a coordinate to one decimal, ties to even, without negative zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)


def zone_text(lat: Column | str, lon: Column | str) -> Column:
    """The zone as text 'LAT,LON', one decimal each, no negative zero."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.concat(_one_decimal(lat), F.lit(","), _one_decimal(lon))


def _one_decimal(c: Column) -> Column:
    return c.try_cast("decimal(38,1)").cast("string")


def zone_id(lat: Column | str = "lat_round", lon: Column | str = "lon_round") -> Column:
    """Surrogate key of a weather zone: lower-case hex MD5 of 'LAT,LON'."""
    return F.md5(zone_text(lat, lon))


def iso_instant(c: Column | str) -> Column:
    """Parse ISO-8601 date-time text to a UTC timestamp with microseconds.

    Text that is not an ISO date-time (a bare date, US-style dates, padding,
    words) gives null, as does an impossible calendar date.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(c))


def iso_seconds(c: Column | str) -> Column:
    """``iso_instant`` truncated to whole seconds."""
    return F.date_trunc("second", iso_instant(c))


def iso_text(c: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DDTHH:MM:SSZ' text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_micros_text(c: Column | str) -> Column:
    """Format a timestamp as ISO text with microseconds and '+00:00'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")



def offline(c: Column | str = "is_operational") -> Column:
    """True when a connector is offline or of unknown status."""
    c = F.col(c) if isinstance(c, str) else c
    return ~F.coalesce(c, F.lit(False))


def cents(c: Column | str) -> Column:
    """A money value as an exact decimal, for sums that must not drift."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def sum_cents(c: Column | str) -> Column:
    """Exact sum of money values, returned as double."""
    return F.sum(cents(c)).cast("double")


def mean_half_up(value: Column | str, digits: int = 1) -> Column:
    """Mean of the non-null values, rounded half up (away from zero); null without any.

    Values count to six decimals. Sums and the rounding are done in whole numbers, so
    neither the order of rows nor an intermediate rounding can move a tie.
    """
    value = F.col(value) if isinstance(value, str) else value
    scale, unit = 10**digits, 10**6
    total = (F.sum(value.cast("decimal(28,6)")) * F.lit(unit)).cast("decimal(38,0)")
    count = F.count(value).cast("decimal(20,0)") * F.lit(unit)
    num, den = F.abs(total) * F.lit(2 * scale) + count, count * F.lit(2)
    rounded = F.signum(total) * ((num - num % den) / den).cast("double") / F.lit(float(scale))
    return F.when(F.count(value) > 0, rounded)


def revenue_at_risk(is_operational: Column, power_kw: Column, energy_rate: str) -> Column:
    """Hourly revenue lost if the connector is down.

    Zero when the connector is operational; otherwise power (null as 0)
    times the energy rate, as an exact decimal product rounded half up to
    cents.
    """
    kw = F.coalesce(power_kw.try_cast("decimal(24,6)"), F.lit(Decimal("0")).cast("decimal(24,6)"))
    rate = F.lit(Decimal(str(energy_rate)))
    priced = F.round(kw * rate, 2)
    return F.when(is_operational.eqNullSafe(True), F.lit(0.0)).otherwise(priced.cast("double"))


def weather_points(condition: Column, tiers: ScoringTiers) -> Column:
    return (
        F.when(condition.isin(*tiers.severe_conditions), F.lit(tiers.severe_points))
        .when(condition.isin(*tiers.rain_conditions), F.lit(tiers.rain_points))
        .otherwise(F.lit(tiers.base_weather_points))
    )


def temp_points(temperature_f: Column, tiers: ScoringTiers) -> Column:
    hot_or_cold = (temperature_f > tiers.hot_above_f) | (temperature_f < tiers.cold_below_f)
    return F.when(hot_or_cold, F.lit(tiers.temp_points)).otherwise(F.lit(0))


def wind_points(wind_speed: Column, tiers: ScoringTiers) -> Column:
    return F.when(wind_speed > tiers.wind_above, F.lit(tiers.wind_points)).otherwise(F.lit(0))


def power_points(power_kw: Column, tiers: ScoringTiers) -> Column:
    power_kw = F.nanvl(power_kw, F.lit(None).cast("double"))  # NaN would compare as the greatest number
    expr = None
    for threshold, points in sorted(tiers.power_tiers, reverse=True):
        cond = power_kw > threshold
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def capped_score(parts: list[Column], tiers: ScoringTiers) -> Column:
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.least(total, F.lit(tiers.score_cap))


def band(score: Column, tiers: ScoringTiers) -> Column:
    expr = None
    for lower, name in sorted(tiers.bands, reverse=True):
        cond = score >= lower
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(tiers.lowest_band))
