"""Time parameters and bucket expressions.

All bucketing is done on epoch seconds, so results never depend on the
session time zone.  ``as_of`` is always an explicit parameter; no job reads
the clock.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    name: str
    lookback_s: int
    step_s: int
    bucket_label: str


# The five report periods: name, look-back, bucket step and bucket label.
PERIODS = {
    "1h": Period("1h", 3600, 60, "minute"),
    "6h": Period("6h", 6 * 3600, 900, "fifteen_minutes"),
    "1d": Period("1d", 86400, 3600, "hour"),
    "7d": Period("7d", 7 * 86400, 3600, "hour"),
    "30d": Period("30d", 30 * 86400, 86400, "day"),
}
PERIOD_NAMES = tuple(PERIODS)


def resolve_periods(periods) -> list[Period]:
    """Validate period names (matched case-sensitively) and return their definitions."""
    if isinstance(periods, str):
        periods = [periods]
    out = []
    for name in periods:
        if name not in PERIODS:
            raise ValueError(f"unknown period {name!r}; expected one of {', '.join(PERIODS)}")
        out.append(PERIODS[name])
    if not out:
        raise ValueError("at least one period is required")
    return out


def to_epoch(value) -> float:
    """Epoch seconds of a datetime (naive values are taken as UTC) or ISO text."""
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.timestamp()


def ts_lit(epoch_s: float) -> Column:
    """A timestamp literal at an epoch instant (microsecond exact)."""
    return F.timestamp_micros(F.lit(int(round(epoch_s * 1_000_000))))


def epoch_s(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(ts)


def floor_to(ts: Column, step_s: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_s`` seconds holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(step_s)) * F.lit(step_s))


def minute_of(ts: Column) -> Column:
    """Timestamp truncated to the UTC minute."""
    return floor_to(ts, 60)


def truncate_millis(ts: Column) -> Column:
    """Timestamp truncated (not rounded) to the millisecond."""
    return F.timestamp_millis(F.unix_millis(ts))


def period_bounds(period: Period, as_of_s: float):
    """(start, first_bucket, last_bucket) epoch seconds of a period ending at ``as_of``.

    ``start`` is the inclusive lower bound of minutes in the period; the
    buckets run from floor(start) to floor(as_of), both inclusive.
    """
    start = as_of_s - period.lookback_s
    first = math.floor(start / period.step_s) * period.step_s
    last = math.floor(as_of_s / period.step_s) * period.step_s
    return start, first, last


def minute_lower_bound(start_s: float) -> float:
    """Smallest raw timestamp whose minute is >= ``start_s``: the start rounded up to a minute.

    Filtering raw timestamps on this bound is equivalent to filtering minutes on
    ``start_s`` and, being a bare column comparison, reaches the Parquet scan.
    """
    return math.ceil(start_s / 60.0) * 60
