"""Business-day arithmetic.  A business day is a calendar day in a named zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def local_day(ts: Column, zone: str) -> Column:
    """Calendar day of the instant ``ts`` in ``zone``, independent of the session zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant
    (so daylight saving is honoured); the epoch day of the shifted value is the local
    calendar day.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def local_wall_clock_to_instant(day: Column, seconds_after_midnight: int, zone: str) -> Column:
    """The instant at which the wall clock in ``zone`` shows ``day`` plus the given seconds."""
    wall = F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + F.lit(seconds_after_midnight))
    return F.to_utc_timestamp(wall, zone)


def local_midnight_utc(day: dt.date, zone: str) -> dt.datetime:
    """UTC instant of local midnight of ``day`` in ``zone``, as an aware datetime."""
    local = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc)


def day_bounds_utc(start: dt.date, end: dt.date, zone: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC bounds ``[start 00:00, end+1 00:00)`` of an inclusive local day range.

    Each bound comes from its own local midnight, so ranges across a daylight-saving
    change are right.  The bounds are literals, so the filter reaches the Parquet scan.
    """
    return local_midnight_utc(start, zone), local_midnight_utc(end + dt.timedelta(days=1), zone)


def yesterday_in_zone(zone: str, now: dt.datetime | None = None) -> dt.date:
    """The calendar day before today in ``zone`` at ``now`` (default: the current time)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(ZoneInfo(zone)).date() - dt.timedelta(days=1)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
