"""Time arithmetic on exchange wall-clock time.

Bars carry the exchange's local clock reading without a zone
(``TIMESTAMP_NTZ``).  Everything here is computed from epoch microseconds, so
no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow import settings

MICROS_PER_MINUTE = 60_000_000


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def ntz_from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def utc_reading(instant: Column) -> Column:
    """The UTC clock reading of an instant, as a zone-less timestamp."""
    return ntz_from_micros(F.unix_micros(instant))


def wall_clock(instant: Column, tz: str = settings.EXCHANGE_TZ) -> Column:
    """Local clock reading of an instant in ``tz``, without a zone.

    Both instants of the repeated autumn hour map to the same reading.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_reading(instant))


def wall_to_instant(wall: Column, tz: str = settings.EXCHANGE_TZ) -> Column:
    """The instant at which the clock of ``tz`` showed ``wall``."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)
    return F.timestamp_micros(ntz_micros(utc))


def as_event_time(wall: Column) -> Column:
    """A zone-less reading as a ``TIMESTAMP`` with the same digits in UTC.

    Watermarks need a ``TIMESTAMP`` column; this keeps the digits unchanged.
    """
    return F.timestamp_micros(ntz_micros(wall))


def floor_minutes(ts: Column, minutes: int = 1) -> Column:
    """Floor a zone-less timestamp to a multiple of ``minutes`` since midnight.

    ``minutes`` must divide 1440, so buckets align to midnight.
    """
    step = minutes * MICROS_PER_MINUTE
    micros = ntz_micros(ts)
    return ntz_from_micros(micros - F.pmod(micros, F.lit(step)))


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def add_minutes(ts: Column, minutes) -> Column:
    return F.timestamp_add("MINUTE", minutes if isinstance(minutes, Column) else F.lit(minutes), ts)


def lagged_minute(tick: Column, lag: int = settings.PUBLISH_LAG_MINUTES) -> Column:
    """The bar minute a tick publishes: the tick minus the lag, floored to the minute."""
    return floor_minutes(add_minutes(tick, -lag))


def in_session(tick: Column, open_hm=settings.SESSION_OPEN, close_hm=settings.SESSION_CLOSE) -> Column:
    """True when the tick's hour and minute lie in the window, both ends included; seconds are ignored."""
    return minute_of_day(tick).between(settings.minute_of_day(open_hm), settings.minute_of_day(close_hm))


def at_minute_of_day(day: Column, minute: int) -> Column:
    """The zone-less timestamp ``minute`` minutes after midnight of a date."""
    return F.timestamp_add("MINUTE", F.lit(minute), day.cast("timestamp_ntz"))


def in_published_session(bar: Column, open_hm=settings.SESSION_OPEN, close_hm=settings.SESSION_CLOSE,
                         lag: int = settings.PUBLISH_LAG_MINUTES) -> Column:
    """True for bar minutes that gated ticks publish (08:59 to 16:59 by default)."""
    first, last = settings.published_window(open_hm, close_hm, lag)
    return minute_of_day(bar).between(first, last)
