"""Time arithmetic on segment stamps, event times and record ids.

Segments are fifteen-minute files named by their UTC start,
`yyyyMMddHHmmss.gkg.csv`. All functions work in microseconds since the epoch
so that flooring is exact for any timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionflow.schema import STAMP_FORMAT

SEGMENT_MINUTES = 15
_MICROS_PER_MINUTE = 60_000_000


def utc_moment(moment: dt.datetime) -> Column:
    """A literal timestamp; a datetime without time zone is in UTC, whatever the zone of this machine."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(text) -> Column:
    """`yyyyMMddHHmmss` text as a UTC timestamp; null unless exactly 14 digits of a valid time."""
    c = _col(text)
    return F.when(c.rlike("^[0-9]{14}$"), F.try_to_timestamp(c, F.lit(STAMP_FORMAT)))


def parse_minute_stamp(text) -> Column:
    """`yyyyMMddHHmm` text as a UTC timestamp; null unless exactly 12 digits of a valid time."""
    c = _col(text)
    return F.when(c.rlike("^[0-9]{12}$"), F.try_to_timestamp(c, F.lit("yyyyMMddHHmm")))


def segment_start_of_id(record_id) -> Column:
    """The segment start a record id names: its first 12 characters as a UTC minute."""
    return parse_minute_stamp(F.substring(_col(record_id), 1, 12))


def floor_minutes(ts, minutes: int = SEGMENT_MINUTES) -> Column:
    """Floor a timestamp to a multiple of `minutes` since 1970-01-01 UTC."""
    step = minutes * _MICROS_PER_MINUTE
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def next_boundary(ts, minutes: int = SEGMENT_MINUTES) -> Column:
    """The first multiple of `minutes` strictly after `ts`."""
    return floor_minutes(ts, minutes) + F.expr(f"INTERVAL {minutes} MINUTES")


def stamp_text(ts) -> Column:
    return F.date_format(_col(ts), STAMP_FORMAT)


def segment_file_name(ts) -> Column:
    """File name of the record segment starting at `ts`."""
    return F.concat(stamp_text(ts), F.lit(".gkg.csv"))


def floor_millis(ts) -> Column:
    """Epoch milliseconds, rounded down."""
    us = F.unix_micros(_col(ts))
    return F.floor(us / F.lit(1000)).cast("bigint")


def age_seconds(ts, as_of) -> Column:
    """Whole seconds from `ts` to `as_of` floored to the minute, truncated toward zero.

    Events after that minute give negative ages.
    """
    diff = F.unix_micros(F.date_trunc("minute", _col(as_of))) - F.unix_micros(_col(ts))
    secs = diff / F.lit(1_000_000)
    return F.when(diff >= 0, F.floor(secs)).otherwise(F.ceil(secs)).cast("bigint")


def whole_minutes_between(later, earlier) -> Column:
    """(later - earlier) in whole minutes, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(_MICROS_PER_MINUTE)).cast("bigint")
