"""Time columns: minute buckets, UTC days and the capture log's ISO time text.

Jobs run with the session time zone set to UTC (see `tapeflow.session`), so
formatting and day boundaries are UTC. Minute and day bucketing use plain
microsecond arithmetic and do not depend on the session zone at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Capture time text: date, 'T', time, an optional fraction of up to 7 digits, 'Z'.
ISO_UTC_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,7}))?Z$"


def minute_floor(ts: Column) -> Column:
    """Start of the UTC minute holding `ts`."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of `ts`."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_capture_time(text: Column) -> Column:
    """Parse `2026-03-27T07:00:09.3817316Z` to a timestamp, truncated to microseconds.

    Text of any other shape, or naming an impossible date, gives null.
    """
    # Text of the right shape has its parts in fixed places: 26 characters reach to the microseconds.
    iso = F.concat(F.substring(F.substring_index(text, "Z", 1), 1, 26), F.lit("Z"))
    return F.when(text.rlike(ISO_UTC_PATTERN), iso.try_cast("timestamp"))


def format_capture_time(ts: Column) -> Column:
    """Write a timestamp as the capture logger does: seven fraction digits and `Z`.

    The lake keeps microseconds, so the seventh digit is always 0. Needs a UTC session.
    """
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("0Z")))
