"""Parsing trade times.

Staged daily files write times without zero padding (``2025-01-02 9:7:05``);
messages carry RFC 3339 text with a ``Z`` or numeric offset. Both parsers are
strict: text that does not match the format, or names an impossible date or
time, gives NULL instead of failing the job. Results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staged daily time: date, one space, hour and minute of one or two digits,
# seconds of exactly two digits.
DAILY_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{1,2}):(\d{2})\z"

# RFC 3339 date-time: whole or fractional seconds, then Z or a numeric offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})\z"

# The exchange's wall clock is a fixed offset from UTC.
EXCHANGE_OFFSET = "+05:30"
EXCHANGE_OFFSET_SECONDS = 5 * 3600 + 30 * 60

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_daily_time(text: Column | str) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of a staged daily time, NULL when it does not parse.

    Hour must be 0-23, minute and second 0-59, and the date must exist. The
    text is parsed once by the datetime formatter, read at a fixed UTC offset so
    that no zone rule (such as a daylight-saving gap) can shift it, and the
    instant is turned back into wall-clock time.
    """
    t = _col(text)
    instant = F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit("yyyy-MM-dd H:m:ss XXX"))
    return F.when(t.rlike(DAILY_TIME_PATTERN), wall_clock(instant, 0))


def format_daily_time(ts: Column | str) -> Column:
    """Inverse of :func:`parse_daily_time` for unpadded text."""
    text = _col(ts).cast("timestamp_ntz").cast("string")
    unpadded = [F.substring(text, start, 2).cast("int").cast("string") for start in (12, 15)]
    return F.concat(F.substring(text, 1, 11), F.concat_ws(":", *unpadded, F.substring(text, 18, 2)))


def parse_rfc3339(text: Column | str) -> Column:
    """The instant (TIMESTAMP) an RFC 3339 text names, honouring its offset; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(RFC3339_PATTERN), F.upper(t).try_cast("timestamp"))


def wall_clock(instant: Column | str, offset_seconds: int = EXCHANGE_OFFSET_SECONDS,
               whole_seconds: bool = False) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant at a fixed UTC offset.

    Computed from epoch microseconds, so the session time zone plays no part.
    ``whole_seconds`` drops the fraction of a second (rounding down).
    """
    micros = F.unix_micros(_col(instant))
    if whole_seconds:
        micros = micros - F.pmod(micros, F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", micros + F.lit(offset_seconds * 1_000_000), F.expr(_NTZ_EPOCH))


def format_with_offset(local: Column | str, offset: str = EXCHANGE_OFFSET) -> Column:
    """RFC 3339 text of a local wall-clock time at a fixed offset, whole seconds."""
    text = _col(local).cast("timestamp_ntz").cast("string")  # a wall-clock time: no zone rule applies
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit(offset))
