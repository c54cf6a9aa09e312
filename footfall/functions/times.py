"""Timestamp flooring, parsing and formatting, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit used for every duration in this library.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# In both full timestamp patterns, group 1 captures the part that is parsed as UTC.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_CLIENT_TIME_PATTERN = rf"\A({_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?)(?:Z|{_UTC_OFFSET_PATTERN})?\z"
_NAIVE_ISO_TIME_PATTERN = (
    rf"\A({_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,3}}|\z))\d*+\z"
)


def step(timestamp: Column | str, interval: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``interval``, such as :data:`MINUTE`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval)))


def get_time_bucket(timestamp: Column | str, interval: int) -> Column:
    """Return the number of whole intervals between the epoch and ``timestamp``."""
    return to_whole_units(F.unix_micros(timestamp), interval)


def to_whole_units(duration: Column, unit: int) -> Column:
    """Convert ``duration`` to ``unit`` using integer floor division, avoiding floating point."""
    return F.call_function("div", duration - F.pmod(duration, F.lit(unit)), F.lit(unit))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def timestamp_literal(micros: int) -> Column:
    """Create a timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(micros))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(get_time_bucket(timestamp, DAY).cast("int"))


def to_iso(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO-8601 truncated to milliseconds: ``2024-02-28T07:05:09.120Z``."""
    seconds = F.translate(to_utc_ntz(step(timestamp, SECOND)).cast("string"), " ", "T")
    millis = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(seconds, F.lit("."), millis, F.lit("Z"))


def parse_client_time(text: Column) -> Column:
    """Strictly parse a client timestamp, returning null if ``text`` is malformed or invalid.

    The format is a date, a space or T, a time with up to six fractional digits, and an optional Z
    or offset such as +05:30. Timestamps without a time zone are treated as UTC.
    """
    sign = F.substring(text, -6, 1)
    offset = (
        F.substring(text, -5, 2).try_cast("bigint") * HOUR
        + F.substring(text, -2, 2).try_cast("bigint") * MINUTE
    )
    signed_offset = F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    return F.timestamp_micros(
        F.unix_micros(_parse_as_utc(text, _CLIENT_TIME_PATTERN)) - signed_offset
    )


def parse_tick_time(text: Column) -> Column:
    """Parse a naive ISO-8601 timestamp as UTC, truncated to milliseconds; null for other input."""
    return _parse_as_utc(text, _NAIVE_ISO_TIME_PATTERN)


def _parse_as_utc(text: Column, pattern: str) -> Column:
    return F.concat(F.regexp_extract(text, pattern, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
