"""Parsing, bucketing and formatting timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds, the unit of ``unix_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset; null for other formats or invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_timestamp(instant: Column | str, width: int) -> Column:
    """Round a timestamp down to the start of its UTC-aligned bucket of ``width`` microseconds."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(width)))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def iso_seconds(instant: Column | str) -> Column:
    """The instant like ``2025-03-01T09:05:00Z``, without any fraction."""
    return concat(substring_index(_format_iso_datetime(instant), ".", 1), lit("Z"))


def iso_micros(instant: Column | str) -> Column:
    """The instant like ``2025-03-01T09:05:00.120000``; a fraction of zero is left out."""
    text = _format_iso_datetime(instant)
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def _to_utc_ntz(instant: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def _format_iso_datetime(instant: Column | str) -> Column:
    return replace(_to_utc_ntz(instant).cast("string"), lit(" "), lit("T"))
