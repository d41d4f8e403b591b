"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# ISO-8601 timestamp with a zone. Capture groups: date through minutes, optional seconds, and zone.
ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for all services."""
    return datetime.now(UTC)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def format_load_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` in UTC."""
    return translate(
        substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1), "-: ", ""
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or an offset. Return null for other input."""
    date_to_minutes, seconds, zone = (
        regexp_extract(text, ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    seconds = when(seconds == "", ":00").otherwise(translate(seconds, ",", "."))
    return when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        concat(date_to_minutes, seconds, zone).try_cast("timestamp"),
    )
