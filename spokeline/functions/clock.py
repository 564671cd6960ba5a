"""Wall-clock timestamp helpers. No time zone or DST adjustment is applied in any session."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, least, lit, weekday, when

MICROSECONDS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Seconds from the minimum timestamp, 0001-01-01 00:00:00, to the end of the year 9999.
END_OF_CALENDAR_SEC = 3_652_059 * SECONDS_PER_DAY

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MIN_TIMESTAMP = "0001-01-01 00:00:00"


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp; return null if malformed or invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date or datetime string."""
    return lit(text).cast("timestamp_ntz")


def to_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01; never negative, so division gives uniform buckets."""
    return (timestamp - timestamp_literal(_MIN_TIMESTAMP)).cast("bigint")


def to_microseconds(timestamp: Column) -> Column:
    """Return microseconds since 0001-01-01, for timestamps with fractional seconds."""
    seconds = (timestamp - timestamp_literal(_MIN_TIMESTAMP)).cast("decimal(18, 6)")
    return (seconds * MICROSECONDS_PER_SECOND).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of ``to_seconds``."""
    return timestamp_literal(_MIN_TIMESTAMP) + seconds.cast("interval second")


def ceil_seconds(duration: Column) -> Column:
    """Round a duration up to whole seconds, capped at ``END_OF_CALENDAR_SEC``."""
    return ceil(least(duration, lit(float(END_OF_CALENDAR_SEC))))


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def is_weekend(timestamp: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return iso_weekday(timestamp) >= 6
