"""Event-time parsing and arithmetic.

Turbines share one clock without daylight saving, so event times are ``timestamp_ntz``. Unlike ``to_timestamp``,
``date_trunc`` and ``timestamp_diff``, these functions do not depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT = timedelta(minutes=10)
HOUR = timedelta(hours=1)
SLOTS_PER_HOUR = HOUR // SLOT
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR

# The wire format is "d M yyyy H:m". Trailing content, such as seconds, is ignored.
_DATE_PREFIX_PATTERN = r"(?s)\A(\d\d?) (\d\d?) (?!0000)(\d{4})"
_SUFFIX_PATTERN = r"(?:\D.*)?\z"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + _SUFFIX_PATTERN
_TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + r" (\d\d?):(\d\d?)" + _SUFFIX_PATTERN


def parse_date(text: Column) -> Column:
    """Parse the date prefix of a wire-format timestamp, even if the time of day is missing or invalid."""
    return _to_iso_format(text, _DATE_PATTERN, "$3-$2-$1").try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a wire-format timestamp to minute precision; return null unless both date and time are valid."""
    return _to_iso_format(text, _TIMESTAMP_PATTERN, "$3-$2-$1 $4:$5:00").try_cast(
        "timestamp_ntz"
    )


def _to_iso_format(text: Column, pattern: str, replacement: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in turbine time."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def period_start(time_col: str, period: timedelta) -> Column:
    """Return the start of the tumbling window for ``time_col``. Selecting this drops rows with a null timestamp."""
    return F.window(time_col, f"{int(period.total_seconds())} seconds")["start"]


def day_of(time_col: str) -> Column:
    """Return the date of ``time_col``, aliased to ``signal_day`` as in all daily reports."""
    return F.col(time_col).cast("date").alias("signal_day")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` truncated to whole seconds."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, for use in range window frames."""
    return whole_seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)
