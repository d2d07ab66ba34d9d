"""Arithmetic, parsing and formatting for timezone-naive (``timestamp_ntz``) timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert naive timestamps through the session
time zone, which shifts results around daylight saving transitions. These helpers avoid that.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmark.functions.values import ColumnOrName, column

EPOCH = datetime(1970, 1, 1)
MAX_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)

# yyyy-MM-dd HH:mm:ss with up to six fractional digits; year 0000 is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(dt).isoformat(" ")).cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the feed's format, returning null for other formats or invalid dates."""
    return F.when(
        column(text).rlike(_TIMESTAMP_PATTERN), column(text).try_cast("timestamp_ntz")
    )


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = column(timestamp).cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def add_duration(timestamp: ColumnOrName, delta: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return column(timestamp) + F.lit(delta)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Count the complete periods between ``start`` and a later ``end``."""
    return F.floor((column(end) - column(start)).cast("long") / period.total_seconds())


def epoch_minute(timestamp: ColumnOrName) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return periods_between(timestamp_literal(EPOCH), timestamp, timedelta(minutes=1))


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def is_on_days(timestamp_col: str, days: Iterable[date]) -> Column:
    """Check whether the named timestamp column falls on one of the given dates."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return (
        F.expr(f"CAST({timestamp_col} AS DATE) IN ({literals})")
        if literals
        else F.lit(False)
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(to_day(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_day(timestamp), "month")


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the English weekday name, such as ``Monday``."""
    return F.date_format(to_day(timestamp), "EEEE")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    day = to_day(timestamp)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
