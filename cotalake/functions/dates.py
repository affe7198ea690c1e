"""Strict date parsing and UTC formatting, independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for a malformed or nonexistent date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` UTC timestamp, returning null if invalid."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"), timestamp)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_wall_time(timestamp).cast("date")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return _to_utc_wall_time(timestamp).cast("string")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def _to_utc_wall_time(timestamp: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
