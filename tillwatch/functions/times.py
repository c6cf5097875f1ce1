"""Date and time helpers. All timestamps are timezone-naive UTC; results do not depend on the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    extract,
    floor,
    lit,
    pmod,
    second,
    substring_index,
    to_date,
    trim,
    trunc,
    unix_timestamp,
    when,
)

from tillwatch.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MONTH_FORMAT = "yyyy_MM"
MONTH_PATTERN = r"[+-]?[0-9]{4,}_(0[1-9]|1[0-2])"
UNKNOWN_MONTH = "unknown"

# The feed's two timestamp formats: 2024-03-05 10:00:00 and 2024-03-05T10:00:00.250Z. Year 0 is invalid.
FEED_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d\.\d{3}Z)\z"
)


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in either feed format, ignoring surrounding spaces. Return null for invalid input."""
    trimmed = trim(text)
    return when(trimmed.rlike(FEED_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def format_feed_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the time of day as an ``HH:mm:ss`` string."""
    return substring_index(format_feed_time(timestamp), " ", -1)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(timestamp), "month")


def year_month(timestamp: ColumnOrName) -> Column:
    """Return the month key used to partition every layer, such as ``2024_03``."""
    return date_format(date_of(timestamp), MONTH_FORMAT)


def month_key(text: str) -> str:
    """Validate and return a month key. Keys are used in paths, so invalid input raises ``ValueError``."""
    if not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"'{text}' is not a month such as 2024_03.")
    return text


def shift_month(month: ColumnOrName, offset: int) -> Column:
    """Return the month key ``offset`` calendar months after ``month``."""
    return year_month(add_months(to_date(month, MONTH_FORMAT), offset))


def calendar_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Derive the date, time of day and month columns for the silver and gold layers."""
    return {
        "txn_date": date_of(timestamp),
        "time_of_day": time_of_day(timestamp),
        "year_month": year_month(timestamp),
    }


def epoch_second(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    # Spark truncates towards zero, which rounds pre-1970 timestamps up. Correct this using the seconds field.
    truncated_seconds = unix_timestamp(timestamp)
    return truncated_seconds - pmod(truncated_seconds - second(timestamp), MINUTE)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    fraction = extract(lit("SECOND"), timestamp) % 1
    return epoch_second(timestamp) * MICROS_PER_SECOND + (
        fraction * MICROS_PER_SECOND
    ).cast("long")


def period_number(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the tumbling window of length ``window_seconds`` that contains ``timestamp``."""
    return floor(epoch_second(timestamp) / window_seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
