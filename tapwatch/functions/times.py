"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def floor_time(timestamp: str, seconds: int | str) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of the given length."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {seconds} * {MICROS_PER_SECOND}L))"
    )


def add_seconds(timestamp: str, seconds: int | str) -> Column:
    """Add an integer number of seconds to ``timestamp``."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = DAY_SECONDS * MICROS_PER_SECOND
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day}))"
    )


def parse_utc(text: str, *, fraction: bool = False) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid.

    With ``fraction``, one to six fractional-second digits are also accepted.
    """
    fraction_pattern = r"(\.\d{1,6})?" if fraction else ""
    pattern = rf"^(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:[0-5]\d{fraction_pattern}\z"
    return expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} || 'Z' AS timestamp) END"
    )
