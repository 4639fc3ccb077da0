"""Strict parsers for numeric strings written by other tools."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_PORT = 65_535


def _parse_unsigned_int_sql(text: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'^\d{{1,9}}(\.0)?\z' THEN int(substring_index({text}, '.', 1)) END"


def parse_unsigned_int(text: str) -> Column:
    """Parse an integer of one to nine digits, or return null. Accepts the ``.0`` suffix that spreadsheets add."""
    return expr(_parse_unsigned_int_sql(text))


def parse_port(text: str) -> Column:
    """Parse a TCP or UDP port number, returning null if it is malformed or out of range."""
    port = _parse_unsigned_int_sql(text)
    return expr(f"CASE WHEN {port} <= {MAX_PORT} THEN {port} END")


def is_finite(number: str) -> str:
    """Return a SQL predicate that is true unless the number is null, NaN or infinite.

    Relies on Spark ordering NaN above infinity.
    """
    return f"(abs({number}) < double('inf')) <=> true"


def finite_or_zero(number: str) -> str:
    """Return SQL that casts the number to double, replacing null, NaN and infinity with 0."""
    return f"IF({is_finite(number)}, double({number}), 0D)"
