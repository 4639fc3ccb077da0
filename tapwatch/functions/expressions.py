"""Helpers for defining columns as SQL strings, which keeps wide projections readable."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def _to_column(expression: str | Column) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def aliased_columns(**expressions: str | Column) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns(
        {name: _to_column(expression) for name, expression in expressions.items()}
    )


def quoted(text: str) -> str:
    """Escape and quote arbitrary text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"CAST(array({', '.join(map(quoted, values))}) AS array<string>)"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Format finite numbers or nulls as a SQL array literal, without loss of precision."""
    literals = ("NULL" if value is None else f"{float(value)!r}D" for value in values)
    return f"CAST(array({', '.join(literals)}) AS array<double>)"


def evaluate_once(expression: str | Column) -> Column:
    """Evaluate an expensive expression only once per row.

    The optimizer inlines a column's definition into every filter that references it, but a generator
    acts as an optimization barrier. Use at most one ``evaluate_once`` per projection.
    """
    return explode(array(_to_column(expression)))
