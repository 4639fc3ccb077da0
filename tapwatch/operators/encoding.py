"""Encode windows as numeric model features.

A *parsed* window has the 33 numeric features and both protocol lists as arrays. Live windows already
have this schema; ``parse_protocol_lists`` converts stored windows to it.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, posexplode

from tapwatch.functions.expressions import (
    with_columns,
    aliased_columns,
    quoted,
    string_array_literal,
)
from tapwatch.functions.numbers import finite_or_zero
from tapwatch.functions.protocols import (
    SLOTS,
    indicator_names,
    parse_list,
    get_slot_index,
    slot_values,
)
from tapwatch.operators.relational import collect_bounded
from tapwatch.schemas import NUMERIC_FEATURES, PROTOCOL_LISTS

_MAX_INDICATORS = 1_000_000


def parse_protocol_lists(stored_windows: DataFrame) -> DataFrame:
    """Parse the protocol lists of stored windows into arrays."""
    return with_columns(
        stored_windows, **{name: parse_list(name) for name in PROTOCOL_LISTS}
    )


def fill_missing(windows: DataFrame) -> DataFrame:
    """Replace null and non-finite numeric feature values with 0."""
    return with_columns(
        windows, **{name: finite_or_zero(name) for name in NUMERIC_FEATURES}
    )


def with_indicators(windows: DataFrame) -> DataFrame:
    """Add ``indicators``, a sparse one-hot encoding that lists the names of the ten active indicators."""
    return windows.withColumn("indicators", indicator_names())


def explode_slots(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each window into ten rows, one per ``slot``, with its ``protocol`` and active ``indicator``."""
    slots = with_indicators(windows).select(
        *keys,
        *aliased_columns(
            slot=string_array_literal(SLOTS),
            protocol=slot_values(),
            indicator="indicators",
        ),
    )
    return slots.selectExpr(*keys, "inline(arrays_zip(slot, protocol, indicator))")


def feature_vector(features: Sequence[str]) -> Column:
    """Build an array column of unscaled feature values. Indicator features require the ``indicators`` column.

    Nulls, non-finite values and unknown feature names all yield 0.
    """
    values = (
        (
            name
            if name in NUMERIC_FEATURES
            else "0" if get_slot_index(name) is None else _is_indicator_set(name)
        )
        for name in features
    )
    return expr(
        f"transform(array({', '.join(f'double({value})' for value in values)}), x -> {finite_or_zero('x')})"
    )


def unpivot_numeric_features(windows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the 33 numeric features into ``feature`` and ``value`` columns, filling missing values with 0."""
    values = windows.select(
        *keys, posexplode(feature_vector(NUMERIC_FEATURES)).alias("place", "value")
    )
    return values.selectExpr(
        *keys,
        f"get({string_array_literal(NUMERIC_FEATURES)}, place) AS feature",
        "value",
    )


def unpivot_features(windows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot as in ``unpivot_numeric_features``, adding a row with value 1 for each active indicator."""
    to_entry = "(feature, value) -> struct(feature, coalesce(value, 1D) AS value)"
    entries = f"zip_with(concat({string_array_literal(NUMERIC_FEATURES)}, indicators), numbers, {to_entry})"
    with_entries = with_columns(
        with_columns(
            with_indicators(windows), numbers=feature_vector(NUMERIC_FEATURES)
        ),
        entries=entries,
    )
    return with_entries.selectExpr(*keys, "inline_outer(entries)")


def one_hot_encode(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, the 33 numeric features and one 0/1 column per indicator observed in the data.

    Spark column names are case-insensitive, so indicators that differ only in case get the suffixes ``#2``,
    ``#3`` and so on, in byte order. Raises an error if there are more than ``_MAX_INDICATORS`` indicators.
    """
    encoded = with_indicators(windows)
    observed = collect_bounded(
        encoded.select(explode("indicators")).distinct(), _MAX_INDICATORS, "indicators"
    )
    name_counts, columns = Counter(), []
    for indicator in sorted(
        (row[0] for row in observed), key=lambda name: (get_slot_index(name), name)
    ):
        name_counts[indicator.lower()] += 1
        occurrence = name_counts[indicator.lower()]
        name = indicator if occurrence == 1 else f"{indicator}#{occurrence}"
        columns.append(
            f"int({_is_indicator_set(indicator)}) AS `{name.replace('`', '``')}`"
        )
    return encoded.selectExpr(*keys, *NUMERIC_FEATURES, *columns)


def _is_indicator_set(indicator: str) -> str:
    return f"indicators[{get_slot_index(indicator)}] = {quoted(indicator)}"
