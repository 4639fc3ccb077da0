"""Min-max scaling of model inputs against a baseline.

The combined range of the baseline and new windows can be derived from their individual bounds. The
baseline is therefore aggregated once and never unioned with the windows being scored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tapwatch.functions.expressions import (
    with_columns,
    double_array_literal,
    aliased_columns,
    string_array_literal,
)
from tapwatch.functions.vectors import elementwise_aggregates
from tapwatch.operators.encoding import (
    unpivot_features,
    feature_vector,
    with_indicators,
)
from tapwatch.operators.relational import collect_bounded
from tapwatch.schemas import NUMERIC_FEATURES

# Number of rows in a group that share a join key when joined to the group's bounds.
_CHUNK_ROWS = 65_536


def feature_bounds(baseline: DataFrame) -> DataFrame:
    """Compute the min and max of each numeric feature and of each indicator set in any prepared window."""
    feature_stats = (
        unpivot_features(baseline)
        .groupBy("feature")
        .agg(
            *aliased_columns(
                min_value="min(value)", max_value="max(value)", row_count="count(*)"
            )
        )
    )
    in_every_row = col("row_count") == baseline.select(count("*")).scalar()
    bounds = feature_stats.select(
        "feature",
        when(in_every_row, col("min_value")).otherwise(0.0).alias("min_value"),
        "max_value",
    )
    return with_columns(bounds, is_constant="min_value = max_value")


@dataclass(frozen=True)
class Bounds:
    """Per-feature min and max values of a baseline. All bounds are None if the baseline is empty."""

    features: tuple[str, ...]
    low: tuple[float | None, ...]
    high: tuple[float | None, ...]

    @classmethod
    def from_table(cls, bounds_df: DataFrame, features: Sequence[str]) -> "Bounds":
        """Load bounds from a ``feature_bounds`` table. Missing features are treated as 0 throughout the baseline."""
        feature_names = sorted({*features, *NUMERIC_FEATURES})
        rows = collect_bounded(
            bounds_df.filter(
                f"array_contains({string_array_literal(feature_names)}, feature)"
            ),
            len(feature_names),
            "bounds",
        )
        bounds_by_feature = {
            row.feature: (row.min_value, row.max_value) for row in rows
        }
        default_bounds = (0.0, 0.0) if bounds_by_feature else (None, None)
        low, high = zip(
            *(bounds_by_feature.get(name, default_bounds) for name in features)
        )
        return cls(tuple(features), low, high)

    @classmethod
    def fit(cls, baseline: DataFrame, features: Sequence[str]) -> "Bounds":
        """Compute per-feature bounds from prepared windows."""
        rows = (
            _with_raw_vector(baseline, features)
            .groupBy(lit(True))
            .agg(*_min_max_aggregates())
            .collect()
        )
        low, high = (
            (rows[0].low, rows[0].high) if rows else ([None] * len(features),) * 2
        )
        return cls(tuple(features), tuple(low), tuple(high))


def scale_with_fixed_bounds(
    windows: DataFrame, bounds: Bounds, precision: str = "float"
) -> DataFrame:
    """Add ``inputs``, scaled using only the baseline bounds. Out-of-range values are not clipped."""
    low, high = (
        double_array_literal(value or 0.0 for value in values)
        for values in (bounds.low, bounds.high)
    )
    return with_columns(
        _with_raw_vector(windows, bounds.features),
        inputs=_min_max_scale_sql(low, high, precision),
    ).drop("raw")


def scale_per_group(
    windows: DataFrame, bounds: Bounds, group_col: str, position_expr: str
) -> DataFrame:
    """Add ``inputs``, scaled using the combined bounds of the baseline and the row's group.

    ``position_expr`` numbers a group's rows roughly consecutively. The group's bounds are replicated
    per chunk of positions, so the join distributes a skewed group across many tasks.
    """
    chunked = with_columns(
        _with_raw_vector(windows, bounds.features),
        chunk=f"({position_expr}) DIV {_CHUNK_ROWS}",
    )
    group_bounds = chunked.groupBy(group_col).agg(
        *_min_max_aggregates(),
        *aliased_columns(first_chunk="min(chunk)", last_chunk="max(chunk)"),
    )
    combined_bounds = group_bounds.select(
        group_col,
        *aliased_columns(
            chunk="explode(sequence(first_chunk, last_chunk))",
            low=f"zip_with(low, {double_array_literal(bounds.low)}, (own, known) -> least(own, known))",
            high=f"zip_with(high, {double_array_literal(bounds.high)}, (own, known) -> greatest(own, known))",
        ),
    )
    # Spark's size estimates do not account for empty windows, so without the hint it might broadcast the windows.
    scaled = with_columns(
        chunked.join(combined_bounds.hint("shuffle_hash"), [group_col, "chunk"]),
        inputs=_min_max_scale_sql("low", "high"),
    )
    return scaled.drop("raw", "chunk", "low", "high")


def _with_raw_vector(windows: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        with_indicators(windows)
        .withColumn("raw", feature_vector(features))
        .drop("indicators")
    )


def _min_max_aggregates() -> list[Column]:
    aggregates = elementwise_aggregates("raw", "min", "max")
    return aliased_columns(low=aggregates["min"], high=aggregates["max"])


def _min_max_scale_sql(low: str, high: str, precision: str = "float") -> str:
    """Build SQL that scales in doubles, then casts to ``precision`` (float32 for models). A zero range is treated as 1."""
    shifted = f"zip_with(raw, {low}, (value, lowest) -> value - lowest)"
    ranges = f"zip_with({high}, {low}, (highest, lowest) -> IF(highest = lowest, 1D, highest - lowest))"
    return (
        f"zip_with({shifted}, {ranges}, (value, width) -> {precision}(value / width))"
    )
