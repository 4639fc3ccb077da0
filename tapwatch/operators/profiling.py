"""Feature table profiling: consistency, distributions, redundancy, drift and predictive power."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, explode

from tapwatch.functions.expressions import (
    with_columns,
    aliased_columns,
    quoted,
    string_array_literal,
)
from tapwatch.functions.numbers import finite_or_zero, is_finite
from tapwatch.functions.protocols import indicator_names
from tapwatch.functions.vectors import to_matrix
from tapwatch.operators.encoding import (
    unpivot_features,
    fill_missing,
    unpivot_numeric_features,
)
from tapwatch.operators.ordered import assign_balanced_chunks, with_running_aggregates
from tapwatch.operators.relational import (
    collect_bounded,
    null_safe_join,
    create_local_df,
)
from tapwatch.operators.scaling import Bounds, scale_with_fixed_bounds
from tapwatch.schemas import NUMERIC_FEATURES, RATIO_FEATURES
from tapwatch.session import checkpoint
from tapwatch.settings import BENIGN_LABEL

_TOLERANCE = 1e-9


def find_inconsistent_features(baseline: DataFrame) -> DataFrame:
    """Return stored ratios and means that differ from the values recomputed from the row's counts and sums."""
    stack_args = ", ".join(
        f"'{name}', {name}, coalesce(try_divide({numerator}, {denominator}), 0D)"
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    )
    comparisons = fill_missing(baseline).selectExpr(
        "row_id",
        f"stack({len(RATIO_FEATURES)}, {stack_args}) AS (feature, stored_value, expected_value)",
    )
    return comparisons.filter(
        f"abs(stored_value - expected_value) > {_TOLERANCE} * greatest(1D, abs(expected_value))"
    )


def capture_bounds(windows: DataFrame, baseline_bounds: Bounds) -> DataFrame:
    """Return the scaling range and the window counts outside the baseline range, per capture and numeric feature."""
    bounds_df = create_local_df(
        windows.sparkSession,
        zip(baseline_bounds.features, baseline_bounds.low, baseline_bounds.high),
        {"feature": "string", "low": "double", "high": "double"},
    )
    return (
        unpivot_numeric_features(windows, ["capture_id"])
        .join(broadcast(bounds_df), "feature")
        .groupBy("capture_id", "feature")
        .agg(
            *aliased_columns(
                min_value="min(least(value, low))",
                max_value="max(greatest(value, high))",
                windows_below=f"count_if(low - value > {_TOLERANCE})",
                windows_above=f"count_if(value - high > {_TOLERANCE})",
            )
        )
    )


def _count_feature_occurrences(baseline: DataFrame, live: DataFrame) -> DataFrame:
    """Count the occurrences of each ``feature`` in the baseline and live data."""
    combined_df = baseline.selectExpr("feature", "false AS live").union(
        live.selectExpr("feature", "true AS live")
    )
    return combined_df.groupBy("feature").agg(
        *aliased_columns(
            baseline_rows="count_if(NOT live)", live_windows="count_if(live)"
        )
    )


def manifest_coverage(
    manifests: DataFrame, baseline: DataFrame, windows: DataFrame
) -> DataFrame:
    """Count the prepared baseline rows and live windows in which each model input is non-zero."""
    nonzero_counts = _count_feature_occurrences(
        *(unpivot_features(df).filter("value != 0") for df in (baseline, windows))
    )
    coverage_df = manifests.join(nonzero_counts, "feature", "left").fillna(0)
    return coverage_df.select(
        "model_name",
        "input_no",
        *nonzero_counts.columns,
        *aliased_columns(always_zero="baseline_rows + live_windows = 0"),
    )


def vocabulary_drift(
    manifests: DataFrame, baseline: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the drift ``status`` of every indicator found in the baseline, live traffic or a model manifest."""
    indicators = manifests.filter("kind = 'indicator'")
    model_counts = indicators.groupBy("feature").agg(
        *aliased_columns(model_count="int(count(DISTINCT model_name))")
    )
    occurrence_counts = _count_feature_occurrences(
        *(
            df.select(explode(indicator_names()).alias("feature"))
            for df in (baseline, windows)
        )
    )
    status_sql = """CASE
        WHEN baseline_rows > 0 AND live_windows > 0 THEN 'both'
        WHEN live_windows > 0 THEN 'new'
        WHEN baseline_rows > 0 THEN 'gone'
        ELSE 'never' END"""
    return with_columns(
        occurrence_counts.join(model_counts, "feature", "full").fillna(0),
        status=status_sql,
    ).withColumnRenamed("feature", "indicator")


def feature_profiles(stored_windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the missing-value count, range, mean and exact median of each numeric feature per group."""
    group_keys = (*keys, "feature")
    feature_values = stored_windows.selectExpr(
        *keys,
        f"inline(arrays_zip({string_array_literal(NUMERIC_FEATURES)}, array({', '.join(NUMERIC_FEATURES)}))) AS (feature, stored)",
    )
    histogram = assign_balanced_chunks(
        feature_values.groupBy(
            *group_keys, *aliased_columns(value=finite_or_zero("stored"))
        ).agg(
            *aliased_columns(
                times="count(*)", missing=f"count_if(NOT {is_finite('stored')})"
            )
        ),
        (*group_keys, "value"),
    )
    cumulative_counts = with_running_aggregates(
        histogram, group_keys, "chunk", ["value"], up_to=("sum", "times")
    )
    group_sizes = histogram.groupBy(*group_keys).agg(
        *aliased_columns(size="sum(times)")
    )
    lower_median, upper_median = (
        f"min(IF(up_to * 2 {operator} size, value, NULL))" for operator in (">=", ">")
    )
    return (
        null_safe_join(cumulative_counts, group_sizes, group_keys)
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                row_count="sum(times)",
                missing_rows="sum(missing)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="sum(value * times) / sum(times)",
                median_value=f"({lower_median} + {upper_median}) / 2",
            )
        )
    )


def feature_drift(baseline: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute both sample means and the exact Kolmogorov-Smirnov distance (at model precision) per numeric feature."""
    feature_values = with_columns(
        unpivot_numeric_features(baseline), sample="'baseline'"
    ).unionByName(with_columns(unpivot_numeric_features(windows), sample="'live'"))
    samples = ("baseline", "live")
    histogram = assign_balanced_chunks(
        feature_values.groupBy("feature", *aliased_columns(level="float(value)")).agg(
            *aliased_columns(
                **{f"{name}_rows": f"count_if(sample = '{name}')" for name in samples},
                **{
                    f"{name}_sum": f"sum(IF(sample = '{name}', value, 0D))"
                    for name in samples
                },
            )
        ),
        ("feature", "level"),
    )
    sample_stats = histogram.groupBy("feature").agg(
        *aliased_columns(
            **{f"{name}_size": f"sum({name}_rows)" for name in samples},
            **{
                f"{name}_mean": f"try_divide(sum({name}_sum), sum({name}_rows))"
                for name in samples
            },
        )
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        ["feature"],
        "chunk",
        ["level"],
        **{name: ("sum", f"{name}_rows") for name in samples},
    )
    distances = (
        cumulative_counts.join(broadcast(sample_stats), "feature")
        .groupBy("feature", "baseline_mean", "live_mean")
        .agg(
            *aliased_columns(
                ks_distance="max(abs(try_divide(baseline, baseline_size) - try_divide(live, live_size)))"
            )
        )
    )
    return create_local_df(
        windows.sparkSession, zip(NUMERIC_FEATURES), {"feature": "string"}
    ).join(distances, "feature", "left")


def compute_mean_and_covariance(
    df: DataFrame, column: str, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and covariance matrix of an array column. Both are zero for empty input.

    Each task computes partial cross products, so only about ``dimension`` squared sums are collected to the driver.
    """
    cell_count = (dimension + 1) ** 2

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(cell_count)
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch[column], dimension)]
            )
            products += (augmented.T @ augmented).ravel()
        yield pa.record_batch({"cell": np.arange(cell_count), "product": products})

    sums_df = (
        df.select(column)
        .mapInArrow(sum_cross_products, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    products = np.zeros((dimension + 1, dimension + 1))
    for cell, product in collect_bounded(sums_df, cell_count, "sums"):
        products.flat[cell] = product
    products /= max(products[0, 0], 1)
    mean = products[0, 1:]
    return mean, products[1:, 1:] - np.outer(mean, mean)


def feature_correlations(baseline: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each numeric feature pair in prepared windows; null if either is constant."""
    features = sorted(NUMERIC_FEATURES)
    # Scaling to [0, 1] gives byte sums and tiny ratios equal precision and maps constant features to exactly 0.
    _, covariance = compute_mean_and_covariance(
        scale_with_fixed_bounds(baseline, Bounds.fit(baseline, features), "double"),
        "inputs",
        len(features),
    )
    stddev = np.sqrt(covariance.diagonal())
    rows = [
        (
            features[a],
            features[b],
            (
                np.clip(covariance[a, b] / stddev[a] / stddev[b], -1, 1)
                if stddev[a] and stddev[b]
                else None
            ),
        )
        for a, b in itertools.combinations(range(len(features)), 2)
    ]
    return create_local_df(
        baseline.sparkSession,
        rows,
        {"feature_a": "string", "feature_b": "string", "correlation": "double"},
    )


def explained_variance(labelled_windows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the fraction of each feature's variance explained by the labels of prepared windows.

    ``class_score`` treats each label as a class; ``attack_score`` compares benign traffic with the rest.
    Indicators are counted only where they are set, so row width does not grow with their number.
    """
    label_counts = dict(
        collect_bounded(
            labelled_windows.groupBy("label").count(), len(labels), "labels"
        )
    )
    row_count = sum(label_counts.values())
    sum_columns = {label: f"sum_{index}" for index, label in enumerate(label_counts)}
    feature_stats = (
        unpivot_features(labelled_windows, ["label"])
        .groupBy("feature")
        .agg(
            *aliased_columns(
                total="sum(value)",
                is_constant=f"count(*) = {row_count} AND min(value) = max(value)",
                # Total sum of squares: squared deviations of the observed rows plus a correction for implicit zeros.
                squares=f"count(*) * (var_pop(value) + pow(avg(value), 2) * (1 - count(*) / {row_count}))",
                **{
                    name: f"sum(IF(label = {quoted(label)}, value, 0D))"
                    for label, name in sum_columns.items()
                },
            )
        )
    )

    def build_score_sql(label_groups: list[list[str]]) -> str:
        between_group_terms = ["0D"]
        for group_labels in filter(None, label_groups):
            group_size = sum(label_counts[label] for label in group_labels)
            group_sum = " + ".join(sum_columns[label] for label in group_labels)
            between_group_terms.append(
                f"{group_size} * pow(({group_sum}) / {group_size} - total / {row_count}, 2)"
            )
        return f"IF(is_constant, 0D, round(try_divide({' + '.join(between_group_terms)}, squares), 8))"

    binary_groups = [
        [label for label in label_counts if (label == BENIGN_LABEL) == is_benign]
        for is_benign in (True, False)
    ]
    scores = aliased_columns(
        class_score=build_score_sql([[label] for label in label_counts]),
        attack_score=build_score_sql(binary_groups),
    )
    return checkpoint(feature_stats.select("feature", *scores))


def select_top_features(
    scores: DataFrame, multiclass_count: int, binary_count: int
) -> tuple[list[str], list[str]]:
    """Return the top features by ``class_score`` and, among those, the top features by ``attack_score``."""
    top_multiclass = (
        scores.orderBy(desc("class_score"), "feature").limit(multiclass_count).collect()
    )
    top_binary = sorted(
        top_multiclass, key=lambda row: (-row.attack_score, row.feature)
    )[:binary_count]
    return [row.feature for row in top_multiclass], [row.feature for row in top_binary]
