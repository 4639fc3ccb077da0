"""Evaluate the models against labelled windows, staged attacks and each other."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tapwatch.functions.expressions import (
    with_columns,
    aliased_columns,
    string_array_literal,
)
from tapwatch.functions.times import MICROS_PER_SECOND
from tapwatch.functions.vectors import to_matrix
from tapwatch.operators.labels import (
    ATTACK_KEY,
    match_attacks_to_windows,
    filter_valid_runs,
)
from tapwatch.operators.ordered import with_running_aggregates
from tapwatch.operators.relational import null_safe_join, create_local_df
from tapwatch.operators.scoring import IS_ATTACK, IS_FLAGGED, IS_THREAT_CLASS, Detector
from tapwatch.operators.traffic import with_sensor
from tapwatch.schemas import WINDOW_KEY
from tapwatch.session import checkpoint
from tapwatch.settings import DEFAULTS, BENIGN_LABEL, Settings

_IS_BENIGN = f"label = '{BENIGN_LABEL}'"
_PREDICTION_COLUMNS = ("predicted_class_1", "verdict", "binary_prediction")


def is_known(labels: Sequence[str]) -> str:
    """Build a null-safe SQL predicate that checks whether ``label`` exactly matches one of ``labels``."""
    return f"array_contains({string_array_literal(labels)}, label) <=> true"


def summarise_by_label(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Summarise the distribution of predicted classes and verdicts for each label."""
    outcomes = predictions.groupBy("label", "predicted_class_1", "verdict").agg(
        *aliased_columns(
            window_count="count(*)",
            mean_confidence="avg(max_pred_val)",
            mean_attack_score="avg(binary_prediction)",
        )
    )
    return outcomes.selectExpr(
        "label",
        "predicted_class_1",
        "verdict",
        f"{is_known(labels)} AS is_known",
        "window_count",
        "window_count / sum(window_count) OVER (PARTITION BY label) AS label_share",
        "mean_confidence",
        "mean_attack_score",
    )


def confusion_matrix(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count windows by true and predicted class. On the diagonal, the two share columns are recall and precision."""
    cell_schema = {"label": "string", "predicted_class_1": "string"}
    cells = create_local_df(
        predictions.sparkSession, itertools.product(labels, repeat=2), cell_schema
    )
    counts = (
        predictions.filter(is_known(labels))
        .groupBy(*cell_schema)
        .agg(*aliased_columns(window_count="count(*)"))
    )
    return (
        cells.join(counts, list(cell_schema), "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(window_count, sum(window_count) OVER (PARTITION BY label)) AS label_share",
            "try_divide(window_count, sum(window_count) OVER (PARTITION BY predicted_class_1)) AS predicted_share",
        )
    )


def threshold_sweep(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute detection and false alarm metrics at every whole-percent threshold for windows with a known label.

    Each window is counted once, in the bin of the lowest threshold that no longer flags it. The
    metrics are derived from running totals over those 101 bins.
    """
    rounded_percent = "rint(binary_prediction * 100)"
    counts = (
        predictions.filter(is_known(labels))
        .groupBy(
            *aliased_columns(
                threshold_percent=f"int({rounded_percent}) + int(binary_prediction > {rounded_percent} / 100)"
            )
        )
        .agg(
            *aliased_columns(
                positives=f"count_if(NOT {_IS_BENIGN})",
                negatives=f"count_if({_IS_BENIGN})",
            )
        )
    )
    thresholds = create_local_df(
        predictions.sparkSession, zip(range(101)), {"threshold_percent": "int"}
    )
    global_window = Window.partitionBy(lit(0))
    running_window = global_window.orderBy("threshold_percent")
    confusion_counts = (
        thresholds.join(counts, "threshold_percent", "left")
        .fillna(0)
        .select(
            "threshold_percent",
            *aliased_columns(
                true_positives=F.sum("positives").over(global_window)
                - F.sum("positives").over(running_window),
                false_positives=F.sum("negatives").over(global_window)
                - F.sum("negatives").over(running_window),
                false_negatives=F.sum("positives").over(running_window),
                true_negatives=F.sum("negatives").over(running_window),
            ),
        )
    )
    return with_columns(
        confusion_counts,
        detection_rate="try_divide(true_positives, true_positives + false_negatives)",
        false_alarm_rate="try_divide(false_positives, false_positives + true_negatives)",
        alert_precision="try_divide(true_positives, true_positives + false_positives)",
    )


def attack_score_auc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each attack label against benign windows, counting ties as 0.5.

    Scores are rounded to six decimals and aggregated into counts, which avoids a pairwise join of windows.
    """
    grouped = predictions.filter("label IS NOT NULL").groupBy(
        "label", *aliased_columns(score="round(binary_prediction, 6)")
    )
    counts = checkpoint(grouped.agg(*aliased_columns(windows="count(*)")))
    benign_counts = counts.groupBy("score").agg(
        *aliased_columns(ties=f"sum(IF({_IS_BENIGN}, windows, 0))")
    )
    cumulative_benign = with_running_aggregates(
        benign_counts, [], "floor(score * 1000)", ["score"], up_to=("sum", "ties")
    )
    per_label = (
        counts.filter(f"NOT {_IS_BENIGN}")
        .join(cumulative_benign, "score")
        .groupBy("label")
        .agg(
            *aliased_columns(
                attack_rows="sum(windows)", wins="sum(windows * (up_to - ties / 2))"
            )
        )
        .withColumn(
            "regular_rows", benign_counts.selectExpr("coalesce(sum(ties), 0)").scalar()
        )
    )
    return with_columns(
        per_label, auc="try_divide(wins / attack_rows, regular_rows)"
    ).drop("wins")


def evaluate_run_detection(
    predictions: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total, flagged and correctly classified window counts and the detection delay per valid attack run."""
    predictions = checkpoint(predictions.select(*WINDOW_KEY, *_PREDICTION_COLUMNS))
    count_exprs = {
        "window_count": "count(*)",
        "named_windows": "count_if(predicted_class_1 = label)",
        "flagged_windows": f"count_if({IS_FLAGGED})",
    }
    per_attack = (
        match_attacks_to_windows(predictions, runs, settings)
        .join(predictions, list(WINDOW_KEY))
        .groupBy(*ATTACK_KEY)
        .agg(
            *aliased_columns(
                **count_exprs,
                first_flagged=f"min(IF({IS_FLAGGED}, window_start, NULL))",
            )
        )
    )
    delay = f"(unix_micros(first_flagged) + {settings.window_seconds * MICROS_PER_SECOND} - unix_micros(started_at)) / {MICROS_PER_SECOND}"
    per_run = null_safe_join(
        filter_valid_runs(runs), per_attack, ATTACK_KEY, "left"
    ).fillna(0, list(count_exprs))
    return per_run.select(
        "run_id",
        "capture_id",
        "label",
        *count_exprs,
        *aliased_columns(delay_seconds=delay),
    )


def false_alarm_rates(
    predictions: DataFrame,
    runs: DataFrame,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute per-model alarm counts and the false alarm rate per sensor, over windows outside any staged attack."""
    predictions = checkpoint(predictions.select(*WINDOW_KEY, *_PREDICTION_COLUMNS))
    count_exprs = {
        "quiet_windows": "count(*)",
        "class_alarms": f"count_if({IS_THREAT_CLASS})",
        "binary_alarms": f"count_if({IS_ATTACK})",
        "any_alarms": f"count_if({IS_FLAGGED})",
    }
    benign_windows = predictions.join(
        match_attacks_to_windows(predictions, runs, settings),
        list(WINDOW_KEY),
        "left_anti",
    )
    per_sensor = (
        with_sensor(
            benign_windows.groupBy("capture_id").agg(*aliased_columns(**count_exprs)),
            captures,
        )
        .groupBy("sensor")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in count_exprs}))
    )
    return with_columns(per_sensor, false_alarm_rate="any_alarms / quiet_windows").drop(
        "any_alarms"
    )


def compare_predictions(baseline: DataFrame, variant: DataFrame) -> DataFrame:
    """Summarise, per capture, the differences between baseline and variant predictions for the same windows."""
    nested_variant = variant.select(
        *WINDOW_KEY, struct(*_PREDICTION_COLUMNS).alias("other")
    )
    return (
        baseline.join(nested_variant.hint("merge"), list(WINDOW_KEY))
        .groupBy("capture_id")
        .agg(
            *aliased_columns(
                window_count="count(*)",
                class_changes="count_if(predicted_class_1 != other.predicted_class_1)",
                verdict_changes="count_if(verdict != other.verdict)",
                lost_attacks=f"count_if({IS_ATTACK} AND verdict != other.verdict)",
                mean_standard_score="avg(binary_prediction)",
                mean_variant_score="avg(other.binary_prediction)",
            )
        )
    )


def input_importance(
    scaled_windows: DataFrame, detector: Detector, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature importance by ablation: count windows whose class or verdict changes when one input is zeroed.

    Each task rescores its partition once per input and returns only counts, so the data is read once.
    """
    models = [
        (name, model, detector.places(model)) for name, model in detector.models.items()
    ]
    n_features = len(detector.bounds.features)

    def classify_scores(scores: np.ndarray) -> np.ndarray:
        if scores.shape[1] > 1:
            return np.rint(scores * 100).argmax(axis=1)
        return np.select(
            [
                scores[:, 0] < settings.normal_below,
                scores[:, 0] > settings.attack_above,
            ],
            [-1, 1],
        )

    def count_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for name, model, feature_indices in models:
                matrix = to_matrix(batch["inputs"], n_features)[:, feature_indices]
                baseline = classify_scores(model.predict(matrix))
                for input_index in range(len(feature_indices)):
                    is_nonzero = matrix[:, input_index] != 0
                    ablated = matrix[is_nonzero]
                    ablated[:, input_index] = 0
                    n_changed = (
                        (
                            classify_scores(model.predict(ablated))
                            != baseline[is_nonzero]
                        ).sum()
                        if len(ablated)
                        else 0
                    )
                    counts.append(
                        {
                            "model_name": name,
                            "place": input_index,
                            "changed": int(n_changed),
                            "seen": len(matrix),
                        }
                    )
            yield pa.RecordBatch.from_pylist(counts)

    partial_counts = scaled_windows.select("inputs").mapInArrow(
        count_changes, "model_name string, place long, changed long, seen long"
    )
    return partial_counts.groupBy(
        "model_name", *aliased_columns(input_no="int(place + 1)")
    ).agg(
        *aliased_columns(
            changed_rows="sum(changed)",
            changed_share="try_divide(sum(changed), sum(seen))",
        )
    )
