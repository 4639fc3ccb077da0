"""Window scoring with two models, and the rules that convert scores into predictions.

The multiclass model predicts the most likely known threat. The binary model only distinguishes
attacks from normal traffic, which lets it detect attacks that have no class yet.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from tapwatch.functions.expressions import (
    with_columns,
    aliased_columns,
    evaluate_once,
    string_array_literal,
)
from tapwatch.functions.vectors import from_matrix, to_matrix
from tapwatch.operators.encoding import with_indicators
from tapwatch.operators.relational import collect_bounded
from tapwatch.operators.scaling import Bounds, scale_with_fixed_bounds, scale_per_group
from tapwatch.schemas import NUMERIC_FEATURES, WINDOW_KEY
from tapwatch.settings import DEFAULTS, BENIGN_LABEL, Settings
from tapwatch.sources.models import Model, ModelError

log = logging.getLogger(__name__)

MODEL_NAMES = ("multiclass", "binary")
MAX_CLASSES = 10_000
_IS_SILENT = "(all_packets_count <=> 0)"
_DAY_SECONDS = 86_400
_LONG_SILENCE_DAYS = 7
_SILENT_WINDOWS_PER_ROW = 4_096

# Default class labels and their alert messages, in multiclass model output order.
DEFAULT_CLASSES = {
    "ARP_spoofing": "Attack: a host poses as another through ARP",
    "Docker": "Attack: the Docker API is being abused",
    "Exploit": "Attack: a flaw in an FTP server is being exploited",
    "Hydra": "Attack: SSH logins are being tried in bulk",
    "Nmap_sV": "Malicious activity: a port scan is under way",
    BENIGN_LABEL: "Nothing unusual",
    "SQL_injection": "Attack: requests carry SQL injection",
}

# SQL predicates on the prediction columns.
IS_THREAT_CLASS = f"predicted_class_1 != '{BENIGN_LABEL}'"
IS_ATTACK = "verdict = 'attack'"
IS_FLAGGED = f"({IS_THREAT_CLASS} OR {IS_ATTACK})"


def load_classes(classes: DataFrame) -> dict[str, str]:
    """Return a mapping of class label to description, in multiclass model output order."""
    rows = sorted(
        collect_bounded(classes, MAX_CLASSES, "threat classes"),
        key=lambda row: row.class_no,
    )
    descriptions = {row.label: row.description for row in rows}
    if len(rows) < 2 or [row.class_no for row in rows] != list(
        range(len(descriptions))
    ):
        raise ModelError(
            "there must be two or more distinct threat classes, numbered from 0 without gaps"
        )
    return descriptions


def combined_inputs(*models: Model) -> tuple[str, ...]:
    """Return the deduplicated input features of all models, preserving order."""
    return tuple(dict.fromkeys(name for model in models for name in model.inputs))


@dataclass(frozen=True)
class Detector:
    """The two models, threat classes and baseline feature bounds required for scoring."""

    multiclass: Model
    binary: Model
    classes: dict[str, str]
    bounds: Bounds

    def __post_init__(self) -> None:
        for name, expected in zip(MODEL_NAMES, (len(self.classes), 1)):
            if self.models[name].output_count != expected:
                raise ModelError(
                    f"model {name} has {self.models[name].output_count} outputs, but needs {expected}"
                )
        if missing := set(combined_inputs(self.multiclass, self.binary)) - set(
            self.bounds.features
        ):
            raise ModelError(f"no scaling bounds for {sorted(missing)}")

    @property
    def models(self) -> dict[str, Model]:
        """Both models, keyed by name."""
        return dict(zip(MODEL_NAMES, (self.multiclass, self.binary)))

    def places(self, model: Model) -> list[int]:
        """Return the indices of the model's features in the shared ``inputs`` vector."""
        return [self.bounds.features.index(name) for name in model.inputs]


def scale_captures(
    windows: DataFrame, detector: Detector, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scale each capture's windows independently, using the combined bounds of the capture and the baseline."""
    position_expr = f"unix_seconds(window_start) DIV {settings.window_seconds}"
    return scale_per_group(windows, detector.bounds, "capture_id", position_expr)


def model_inputs(scaled: DataFrame, detector: Detector) -> DataFrame:
    """Return one row per window and ``model_name``, with ``inputs`` ordered as in that model's manifest."""
    vector_exprs = (
        f"'{name}', array({', '.join(f'shared[{index}]' for index in detector.places(model))})"
        for name, model in detector.models.items()
    )
    renamed = scaled.withColumnRenamed("inputs", "shared")
    return renamed.selectExpr(
        "*", f"stack(2, {', '.join(vector_exprs)}) AS (model_name, inputs)"
    ).drop("shared")


def with_scores(scaled: DataFrame, detector: Detector) -> DataFrame:
    """Replace ``inputs`` with the raw ``class_scores`` and ``attack_score``. Both models run in one pass."""
    models = [(model, detector.places(model)) for model in detector.models.values()]
    feature_count = len(detector.bounds.features)
    class_count = len(detector.classes)

    @arrow_udf("array<double>")
    def run_models(inputs: pa.Array) -> pa.Array:
        matrix = to_matrix(inputs, feature_count)
        return from_matrix(
            np.hstack([model.predict(matrix[:, indices]) for model, indices in models])
        )

    scored = scaled.withColumn("scores", evaluate_once(run_models("inputs")))
    unpacked = with_columns(
        scored,
        class_scores=f"slice(scores, 1, {class_count})",
        attack_score=f"scores[{class_count}]",
    )
    return unpacked.drop("inputs", "scores")


def verdict(score_col: str, settings: Settings = DEFAULTS) -> Column:
    """Classify a score as ``normal``, ``attack``, or ``equivocal`` if between the two thresholds (inclusive)."""
    return expr(
        f"CASE WHEN {score_col} < {float(settings.normal_below)!r}D THEN 'normal' "
        f"WHEN {score_col} > {float(settings.attack_above)!r}D THEN 'attack' ELSE 'equivocal' END"
    )


def predict(
    scaled: DataFrame, detector: Detector, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace ``inputs`` with the columns in ``schemas.PREDICTION_COLUMNS``.

    Class scores are rounded to two decimal places before ranking; ties go to the lower class index.
    """
    score_structs = "transform(class_scores, (score, place) -> struct(rint(score * 100) / 100 AS score, -place AS back))"
    labels = string_array_literal(detector.classes)
    return with_columns(
        with_columns(
            with_scores(scaled, detector), ranked=f"sort_array({score_structs}, false)"
        ),
        predicted_class_1=f"{labels}[-ranked[0].back]",
        predicted_class_2=f"{labels}[-ranked[1].back]",
        max_pred_val="ranked[0].score",
        second_pred_val="ranked[1].score",
        binary_prediction="attack_score",
        verdict=verdict("attack_score", settings),
    ).drop("class_scores", "attack_score", "ranked")


def predict_captures(
    windows: DataFrame, detector: Detector, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add predictions for completed captures. Callers should checkpoint ``windows``, which is read repeatedly.

    A capture's empty windows have identical features. When there are enough to justify a shuffle, one
    representative row is scaled and scored in place of thousands, with the same result.
    """
    empty_windows = windows.filter(_IS_SILENT)
    if (
        empty_windows.count() * settings.window_seconds
        <= _LONG_SILENCE_DAYS * _DAY_SECONDS
    ):
        return predict(scale_captures(windows, detector, settings), detector, settings)
    _warn_of_long_silences(empty_windows, settings)
    bucket_expr = f"unix_seconds(window_start) DIV {settings.window_seconds * _SILENT_WINDOWS_PER_ROW}"
    grouped = empty_windows.groupBy(
        *windows.drop("window_start").columns, *aliased_columns(stretch=bucket_expr)
    )
    collapsed = grouped.agg(
        *aliased_columns(
            window_start="min(window_start)", starts="collect_list(window_start)"
        )
    ).drop("stretch")
    scoring_input = with_columns(
        windows.filter(f"NOT {_IS_SILENT}"), starts="array(window_start)"
    ).unionByName(collapsed)
    predictions = predict(
        scale_captures(scoring_input, detector, settings), detector, settings
    )
    # Repartition explicitly, or Spark would coalesce the few collapsed rows and explode them all in one task.
    repartitioned = predictions.repartition(
        windows.sparkSession.sparkContext.defaultParallelism, *WINDOW_KEY
    )
    return with_columns(repartitioned, window_start="explode(starts)").drop("starts")


def _warn_of_long_silences(empty_windows: DataFrame, settings: Settings) -> None:
    """Log a warning for up to ten captures with long idle time, usually caused by a single bad timestamp."""
    idle_days = empty_windows.groupBy("capture_id").agg(
        *aliased_columns(days=f"count(*) * {settings.window_seconds} / {_DAY_SECONDS}")
    )
    for row in (
        idle_days.filter(f"days > {_LONG_SILENCE_DAYS}").orderBy(desc("days")).take(10)
    ):
        log.warning(
            "capture %d is silent for %d days; check its timestamps",
            row.capture_id,
            row.days,
        )


def predict_files(
    windows: DataFrame, detector: Detector, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add predictions to prepared windows from CSV files, scaling by the combined file and baseline bounds."""
    return predict(
        scale_per_group(windows, detector.bounds, "file_id", "line_no"),
        detector,
        settings,
    )


def predict_with_fixed_bounds(
    windows: DataFrame, detector: Detector, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add predictions using only the baseline bounds, so each window is scored independently."""
    return predict(
        scale_with_fixed_bounds(windows, detector.bounds), detector, settings
    )


def find_missing_inputs(windows: DataFrame, detector: Detector) -> list[str]:
    """Return the model inputs that are zero-filled because they are absent from both the baseline and ``windows``."""
    bounds = detector.bounds
    unset_indicators = [
        name
        for name, high in zip(bounds.features, bounds.high)
        if name not in NUMERIC_FEATURES and not high
    ]
    if not unset_indicators:
        return []
    observed_df = with_indicators(windows).selectExpr(
        f"explode(array_intersect(indicators, {string_array_literal(unset_indicators)}))"
    )
    observed = {
        row[0]
        for row in collect_bounded(
            observed_df.distinct(), len(unset_indicators), "model inputs"
        )
    }
    return [name for name in unset_indicators if name not in observed]
