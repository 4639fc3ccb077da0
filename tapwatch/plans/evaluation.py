"""Performance and sensitivity reports for the stored models."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapwatch.operators import evaluation, scoring
from tapwatch.operators.encoding import parse_protocol_lists
from tapwatch.operators.features import window_features
from tapwatch.operators.scaling import scale_with_fixed_bounds
from tapwatch.operators.scoring import Detector
from tapwatch.plans.detection import (
    load_archive_detector,
    archive_predictions,
    baseline_predictions,
    load_windows_and_detector,
)
from tapwatch.schemas import PREDICTION_COLUMNS, WINDOW_KEY
from tapwatch.session import checkpoint, run_concurrently
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources.archive import Archive
from tapwatch.sources.models import model_manifests


def unknown_attack_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise predictions by attack type for the archived CSV files. Most types were not seen in training."""
    predictions, detector = _file_predictions(Archive(spark, data_dir), settings)
    return evaluation.summarise_by_label(predictions, list(detector.classes))


def attack_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack score's AUC for each unseen attack type against regular traffic."""
    predictions, _ = _file_predictions(Archive(spark, data_dir), DEFAULTS)
    return evaluation.attack_score_auc(predictions)


def _file_predictions(
    archive: Archive, settings: Settings
) -> tuple[DataFrame, Detector]:
    windows, detector = run_concurrently(
        archive.spark,
        lambda: checkpoint(parse_protocol_lists(archive.stored_windows)),
        lambda: load_archive_detector(archive),
    )
    return scoring.predict_files(windows, detector, settings), detector


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiclass model's confusion matrix on the baseline, with recall and precision per class."""
    archive = Archive(spark, data_dir)
    detector = load_archive_detector(archive)
    return evaluation.confusion_matrix(
        baseline_predictions(archive, detector), list(detector.classes)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detections and false alarms on the baseline at each attack-score threshold, for threshold tuning."""
    archive = Archive(spark, data_dir)
    detector = load_archive_detector(archive)
    return evaluation.threshold_sweep(
        baseline_predictions(archive, detector), list(detector.classes)
    )


def attack_run_detection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scored: str | None = None,
) -> DataFrame:
    """Report whether each simulated attack was detected and correctly classified, and its detection latency."""
    archive = Archive(spark, data_dir)
    return evaluation.evaluate_run_detection(
        archive_predictions(archive, settings, scored), archive.attack_runs, settings
    )


def false_alarm_rates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scored: str | None = None,
) -> DataFrame:
    """Compute each model's false alarm rate per sensor, over windows with no simulated attack."""
    archive = Archive(spark, data_dir)
    predictions = archive_predictions(archive, settings, scored)
    return evaluation.false_alarm_rates(
        predictions, archive.attack_runs, archive.captures, settings
    )


def scaling_mode_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predictions per capture under refitted scaling and under fixed baseline bounds, as used in streaming."""
    windows, detector = load_windows_and_detector(Archive(spark, data_dir), settings)
    comparison = evaluation.compare_predictions(
        scoring.predict_captures(windows, detector, settings),
        scoring.predict_with_fixed_bounds(windows, detector, settings),
    )
    return comparison.drop("lost_attacks").withColumnsRenamed(
        {
            "mean_standard_score": "mean_refitted_score",
            "mean_variant_score": "mean_frozen_score",
        }
    )


def legacy_rule_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how each of two bugs in legacy deployments would change the predictions for each capture.

    With ``loose_subnet``, a destination such as 172.20.10.5 is treated as internal. With
    ``quoted_names``, every input whose name is quoted in the manifest is always 0.
    """
    archive = Archive(spark, data_dir)
    (windows, detector), loose_subnet_windows, quoted_names_detector = run_concurrently(
        spark,
        lambda: load_windows_and_detector(archive, settings),
        lambda: checkpoint(
            window_features(archive.packets, replace(settings, loose_destination=True))
        ),
        lambda: load_archive_detector(archive, keep_quotes=True),
    )
    standard_predictions = checkpoint(
        scoring.predict_captures(windows, detector, settings).select(
            *WINDOW_KEY, *PREDICTION_COLUMNS
        )
    )
    variants = {
        "loose_subnet": scoring.predict_captures(
            loose_subnet_windows, detector, settings
        ),
        "quoted_names": scoring.predict_captures(
            windows, quoted_names_detector, settings
        ),
    }
    comparisons = (
        evaluation.compare_predictions(
            standard_predictions, variant_predictions
        ).select(lit(name).alias("variant_name"), "*")
        for name, variant_predictions in variants.items()
    )
    return reduce(DataFrame.union, comparisons).drop(
        "mean_standard_score", "mean_variant_score"
    )


def input_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature importance for each model by ablating one input at a time over the full baseline."""
    archive = Archive(spark, data_dir)
    detector = load_archive_detector(archive)
    importance = evaluation.input_importance(
        scale_with_fixed_bounds(
            parse_protocol_lists(archive.baseline), detector.bounds
        ),
        detector,
        settings,
    )
    inputs = model_manifests(
        archive.models.filter(col("model_name").isin(*detector.models))
    ).drop("kind")
    return inputs.join(importance, ["model_name", "input_no"], "left").fillna(
        0, "changed_rows"
    )
