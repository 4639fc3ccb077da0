"""Reports that help analysts triage the predictions for the archived packets.

Each report scores the packets itself, unless ``scored`` points to the output directory of ``store_scored_features``.
"""

from pyspark.sql import DataFrame, SparkSession

from tapwatch.operators import incidents
from tapwatch.plans.detection import archive_predictions
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources.archive import Archive


def attack_incidents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scored: str | None = None,
) -> DataFrame:
    """Merge consecutive windows with the same predicted threat into one incident to reduce alert noise."""
    return incidents.merge_incidents(
        archive_predictions(Archive(spark, data_dir), settings, scored), settings
    )


def alert_top_talkers(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    settings: Settings = DEFAULTS,
    scored: str | None = None,
) -> DataFrame:
    """Return the top host pairs by packet count for each flagged window."""
    archive = Archive(spark, data_dir)
    return incidents.top_talkers(
        archive_predictions(archive, settings, scored), archive.packets, count, settings
    )


def alert_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scored: str | None = None,
) -> DataFrame:
    """Aggregate windows and verdicts by sensor, hour and predicted class for the alert dashboard."""
    archive = Archive(spark, data_dir)
    return incidents.alert_rollup(
        archive_predictions(archive, settings, scored), archive.captures
    )


def model_disagreements(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scored: str | None = None,
) -> DataFrame:
    """Return the windows where the binary and multiclass models disagree."""
    return incidents.find_model_disagreements(
        archive_predictions(Archive(spark, data_dir), settings, scored)
    )
