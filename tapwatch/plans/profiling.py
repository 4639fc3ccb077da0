"""Feature profiling reports on baseline data quality and drift between the baseline and live traffic."""

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import with_columns
from tapwatch.operators import profiling
from tapwatch.operators.encoding import parse_protocol_lists
from tapwatch.operators.features import protocol_rankings, window_features
from tapwatch.operators.scaling import Bounds
from tapwatch.operators.scoring import MODEL_NAMES
from tapwatch.schemas import NUMERIC_FEATURES
from tapwatch.settings import DEFAULTS, BENIGN_LABEL, Settings
from tapwatch.sources.archive import Archive
from tapwatch.sources.models import load_networks, model_manifests


def validate_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline rows whose ratios and means are inconsistent with their counts."""
    return profiling.find_inconsistent_features(Archive(spark, data_dir).baseline)


def capture_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each capture's scaling bounds and the features that exceed the baseline's bounds."""
    archive = Archive(spark, data_dir)
    bounds = Bounds.fit(parse_protocol_lists(archive.baseline), NUMERIC_FEATURES)
    return profiling.capture_bounds(window_features(archive.packets, settings), bounds)


def list_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored model's cleaned input names in order, after validating their count against its weights."""
    models = Archive(spark, data_dir).models
    load_networks(models, MODEL_NAMES)
    return model_manifests(models)


def manifest_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all model inputs, flagging those that are always zero because neither baseline nor traffic has them."""
    archive = Archive(spark, data_dir)
    windows = window_features(archive.packets, settings)
    return profiling.manifest_coverage(
        model_manifests(archive.models), parse_protocol_lists(archive.baseline), windows
    )


def vocabulary_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the protocol indicators in current traffic with the baseline and model vocabularies."""
    archive = Archive(spark, data_dir)
    windows = protocol_rankings(archive.packets, settings)
    return profiling.vocabulary_drift(
        model_manifests(archive.models), parse_protocol_lists(archive.baseline), windows
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each numeric feature's drift from the baseline's benign traffic, to decide when to retrain."""
    archive = Archive(spark, data_dir)
    benign_windows = parse_protocol_lists(
        archive.baseline.filter(f"label = '{BENIGN_LABEL}'")
    )
    return profiling.feature_drift(
        benign_windows, window_features(archive.packets, settings)
    )


def class_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature by traffic class, separately for the baseline and the CSV files."""
    archive = Archive(spark, data_dir)
    baseline = with_columns(archive.baseline, origin="'baseline'")
    csv_windows = with_columns(archive.stored_windows, origin="'file'")
    return profiling.feature_profiles(
        baseline.unionByName(csv_windows, allowMissingColumns=True), ("origin", "label")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the baseline's numeric features, to find redundant ones."""
    return profiling.feature_correlations(
        parse_protocol_lists(Archive(spark, data_dir).baseline)
    )
