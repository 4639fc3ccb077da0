"""Jobs that build, encode and export feature tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import with_columns
from tapwatch.functions.protocols import format_list
from tapwatch.operators import encoding, features, labels, scaling
from tapwatch.operators.relational import null_safe_join
from tapwatch.schemas import NUMERIC_FEATURES, PROTOCOL_LISTS, WINDOW_KEY
from tapwatch.session import checkpoint, run_concurrently, output_folder
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources.archive import Archive
from tapwatch.sources.feature_csv import FeatureCsvTable
from tapwatch.sources.tables import Table, partition_by_period

log = logging.getLogger(__name__)


def window_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute features for every complete window of each capture, then write and return the ``features`` table.

    A rerun overwrites the existing rows for the input captures.
    """
    packets = Archive(spark, data_dir).packets
    table = Table(
        spark, output_folder(spark, out), "features", partition_by_period(settings)
    )
    table.replace(
        features.window_features(packets, settings), packets.select("capture_id")
    )
    return table.read()


def multi_length_features(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (10, 30, 60, 300),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute features at multiple window lengths, to compare lengths or detect slower attacks."""
    return features.multi_length_features(
        Archive(spark, data_dir).packets, lengths, settings
    )


def sliding_window_features(
    spark: SparkSession,
    data_dir: str,
    slide_seconds: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute features over sliding windows, to fully cover bursts that span a tumbling window boundary."""
    return features.sliding_features(
        Archive(spark, data_dir).packets, slide_seconds, settings
    )


def encode_protocols(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one-hot encoded windows to ``encoded_features`` and return each window's ten active indicators."""
    windows = checkpoint(
        features.window_features(Archive(spark, data_dir).packets, settings)
    )
    Table(spark, output_folder(spark, out), "encoded_features").write(
        encoding.one_hot_encode(windows, WINDOW_KEY)
    )
    return encoding.explode_slots(windows, WINDOW_KEY)


def load_baseline(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Prepare the training set and return each row's label, numeric features and indicators.

    One-hot encoded features are written to ``encoded_baseline``. Timestamps and labels are written
    separately to ``baseline_labels`` to prevent data leakage; ``row_id`` is the join key.
    """
    out = output_folder(spark, out)
    baseline = encoding.fill_missing(
        encoding.parse_protocol_lists(Archive(spark, data_dir).baseline)
    )
    run_concurrently(
        spark,
        lambda: Table(spark, out, "encoded_baseline").write(
            encoding.one_hot_encode(baseline, ["row_id"])
        ),
        lambda: Table(spark, out, "baseline_labels").write(
            baseline.select("row_id", "window_start", "label")
        ),
    )
    return encoding.with_indicators(baseline).select(
        "row_id", "label", *NUMERIC_FEATURES, "indicators"
    )


def baseline_bounds(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the min and max of each baseline feature to ``feature_bounds.parquet`` and return the table.

    Placing this table in a models folder lets batch and streaming scoring jobs run without the baseline.
    """
    bounds = scaling.feature_bounds(
        encoding.parse_protocol_lists(Archive(spark, data_dir).baseline)
    )
    return Table(spark, output_folder(spark, out), "feature_bounds.parquet").write(
        bounds
    )


def export_labelled_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label every window from the attack log and write a new baseline as CSV files to ``labelled_features``.

    Reads back and returns the written rows. Attack runs with no label or no valid time range go to ``unusable_runs``.
    """
    archive, out = Archive(spark, data_dir), output_folder(spark, out)
    windows, unusable_count = run_concurrently(
        spark,
        lambda: checkpoint(features.window_features(archive.packets, settings)),
        lambda: Table(spark, out, "unusable_runs")
        .write(labels.unusable_runs(archive.attack_runs))
        .count(),
    )
    if unusable_count:
        log.warning(
            "%d attack runs have no label or no valid span; see %s/unusable_runs",
            unusable_count,
            out,
        )
    labelled_windows = labels.label_windows(windows, archive.attack_runs, settings)
    # Windows are contiguous, so the row index can be derived from the window start time.
    export_rows = with_columns(
        null_safe_join(
            labelled_windows, features.window_spans(windows), ["capture_id"]
        ),
        row_index=f"(unix_seconds(window_start) - unix_seconds(first_window)) DIV {settings.window_seconds}",
        **{name: format_list(name) for name in PROTOCOL_LISTS},
    ).select(*WINDOW_KEY, "row_index", *NUMERIC_FEATURES, *PROTOCOL_LISTS, "label")
    return FeatureCsvTable(spark, out, "labelled_features").write(export_rows)
