"""Detection jobs that produce predictions and alerts from packets, capture files or stored windows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import (
    with_columns,
    aliased_columns,
    string_array_literal,
)
from tapwatch.functions.times import floor_time
from tapwatch.operators import alerts, scoring
from tapwatch.operators.decode import DEFAULT_RULES, ProtocolRule, load_rules
from tapwatch.operators.encoding import parse_protocol_lists
from tapwatch.operators.features import window_features
from tapwatch.operators.scaling import Bounds
from tapwatch.operators.scoring import IS_ATTACK, Detector
from tapwatch.plans.ingest import (
    decode_uploads,
    ingest_dissected_frames,
    ingest_feature_folder,
    write_file_reports,
)
from tapwatch.schemas import (
    NUMERIC_FEATURES,
    PREDICTION_COLUMNS,
    PROTOCOL_LISTS,
    WINDOW_KEY,
)
from tapwatch.session import checkpoint, run_concurrently, output_folder, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources import captures, filesystem
from tapwatch.sources.archive import Archive, read_baseline
from tapwatch.sources.gelf import AlertLog, Sender
from tapwatch.sources.models import (
    Model,
    load_networks,
    load_onnx_models,
    manifest_text,
)
from tapwatch.sources.pcap import ETHERNET
from tapwatch.sources.tables import Table, partition_by_period

log = logging.getLogger(__name__)


def load_detector(
    spark: SparkSession,
    models_dir: str,
    baseline: str | None = None,
    *,
    keep_quotes: bool = False,
) -> Detector:
    """Load a detector from a models folder.

    Models are read from ``stored_models.parquet``, falling back to ``multiclass.onnx`` and
    ``binary.onnx`` with their ``.txt`` manifests. If present, ``threat_classes.parquet`` overrides
    the default classes. Scaling bounds are fitted on ``baseline`` (a Parquet table or feature CSV files) if
    given, and otherwise read from ``feature_bounds.parquet``. See ``manifest_inputs`` for ``keep_quotes``.
    """
    model_archive = Archive(spark, models_dir)

    def load_models() -> Sequence[Model]:
        if model_archive.has("stored_models"):
            return load_networks(
                model_archive.models, scoring.MODEL_NAMES, keep_quotes=keep_quotes
            )
        return load_onnx_models(spark, models_dir, scoring.MODEL_NAMES)

    models, classes, bounds_source = run_concurrently(
        spark,
        load_models,
        lambda: (
            scoring.load_classes(model_archive.classes)
            if model_archive.has("threat_classes")
            else scoring.DEFAULT_CLASSES
        ),
        lambda: (
            parse_protocol_lists(read_baseline(spark, baseline))
            if baseline
            else model_archive.feature_bounds
        ),
    )
    inputs = scoring.combined_inputs(*models)
    return Detector(
        *models,
        classes,
        (
            Bounds.fit(bounds_source, inputs)
            if baseline
            else Bounds.from_table(bounds_source, inputs)
        ),
    )


def load_archive_detector(archive: Archive, *, keep_quotes: bool = False) -> Detector:
    """Load a detector from the archive's models and baseline."""
    return load_detector(
        archive.spark,
        archive.folder,
        archive.path("baseline_windows"),
        keep_quotes=keep_quotes,
    )


def load_windows_and_detector(
    archive: Archive, settings: Settings = DEFAULTS, packets: DataFrame | None = None
) -> tuple[DataFrame, Detector]:
    """Compute window features and load the detector concurrently. ``packets`` defaults to the archived packets.

    The features are checkpointed because scaling reads them twice.
    """
    windows, detector = run_concurrently(
        archive.spark,
        lambda: checkpoint(
            window_features(archive.packets if packets is None else packets, settings)
        ),
        lambda: load_archive_detector(archive),
    )
    return windows, detector


def archive_predictions(
    archive: Archive, settings: Settings = DEFAULTS, scored: str | None = None
) -> DataFrame:
    """Return the features and prediction for every complete window of the archived packets.

    Pass the output folder of ``store_scored_features`` as ``scored`` to read precomputed results instead.
    """
    if scored:
        return Table(archive.spark, scored, "scored_features").read()
    return scoring.predict_captures(
        *load_windows_and_detector(archive, settings), settings
    )


def store_scored_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the archive and write ``scored_features`` for reuse by the triage and evaluation reports."""
    predictions = archive_predictions(Archive(spark, data_dir), settings)
    table = Table(
        spark,
        output_folder(spark, out),
        "scored_features",
        partition_by_period(settings),
    )
    return table.write(
        predictions.select(
            *WINDOW_KEY, *NUMERIC_FEATURES, *PROTOCOL_LISTS, *PREDICTION_COLUMNS
        )
    )


def predictions_table(
    spark: SparkSession, out: str, settings: Settings = DEFAULTS
) -> Table:
    """Return the ``predictions`` output table shared by all detection jobs."""
    return Table(spark, out, "predictions", partition_by_period(settings))


def detect_threats(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every complete window of the archived packets, then write and return the ``predictions`` table.

    Each window gets its top two classes, an attack score and a verdict. A rerun overwrites the
    existing rows for the input captures.
    """
    archive = Archive(spark, data_dir)
    return _detect(archive.packets, archive, output_folder(spark, out), settings)


def detect_threats_from_dissector(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest an external dissector's output and score it, for sites that rely on its protocol labels."""
    out = output_folder(spark, out)
    return _detect(
        ingest_dissected_frames(spark, data_dir, out),
        Archive(spark, data_dir),
        out,
        settings,
    )


def _detect(
    packets: DataFrame, archive: Archive, out: str, settings: Settings
) -> DataFrame:
    spark = archive.spark
    windows, detector = load_windows_and_detector(archive, settings, packets)
    predictions = scoring.predict_captures(windows, detector, settings).select(
        *WINDOW_KEY, *PREDICTION_COLUMNS
    )
    table = predictions_table(spark, out, settings)
    run_concurrently(
        spark,
        lambda: table.replace(predictions, packets.select("capture_id")),
        lambda: report_filled_inputs(windows, detector, out),
    )
    return table.read()


def detect_threats_in_folder(
    spark: SparkSession,
    capture_folder: str,
    models_dir: str,
    baseline: str | None = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    rules: Sequence[ProtocolRule] = DEFAULT_RULES,
    sender: Sender | None = None,
    any_recorder: bool = False,
) -> DataFrame:
    """Run the main detection job on a folder of raw captures, producing a prediction and two alerts per window.

    Writes ``predictions``, ``alerts``, ``rejected_files`` and ``file_report``, and passes new alerts to
    ``sender``. A rerun overwrites the existing rows for the folder's captures. Corrupt files never fail the
    job. ``any_recorder`` enables support for gzip files and Linux cooked, raw IP and loopback frames.
    Returns this run's predictions with both alert messages.
    """
    out = output_folder(spark, out)
    uploads = captures.list_uploads(spark, capture_folder)
    records, detector = run_concurrently(
        spark,
        lambda: decode_uploads(
            captures.get_latest_uploads(uploads), rules, any_recorder
        ),
        lambda: load_detector(spark, models_dir, baseline),
    )
    messages, _ = run_concurrently(
        spark,
        lambda: score_and_write_alerts(
            _build_features_from_records(records, settings),
            detector,
            uploads,
            out,
            settings,
            sender,
        ),
        lambda: write_file_reports(uploads, records, out),
    )
    return messages


def score_and_write_alerts(
    windows: DataFrame,
    detector: Detector,
    scope: DataFrame,
    out: str,
    settings: Settings,
    sender: Sender | None,
) -> DataFrame:
    """Score windows, overwrite ``predictions`` and ``alerts`` for the captures in ``scope``, and return both."""
    spark, scope = windows.sparkSession, scope.select("capture_id")
    predictions = checkpoint(
        scoring.predict_captures(windows, detector, settings).select(
            *WINDOW_KEY, *PREDICTION_COLUMNS
        )
    )
    messages = alerts.with_messages(predictions, detector.classes)
    run_concurrently(
        spark,
        lambda: predictions_table(spark, out, settings).replace(predictions, scope),
        lambda: AlertLog(spark, out, settings).publish(
            alerts.to_log_records(messages), sender, scope
        ),
        lambda: report_filled_inputs(windows, detector, out),
    )
    return messages


def _build_features_from_records(records: DataFrame, settings: Settings) -> DataFrame:
    # No feature depends on frame numbers, so there is no need to renumber frames across files.
    return checkpoint(
        window_features(
            with_columns(captures.drop_status_rows(records), frame_no="record_no"),
            settings,
        )
    )


def report_filled_inputs(windows: DataFrame, detector: Detector, out: str) -> None:
    """List in ``filled_inputs.txt`` the model inputs that nothing supplies; they hint at a stale manifest."""
    missing_inputs = scoring.find_missing_inputs(windows, detector)
    filesystem.write_text(
        windows.sparkSession, f"{out}/filled_inputs.txt", manifest_text(missing_inputs)
    )
    if missing_inputs:
        log.warning("model inputs filled with 0: %s", ", ".join(missing_inputs))


def model_inputs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the scaled input vector for each model and window, in manifest order."""
    windows, detector = load_windows_and_detector(Archive(spark, data_dir), settings)
    report_filled_inputs(windows, detector, output_folder(spark, out))
    scaled_inputs = scoring.scale_captures(windows, detector, settings).select(
        *WINDOW_KEY, "inputs"
    )
    return scoring.model_inputs(scaled_inputs, detector)


def score_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unrounded scores of both models, one row per window and model output."""
    windows, detector = load_windows_and_detector(Archive(spark, data_dir), settings)
    scored_windows = scoring.with_scores(
        scoring.scale_captures(windows, detector, settings), detector
    )
    outputs = scored_windows.selectExpr(
        *WINDOW_KEY,
        "posexplode(concat(class_scores, array(attack_score))) AS (place, score)",
    )
    is_class_score = f"place < {len(detector.classes)}"
    return outputs.select(
        *WINDOW_KEY,
        *aliased_columns(
            model_name=f"IF({is_class_score}, 'multiclass', 'binary')",
            output_no=f"IF({is_class_score}, place, 0)",
            label=f"get({string_array_literal(detector.classes)}, place)",
        ),
        "score",
    )


def score_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the training set. ``disputed`` flags rows whose label is a known class but differs from the prediction."""
    archive = Archive(spark, data_dir)
    return baseline_predictions(archive, load_archive_detector(archive), settings)


def baseline_predictions(
    archive: Archive, detector: Detector, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the training set with a preloaded detector. See ``score_baseline``."""
    predictions = scoring.predict_with_fixed_bounds(
        parse_protocol_lists(archive.baseline), detector, settings
    )
    is_misclassified = f"IF(array_contains({string_array_literal(detector.classes)}, label), label != predicted_class_1, NULL)"
    return predictions.select(
        "row_id",
        "label",
        *PREDICTION_COLUMNS,
        *aliased_columns(disputed=is_misclassified),
    )


def score_feature_folder(
    spark: SparkSession,
    csv_folder: str,
    models_dir: str,
    baseline: str | None = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score windows from feature CSV files, typically of unseen attack types, and write ``scored_windows``.

    Returns each window's label and prediction. Malformed lines are quarantined as in
    ``ingest_feature_folder``.
    """
    out = output_folder(spark, out)
    windows, detector = run_concurrently(
        spark,
        lambda: ingest_feature_folder(spark, csv_folder, out),
        lambda: load_detector(spark, models_dir, baseline),
    )
    predictions = scoring.predict_files(
        parse_protocol_lists(windows), detector, settings
    )
    scored_windows = predictions.select(
        "file_id", "line_no", "window_start", "label", *PREDICTION_COLUMNS
    )
    return Table(spark, out, "scored_windows").write(scored_windows)


def alert_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the two analyst-facing alert messages for each window, with the outcome and percentages they report."""
    return alerts.to_alerts(_archive_messages(Archive(spark, data_dir), settings)).drop(
        "send_order"
    )


def publish_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    sender: Sender | None = None,
) -> DataFrame:
    """Write two GELF records per window to ``alerts``, then read back and return the log.

    A rerun overwrites all records for the input captures. Only records not already in the log are
    passed to ``sender``. If ``sender`` is None, no connection is opened.
    """
    archive = Archive(spark, data_dir)
    alert_log = AlertLog(spark, output_folder(spark, out), settings)
    records = alerts.to_log_records(
        _archive_messages(archive, settings), archive.captures
    )
    alert_log.publish(records, sender, archive.packets)
    return alert_log.read()


def _archive_messages(archive: Archive, settings: Settings) -> DataFrame:
    windows, detector = load_windows_and_detector(archive, settings)
    return alerts.with_messages(
        scoring.predict_captures(windows, detector, settings), detector.classes
    )


def export_alert_evidence(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the Ethernet frames of each window classified as an attack to a separate pcap file in ``evidence``.

    Reads the files back and returns a summary of each one that contains frames. A rerun overwrites all
    files for the input captures; if a window is no longer classified as an attack, its file is rewritten
    with no frames. The ``evidence_files`` table tracks every file the job has written.
    """
    archive = Archive(spark, data_dir)
    out = output_folder(spark, out)
    uploads = captures.get_latest_uploads(archive.capture_files)
    records, detector = run_concurrently(
        spark,
        lambda: decode_uploads(uploads, load_rules(archive.protocol_rules)),
        lambda: load_archive_detector(archive),
    )
    predictions = scoring.predict_captures(
        _build_features_from_records(records, settings), detector, settings
    )
    attack_windows = stage(predictions.filter(IS_ATTACK).select(*WINDOW_KEY))

    def filter_attack_frames(df: DataFrame) -> DataFrame:
        ethernet_frames = with_columns(
            df.filter(f"link_type = {ETHERNET}"),
            window_start=floor_time("ts", settings.window_seconds),
        )
        return ethernet_frames.join(attack_windows, list(WINDOW_KEY), "left_semi")

    # Frames are parsed a second time, but only from files that contain evidence.
    evidence_uploads = uploads.join(
        stage(filter_attack_frames(records).select("file_id").distinct()),
        "file_id",
        "left_semi",
    )
    file_name_sql = "concat('capture_id=', capture_id, ',window=', unix_seconds(window_start), '.pcap')"
    frames = with_columns(
        filter_attack_frames(captures.cut_records(evidence_uploads)),
        file_name=file_name_sql,
    )

    # Register file names before writing the files, so an interrupted run cannot leave untracked files.
    file_registry = Table(spark, out, "evidence_files")
    file_names = (
        filter_attack_frames(records)
        .selectExpr("capture_id", f"{file_name_sql} AS file_name")
        .distinct()
    )
    file_registry.append(
        stage(file_names.exceptAll(file_registry.read()))
        if file_registry.exists
        else file_names
    )
    files_to_write = file_registry.read().join(uploads, "capture_id", "left_semi")
    filesystem.make_folder(spark, evidence_dir := f"{out}/evidence")
    captures.write_capture_files(
        frames.unionByName(files_to_write, allowMissingColumns=True), evidence_dir
    )

    written_files = captures.list_uploads(spark, evidence_dir).join(
        file_registry.read(), "file_name", "left_semi"
    )
    written_records = captures.drop_status_rows(
        captures.cut_records(written_files, with_frames=False)
    )
    aggregates = {
        "record_count": "count(*)",
        "byte_count": "sum(length)",
        "captured_bytes": "sum(captured_length)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
    }
    file_stats = written_files.join(
        written_records.groupBy("file_id").agg(*aliased_columns(**aggregates)),
        "file_id",
    )
    return file_stats.select(
        "capture_id",
        *aliased_columns(window_start=floor_time("first_ts", settings.window_seconds)),
        "file_name",
        *aggregates,
    )
