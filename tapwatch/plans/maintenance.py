"""Jobs that keep stored tables up to date. Rerun an interrupted job to complete it."""

import hashlib
import itertools
import pickle
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    struct,
)

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import HOUR_SECONDS, floor_time
from tapwatch.operators.encoding import (
    feature_vector,
    parse_protocol_lists,
    with_indicators,
)
from tapwatch.operators.features import window_features
from tapwatch.operators.relational import null_safe_join
from tapwatch.operators.scoring import IS_ATTACK, IS_THREAT_CLASS, predict_captures
from tapwatch.plans.detection import load_archive_detector, predictions_table
from tapwatch.plans.revisions import DeliveryHistory, Revision
from tapwatch.schemas import (
    DELIVERED_PACKET_SCHEMA,
    LABELLED_WINDOW_SCHEMA,
    NUMERIC_FEATURES,
    PACKET_SCHEMA,
    PREDICTION_COLUMNS,
    WINDOW_KEY,
    enforce_schema,
)
from tapwatch.session import checkpoint, run_concurrently, output_folder, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources import exports, feature_csv, filesystem
from tapwatch.sources.archive import Archive
from tapwatch.sources.journal import Journal, layout_by_window
from tapwatch.sources.tables import Table, partition_by_packet_date

_FRAME_KEY = ["capture_id", "frame_no"]


def deduplicate_packets(packets: DataFrame) -> DataFrame:
    """Deduplicate delivered frames, keeping the earliest ``received_at`` for each."""
    return packets.groupBy(*PACKET_SCHEMA).agg(
        *aliased_columns(received_at="min(received_at)")
    )


def merge_packet_delivery(packets: DataFrame, out: str) -> DataFrame:
    """Append a delivery's new frames to ``delivered_packets`` and return the table, including ``packet_date``.

    Late-arriving frames go to the partition for their capture date. Only the delivery's date partitions
    are read and existing files are never rewritten. The merge is idempotent.
    """
    table = Table(
        packets.sparkSession, out, "delivered_packets", partition_by_packet_date()
    )
    new_packets = deduplicate_packets(
        enforce_schema(packets, DELIVERED_PACKET_SCHEMA, "delivery")
    )
    if table.exists:
        # Prefilter stored frames to the delivery's frame-number blocks to avoid shuffling whole date partitions.
        block = shiftright("frame_no", 8).alias("block")
        blocks = stage(
            packets.select(
                "capture_id", block, *aliased_columns(ts=floor_time("ts", HOUR_SECONDS))
            ).distinct()
        )
        existing_keys = table.read(table.partitions_of(blocks)).select(
            *_FRAME_KEY, block
        )
        new_packets = new_packets.join(
            existing_keys.join(blocks, ["capture_id", "block"], "left_semi"),
            _FRAME_KEY,
            "left_anti",
        )
    table.append(new_packets)
    return table.scan()


def upsert_window_features(
    delivery: str, packets: DataFrame, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert window features from a named delivery into ``current_features`` and return the table.

    The result matches a full recompute over all packets delivered so far. Only windows that the
    delivery affects or completes are computed. A delivery whose name was already applied is skipped.
    """
    table = Journal(
        packets.sparkSession,
        out,
        "current_features",
        WINDOW_KEY,
        layout_by_window(settings),
    )

    def write_revision(revision: Revision) -> None:
        table.add(
            revision.batch, revision.windows.filter("NOT is_edge").drop("is_edge")
        )

    DeliveryHistory(packets.sparkSession, out, settings, fill_silence=True).apply(
        delivery, packets, write_revision
    )
    return table.read()


def extend_baseline(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge labelled windows from the CSV files into a stored copy of the baseline, skipping duplicates.

    The copy is named ``baseline_windows.parquet`` so the output folder can serve as a baseline. Each row
    records its ``origin`` and, if added, its source file and line. Malformed and unlabelled lines go to
    ``rejected_feature_lines``. Returns the initial, incoming, added and final row counts per label.
    """
    archive, out = Archive(spark, data_dir), output_folder(spark, out)
    table = Table(spark, out, "baseline_windows.parquet", {"origin": col("origin")})
    validated = checkpoint(
        with_columns(
            archive.checked_feature_lines,
            reason="coalesce(reason, IF(label IS NULL, 'missing_label', NULL))",
        )
    )
    rejected_rows = exports.rejected(validated, "file_id", "file_name", "line_no")
    existing_rows, _ = run_concurrently(
        spark,
        lambda: _get_or_create_baseline(table, archive.baseline),
        lambda: Table(spark, out, "rejected_feature_lines").write(rejected_rows),
    )

    incoming_rows = feature_csv.stored_windows(validated)
    dedup_keys = ("window_start", "label", "numbers", "indicators")
    deduplicated = (
        _with_comparison_columns(incoming_rows)
        .groupBy(*dedup_keys)
        .agg(*aliased_columns(row="min_by(row, struct(file_id, line_no))"))
    )
    new_rows = null_safe_join(
        deduplicated,
        _with_comparison_columns(existing_rows).select(*dedup_keys).distinct(),
        dedup_keys,
        "left_anti",
    )
    # IDs only need to be unique. Staging materialises them so a task retry cannot assign duplicates.
    next_id = existing_rows.selectExpr("coalesce(max(row_id), 0) + 1").scalar()
    added_rows = with_columns(
        stage(new_rows.select("row.*")),
        row_id=next_id + monotonically_increasing_id(),
        origin="'file'",
    )
    table.append(added_rows.select(*existing_rows.columns))

    stages = {
        "rows_before": existing_rows,
        "rows_offered": incoming_rows,
        "rows_added": added_rows,
        "rows_after": table.scan(),
    }
    labels_by_stage = reduce(
        DataFrame.union,
        (df.select("label", lit(name).alias("stage")) for name, df in stages.items()),
    )
    return labels_by_stage.groupBy("label").agg(
        *aliased_columns(**{name: f"count_if(stage = '{name}')" for name in stages})
    )


def _get_or_create_baseline(table: Table, baseline: DataFrame) -> DataFrame:
    """Return the current stored baseline, seeding it from the original first if needed."""
    if not table.exists or table.scan(["baseline"]).isEmpty():
        null_source_columns = dict.fromkeys(
            ("file_id", "line_no"), "CAST(NULL AS bigint)"
        )
        table.write_partitions(
            with_columns(baseline, **null_source_columns, origin="'baseline'")
        )
    return table.scan()


def _with_comparison_columns(windows: DataFrame) -> DataFrame:
    """Add the columns used to compare stored windows, preserving the original values in the ``row`` struct."""
    parsed = parse_protocol_lists(
        windows.withColumn("row", struct("file_id", "line_no", *LABELLED_WINDOW_SCHEMA))
    )
    return with_indicators(parsed).withColumn(
        "numbers", feature_vector(NUMERIC_FEATURES)
    )


def backfill_detection(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = 3,
    on_written: Callable[[int], None] | None = None,
) -> DataFrame:
    """Rescore the archive into ``predictions`` in batches of whole captures and return a summary per capture.

    ``backfill_ledger`` tracks the completed captures for each version of the models, baseline and settings.
    A restart skips those captures and overwrites partial output. Any version change, including a
    rollback, rescores everything.
    ``on_written`` is called with each batch number before that batch is marked complete.
    """
    archive = Archive(spark, data_dir)
    out = output_folder(spark, out)
    detector, capture_ids = run_concurrently(
        spark,
        lambda: load_archive_detector(archive),
        lambda: stage(archive.packets.select("capture_id").distinct()),
    )
    version = _get_or_create_version(
        spark, out, hashlib.sha256(pickle.dumps((detector, settings))).hexdigest()[:16]
    )
    ledger = Table(spark, out, "backfill_ledger", {"version": lit(version)})
    table = predictions_table(spark, out, settings)

    pending = (
        stage(capture_ids.join(ledger.read([version]), "capture_id", "left_anti"))
        if ledger.exists
        else capture_ids
    )
    is_finished = ledger.exists and pending.isEmpty()
    for batch_no, batch_predicate in enumerate(
        [] if is_finished else _build_id_range_predicates(pending, batches), 1
    ):
        batch = pending.filter(batch_predicate)
        packets = archive.packets.filter(batch_predicate).join(
            batch, "capture_id", "left_semi"
        )
        windows = checkpoint(window_features(packets, settings))
        table.replace(
            predict_captures(windows, detector, settings).select(
                *WINDOW_KEY, *PREDICTION_COLUMNS
            ),
            batch,
        )
        if on_written:
            on_written(batch_no)
        ledger.append(batch)

    count_exprs = {
        "window_count": "count(*)",
        "threat_windows": f"count_if({IS_THREAT_CLASS})",
        "attack_windows": f"count_if({IS_ATTACK})",
    }
    capture_stats = (
        table.read()
        .groupBy("capture_id")
        .agg(*aliased_columns(**count_exprs, max_attack_score="max(binary_prediction)"))
    )
    captures_with_packets = with_columns(
        capture_ids.join(capture_stats, "capture_id", "left"),
        status="IF(window_count > 0, 'scored', 'too_short')",
    )
    all_captures = captures_with_packets.join(
        archive.captures.select("capture_id"), "capture_id", "full"
    )
    return all_captures.fillna(
        {"status": "no_packets", **dict.fromkeys(count_exprs, 0)}
    ).select("capture_id", "status", *count_exprs, "max_attack_score")


def _get_or_create_version(spark: SparkSession, out: str, fingerprint: str) -> str:
    """Return the version last started in ``out`` if its fingerprint matches, otherwise create a new one."""
    version_path = f"{out}/_backfill_version"
    version = (
        filesystem.read_text(spark, version_path)
        if filesystem.exists(spark, version_path)
        else ""
    )
    if not version.startswith(fingerprint):
        version = f"{fingerprint}-{uuid.uuid4().hex[:8]}"
        filesystem.write_text(spark, version_path, version)
    return version


def _build_id_range_predicates(captures: DataFrame, count: int) -> list[str]:
    """Build predicates that split captures evenly by ID range. Unlike hash buckets, ranges allow data skipping."""
    quantiles = [i / count for i in range(1, count)]
    split_points = (
        captures.select(percentile_approx("capture_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    bounds = [
        "false",
        *(
            f"capture_id <= {split_point}"
            for split_point in sorted(set(split_points or ()))
        ),
        "true",
    ]
    return [f"{upper} AND NOT {lower}" for lower, upper in itertools.pairwise(bounds)]
