"""Streaming jobs that watch a folder of capture files: one ingests packets, and the other also raises alerts."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tapwatch.functions.expressions import with_columns, aliased_columns, quoted
from tapwatch.functions.times import floor_time
from tapwatch.operators.decode import DEFAULT_RULES, ProtocolRule
from tapwatch.operators.features import to_flows, summarise_flows
from tapwatch.operators.ordered import expand_range
from tapwatch.operators.relational import (
    collect_bounded,
    with_hash_join_hint,
    null_safe_join,
)
from tapwatch.operators.scoring import Detector
from tapwatch.operators.traffic import VOLUME_AGGREGATES
from tapwatch.plans.ingest import decode_uploads
from tapwatch.schemas import UPLOAD_SCHEMA, WINDOW_KEY
from tapwatch.session import run_concurrently, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources import captures, filesystem
from tapwatch.sources.folders import list_files, relative_path
from tapwatch.sources.gelf import Sender
from tapwatch.sources.journal import (
    Journal,
    Region,
    layout_by_capture,
    layout_by_window,
)
from tapwatch.sources.tables import SortedTable
from tapwatch.streaming.feed import Feed
from tapwatch.streaming.windows import LivePredictions, predict_with_frozen_scaling

_CLEANUP_INTERVAL_SECONDS = 600
_MAX_SHARDS_PER_BATCH = 1_000_000
_SHARD_BYTES = 128 << 20
_MANIFEST_COLUMNS = [*UPLOAD_SCHEMA, "slot", "shard", "first_ts", "last_ts"]
_PACKET_LAYOUT = layout_by_capture("unix_seconds(ts)")


class UploadStore:
    """Stores the decoded packets of each file's latest upload in an output folder.

    ``file_packets`` has one partition per *shard*: a group of files from one batch totalling about
    128 MiB. The partition count therefore scales with data volume rather than file count. When an upload
    is superseded, its shard is rewritten without its packets. Packets are keyed by file and record,
    because a late file would renumber a capture's frames.
    ``uploads`` lists the latest uploads, ``rejected_files`` the corrupt ones among them, and
    ``replaced_uploads`` the superseded uploads.
    """

    def __init__(self, spark: SparkSession, out: str):
        self._spark = spark
        partitions = {
            "batch": expr(f"shard DIV {_MAX_SHARDS_PER_BATCH}"),
            "shard": col("shard"),
        }
        self._records = SortedTable(
            spark, out, "file_packets", partitions, ["_group", "_first"]
        )
        self.uploads = Journal(
            spark,
            out,
            "uploads",
            ["capture_id", "file_no", "slot"],
            layout_by_capture("file_no"),
        )
        self.rejected = Journal(spark, out, "rejected_files", ["file_id"])
        self.replaced = Journal(spark, out, "replaced_uploads", ["file_id"])

    def packets(
        self, shard_ids: Sequence[int] | None = None, region: Region = Region()
    ) -> DataFrame:
        """Read packets from all shards, or only those given, filtered to a region of captures and epoch seconds."""
        records = self._scan(shard_ids).filter(region.test)
        return captures.drop_status_rows(records).drop(
            "batch", "shard", "_group", "_first", "_last"
        )

    def summary(self) -> DataFrame:
        """Return packet statistics for each file of each capture, including empty and corrupt files."""
        count_aggregates = {
            **VOLUME_AGGREGATES,
            "protocol_count": "count(DISTINCT protocol)",
        }
        file_stats = (
            self.packets()
            .groupBy("file_id")
            .agg(
                *aliased_columns(
                    **count_aggregates, first_ts="min(ts)", last_ts="max(ts)"
                )
            )
        )
        files = self.uploads.read().select("capture_id", "file_no", "file_id")
        return (
            files.join(file_stats, "file_id", "left")
            .fillna(0, list(count_aggregates))
            .select(*files.columns, *file_stats.columns[1:])
        )

    def add(
        self,
        batch_id: int,
        new_uploads: DataFrame,
        rules: Sequence[ProtocolRule],
        any_recorder: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Store the new uploads that are the latest for their file. Return them and the uploads they supersede."""
        pending_uploads = with_columns(
            new_uploads,
            shard="bigint(NULL)",
            first_ts="timestamp(NULL)",
            last_ts="timestamp(NULL)",
        )
        stored_uploads = self.uploads.before(
            batch_id,
            self.uploads.layout.around(new_uploads),
            like=pending_uploads.select(_MANIFEST_COLUMNS),
        )
        matched_uploads = stage(stored_uploads.join(new_uploads, "slot", "left_semi"))
        candidates = pending_uploads.join(
            matched_uploads, "file_id", "left_anti"
        ).unionByName(matched_uploads, allowMissingColumns=True)
        latest_uploads = (
            captures.get_latest_uploads(candidates)
            .filter("uri IS NOT NULL")
            .drop("first_ts", "last_ts")
        )
        num_shards = min(
            (latest_uploads.agg(F.sum("size")).first()[0] or 0) // _SHARD_BYTES + 1,
            _MAX_SHARDS_PER_BATCH,
        )
        latest_uploads = with_columns(
            latest_uploads,
            shard=f"{batch_id * _MAX_SHARDS_PER_BATCH}L + pmod(slot, {num_shards})",
        )
        superseded_uploads = matched_uploads.join(
            latest_uploads, "slot", "left_semi"
        ).select(_MANIFEST_COLUMNS)

        records = decode_uploads(latest_uploads, rules, any_recorder)
        time_ranges = records.groupBy("file_id").agg(
            *aliased_columns(first_ts="min(ts)", last_ts="max(ts)")
        )
        manifest_entries = stage(
            latest_uploads.join(time_ranges, "file_id").select(_MANIFEST_COLUMNS)
        )
        records_with_layout = _PACKET_LAYOUT.place(
            records.join(manifest_entries.select("file_id", "slot", "shard"), "file_id")
        )

        def store_packets() -> None:
            self._records.write_partition(batch_id, records_with_layout.drop("_shelf"))
            self._drop_packets(superseded_uploads)

        run_concurrently(
            self._spark,
            store_packets,
            lambda: self.uploads.add(batch_id, manifest_entries),
            lambda: self.rejected.add(
                batch_id,
                captures.find_unreadable_files(records, latest_uploads),
                superseded_uploads,
            ),
            lambda: self.replaced.add(batch_id, captures.replaced_uploads(candidates)),
        )
        return manifest_entries, superseded_uploads

    def _scan(self, shard_ids: Sequence[int] | None) -> DataFrame:
        if shard_ids is None:
            return self._records.scan()
        batch_ids = sorted(
            {shard_id // _MAX_SHARDS_PER_BATCH for shard_id in shard_ids}
        )
        return self._records.scan(batch_ids).filter(col("shard").isin(list(shard_ids)))

    def _drop_packets(self, uploads: DataFrame) -> None:
        """Delete the uploads' packets. Status rows are kept so a shard left with no packets is still overwritten."""
        if shard_ids := _get_shard_ids(uploads):
            is_stale = expr("file_id = stale_id AND record_no IS NOT NULL")
            remaining_records = self._scan(shard_ids).join(
                uploads.selectExpr("file_id AS stale_id"), is_stale, "left_anti"
            )
            self._records.revise_partitions(remaining_records)


def _get_shard_ids(files: DataFrame) -> list[int]:
    shard_rows = collect_bounded(
        files.select("shard").distinct(), _MAX_SHARDS_PER_BATCH, "shards in one batch"
    )
    return [row.shard for row in shard_rows]


class _UploadSource:
    """Discovers the uploads in each micro-batch of a feed."""

    def __init__(self, spark: SparkSession, feed: Feed):
        self._spark = spark
        self._feed = feed
        self._root = filesystem.qualify_path(spark, feed.source)
        self._next_sweep = time.monotonic()
        # The source only lists files; their content is read by the tasks that split them into records.
        self.stream = feed.files(spark).select(
            *aliased_columns(path=relative_path("path", self._root), size="length")
        )

    def of_batch(self, file_sizes: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's uploads. Spark skips names starting with ``.`` or ``_``, so a periodic listing finds those."""
        batch_files = with_columns(
            self._feed.announced_files(self._spark, batch_id),
            path=relative_path("uri", self._root),
        )
        files_with_size = batch_files.join(file_sizes, "path", "left")
        files = with_columns(
            files_with_size,
            size="coalesce(size, 0)",
            uri=f"{quoted(self._root + '/')} || path",
        )
        if time.monotonic() >= self._next_sweep:
            files = files.unionByName(
                list_files(self._spark, self._root, only="path RLIKE '(^|/)[._]'")
            )
            self._next_sweep = time.monotonic() + _CLEANUP_INTERVAL_SECONDS
        return stage(captures.identify_uploads(files))


def start_capture_files(
    spark: SparkSession,
    feed: Feed,
    rules: Sequence[ProtocolRule] = DEFAULT_RULES,
    any_recorder: bool = False,
) -> StreamingQuery:
    """Decode each capture file into ``file_packets`` on arrival, replacing the packets of any earlier upload of it."""
    source = _UploadSource(spark, feed)
    store = UploadStore(spark, feed.out)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        store.add(batch_id, source.of_batch(files, batch_id), rules, any_recorder)

    return feed.start(source.stream, process_batch)


def start_file_alerts(
    spark: SparkSession,
    feed: Feed,
    detector: Detector,
    settings: Settings = DEFAULTS,
    rules: Sequence[ProtocolRule] = DEFAULT_RULES,
    sender: Sender | None = None,
    any_recorder: bool = False,
) -> StreamingQuery:
    """Maintain ``predictions`` and ``alerts`` for every complete window of the capture files in a folder.

    A new file triggers rescoring only for the windows covered by it or by the upload it supersedes, and
    for windows added to or removed from its capture. If a window's messages change, both alerts are resent
    with a higher revision. If a window no longer exists, both are retracted.
    """
    source = _UploadSource(spark, feed)
    store = UploadStore(spark, feed.out)
    coverage = _WindowCoverage(spark, feed.out, settings)
    live_predictions = LivePredictions(spark, feed.out, settings, sender)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        affected_windows = coverage.revise(
            batch_id,
            *store.add(batch_id, source.of_batch(files, batch_id), rules, any_recorder),
        )
        complete_windows = affected_windows.filter("is_complete").select(*WINDOW_KEY)
        window_span_layout = layout_by_capture(
            "unix_seconds(window_start)",
            f"unix_seconds(window_start) + {settings.window_seconds}",
        )
        shard_ids, packet_region, prediction_region = run_concurrently(
            spark,
            lambda: coverage.shards(batch_id, complete_windows),
            lambda: window_span_layout.around(complete_windows),
            lambda: layout_by_window(settings).around(affected_windows),
        )
        flows = to_flows(store.packets(shard_ids, packet_region), settings).join(
            with_hash_join_hint(complete_windows), list(WINDOW_KEY), "left_semi"
        )
        window_features = summarise_flows(flows, settings, complete_windows)
        messages = predict_with_frozen_scaling(
            window_features, detector, settings, "all_packets_count AS packet_count"
        )
        live_predictions.revise(
            batch_id,
            messages,
            prediction_region,
            void=affected_windows.filter("NOT is_complete"),
        )

    return feed.start(source.stream, process_batch)


class _WindowCoverage:
    """Tracks the window range (``since`` to ``until``, in epoch seconds) covered by each file and capture."""

    def __init__(self, spark: SparkSession, out: str, settings: Settings):
        self._length = settings.window_seconds
        file_key = ["capture_id", "file_id", "since", "until"]
        self._files = Journal(
            spark, out, "file_spans", file_key, layout_by_capture("since", "until")
        )
        self._captures = Journal(
            spark, out, "capture_spans", ["capture_id"], layout_by_capture()
        )

    def revise(
        self, batch_id: int, added_uploads: DataFrame, superseded_uploads: DataFrame
    ) -> DataFrame:
        """Record a batch's uploads and return the windows they may affect, with an ``is_complete`` flag."""
        added_spans, removed_spans = map(
            self._spans_of, (added_uploads, superseded_uploads)
        )
        self._files.add(batch_id, added_spans, removed_spans)
        changed_spans = added_spans.union(removed_spans).select(
            "capture_id", "since", "until"
        )
        stored_bounds = self._captures.before(
            batch_id, layout_by_capture().around(changed_spans), like=changed_spans
        )
        old_bounds = stage(stored_bounds.join(changed_spans, "capture_id", "left_semi"))

        # A capture can shrink only if a file is removed, so read all of its file spans only in that case.
        bounds_to_recompute = old_bounds.join(removed_spans, "capture_id", "left_semi")
        file_spans = self._files.before(
            batch_id + 1, self._files.layout.around(bounds_to_recompute)
        )
        remaining_spans = (
            file_spans.join(removed_spans, "capture_id", "left_semi")
            .unionByName(added_spans)
            .select(changed_spans.columns)
        )
        current_spans = remaining_spans.union(
            old_bounds.join(removed_spans, "capture_id", "left_anti")
        )
        new_bounds = stage(
            current_spans.groupBy("capture_id").agg(
                *aliased_columns(since="min(since)", until="max(until)")
            )
        )
        self._captures.add(
            batch_id, new_bounds, old_bounds.join(new_bounds, "capture_id", "left_anti")
        )

        # Include the windows between each old and new bound, or all windows if a capture is added or removed.
        joined_bounds = new_bounds.join(
            old_bounds.toDF("capture_id", "was_since", "was_until"),
            "capture_id",
            "full",
        )
        bound_pairs_expr = "stack(2, nvl(since, was_until), nvl(was_since, until), until, was_until) AS (one, other)"
        boundary_spans = joined_bounds.selectExpr(
            "capture_id", bound_pairs_expr
        ).selectExpr(
            "capture_id", "least(one, other) AS since", "greatest(one, other) AS until"
        )
        window_starts = expand_range(
            changed_spans.union(boundary_spans),
            "start",
            "since",
            "until",
            self._length,
            share_out=True,
        )
        affected_windows = (
            window_starts.select("capture_id", "start")
            .distinct()
            .join(new_bounds, "capture_id", "left")
        )
        is_complete = "(start > since AND start < until) <=> true AS is_complete"
        return stage(
            affected_windows.selectExpr(
                "capture_id", "timestamp_seconds(start) AS window_start", is_complete
            )
        )

    def shards(self, batch_id: int, windows: DataFrame) -> list[int]:
        """Return the IDs of the shards that may contain packets for these windows after the given batch."""
        bound_aggregates = aliased_columns(
            first="unix_seconds(min(window_start))",
            last="unix_seconds(max(window_start))",
        )
        window_bounds = windows.groupBy("capture_id").agg(*bound_aggregates)
        file_spans = null_safe_join(
            self._files.before(
                batch_id + 1, layout_by_capture("first", "last").around(window_bounds)
            ),
            window_bounds,
            ["capture_id"],
        )
        return _get_shard_ids(file_spans.filter("until >= first AND since <= last"))

    def _spans_of(self, uploads: DataFrame) -> DataFrame:
        since, until = (
            unix_seconds(floor_time(name, self._length))
            for name in ("first_ts", "last_ts")
        )
        return uploads.filter("first_ts IS NOT NULL").select(
            "capture_id", "file_id", "shard", *aliased_columns(since=since, until=until)
        )
