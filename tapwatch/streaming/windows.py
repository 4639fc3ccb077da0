"""Streaming jobs for window features, alerts and incidents.

The first three jobs never drop a packet: a late packet updates the stored results for its window, so
the output does not depend on arrival order, batch sizes or restarts. The last job gives up that
guarantee to meet a deadline. Scoring uses a detector whose models and scaling are fixed at startup.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import HOUR_SECONDS, MICROS_PER_SECOND
from tapwatch.functions.traffic import is_late
from tapwatch.operators import alerts
from tapwatch.operators.features import to_flows, pre_aggregate_flows, summarise_flows
from tapwatch.operators.incidents import verdict_incidents
from tapwatch.operators.relational import null_safe_join, create_local_df
from tapwatch.operators.scoring import Detector, predict_with_fixed_bounds
from tapwatch.plans.revisions import DeliveryHistory, Revision
from tapwatch.schemas import DELIVERED_PACKET_SCHEMA, PREDICTION_COLUMNS, WINDOW_KEY
from tapwatch.session import checkpoint, run_concurrently, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources import filesystem
from tapwatch.sources.gelf import LiveAlertLog, Sender
from tapwatch.sources.journal import (
    Journal,
    Region,
    layout_by_capture,
    layout_by_window,
)
from tapwatch.streaming.feed import Feed

# Sentinel larger than any timestamp in epoch seconds.
_UNBOUNDED_SECONDS = 10**13
_INITIAL_LOOKAHEAD = 16
_MAX_LISTED_PARTITIONS = 1_000


class LivePredictions:
    """Sink for a stream's ``predictions`` and ``alerts``. A window's alerts are resent only if its messages change."""

    def __init__(
        self, spark: SparkSession, out: str, settings: Settings, sender: Sender | None
    ):
        self._table = Journal(
            spark, out, "predictions", WINDOW_KEY, layout_by_window(settings)
        )
        self._log = LiveAlertLog(spark, out)
        self._sender = sender

    def revise(
        self,
        batch_id: int,
        messages: DataFrame,
        region: Region,
        void: DataFrame | None = None,
    ) -> None:
        """Upsert messages for windows in a region, and retract the stored results of the windows in ``void``."""
        messages = checkpoint(messages)
        previous = self._table.before(batch_id, region, like=messages)
        changed_alerts = alerts.to_log_records(
            messages.join(previous, [*WINDOW_KEY, *alerts.MESSAGE_COLUMNS], "left_anti")
        )
        deleted = (
            None if void is None else previous.join(void, list(WINDOW_KEY), "left_semi")
        )
        retracted_alerts = None if deleted is None else alerts.to_log_records(deleted)
        run_concurrently(
            messages.sparkSession,
            lambda: self._table.add(batch_id, messages, deleted),
            lambda: self._log.publish(
                batch_id, changed_alerts, self._sender, retracted_alerts
            ),
        )


def predict_with_frozen_scaling(
    windows: DataFrame, detector: Detector, settings: Settings, *extra_exprs: str
) -> DataFrame:
    """Score windows with frozen scaling, returning the key, ``extra_exprs``, prediction and both alert messages."""
    predictions = predict_with_fixed_bounds(windows, detector, settings).selectExpr(
        *WINDOW_KEY, *extra_exprs, *PREDICTION_COLUMNS
    )
    return alerts.with_messages(predictions, detector.classes)


def start_window_features(
    spark: SparkSession, feed: Feed, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Maintain ``features`` for every non-empty window. ``is_edge`` marks a capture's first and last windows."""
    journal = Journal(
        spark, feed.out, "features", WINDOW_KEY, layout_by_window(settings)
    )

    def write_revision(revision: Revision) -> None:
        journal.add(revision.batch, revision.windows.drop("last_received_at"))

    return _start_revision_query(spark, feed, write_revision, settings)


def start_alerts(
    spark: SparkSession,
    feed: Feed,
    detector: Detector,
    settings: Settings = DEFAULTS,
    sender: Sender | None = None,
) -> StreamingQuery:
    """Maintain ``predictions`` and ``alerts`` for every complete, non-empty window.

    Revised alerts keep their ids, and are logged and passed to ``sender`` again only if they changed.
    """
    sink = LivePredictions(spark, feed.out, settings, sender)

    def write_revision(revision: Revision) -> None:
        messages = predict_with_frozen_scaling(
            revision.windows.filter("NOT is_edge"), detector, settings
        )
        sink.revise(revision.batch, messages, revision.region)

    return _start_revision_query(spark, feed, write_revision, settings)


def start_incidents(
    spark: SparkSession, feed: Feed, detector: Detector, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Maintain ``incidents``: an attack verdict opens an incident, and the next normal verdict closes it.

    A late packet can change a verdict and so merge, split or retract incidents. They are therefore
    recomputed from the stored ``verdicts``, from the incident open at a capture's earliest revised window
    to the first normal verdict after its latest revised window.
    """
    verdicts = Journal(
        spark,
        feed.out,
        "verdicts",
        WINDOW_KEY,
        layout_by_capture("unix_seconds(window_start)"),
    )
    incident_key = ["capture_id", "opened_at", "closed_at"]
    incident_layout = layout_by_capture(
        "unix_seconds(opened_at)",
        f"coalesce(unix_seconds(closed_at), {_UNBOUNDED_SECONDS})",
    )
    incidents = Journal(spark, feed.out, "incidents", incident_key, incident_layout)

    def write_revision(revision: Revision) -> None:
        batch_id = revision.batch
        predictions = predict_with_fixed_bounds(
            revision.windows.filter("NOT is_edge"), detector, settings
        )
        revised_verdicts = checkpoint(
            predictions.select(*WINDOW_KEY, "verdict", "binary_prediction")
        )
        verdicts.add(batch_id, revised_verdicts)
        if batch_id == 1:
            incidents.add(
                batch_id,
                verdict_incidents(revised_verdicts.filter("window_start IS NOT NULL")),
            )
            return
        ranges = _find_affected_ranges(revised_verdicts, revision, verdicts, settings)

        stored = incidents.before(
            batch_id,
            layout_by_capture("since", "until").around(ranges),
            like=verdict_incidents(revised_verdicts),
        )
        overlap_condition = (
            f"{incident_layout.first} <= until AND {incident_layout.last} >= since"
        )
        affected = stage(
            null_safe_join(stored, ranges, ["capture_id"]).filter(overlap_condition)
        )
        # A capture's incidents never overlap, so at most one starts before its range and no verdict is read twice.
        leading_ranges = affected.filter(f"{incident_layout.first} < since").selectExpr(
            "capture_id", incident_layout.first, "since - 1"
        )
        recomputed = stage(
            verdict_incidents(
                checkpoint(
                    _read_verdicts_in_ranges(
                        verdicts, batch_id, ranges.union(leading_ranges)
                    )
                )
            )
        )
        incidents.add(
            batch_id,
            recomputed,
            null_safe_join(
                affected, recomputed.select(incident_key), incident_key, "left_anti"
            ),
        )

    return _start_revision_query(spark, feed, write_revision, settings)


def _read_verdicts_in_ranges(
    verdicts: Journal, batch_id: int, ranges: DataFrame
) -> DataFrame:
    """Read each capture's verdicts between ``since`` and ``until`` (epoch seconds), as of the end of a batch."""
    stored = verdicts.before(
        batch_id + 1, layout_by_capture("since", "until").around(ranges)
    )
    return null_safe_join(stored, ranges, ["capture_id"]).filter(
        "unix_seconds(window_start) BETWEEN since AND until"
    )


def _find_affected_ranges(
    revised_verdicts: DataFrame,
    revision: Revision,
    verdicts: Journal,
    settings: Settings,
) -> DataFrame:
    """Return the time range (``since``, ``until``) to recompute for each capture.

    A range runs from the first revised window to the first normal window after all revised ones, or to
    the capture's last window if there is none. The lookahead grows exponentially, so the number of
    verdicts read is roughly proportional to the distance to that window.
    """
    start_seconds = "unix_seconds(window_start)"
    agg_exprs = aliased_columns(
        since="min(since)",
        latest="max(latest)",
        ending="max(ending)",
        until="min(until)",
    )

    def merge_bounds(current_bounds: DataFrame, new_bounds: DataFrame) -> DataFrame:
        combined = current_bounds.unionByName(new_bounds, allowMissingColumns=True)
        return stage(
            combined.groupBy("capture_id").agg(*agg_exprs).filter("since IS NOT NULL")
        )

    ranges = merge_bounds(
        revised_verdicts.select(
            "capture_id",
            *aliased_columns(
                since=start_seconds, latest=start_seconds, until="bigint(NULL)"
            ),
        ),
        revision.spans.select(
            "capture_id", *aliased_columns(ending="unix_seconds(last_window)")
        ),
    )
    lookahead_seconds = _INITIAL_LOOKAHEAD * settings.window_seconds
    while True:
        ranges = with_columns(
            ranges,
            until=f"coalesce(until, IF(latest + {lookahead_seconds} >= ending, ending, NULL))",
        )
        search_ranges = ranges.filter("until IS NULL").selectExpr(
            "capture_id", "latest + 1 AS since", f"latest + {lookahead_seconds} until"
        )
        if search_ranges.isEmpty():
            return ranges.select("capture_id", "since", "until")
        normal_verdicts = _read_verdicts_in_ranges(
            verdicts, revision.batch, search_ranges
        ).filter("verdict = 'normal'")
        ranges = merge_bounds(
            ranges,
            normal_verdicts.select("capture_id", *aliased_columns(until=start_seconds)),
        )
        lookahead_seconds *= _INITIAL_LOOKAHEAD


def start_deadline_alerts(
    spark: SparkSession,
    feed: Feed,
    detector: Detector,
    settings: Settings = DEFAULTS,
    sender: Sender | None = None,
    deadline_seconds: int = 120,
) -> StreamingQuery:
    """Write and send both ``alerts`` for each non-empty window once, right after its deadline, with no revisions.

    The watermark follows the collector's clock: a window closes when any packet is received more than
    ``deadline_seconds`` after its end. A sensor with a fast clock therefore cannot close windows early;
    its own windows just close later. Packets that miss their window go to ``late_packets``. On an idle
    link, ``write_heartbeat`` advances the watermark.
    """
    flows = Journal(
        spark, feed.out, "punctual_flows", layout=layout_by_window(settings)
    )
    late_packets = Journal(spark, feed.out, "late_packets")
    alert_log = LiveAlertLog(spark, feed.out)
    window_seconds = settings.window_seconds
    partition_seconds = settings.partition_hours * HOUR_SECONDS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The watermark is the start of the earliest open window, in epoch seconds.
        previous_watermark = (
            int(filesystem.read_text(spark, f"{feed.out}/_open_from/{batch_id - 1}"))
            if batch_id > 1
            else -_UNBOUNDED_SECONDS
        )
        max_received_seconds = batch_df.selectExpr(
            f"coalesce(max(ceil(unix_micros(received_at) / {MICROS_PER_SECOND}BD)), -{_UNBOUNDED_SECONDS})"
        ).first()[0]
        watermark = max(
            previous_watermark,
            -(
                (window_seconds + deadline_seconds - int(max_received_seconds))
                // window_seconds
            )
            * window_seconds,
        )

        packets = batch_df.filter("capture_id IS NOT NULL")
        missed_deadline = is_late(deadline_seconds, settings) | (
            unix_seconds("ts") < previous_watermark
        )
        run_concurrently(
            spark,
            lambda: flows.add(
                batch_id,
                pre_aggregate_flows(
                    to_flows(packets.filter(~missed_deadline), settings)
                ),
            ),
            lambda: late_packets.add(batch_id, packets.filter(missed_deadline)),
        )
        partitions = range(
            previous_watermark // partition_seconds, watermark // partition_seconds + 1
        )
        closing_region = Region(
            f"_first >= {previous_watermark} AND _first < {watermark}",
            partitions if len(partitions) < _MAX_LISTED_PARTITIONS else None,
        )
        messages = predict_with_frozen_scaling(
            summarise_flows(flows.before(batch_id + 1, closing_region), settings),
            detector,
            settings,
        )
        alert_log.publish(batch_id, alerts.to_log_records(checkpoint(messages)), sender)
        filesystem.write_text(
            spark, f"{feed.out}/_open_from/{batch_id}", str(watermark)
        )

    return feed.start(feed.packets(spark, with_heartbeats=True), process_batch)


def write_heartbeat(spark: SparkSession, source_dir: str, now: datetime) -> None:
    """Signal to ``start_deadline_alerts`` that all packets received before ``now`` are in ``source_dir``."""
    row = [
        now if name in ("ts", "received_at") else None
        for name in DELIVERED_PACKET_SCHEMA
    ]
    create_local_df(spark, [row], DELIVERED_PACKET_SCHEMA).write.mode("append").parquet(
        source_dir
    )


def _start_revision_query(
    spark: SparkSession,
    feed: Feed,
    write_revision: Callable[[Revision], None],
    settings: Settings,
) -> StreamingQuery:
    history = DeliveryHistory(spark, feed.out, settings)
    return feed.start(
        feed.packets(spark),
        lambda packets, batch_id: history.apply_batch(
            batch_id, packets, write_revision
        ),
    )
