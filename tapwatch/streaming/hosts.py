"""Streaming jobs that track host pairs across window boundaries without dropping late packets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, row_number
from pyspark.sql.streaming import StreamingQuery

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import MICROS_PER_SECOND, add_seconds, floor_time
from tapwatch.functions.traffic import HAS_ADDRESSES, is_internal
from tapwatch.operators.ordered import merge_spans
from tapwatch.operators.relational import null_safe_join, look_up
from tapwatch.operators.traffic import VOLUME_AGGREGATES
from tapwatch.schemas import HOST_PAIR
from tapwatch.session import checkpoint, run_concurrently, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources.journal import NUM_BUCKETS, Journal, Layout, layout_by_capture
from tapwatch.streaming.feed import Feed

_HOST_PAIR_KEY = ["capture_id", *HOST_PAIR]
_PROBE_KEY = [*_HOST_PAIR_KEY, "dst_port"]
_CONVERSATION_KEY = ("capture_id", "addr_a", "addr_b")
_CONVERSATION_SUMS = dict.fromkeys(
    ("packet_count", "packets_from_a", "byte_count"), "sum"
)


def start_pair_inventory(
    spark: SparkSession, feed: Feed, captures: DataFrame, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Maintain ``pair_inventory``: traffic totals and first and last seen times per sensor and internal host pair.

    Spark's state store holds the running totals, and each batch writes only the updated pairs.
    """
    keys = ("sensor", *HOST_PAIR)
    internal_packets = (
        feed.packets(spark).filter(HAS_ADDRESSES).filter(is_internal(settings))
    )
    packets_with_sensor = look_up(
        internal_packets,
        captures.select("capture_id", "sensor"),
        "capture_id",
        salt="frame_no",
    )
    totals = packets_with_sensor.groupBy(*keys).agg(
        *aliased_columns(first_seen="min(ts)", last_seen="max(ts)", **VOLUME_AGGREGATES)
    )
    journal = Journal(
        spark,
        feed.out,
        "pair_inventory",
        keys,
        Layout("0", f"pmod(hash(sensor), {NUM_BUCKETS})"),
    )
    return feed.start(
        totals,
        lambda updated_pairs, batch_id: journal.add(batch_id, updated_pairs),
        mode="update",
    )


def start_scan_watch(
    spark: SparkSession, feed: Feed, min_ports: int = 50
) -> StreamingQuery:
    """Write host pairs with at least ``min_ports`` destination ports in a capture to ``slow_scans``, regardless of rate.

    A pair is reported in the batch where it reaches the threshold. This state can never expire, so
    ``first_probes`` stores the first-seen time per pair and port on disk. Each batch adds only new ports
    and earlier timestamps. Packets are partially aggregated before the shuffle, so a flood between two
    hosts does not cause skew.
    """
    probe_journal = Journal(
        spark,
        feed.out,
        "first_probes",
        layout=layout_by_capture(f"hash({', '.join(HOST_PAIR)})"),
    )
    scan_journal = Journal(
        spark, feed.out, "slow_scans", _HOST_PAIR_KEY, layout_by_capture()
    )

    def process_batch(packets: DataFrame, batch_id: int) -> None:
        batch_probes = stage(
            packets.groupBy(*_PROBE_KEY).agg(
                *aliased_columns(time="min(unix_micros(ts))")
            )
        )
        stored_probes = probe_journal.before(
            batch_id, probe_journal.layout.around(batch_probes), like=batch_probes
        )
        matched_probes = with_columns(
            stored_probes.join(batch_probes, _HOST_PAIR_KEY, "left_semi"),
            known_time="time",
        )
        grouped_probes = matched_probes.unionByName(
            batch_probes, allowMissingColumns=True
        ).groupBy(*_PROBE_KEY)
        first_probes = stage(
            grouped_probes.agg(
                *aliased_columns(
                    time="min(time)", is_known="min(time) <=> min(known_time)"
                )
            )
        )
        run_concurrently(
            spark,
            lambda: probe_journal.add(
                batch_id, first_probes.filter("NOT is_known").drop("is_known")
            ),
            lambda: scan_journal.add(
                batch_id, _detect_slow_scans(first_probes, min_ports)
            ),
        )

    packets = feed.packets(spark).filter(f"{HAS_ADDRESSES} AND dst_port IS NOT NULL")
    return feed.start(packets.select(*_PROBE_KEY, "ts"), process_batch)


def _detect_slow_scans(first_probes: DataFrame, min_ports: int) -> DataFrame:
    """Return pairs with at least ``min_ports`` ports, given one row per pair and port. Only their rows are sorted."""
    totals = first_probes.groupBy(*_HOST_PAIR_KEY).agg(
        *aliased_columns(dst_ports="count(*)", first_ts="timestamp_micros(min(time))")
    )
    scan_probes = first_probes.join(
        totals.filter(f"dst_ports >= {min_ports}"), _HOST_PAIR_KEY
    )
    probe_rank = row_number().over(
        Window.partitionBy(*_HOST_PAIR_KEY).orderBy(asc_nulls_last("time"))
    )
    threshold_crossings = with_columns(scan_probes, place=probe_rank).filter(
        f"place = {min_ports}"
    )
    return threshold_crossings.selectExpr(
        *_HOST_PAIR_KEY, "dst_ports", "first_ts", "timestamp_micros(time) AS crossed_at"
    )


def start_conversations(
    spark: SparkSession, feed: Feed, pause_seconds: int = 30
) -> StreamingQuery:
    """Sessionize bidirectional host traffic into ``conversations``, split at gaps longer than ``pause_seconds``.

    Spark's session windows would emit a conversation only after the watermark passes, and drop late
    packets. Here open conversations are visible immediately, and a late packet can merge two of them.
    """
    keys = [*_CONVERSATION_KEY, "first_ts", "last_ts"]
    journal = Journal(
        spark,
        feed.out,
        "conversations",
        keys,
        layout_by_capture("unix_micros(first_ts)", "unix_micros(last_ts)"),
    )

    def process_batch(packets: DataFrame, batch_id: int) -> None:
        spans = checkpoint(_spans(packets, pause_seconds))
        bounds = spans.groupBy(*_CONVERSATION_KEY).agg(
            *aliased_columns(since="min(first_ts)", until="max(last_ts)")
        )
        padded_bounds = with_columns(
            bounds,
            since=add_seconds("since", -pause_seconds),
            until=add_seconds("until", pause_seconds),
        )
        stored_spans = journal.before(
            batch_id,
            layout_by_capture("unix_micros(since)", "unix_micros(until)").around(
                padded_bounds
            ),
            like=spans,
        )
        overlapping_spans = null_safe_join(
            stored_spans, padded_bounds, _CONVERSATION_KEY
        ).filter("last_ts >= since AND first_ts <= until")
        overlapping_spans = checkpoint(overlapping_spans.select(spans.columns))
        merged_spans = checkpoint(
            merge_spans(
                spans.union(overlapping_spans),
                _CONVERSATION_KEY,
                pause_seconds * MICROS_PER_SECOND,
                **_CONVERSATION_SUMS,
            )
        )
        journal.add(
            batch_id,
            merged_spans,
            overlapping_spans.join(merged_spans, keys, "left_anti"),
        )

    return feed.start(feed.packets(spark).filter(HAS_ADDRESSES), process_batch)


def _spans(packets: DataFrame, pause_seconds: int) -> DataFrame:
    """Aggregate packets per host pair into time buckets too short to contain a session gap."""
    host_cols = aliased_columns(
        addr_a="least(src_addr, dst_addr)", addr_b="greatest(src_addr, dst_addr)"
    )
    aggregates = aliased_columns(
        first_ts="min(ts)",
        last_ts="max(ts)",
        packet_count="count(*)",
        packets_from_a="count_if(src_addr <= dst_addr)",
        byte_count="sum(length)",
    )
    grouped_packets = packets.groupBy(
        "capture_id",
        *host_cols,
        *aliased_columns(slice=floor_time("ts", pause_seconds)),
    )
    return grouped_packets.agg(*aggregates).drop("slice")
