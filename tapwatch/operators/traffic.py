"""Filters and aggregations over a packet table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    desc,
    lag,
    row_number,
    spark_partition_id,
    when,
)

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import HOUR_SECONDS, floor_time
from tapwatch.functions.traffic import (
    HAS_ADDRESSES,
    UNUSUAL_HTTP,
    is_internal,
    is_small,
    format_address_pair,
)
from tapwatch.operators.features import complete_windows, capture_time_ranges
from tapwatch.operators.relational import null_safe_join
from tapwatch.schemas import HOST_PAIR, WINDOW_KEY
from tapwatch.session import stage
from tapwatch.settings import DEFAULTS, Settings

VOLUME_AGGREGATES = {"packet_count": "count(*)", "byte_count": "sum(length)"}

_WINDOWS_PER_CHUNK = 4_096


def with_window(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``window_start`` of each packet."""
    return packets.withColumn("window_start", floor_time("ts", settings.window_seconds))


def with_sensor(df: DataFrame, captures: DataFrame) -> DataFrame:
    """Add each capture's ``sensor``, or null if it is not in ``captures``. Callers should aggregate by capture first."""
    return null_safe_join(
        df, captures.select("capture_id", "sensor"), ["capture_id"], "left"
    )


def internal_packets(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to packets internal to the monitored subnet and add an ``is_small`` flag."""
    return packets.filter(is_internal(settings)).withColumn(
        "is_small", is_small(settings)
    )


def unusual_http_packets(packets: DataFrame) -> DataFrame:
    """Return HTTP error responses and requests with unusual methods, one row per matching ``reason``."""
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in UNUSUAL_HTTP.items()
    )
    candidates = packets.filter("http_status >= 400 OR http_method IS NOT NULL")
    return with_columns(candidates, reason=f"explode(array({reasons_sql}))").filter(
        "reason IS NOT NULL"
    )


def skip_first_packet(packets: DataFrame) -> DataFrame:
    """Drop each capture's lowest-numbered frame, including any duplicates of it."""
    first_frames = stage(
        packets.groupBy("capture_id").agg(*aliased_columns(frame_no="min(frame_no)"))
    )
    return packets.join(first_frames, ["capture_id", "frame_no"], "left_anti")


def first_packets(packets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` lowest-numbered distinct frames of each capture, with their ``packet_rank``.

    Frames are ranked within each input partition first, so only the top candidates are shuffled by capture.
    """
    split_spec = Window.partitionBy("capture_id", "split").orderBy("frame_no")
    locally_ranked = with_columns(
        packets.withColumn("split", spark_partition_id()),
        place=dense_rank().over(split_spec),
    )
    candidates = (
        locally_ranked.filter(f"place <= {limit}").drop("split", "place").distinct()
    )
    rank = row_number().over(Window.partitionBy("capture_id").orderBy("frame_no"))
    return candidates.withColumn("packet_rank", rank).filter(f"packet_rank <= {limit}")


def flow_counts(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count packets and bytes per window, directed host pair and protocol."""
    group_keys = (*WINDOW_KEY, *HOST_PAIR, "protocol")
    flows = (
        with_window(packets, settings)
        .groupBy(*group_keys)
        .agg(*aliased_columns(**VOLUME_AGGREGATES))
    )
    return flows.select(
        *group_keys,
        *aliased_columns(pair=format_address_pair(), is_internal=is_internal(settings)),
        *VOLUME_AGGREGATES,
    )


def protocol_histogram(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each protocol's packet share per window, plus its count and rank for all and for internal traffic."""
    counts = (
        with_window(packets, settings)
        .groupBy(*WINDOW_KEY, "protocol")
        .agg(
            *aliased_columns(
                packet_count="count(*)", internal_count=count_if(is_internal(settings))
            )
        )
    )
    window_spec = Window.partitionBy(*WINDOW_KEY)
    internal_rank = row_number().over(
        window_spec.orderBy(desc("internal_count"), "protocol")
    )
    return counts.select(
        *WINDOW_KEY,
        "protocol",
        "packet_count",
        (col("packet_count") / F.sum("packet_count").over(window_spec)).alias(
            "packet_share"
        ),
        "internal_count",
        row_number()
        .over(window_spec.orderBy(desc("packet_count"), "protocol"))
        .alias("all_rank"),
        when(col("internal_count") > 0, internal_rank).alias("internal_rank"),
    )


def traffic_rollup(
    packets: DataFrame, captures: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up traffic volume by sensor, hour and protocol. ``depth`` is the number of active grouping columns."""
    aggregates = {
        **VOLUME_AGGREGATES,
        "internal_count": count_if(is_internal(settings)),
        "small_count": count_if(is_small(settings)),
    }
    hourly_groups = packets.groupBy(
        "capture_id",
        *aliased_columns(hour_start=floor_time("ts", HOUR_SECONDS)),
        "protocol",
    )
    totals = (
        with_sensor(hourly_groups.agg(*aliased_columns(**aggregates)), captures)
        .rollup("sensor", "hour_start", "protocol")
        .agg(
            *aliased_columns(
                depth="3 - bit_count(grouping_id())",
                **{name: f"sum({name})" for name in aggregates},
            )
        )
    )
    return totals.selectExpr(
        "depth",
        "sensor",
        "hour_start",
        "protocol",
        *VOLUME_AGGREGATES,
        "byte_count / packet_count AS mean_length",
        "internal_count",
        "small_count",
    )


def traffic_spikes(
    packets: DataFrame,
    lookback: int = 10,
    factor: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag complete windows whose packet count exceeds ``factor`` times the mean of the previous ``lookback`` windows."""
    counts = (
        with_window(packets, settings)
        .groupBy(*WINDOW_KEY)
        .agg(*aliased_columns(all_packets_count="count(*)"))
    )
    time_spine = complete_windows(capture_time_ranges(packets), settings.window_seconds)
    windows = time_spine.join(counts, list(WINDOW_KEY), "left").fillna(0)

    # Partition each capture into time chunks, copying each chunk's trailing windows into the next for its lookback.
    chunk_seconds, lookback_seconds = (
        n * settings.window_seconds
        for n in (max(_WINDOWS_PER_CHUNK, lookback), lookback)
    )
    current_chunk, overlap_chunk = (
        f"floor((unix_seconds(window_start) + {offset}) / {chunk_seconds})"
        for offset in (0, lookback_seconds)
    )
    lookback_spec = (
        Window.partitionBy("capture_id", "chunk")
        .orderBy("window_start")
        .rowsBetween(-lookback, -1)
    )
    rolling_stats = with_columns(
        with_columns(
            windows, chunk=f"explode(sequence({current_chunk}, {overlap_chunk}))"
        ),
        history_windows=count("*").over(lookback_spec).cast("int"),
        history_total=F.sum("all_packets_count").over(lookback_spec),
    )
    return rolling_stats.filter(f"chunk = {current_chunk}").selectExpr(
        *WINDOW_KEY,
        "all_packets_count",
        "history_windows",
        "try_divide(history_total, history_windows) AS history_mean",
        f"(all_packets_count * history_windows > {factor} * history_total) <=> true AS is_spike",
    )


def packet_quality(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute data quality metrics per capture: duplicates, missing frames, out-of-order timestamps and empty windows."""
    frames = packets.groupBy("capture_id", "frame_no").agg(
        *aliased_columns(
            copies="count(*)",
            ts="min(ts)",
            addressless=f"NOT bool_and({HAS_ADDRESSES})",
        )
    )
    # Count out-of-order timestamps within each chunk of frame numbers, then across chunk boundaries.
    chunked_frames = with_columns(
        with_window(frames, settings), chunk="shiftright(frame_no, 16)"
    )
    chunk_spec = Window.partitionBy("capture_id", "chunk").orderBy("frame_no")
    chunk_stats = stage(
        chunked_frames.withColumn("previous_ts", lag("ts").over(chunk_spec))
        .groupBy("capture_id", "chunk")
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                frame_count="count(*)",
                steps="count_if(ts < previous_ts)",
                addressless="count_if(addressless)",
                head="min(struct(frame_no, ts))",
                tail="max(struct(frame_no, ts))",
                first_ts="min(ts)",
                last_ts="max(ts)",
                windows="collect_set(window_start)",
            )
        )
    )
    capture_stats = (
        chunk_stats.withColumn(
            "previous_ts",
            lag("tail.ts").over(Window.partitionBy("capture_id").orderBy("chunk")),
        )
        .groupBy("capture_id")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                repeated_rows="sum(row_count - frame_count)",
                missing_frames="max(tail.frame_no) - min(head.frame_no) + 1 - sum(frame_count)",
                backward_steps="sum(steps) + count_if(head.ts < previous_ts)",
                addressless_frames="sum(addressless)",
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
            )
        )
    )
    window_count_sql = f"(unix_seconds(max(start)) - unix_seconds(min(start))) DIV {settings.window_seconds} + 1"
    coverage = (
        chunk_stats.selectExpr("capture_id", "explode(windows) AS start")
        .groupBy("capture_id")
        .agg(
            *aliased_columns(
                complete_windows=f"greatest({window_count_sql} - 2, 0)",
                silent_windows=f"{window_count_sql} - count(DISTINCT start)",
            )
        )
    )
    return capture_stats.join(coverage, "capture_id")
