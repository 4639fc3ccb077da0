"""Window features: 33 numeric features and two ranked protocol lists for each window of each capture.

Each packet is exploded into six kinds of value (host pair, two addresses, two ports and protocol),
which gives exact distinct counts without collecting sets. No joins are needed. Large inputs are
repartitioned by window, with the partition count scaled to the row count to keep per-task hash tables
bounded. A skewed window, such as a full port scan, is instead salted across many tasks, and its
partial aggregates are then shuffled by value.
"""

import math
from collections.abc import Callable, Sequence
from enum import IntEnum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, timestamp_seconds

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import floor_time
from tapwatch.functions.traffic import UNUSUAL_HTTP, is_internal, is_small
from tapwatch.operators.ordered import expand_range
from tapwatch.operators.relational import estimate_task_count
from tapwatch.schemas import (
    NUMERIC_FEATURES,
    PACKET_SCHEMA,
    PROTOCOL_LISTS,
    RATIO_FEATURES,
    WINDOW_KEY,
    enforce_schema,
)
from tapwatch.settings import DEFAULTS, Settings

_ENDPOINTS = ("src_addr", "dst_addr", "src_port", "dst_port", "protocol")
_FLOWS_PER_TASK, _CROWDED_FLOWS = 300_000, 100_000
# Number of salt buckets (the ``lane`` column) for a skewed window's flows per input partition, and for its distinct values.
_FLOW_LANES, _VALUE_LANES = 32, 256
# Each window in a time block uses one bit of a positive 64-bit mask.
_WINDOWS_PER_BLOCK = 62


class _ValueKind(IntEnum):
    """The kinds of value by which packets are aggregated."""

    PAIR, SRC_ADDR, DST_ADDR, SRC_PORT, DST_PORT, PROTOCOL = range(6)


class _PacketFlag(IntEnum):
    """Bit flags for packet properties. Grouping by the bitmask is cheaper than keeping a sum per flag."""

    INTERNAL, SMALL, HTTP_5XX, HTTP_4XX, OTHER_HTTP, FROM_PORT, TO_PORT = (
        1 << bit for bit in range(7)
    )


def _count_distinct(kind: _ValueKind) -> str:
    return f"count_if(kind = {kind})"


def _count_distinct_internal(kind: _ValueKind) -> str:
    """Build SQL to count distinct internal values. Null ports count elsewhere but are excluded from averages."""
    return f"count_if(kind = {kind} AND internal AND number IS NOT NULL)"


def _sum_with_flags(measure: str, traits: int = 0) -> str:
    return f"sum(IF(kind = {_ValueKind.PROTOCOL} AND number & {traits} = {traits}, {measure}, 0))"


# Per-window counts, aggregated over the window's distinct values. The last six are only used for averages.
_COUNTS = {
    "all_pairs_count": _count_distinct(_ValueKind.PAIR),
    "internal_pairs_count": _count_distinct_internal(_ValueKind.PAIR),
    "all_src_add_count": _count_distinct(_ValueKind.SRC_ADDR),
    "all_dst_add_count": _count_distinct(_ValueKind.DST_ADDR),
    "all_src_ports_count": _count_distinct(_ValueKind.SRC_PORT),
    "all_dst_ports_count": _count_distinct(_ValueKind.DST_PORT),
    "all_packets_sum": _sum_with_flags("bytes"),
    "internal_packets_sum": _sum_with_flags("bytes", _PacketFlag.INTERNAL),
    "all_packets_count": _sum_with_flags("packets"),
    "all_small_packet_count": _sum_with_flags("packets", _PacketFlag.SMALL),
    "internal_packets_count": _sum_with_flags("packets", _PacketFlag.INTERNAL),
    "http_5xx_count": _sum_with_flags("packets", _PacketFlag.HTTP_5XX),
    "http_4xx_count": _sum_with_flags("packets", _PacketFlag.HTTP_4XX),
    "other_http_count": _sum_with_flags("packets", _PacketFlag.OTHER_HTTP),
    "internal_sources": _count_distinct_internal(_ValueKind.SRC_ADDR),
    "internal_destinations": _count_distinct_internal(_ValueKind.DST_ADDR),
    "internal_src_ports": _count_distinct_internal(_ValueKind.SRC_PORT),
    "internal_dst_ports": _count_distinct_internal(_ValueKind.DST_PORT),
    "internal_packets_from_ports": _sum_with_flags(
        "packets", _PacketFlag.INTERNAL | _PacketFlag.FROM_PORT
    ),
    "internal_packets_to_ports": _sum_with_flags(
        "packets", _PacketFlag.INTERNAL | _PacketFlag.TO_PORT
    ),
}
# Each value is encoded as up to two strings and a number. For protocols, the number holds the packet flags.
_VALUE = {
    "text": f"CASE WHEN kind IN ({_ValueKind.PAIR}, {_ValueKind.SRC_ADDR}) THEN src_addr "
    f"WHEN kind = {_ValueKind.DST_ADDR} THEN dst_addr WHEN kind = {_ValueKind.PROTOCOL} THEN protocol END",
    "second_text": f"IF(kind = {_ValueKind.PAIR}, dst_addr, NULL)",
    "number": f"CASE kind WHEN {_ValueKind.SRC_PORT} THEN src_port WHEN {_ValueKind.DST_PORT} THEN dst_port "
    f"WHEN {_ValueKind.PROTOCOL} THEN traits | nvl2(src_port, {_PacketFlag.FROM_PORT}, 0) | nvl2(dst_port, {_PacketFlag.TO_PORT}, 0) "
    "ELSE 0 END",
}
_IS_INTERNAL = f"traits & {_PacketFlag.INTERNAL} > 0"
_RATIOS = {
    **RATIO_FEATURES,
    "avg_packet_count_per_src_add": ("internal_packets_count", "internal_sources"),
    "avg_packet_count_per_dst_add": ("internal_packets_count", "internal_destinations"),
    "avg_packet_count_per_src_port": (
        "internal_packets_from_ports",
        "internal_src_ports",
    ),
    "avg_packet_count_per_dst_port": (
        "internal_packets_to_ports",
        "internal_dst_ports",
    ),
}


def window_features(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute features for every complete window, including empty ones."""
    packets = enforce_schema(packets, PACKET_SCHEMA, "packets")
    windows = complete_windows(capture_time_ranges(packets), settings.window_seconds)
    return summarise_flows(to_flows(packets, settings), settings, windows)


def protocol_rankings(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute only the two protocol lists of ``window_features``, at a sixth of the cost."""
    windows = complete_windows(capture_time_ranges(packets), settings.window_seconds)
    ranked = summarise_flows(
        to_flows(packets, settings), settings, windows, kinds=[_ValueKind.PROTOCOL]
    )
    return ranked.select(*WINDOW_KEY, *PROTOCOL_LISTS)


def multi_length_features(
    packets: DataFrame, lengths: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``window_features`` for several lengths in seconds. Lengths that fit a common block share all shuffles."""
    packets = enforce_schema(packets, PACKET_SCHEMA, "packets")
    length_groups: list[list[int]] = [[]]
    for length in sorted(set(lengths)):
        candidate_group = [*length_groups[-1], length]
        if (
            sum(math.lcm(*candidate_group) // seconds for seconds in candidate_group)
            > _WINDOWS_PER_BLOCK
        ):
            length_groups.append([])
        length_groups[-1].append(length)
    return reduce(
        DataFrame.union,
        (_shared_block_features(packets, group, settings) for group in length_groups),
    )


def _shared_block_features(
    packets: DataFrame, lengths: list[int], settings: Settings
) -> DataFrame:
    block_seconds = math.lcm(*lengths)
    block_windows = [
        (length, offset)
        for length in lengths
        for offset in range(0, block_seconds, length)
    ]
    bit_positions = (
        f"{block_windows.index((length, 0))} + int(pmod(second, {block_seconds}) DIV {length})"
        for length in lengths
    )
    flows = with_columns(
        _to_timestamped_flows(packets, settings),
        block=f"second - pmod(second, {block_seconds})",
        seen_in=" | ".join(f"shiftleft(1L, {bit})" for bit in bit_positions),
    )
    time_ranges = capture_time_ranges(packets).select(
        explode(lit(lengths)).alias("window_seconds"), "*"
    )
    return _summarise_blocks(
        flows, block_windows, settings, complete_windows(time_ranges, "window_seconds")
    )


def sliding_features(
    packets: DataFrame, slide_seconds: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute sliding-window features from each capture's first complete window to its last."""
    packets = enforce_schema(packets, PACKET_SCHEMA, "packets")
    length = settings.window_seconds
    if slide_seconds < 1 or length % slide_seconds:
        raise ValueError(f"the slide must divide the window length of {length} seconds")
    block_seconds = slide_seconds * _WINDOWS_PER_BLOCK
    timestamped_flows = with_columns(
        _to_timestamped_flows(packets, settings),
        last=f"second - pmod(second, {slide_seconds})",
    )
    blocks = with_columns(
        with_columns(timestamped_flows, first=f"last - {length - slide_seconds}"),
        block=f"explode(sequence(first - pmod(first, {block_seconds}), last, {block_seconds}L))",
    )
    lowest_bit = f"int(greatest(first - block, 0) DIV {slide_seconds})"
    highest_bit = f"int(least(last - block, {block_seconds - 1}) DIV {slide_seconds})"
    flows = with_columns(
        blocks, seen_in=f"shiftleft(2L, {highest_bit}) - shiftleft(1L, {lowest_bit})"
    )
    block_windows = [
        (length, offset) for offset in range(0, block_seconds, slide_seconds)
    ]
    return _summarise_blocks(
        flows,
        block_windows,
        settings,
        complete_windows(capture_time_ranges(packets), length, slide_seconds),
    )


def _to_timestamped_flows(packets: DataFrame, settings: Settings) -> DataFrame:
    return with_columns(
        to_flows(packets, settings, ["ts"]), second="unix_seconds(ts)"
    ).drop("ts", "window_start")


def _summarise_blocks(
    flows: DataFrame,
    block_windows: Sequence[tuple[int, int]],
    settings: Settings,
    windows: DataFrame,
) -> DataFrame:
    """Like ``summarise_flows``, but for flows in multiple windows, without shuffling a copy per window.

    ``block_windows`` lists the length and offset of every window in a ``block``, which is identified by its
    start in epoch seconds. ``seen_in`` is a bitmask of the windows containing the flow. Each value is reduced
    to one row per block by ORing its masks, then counted for its windows in the task that holds that row.
    """
    lengths, offsets = (
        lit(list(field_values))[col("member")] for field_values in zip(*block_windows)
    )

    def explode_values(partitioned_flows: DataFrame) -> DataFrame:
        # Packet and byte counts can only be summed over flows that belong to exactly the same windows.
        summed_in = f"IF(kind = {_ValueKind.PROTOCOL}, seen_in, 0)"
        return with_columns(
            _explode_by_kind(partitioned_flows),
            internal_in=f"IF({_IS_INTERNAL}, seen_in, 0)",
            summed_in=summed_in,
        )

    def count_per_window(values: DataFrame) -> DataFrame:
        exploded = with_columns(
            values, member=explode(lit(list(range(len(block_windows)))))
        )
        window_values = with_columns(
            exploded.filter("getbit(seen_in, member) = 1"),
            window_seconds=lengths,
            window_start=timestamp_seconds(col("block") + offsets),
            internal="getbit(internal_in, member) = 1",
        )
        return _compute_partial_counts(window_values, [*windows.columns, "block"]).drop(
            "block"
        )

    mask_aggs = {name: f"bit_or({name})" for name in ("seen_in", "internal_in")}
    parts = _aggregate_by_value(
        flows, ["capture_id", "block"], explode_values, "summed_in", **mask_aggs
    )
    return _merge_partial_counts(
        list(map(count_per_window, parts)),
        windows.columns,
        estimate_task_count(flows),
        settings,
        windows,
    )


def capture_time_ranges(packets: DataFrame) -> DataFrame:
    """Return each capture's ``first_ts`` and ``last_ts``. Reads only two columns."""
    return packets.groupBy("capture_id").agg(
        *aliased_columns(first_ts="min(ts)", last_ts="max(ts)")
    )


def window_spans(windows: DataFrame) -> DataFrame:
    """Return each capture's ``first_window`` and ``last_window``."""
    return windows.groupBy("capture_id").agg(
        *aliased_columns(
            first_window="min(window_start)", last_window="max(window_start)"
        )
    )


def complete_windows(
    time_ranges: DataFrame, seconds: int | str, slide: int | None = None
) -> DataFrame:
    """Return a row for each ``window_start`` strictly between the windows of ``first_ts`` and ``last_ts``.

    The two boundary windows may be only partially captured, which would distort every count.
    """
    bounds = with_columns(
        time_ranges,
        first_ts=floor_time("first_ts", seconds),
        last_ts=floor_time("last_ts", seconds),
    )
    first = f"unix_seconds(first_ts) + {seconds}"
    last = f"unix_seconds(last_ts) - {seconds}"
    starts = expand_range(
        bounds, "window_start", first, last, slide or seconds, share_out=True
    )
    return with_columns(starts, window_start="timestamp_seconds(window_start)").drop(
        "first_ts", "last_ts"
    )


def to_flows(
    packets: DataFrame, settings: Settings = DEFAULTS, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert each packet to a single-packet flow with additive ``packets`` and ``bytes`` measures."""
    flag_conditions = {
        _PacketFlag.INTERNAL: "internal",
        _PacketFlag.SMALL: "small",
        _PacketFlag.HTTP_5XX: UNUSUAL_HTTP["5xx"],
        _PacketFlag.HTTP_4XX: UNUSUAL_HTTP["4xx"],
        _PacketFlag.OTHER_HTTP: UNUSUAL_HTTP["other_method"],
    }
    return with_columns(
        packets, internal=is_internal(settings), small=is_small(settings)
    ).select(
        "capture_id",
        *_ENDPOINTS,
        *extra_columns,
        *aliased_columns(
            window_start=floor_time("ts", settings.window_seconds),
            traits=" | ".join(
                f"IF({condition}, {flag}, 0)"
                for flag, condition in flag_conditions.items()
            ),
            packets="1L",
            bytes="length",
        ),
    )


def pre_aggregate_flows(flows: DataFrame, latest: Sequence[str] = ()) -> DataFrame:
    """Merge flows with the same window, endpoints, protocol and flags. This does not affect any feature.

    For large inputs, flows from different input partitions are not merged.
    """
    totals = aliased_columns(
        packets="sum(packets)",
        bytes="sum(bytes)",
        **{name: f"max({name})" for name in latest},
    )
    salted_flows = _repartition_with_salt(flows, WINDOW_KEY, estimate_task_count(flows))
    return (
        salted_flows.groupBy(*WINDOW_KEY, "lane", *_ENDPOINTS, "traits")
        .agg(*totals)
        .drop("lane")
    )


def summarise_flows(
    flows: DataFrame,
    settings: Settings = DEFAULTS,
    windows: DataFrame | None = None,
    latest: Sequence[str] = (),
    kinds: Sequence[_ValueKind] = tuple(_ValueKind),
) -> DataFrame:
    """Compute features for every window that contains flows. Supports batch and streaming input.

    If ``windows`` is given, return exactly its rows with their features added; empty windows get
    zero counts, null ratios and empty lists. Flow columns named in ``latest`` are included as
    their maximum value per window.
    """
    keys = [
        name
        for name in (WINDOW_KEY if windows is None else windows.columns)
        if name in flows.columns
    ]
    latest_aggs = {name: f"max({name})" for name in latest}

    def explode_values(partitioned_flows: DataFrame) -> DataFrame:
        return with_columns(
            _explode_by_kind(partitioned_flows, kinds), internal=_IS_INTERNAL
        )

    parts = _aggregate_by_value(
        flows, keys, explode_values, internal="max(internal)", **latest_aggs
    )
    partial_counts = [
        _compute_partial_counts(values, keys, **latest_aggs) for values in parts
    ]
    return _merge_partial_counts(
        partial_counts, keys, estimate_task_count(flows), settings, windows, latest
    )


def _repartition_with_salt(
    flows: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition by ``keys`` and a ``lane`` salt. Salts differ per input partition, so flood traffic stays distributed."""
    if tasks == 1:
        return with_columns(flows, lane="0")
    salt = f"spark_partition_id() * {_FLOW_LANES} + pmod(xxhash64(src_addr, dst_addr), {_FLOW_LANES})"
    return with_columns(flows, lane=salt).repartition(tasks, *keys, "lane")


def _explode_by_kind(
    flows: DataFrame, kinds: Sequence[_ValueKind] = tuple(_ValueKind)
) -> DataFrame:
    """Explode each flow into one row per ``kind``, with the corresponding value."""
    return with_columns(
        with_columns(flows, kind=f"explode(array({', '.join(map(str, kinds))}))"),
        **_VALUE,
    )


def _aggregate_by_value(
    flows: DataFrame,
    keys: Sequence[str],
    count: Callable[[DataFrame], DataFrame],
    *extra_keys: str,
    **merges: str,
) -> list[DataFrame]:
    """Aggregate to one row per key, kind, value and ``extra_keys``, returning DataFrames with disjoint keys.

    ``count`` explodes flows into values, and the ``merges`` aggregates may be applied twice. For large inputs,
    skewed windows are detected first by reading only the key columns; there are at most three per task.
    """
    group_keys = [*keys, "lane", "kind", *_VALUE, *extra_keys]
    totals = aliased_columns(packets="sum(packets)", bytes="sum(bytes)", **merges)

    def aggregate(values: DataFrame) -> DataFrame:
        return values.groupBy(*group_keys).agg(*totals)

    def get_partition_count(row_count: int | None) -> int:
        return max(
            flows.sparkSession.sparkContext.defaultParallelism,
            math.ceil((row_count or 0) / _FLOWS_PER_TASK),
        )

    if estimate_task_count(flows) == 1:
        return [aggregate(count(with_columns(flows, lane="0")))]
    key_hash = f"xxhash64({', '.join(keys)})"
    is_large = f"count > {_CROWDED_FLOWS}"
    key_counts = flows.groupBy(*aliased_columns(key=key_hash)).count()
    unskewed_row_count, skewed_row_count, skewed_hashes = key_counts.selectExpr(
        f"sum(IF({is_large}, 0, count))",
        f"sum(IF({is_large}, count, 0))",
        f"collect_list(IF({is_large}, key, NULL))",
    ).first()
    is_skewed = (
        f"{key_hash} IN ({', '.join(map(str, skewed_hashes))})"
        if skewed_hashes
        else "false"
    )
    unskewed_flows = flows.filter(f"NOT {is_skewed}").repartition(
        get_partition_count(unskewed_row_count), *keys
    )
    parts = [aggregate(count(with_columns(unskewed_flows, lane="0")))]
    if skewed_hashes:
        values = aggregate(
            count(
                _repartition_with_salt(
                    flows.filter(is_skewed), keys, get_partition_count(skewed_row_count)
                )
            )
        )
        # Exclude the flags from a protocol's salt, since ranking needs a single count per protocol.
        salt = f"pmod(xxhash64(text, second_text, IF(kind = {_ValueKind.PROTOCOL}, 0, number)), {_VALUE_LANES})"
        parts.append(
            aggregate(
                with_columns(values, lane=salt).repartition(
                    get_partition_count(skewed_row_count), *keys, "lane"
                )
            )
        )
    return parts


def _compute_partial_counts(
    values: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute counts per window and salt bucket: one row per protocol, and one for all other kinds of value."""
    protocol = aliased_columns(protocol=f"IF(kind = {_ValueKind.PROTOCOL}, text, NULL)")
    return (
        values.groupBy(*keys, "lane", *protocol)
        .agg(*aliased_columns(**_COUNTS, **extra_aggs))
        .drop("lane")
    )


def _merge_partial_counts(
    parts: Sequence[DataFrame],
    keys: Sequence[str],
    tasks: int,
    settings: Settings,
    windows: DataFrame | None,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Merge each window's partial counts (one row per salt bucket and one per protocol) into its features."""
    window_columns = WINDOW_KEY if windows is None else windows.columns
    partial_counts = with_columns(
        reduce(DataFrame.union, parts), wanted=lit(windows is None)
    )
    if windows is not None:
        partial_counts = partial_counts.unionByName(
            with_columns(windows, wanted="true"), allowMissingColumns=True
        )
    passthrough_aggs = {
        name: f"max({name})"
        for name in (*window_columns, "wanted", *latest)
        if name not in keys
    }
    totals = aliased_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in _COUNTS}, **passthrough_aggs
    )
    repartitioned = (
        partial_counts.repartition(*keys)
        if tasks == 1
        else partial_counts.repartition(tasks, *keys)
    )
    counts = repartitioned.groupBy(*keys).agg(
        *totals,
        *aliased_columns(
            arp_count="sum(IF(protocol = 'ARP', all_packets_count, 0))",
            ssh_count="sum(IF(protocol = 'SSH', all_packets_count, 0))",
            internal_tcp_count="sum(IF(protocol = 'TCP', internal_packets_count, 0))",
            top_5_protocols=_ranked_protocols("all_packets_count", settings.list_size),
            top_5_internal_protocols=_ranked_protocols(
                "internal_packets_count", settings.list_size
            ),
        ),
    )
    feature_exprs = (
        f"try_divide({', '.join(_RATIOS[name])}) {name}" if name in _RATIOS else name
        for name in NUMERIC_FEATURES
    )
    return counts.filter("wanted").selectExpr(
        *window_columns, *feature_exprs, *PROTOCOL_LISTS, *latest
    )


def _ranked_protocols(count: str, size: int) -> str:
    """Build SQL for the top protocols by count, breaking ties by name. The sorted array has one entry per protocol."""
    entry = f"IF(protocol IS NOT NULL AND {count} > 0, struct(-{count} AS rank, protocol), NULL)"
    return f"slice(sort_array(collect_list({entry})), 1, {size}).protocol"
