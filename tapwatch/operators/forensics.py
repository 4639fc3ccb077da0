"""Packet-level evidence for alerts: port scans, host sweeps, SSH brute force and ARP spoofing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_last,
    lit,
    row_number,
    unix_seconds,
)

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import MICROS_PER_SECOND, floor_time
from tapwatch.functions.traffic import HAS_ADDRESSES, in_subnet
from tapwatch.operators.features import (
    to_flows,
    complete_windows,
    capture_time_ranges,
    summarise_flows,
)
from tapwatch.operators.ordered import (
    expand_range,
    merge_spans,
    with_running_aggregates,
)
from tapwatch.operators.relational import null_safe_join
from tapwatch.operators.traffic import with_window
from tapwatch.schemas import HOST_PAIR, WINDOW_KEY
from tapwatch.session import checkpoint, stage
from tapwatch.settings import DEFAULTS, Settings

_HAS_ENDPOINTS = f"{HAS_ADDRESSES} AND src_port IS NOT NULL AND dst_port IS NOT NULL"
_TIME_SPAN = {"first_ts": "min(ts)", "last_ts": "max(ts)"}


def rank_port_scan_windows(
    packets: DataFrame, top_n: int = 25, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the complete windows with the most distinct destination ports, with their ``scan_rank``.

    Only the port count is computed for every window; the other features are computed for just the top ``top_n``.
    """
    per_window = with_window(packets, settings).groupBy(*WINDOW_KEY)
    port_counts = per_window.agg(
        *aliased_columns(ports="count(DISTINCT dst_port) + max(int(dst_port IS NULL))")
    )
    windows = complete_windows(
        capture_time_ranges(packets), settings.window_seconds
    ).join(port_counts, list(WINDOW_KEY), "left")
    order = (desc_nulls_last("ports"), *WINDOW_KEY)
    rank = row_number().over(Window.partitionBy(lit(0)).orderBy(*order))
    top_windows = checkpoint(
        windows.orderBy(*order)
        .limit(top_n)
        .select(*WINDOW_KEY, rank.alias("scan_rank"))
    )
    flows = to_flows(packets, settings).join(
        broadcast(top_windows), list(WINDOW_KEY), "left_semi"
    )
    return summarise_flows(flows, settings, top_windows).select(
        *top_windows.columns,
        "all_dst_ports_count",
        "all_src_ports_count",
        "ports_ratio",
        "all_packets_count",
        "small_packet_ratio",
        "packet_count_ratio",
    )


def find_port_scan_sources(
    packets: DataFrame,
    min_ports: int = 20,
    fan_out: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find host pairs that reach many destination ports from few source ports within a window.

    The minimum ratio ``fan_out`` filters out replies from busy servers and refusals from the scanned host.
    """
    keys = [*WINDOW_KEY, *HOST_PAIR]
    windowed_packets = with_window(packets.filter(_HAS_ENDPOINTS), settings)
    # A cheap upper bound filters out nearly every pair before the expensive distinct counts.
    port_count_bound = "least(count(*), bigint(max(dst_port)) - min(dst_port) + 1)"
    candidates = stage(
        windowed_packets.groupBy(*keys)
        .agg(*aliased_columns(most_ports=port_count_bound))
        .filter(f"most_ports >= {min_ports}")
    )
    return (
        windowed_packets.join(candidates, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                dst_ports="count(DISTINCT dst_port)",
                src_ports="count(DISTINCT src_port)",
                packet_count="count(*)",
                **_TIME_SPAN,
            )
        )
        .filter(f"dst_ports >= {min_ports} AND dst_ports >= {fan_out} * src_ports")
    )


def find_host_sweeps(
    packets: DataFrame, min_targets: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sources that contact many subnet hosts within a window, and count the unresponsive targets."""
    subnet_packets = packets.filter(
        in_subnet("src_addr", settings) | in_subnet("dst_addr", settings)
    )
    # Group both directions of a host pair together to detect replies without a self-join.
    undirected_pairs = (
        with_window(subnet_packets.filter("src_addr != dst_addr"), settings)
        .groupBy(
            *WINDOW_KEY,
            *aliased_columns(
                low="least(src_addr, dst_addr)", high="greatest(src_addr, dst_addr)"
            ),
        )
        .agg(
            *aliased_columns(
                upward="bool_or(src_addr < dst_addr)",
                downward="bool_or(src_addr > dst_addr)",
            )
        )
    )
    directed_pairs = undirected_pairs.selectExpr(
        *WINDOW_KEY,
        "stack(2, low, high, upward, downward, high, low, downward, upward) AS (src_addr, dst_addr, sent, answered)",
    )
    return (
        directed_pairs.filter(col("sent") & in_subnet("dst_addr", settings))
        .groupBy(*WINDOW_KEY, "src_addr")
        .agg(
            *aliased_columns(
                target_count="count(*)", silent_targets="count_if(NOT answered)"
            )
        )
        .filter(f"target_count >= {min_targets}")
    )


def find_ssh_bursts(
    packets: DataFrame, gap_seconds: int = 30, min_connections: int = 5
) -> DataFrame:
    """Sessionise each host pair's SSH packets by inactivity gap and return the bursts with many connections."""
    keys = ("capture_id", *HOST_PAIR)
    ssh_packets = packets.filter(
        f"protocol = 'SSH' AND dst_port = 22 AND {_HAS_ENDPOINTS}"
    )
    # A time bucket as long as the inactivity gap cannot contain packets from two bursts.
    time_buckets = checkpoint(
        ssh_packets.groupBy(
            *keys,
            *aliased_columns(slice=unix_seconds(floor_time("ts", gap_seconds))),
            "src_port",
        ).agg(*aliased_columns(packet_count="count(*)", **_TIME_SPAN))
    )
    spans = time_buckets.groupBy(*keys, "slice").agg(
        *aliased_columns(
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            packet_count="sum(packet_count)",
        )
    )
    bursts = merge_spans(
        spans, keys, gap_seconds * MICROS_PER_SECOND - 1, packet_count="sum"
    )
    candidates = with_columns(
        bursts.filter(f"packet_count >= {min_connections}"),
        opening=floor_time("first_ts", gap_seconds),
    )
    burst_buckets = expand_range(
        candidates,
        "slice",
        "unix_seconds(opening)",
        "unix_seconds(last_ts)",
        gap_seconds,
    )
    return (
        burst_buckets.join(
            time_buckets.select(*keys, "slice", "src_port"), [*keys, "slice"]
        )
        .groupBy(*keys, *_TIME_SPAN)
        .agg(
            *aliased_columns(
                connections="count(DISTINCT src_port)", packet_count="max(packet_count)"
            )
        )
        .filter(f"connections >= {min_connections}")
    )


def find_arp_conflicts(claims: DataFrame) -> DataFrame:
    """Find MAC addresses that claim the same IP address via ARP within a capture."""
    ip_keys = ("capture_id", "ip_addr")
    claims_by_mac = checkpoint(
        claims.groupBy(*ip_keys, "mac_addr").agg(
            *aliased_columns(claim_count="count(*)", **_TIME_SPAN)
        )
    )
    conflicts = (
        claims_by_mac.groupBy(*ip_keys)
        .agg(*aliased_columns(claimants="count(*)"))
        .filter("claimants > 1")
    )
    return null_safe_join(claims_by_mac, conflicts, ip_keys).select(
        *ip_keys, "mac_addr", "claimants", "claim_count", *_TIME_SPAN
    )


def match_http_exchanges(packets: DataFrame) -> DataFrame:
    """Match each distinct HTTP response to the latest request at or before it on the same connection.

    This as-of join orders requests and responses on one timeline and forward-fills the latest
    request, so it is linear even on a connection with millions of exchanges.
    """
    connection_keys = (
        "capture_id",
        "client_addr",
        "client_port",
        "server_addr",
        "server_port",
    )
    events = packets.filter("http_status IS NOT NULL OR http_method != ''").selectExpr(
        "capture_id",
        "frame_no",
        "ts",
        f"""stack(2,
            src_addr, src_port, dst_addr, dst_port, IF({_HAS_ENDPOINTS}, nullif(http_method, ''), NULL), NULL,
            dst_addr, dst_port, src_addr, src_port, NULL, http_status
        ) AS (client_addr, client_port, server_addr, server_port, http_method, http_status)""",
    )
    timeline = with_running_aggregates(
        checkpoint(
            events.filter(
                "http_method IS NOT NULL OR http_status IS NOT NULL"
            ).distinct()
        ),
        connection_keys,
        "unix_seconds(ts)",
        ["ts", asc_nulls_first("http_status")],
        request=(
            "max",
            "IF(http_method IS NULL, NULL, struct(ts, frame_no, http_method))",
        ),
    )
    return timeline.filter("http_status IS NOT NULL").selectExpr(
        "capture_id",
        "frame_no",
        "ts",
        "client_addr",
        "server_addr",
        "http_status",
        "request.frame_no AS request_frame_no",
        "request.http_method",
        "unix_micros(ts) - unix_micros(request.ts) AS delay_micros",
    )
