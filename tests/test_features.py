import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tapwatch import Settings
from tapwatch.operators.features import (
    to_flows,
    sliding_features,
    summarise_flows,
    window_features,
)
from tapwatch.plans import features
from tapwatch.schemas import SchemaError
from tapwatch.sources.archive import Archive
from tests.builders import (
    EXTERNAL_ADDR,
    A,
    B,
    at,
    create_data_folder,
    packet,
    packets,
    random_packets,
)
from tests.compare import assert_same_rows, records, values

NO_PORTS = {"src_port": None, "dst_port": None}
TWELVE_PACKETS = [
    packet(
        10, EXTERNAL_ADDR, A, protocol="UDP", src_port=5000, dst_port=6000, length=200
    ),
    packet(30),
    packet(31, dst_port=81, length=99),
    packet(32, protocol="HTTP", length=100, http_method="OPTIONS"),
    packet(
        33,
        B,
        A,
        protocol="HTTP",
        src_port=80,
        dst_port=40000,
        length=300,
        http_status=404,
    ),
    packet(
        34,
        "02:00:00:00:00:01",
        "ff:ff:ff:ff:ff:ff",
        protocol="ARP",
        length=42,
        **NO_PORTS,
    ),
    packet(
        35, EXTERNAL_ADDR, B, protocol="SSH", src_port=50000, dst_port=22, length=150
    ),
    packet(
        36, A, "172.20.10.5", protocol="UDP", src_port=40001, dst_port=9999, length=80
    ),
    packet(
        59, A, "203.0.113.1", protocol="DNS", src_port=40002, dst_port=53, length=169
    ),
    packet(
        90,
        "203.0.113.1",
        A,
        protocol="HTTP",
        src_port=80,
        dst_port=40003,
        length=500,
        http_status=503,
    ),
    packet(
        91,
        A,
        "203.0.113.1",
        protocol="HTTP",
        src_port=40003,
        length=300,
        http_method="GET",
    ),
    packet(125),
]
# Hand-computed values for the windows at 30 s, 60 s (no packets) and 90 s (no internal traffic).
EXPECTED_FEATURES = {
    "capture_id": (1, 1, 1),
    "window_start": (at(30), at(60), at(90)),
    "all_pairs_count": (6, 0, 2),
    "internal_pairs_count": (3, 0, 0),
    "pairs_ratio": (0.5, None, 0.0),
    "all_src_add_count": (4, 0, 2),
    "all_dst_add_count": (5, 0, 2),
    "all_src_ports_count": (6, 0, 2),
    "all_dst_ports_count": (7, 0, 2),
    "ports_ratio": (7 / 6, None, 1.0),
    "all_packets_sum": (1000, 0, 800),
    "internal_packets_sum": (601, 0, 0),
    "all_packets_count": (8, 0, 2),
    "all_small_packet_count": (4, 0, 0),
    "internal_packets_count": (5, 0, 0),
    "arp_count": (1, 0, 0),
    "internal_tcp_count": (2, 0, 0),
    "ssh_count": (1, 0, 0),
    "http_5xx_count": (0, 0, 1),
    "http_4xx_count": (1, 0, 0),
    "other_http_count": (1, 0, 0),
    "dst_src_address_ratio": (1.25, None, 1.0),
    "packet_count_ratio": (0.625, None, 0.0),
    "packet_sum_ratio": (0.601, None, 0.0),
    "small_packet_ratio": (0.5, None, 0.0),
    "arp_packet_ratio": (0.125, None, 0.0),
    "tcp_packet_ratio": (0.4, None, None),
    "ssh_packet_ratio": (0.125, None, 0.0),
    "all_packets_mean": (125.0, None, 400.0),
    "internal_packets_mean": (120.2, None, None),
    "avg_packet_count_per_src_add": (5 / 3, None, None),
    "avg_packet_count_per_dst_add": (5 / 3, None, None),
    "avg_packet_count_per_src_port": (2.0, None, None),
    "avg_packet_count_per_dst_port": (4 / 3, None, None),
    "avg_packet_count_per_pair": (5 / 3, None, None),
    "top_5_protocols": (["HTTP", "TCP", "ARP", "DNS", "SSH"], [], ["HTTP"]),
    "top_5_internal_protocols": (["HTTP", "TCP", "ARP"], [], []),
}


def test_window_features_match_hand_computed_values(spark):
    expected = [
        dict(zip(EXPECTED_FEATURES, window))
        for window in zip(*EXPECTED_FEATURES.values())
    ]
    assert_same_rows(window_features(packets(spark, TWELVE_PACKETS)), expected)


def test_window_features_respect_custom_settings(spark):
    settings = Settings(
        window_seconds=20, subnet_prefix="172.20.", small_packet_limit=61, list_size=2
    )
    features_df = window_features(packets(spark, TWELVE_PACKETS), settings)
    assert values(features_df, "window_start") == [
        at(seconds) for seconds in (20, 40, 60, 80, 100)
    ]
    first_window_df = features_df.filter("all_packets_count = 7")
    assert values(
        first_window_df,
        "internal_packets_count",
        "all_small_packet_count",
        "top_5_protocols",
    ) == [(6, 2, ["HTTP", "TCP"])]


def test_loose_destination_includes_subnet_with_similar_prefix(spark):
    actual = window_features(
        packets(spark, TWELVE_PACKETS), Settings(loose_destination=True)
    )
    assert max(
        values(
            actual,
            "internal_packets_count",
            "internal_packets_sum",
            "internal_pairs_count",
        )
    ) == (6, 681, 4)


def test_complete_window_requires_capture_spanning_three_windows(spark):
    rows = [
        packet(30 * window, capture_id=num_windows)
        for num_windows in (1, 2, 3)
        for window in range(num_windows)
    ]
    assert values(
        window_features(packets(spark, rows)), "capture_id", "window_start"
    ) == [(3, at(30))]


def test_long_gap_is_filled_with_empty_windows(spark):
    actual = window_features(packets(spark, [packet(0), packet(30 * 10_001)]))
    assert values(
        actual, "count(DISTINCT window_start)", "count(*)", "sum(all_packets_count)"
    ) == [(10_000, 10_000, 0)]


def test_features_are_independent_of_row_order_and_other_captures(spark):
    rows = random_packets(seed=3, count=800)
    single_capture_df = window_features(
        packets(spark, [row for row in rows if row["capture_id"] == 2])
    )
    all_captures_df = window_features(packets(spark, rows[::-1]).repartition(7))
    assert_same_rows(all_captures_df.filter("capture_id = 2"), single_capture_df)


def test_distinct_port_count_is_exact_for_full_port_scan(spark):
    base = packets(spark, [packet(40)]).withColumn(
        "frame_no", explode(sequence(lit(3), lit(2 + 4 * 65_536)))
    )
    port_scan = base.withColumn("dst_port", col("frame_no") % 65_536)
    (window,) = records(
        window_features(port_scan.unionByName(packets(spark, [packet(0), packet(60)])))
    )
    assert (window["all_dst_ports_count"], window["avg_packet_count_per_dst_port"]) == (
        65_536,
        4.0,
    )


def test_plan_scans_packets_once_without_joins_or_python_udfs(spark, data_dir):
    summary_df = summarise_flows(to_flows(Archive(spark, data_dir).packets))
    plan = summary_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert not any(
        token in plan for token in ("Join", "Python", "received_at", "frame_no")
    )


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    invalid_df = (
        packets(spark, TWELVE_PACKETS)
        .drop("protocol")
        .withColumn("length", col("length").cast("string"))
    )
    with pytest.raises(
        SchemaError, match="protocol is missing; length is string, not bigint"
    ):
        window_features(invalid_df)


def test_slide_must_divide_window_length(spark):
    with pytest.raises(ValueError, match="divide"):
        sliding_features(packets(spark, TWELVE_PACKETS), 7)


@pytest.mark.parametrize(
    "wrong",
    [
        {"window_seconds": 0},
        {"list_size": 1.5},
        {"subnet_prefix": ""},
        {"normal_below": 0.9},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_rerun_overwrites_only_input_captures(spark, small_data_dir, tmp_path, out):
    def run_job(name, durations):
        rows = [
            packet(seconds, capture_id=capture_id)
            for capture_id, end in durations.items()
            for seconds in (0, end)
        ]
        folder = create_data_folder(
            tmp_path / name, small_data_dir, packets=packets(spark, rows)
        )
        return values(
            features.window_features(spark, folder, out).groupBy("capture_id").count(),
            "capture_id",
            "count",
        )

    assert run_job("first", {1: 120, 2: 120, 3: 120}) == [(1, 3), (2, 3), (3, 3)]
    assert run_job("second", {2: 60, 3: 30, 4: 90}) == [(1, 3), (2, 1), (4, 2)]
