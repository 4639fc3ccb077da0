import itertools
import random

import numpy as np
import pytest

from tapwatch.operators import graphs
from tapwatch.operators.forensics import find_port_scan_sources
from tapwatch.plans import traffic
from tapwatch.plans.sql import load_statement
from tests.builders import EXTERNAL_ADDR, A, B, at, packet, packets
from tests.compare import (
    assert_same_rows,
    counted_rows,
    read_table,
    records,
    run_sql,
    values,
)

HOSTS = [f"172.20.1.{number:04}" for number in range(1_500)]


def scan(seconds, scanner, **fields):
    return [
        packet(seconds, scanner, EXTERNAL_ADDR, dst_port=port, **fields)
        for port in range(20)
    ]


def test_long_chain_forms_one_connected_component(spark):
    chain_df = spark.range(60_000).selectExpr(
        "1L AS capture_id", "string(id) AS src_addr", "string(id + 1) AS dst_addr"
    )
    extra_rows = [
        packet(0, "alone", "alone"),
        packet(0, "unheard", None),
        packet(0, "5", "é", capture_id=2),
    ]
    components_df = graphs.host_components(
        chain_df.unionByName(packets(spark, extra_rows), allowMissingColumns=True)
    )
    sizes_df = components_df.groupBy(
        "capture_id", "component", "component_size"
    ).count()
    assert values(sizes_df, *sizes_df.columns) == [
        (1, "0", 60_001, 60_001),
        (1, "alone", 1, 1),
        (2, "5", 2, 2),
    ]


def test_scan_spread_follows_equal_timestamps_but_not_earlier_ones(spark):
    chain = [packet(10, *pair) for pair in itertools.pairwise(HOSTS[::-1])]
    df = packets(
        spark,
        [
            *scan(10, HOSTS[-1]),
            *chain,
            packet(9, HOSTS[0], A),
            packet(11, HOSTS[0], B),
            packet(12, capture_id=2),
        ],
    )
    actual = values(
        graphs.scan_spread(df, find_port_scan_sources(df)),
        "addr",
        "reached_at",
        "is_scanner",
    )
    assert actual == [
        *((host, at(10), host == HOSTS[-1]) for host in HOSTS),
        (B, at(11), False),
    ]


def test_chunked_scan_spread_matches_reference_sql(spark):
    rng = random.Random(3)
    rows = [
        packet(
            rng.randrange(40),
            *rng.sample(HOSTS[:120], 2),
            capture_id=rng.choice([1, 1, 2]),
        )
        for _ in range(1_200)
    ]
    df = packets(
        spark,
        rows + scan(3, HOSTS[0]) + scan(35, HOSTS[1]) + scan(0, HOSTS[2], capture_id=2),
    )
    expected = run_sql(load_statement("scan_spread"), packets=df)
    assert expected.num_rows > 50
    assert_same_rows(
        graphs.scan_spread(df, find_port_scan_sources(df), chunk_size=150), expected
    )


def test_chunked_scan_spread_io_scales_linearly_with_chain_length(spark):
    def count_io_rows(length):
        df = packets(
            spark,
            [
                *scan(0, HOSTS[0]),
                *(packet(n, HOSTS[n], HOSTS[n + 1]) for n in range(length)),
            ],
        )
        with counted_rows(spark) as counts:
            assert (
                graphs.scan_spread(
                    df, find_port_scan_sources(df), chunk_size=100
                ).count()
                == length + 1
            )
        return counts["read"] + counts["written"]

    assert count_io_rows(1_000) < 15 * count_io_rows(100)


def assert_centrality_matches_power_iteration(actual, rows):
    edges = [
        (row["src_addr"], row["dst_addr"])
        for row in rows
        if None not in (row["src_addr"], row["dst_addr"])
    ]
    hosts, host_indices = np.unique(edges, return_inverse=True)
    senders, receivers = host_indices.reshape(-1, 2).T
    out_degree, in_degree = (
        np.bincount(indices, minlength=len(hosts)) for indices in (senders, receivers)
    )
    rank = np.full(len(hosts), 1 / len(hosts))
    for _ in range(300):
        contributions = np.bincount(
            receivers, rank[senders] / out_degree[senders], len(hosts)
        )
        rank = 0.15 / len(hosts) + 0.85 * (
            contributions + rank[out_degree == 0].sum() / len(hosts)
        )

    actual = sorted(records(actual), key=lambda row: row["addr"])
    assert [
        (row["addr"], row["packets_sent"], row["packets_received"]) for row in actual
    ] == list(zip(hosts, out_degree, in_degree))
    assert [row["centrality"] for row in actual] == pytest.approx(rank, rel=0.008)
    assert sum(row["centrality"] for row in actual) == pytest.approx(1)


def test_archive_pagerank_matches_power_iteration(spark, data_dir):
    assert_centrality_matches_power_iteration(
        traffic.host_rank(spark, data_dir), read_table(data_dir, "packets").to_pylist()
    )


def test_pagerank_converges_on_directed_cycles_sinks_and_self_loops(spark):
    cycle = [packet(0, HOSTS[i], HOSTS[(i + 1) % 4]) for i in range(4)]
    rows = [
        *cycle,
        *(packet(0, host, HOSTS[0]) for host in HOSTS[4:30]),
        packet(0, HOSTS[4], "sink"),
        packet(0, A, A),
        packet(0, A, None),
    ]
    assert_centrality_matches_power_iteration(
        graphs.host_pagerank(packets(spark, rows)), rows
    )
