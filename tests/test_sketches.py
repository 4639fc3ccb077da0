import pytest

from tapwatch.operators import sketches
from tapwatch.plans import traffic
from tapwatch.sources.tables import Table
from tests.builders import A, packet, packets
from tests.compare import records, run_sql, values


def assert_estimates(approx_df, exact_table, key_columns, estimate_columns):
    approx_by_key = {
        tuple(row[name] for name in key_columns): row for row in records(approx_df)
    }
    assert len(approx_by_key) == exact_table.num_rows
    for row in exact_table.to_pylist():
        approx_row = approx_by_key[tuple(row[name] for name in key_columns)]
        assert approx_row["packet_count"] == row["packet_count"]
        assert [approx_row[name] for name in estimate_columns] == pytest.approx(
            [row[name] for name in estimate_columns], rel=0.04, abs=1
        )


def test_window_cardinalities_approximate_exact_counts(spark, data_dir):
    exact_sql = """SELECT capture_id, time_bucket(INTERVAL 30 SECOND, ts) AS window_start, count(*) AS packet_count,
        count(DISTINCT [src_addr, dst_addr]) AS pairs, count(DISTINCT [src_addr]) AS src_addrs,
        count(DISTINCT [dst_addr]) AS dst_addrs, count(DISTINCT [src_port]) AS src_ports,
        count(DISTINCT [dst_port]) AS dst_ports FROM packets GROUP BY ALL"""
    approx_df = traffic.approx_window_cardinalities(spark, data_dir)
    assert_estimates(
        approx_df,
        run_sql(exact_sql, data_dir),
        approx_df.columns[:2],
        approx_df.columns[3:],
    )


def test_cardinalities_count_nulls_and_distinguish_null_src_from_null_dst(spark):
    rows = [
        packet(0, A, None),
        packet(0, None, A, src_port=None),
        packet(0, None, None, src_port=0),
        packet(0, "", None),
    ]
    assert values(
        sketches.window_cardinalities(packets(spark, rows)),
        "pairs",
        "src_addrs",
        "src_ports",
    ) == [(4, 3, 3)]


def test_full_port_scan_estimate_is_within_tolerance(spark):
    scan_df = (
        packets(spark, [packet(0)])
        .drop("dst_port")
        .selectExpr("*", "explode(sequence(0, 65535)) AS dst_port")
    )
    assert values(
        sketches.window_cardinalities(scan_df.repartition(5)), "dst_ports"
    ) == pytest.approx([65_536], rel=0.03)


def test_distinct_rollup_merges_compact_daily_sketches(spark, data_dir, out):
    exact_sql = """SELECT 2 - grouping(sensor) - grouping(packet_date) AS depth, sensor, packet_date,
        count(*) // 2 AS packet_count, count(DISTINCT host) AS hosts, count(DISTINCT [src_addr, dst_addr]) AS pairs
        FROM (SELECT *, ts::DATE AS packet_date, unnest([src_addr, dst_addr]) AS host FROM packets)
        LEFT JOIN captures USING (capture_id)
        WHERE src_addr IS NOT NULL AND dst_addr IS NOT NULL GROUP BY ROLLUP (sensor, packet_date)"""
    approx_df = traffic.approx_distinct_rollup(spark, data_dir, out)
    assert_estimates(
        approx_df,
        run_sql(exact_sql, data_dir),
        approx_df.columns[:3],
        ["hosts", "pairs"],
    )
    assert (
        values(
            Table(spark, out, "daily_sketches").read(),
            "max(greatest(length(hosts), length(pairs)))",
        )[0]
        < 17_000
    )


def test_detects_heavy_hitter_among_many_single_packet_sources(spark):
    packets_df = spark.range(200_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN 'steady' WHEN id % 2500 = 1 THEN 'light' ELSE string(id) END AS src_addr",
        "'target' AS dst_addr",
    )
    assert values(
        sketches.heavy_hitters(packets_df),
        "src_addr",
        "packet_estimate",
        "total_packets",
    ) == [("steady", 200, 200_000)]
