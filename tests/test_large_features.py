"""Tests for feature extraction on input too large for one task. Limits are lowered to keep the test data small."""

import pytest

from tapwatch import Settings
from tapwatch.operators import features, relational
from tapwatch.plans.revisions import DeliveryHistory
from tapwatch.session import stage
from tests.builders import packet, packets, random_packets
from tests.compare import assert_same_rows, counted_rows, records


@pytest.fixture(scope="module")
def traffic(spark):
    port_scan = [packet(40, dst_port=port, length=port) for port in range(400)]
    return stage(
        packets(spark, random_packets(seed=4, count=2_000, seconds=700) + port_scan)
    )


def lower_limits(monkeypatch):
    monkeypatch.setattr(relational, "_TASK_BYTES", 8_000)
    monkeypatch.setattr(features, "_FLOWS_PER_TASK", 100)
    monkeypatch.setattr(features, "_CROWDED_FLOWS", 390)


def test_partition_count_scales_with_rows_without_changing_features(
    traffic, monkeypatch
):
    expected = records(features.summarise_flows(features.to_flows(traffic)))
    lower_limits(monkeypatch)
    actual = features.summarise_flows(features.to_flows(traffic))
    non_skewed_count = sum(
        row["all_packets_count"] for row in expected if row["all_packets_count"] <= 390
    )
    num_partitions = max(
        -(-non_skewed_count // 100),
        traffic.sparkSession.sparkContext.defaultParallelism,
    )
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert f", {num_partitions}), REPARTITION_BY_NUM" in plan
    assert not any(token in plan for token in ("ENSURE_REQUIREMENTS", "Join", "Python"))
    assert_same_rows(actual, expected)
    assert_same_rows(
        features.summarise_flows(
            stage(features.pre_aggregate_flows(features.to_flows(traffic)))
        ),
        expected,
    )


@pytest.fixture(scope="module")
def sweep(spark):
    probes = [
        packet(n % 600, f"10.0.{n}.1", f"10.0.{n}.2", src_port=n, dst_port=n)
        for n in range(2_000)
    ]
    return stage(packets(spark, [packet(0), *probes, packet(600)]))


def test_packets_are_not_reshuffled_per_window_length(spark, sweep):
    with counted_rows(spark) as counts:
        records(features.multi_length_features(sweep, [10, 30, 60, 300]))
    assert counts["shuffled"] < 6 * sweep.count()


def test_multi_length_features_match_separate_runs_with_or_without_shared_block(
    traffic, monkeypatch
):
    lengths = [7, 30, 60]
    expected = [
        {"window_seconds": length} | row
        for length in lengths
        for row in records(
            features.window_features(traffic, Settings(window_seconds=length))
        )
    ]
    lower_limits(monkeypatch)
    assert_same_rows(features.multi_length_features(traffic, lengths), expected)


def test_packets_are_not_reshuffled_per_overlapping_window(spark, sweep):
    with counted_rows(spark) as counts:
        records(features.sliding_features(sweep, 10))
    assert counts["shuffled"] < 6 * sweep.count()


@pytest.mark.parametrize(("length", "slide"), [(30, 10), (130, 1)])
def test_aligned_sliding_windows_match_tumbling_windows_across_blocks(
    traffic, monkeypatch, length, slide
):
    settings = Settings(window_seconds=length)
    expected = records(features.window_features(traffic, settings))
    lower_limits(monkeypatch)
    actual = features.sliding_features(traffic, slide, settings)
    assert_same_rows(
        actual.filter(f"unix_seconds(window_start) % {length} = 0"), expected
    )


def test_revised_window_lookup_uses_shuffled_hash_join(
    spark, traffic, out, no_broadcasts
):
    plans, actual = [], []

    def record_revision(revision):
        plans.append(revision.windows._jdf.queryExecution().executedPlan().toString())
        actual.extend(records(revision.windows.drop("is_edge", "last_received_at")))

    DeliveryHistory(spark, out).apply("all", traffic, record_revision)
    assert "ShuffledHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert_same_rows(actual, features.summarise_flows(features.to_flows(traffic)))
