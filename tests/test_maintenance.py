"""Tests that stored tables remain correct when deliveries are split, reordered, replayed or interrupted."""

import random
from pathlib import Path

import pytest

from tapwatch import Settings
from tapwatch.plans import maintenance
from tapwatch.plans.revisions import DeliveryHistory
from tapwatch.plans.sql import load_statement
from tapwatch.session import stage
from tapwatch.sources.archive import read_baseline
from tapwatch.sources.tables import Table
from tests.builders import at, packet, packets, random_packets
from tests.compare import assert_same_rows, counted_rows, records, run_sql, values


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def test_merge_deduplicates_frames_and_partitions_by_packet_date(spark, out):
    rows = random_packets(seed=4, count=600, seconds=200_000)
    random.Random(0).shuffle(rows)
    for delivery in (rows[:300], [], rows[200:], rows[:300]):
        stored_df = maintenance.merge_packet_delivery(packets(spark, delivery), out)
    assert_same_rows(
        stored_df,
        run_sql(
            "SELECT DISTINCT *, ts::DATE AS packet_date FROM packets",
            packets=packets(spark, rows),
        ),
    )

    files_before = set(Path(out).rglob("part-*"))
    maintenance.merge_packet_delivery(
        packets(spark, [*rows[:50], packet(5, capture_id=9)]), out
    )
    (new_file,) = set(Path(out).rglob("part-*")) ^ files_before
    assert new_file.parent.name == "packet_date=2024-01-01"


def test_incremental_features_match_full_recompute_after_each_delivery(spark, out):
    rows = sorted(
        random_packets(seed=5, count=150, seconds=900), key=lambda row: row["ts"]
    )
    middle, delivered = rows[60:110], []
    for i, delivery in enumerate(
        [middle[::2], rows[140:], [], rows[:60] + middle[1::2] + rows[110:140]]
    ):
        delivered += delivery
        stored_df = maintenance.upsert_window_features(
            f"d{i}", packets(spark, delivery), out, Settings(partition_hours=1)
        )
        assert_same_rows(
            stored_df.drop("last_received_at"),
            run_sql(
                load_statement("window_features"), packets=packets(spark, delivered)
            ),
        )


def test_retry_completes_interrupted_delivery_and_skips_applied_deliveries(spark, out):
    first_df = packets(spark, [packet(0), packet(40), packet(100)])
    late_df = packets(spark, [packet(41, received_at=at(500))])
    maintenance.upsert_window_features("first", first_df, out)
    with pytest.raises(SimulatedFailure):
        DeliveryHistory(spark, out).apply("late", late_df, stop)
    for name, delivery_df in (
        ("late", late_df),
        ("late", late_df),
        ("first", first_df),
    ):
        stored_df = maintenance.upsert_window_features(name, delivery_df, out)
    assert values(
        stored_df, "window_start", "all_packets_count", "last_received_at"
    ) == [
        (at(30), 2, at(500)),
        (at(60), 0, None),
    ]
    assert not DeliveryHistory(spark, out).apply("late", late_df, stop)


def test_delivery_revises_only_affected_windows_and_previous_edge_windows(spark, out):
    history = DeliveryHistory(spark, out)
    revisions = []
    initial_rows = [
        packet(30 * window, capture_id=capture_id)
        for capture_id in (1, 2)
        for window in range(10)
    ]
    history.apply("all", packets(spark, initial_rows), revisions.append)
    history.apply("more", packets(spark, [packet(125), packet(300)]), revisions.append)
    revised_windows = values(
        revisions[1].windows, "capture_id", "window_start", "is_edge"
    )
    assert revised_windows == [
        (1, at(120), False),
        (1, at(270), False),
        (1, at(300), True),
    ]


def test_delivery_is_read_once(spark, out):
    history = DeliveryHistory(spark, out)
    num_rows = 3_000
    for name in ("first", "second"):
        delivery_df = stage(packets(spark, [packet(i % 150) for i in range(num_rows)]))
        with counted_rows(spark) as counts:
            history.apply(name, delivery_df, lambda revision: records(revision.windows))
        assert num_rows <= counts["read"] < 1.1 * num_rows


def test_revisions_handle_duplicates_nulls_and_empty_deliveries_across_compaction(
    spark, out
):
    history = DeliveryHistory(spark, out)
    null_addrs = packet(40, None, None)
    null_ts = packet(40) | {"ts": None}
    steps = [
        (1, [], []),
        (
            2,
            [packet(0), null_addrs, null_addrs, null_ts],
            [(at(0), 1, True), (at(30), 2, True), (None, 0, False)],
        ),
        (16, [null_addrs, packet(70)], [(at(30), 3, False), (at(60), 1, True)]),
        (17, [], []),
        (
            18,
            [null_addrs, packet(-1)],
            [(at(-30), 1, True), (at(0), 1, False), (at(30), 4, False)],
        ),
    ]
    for batch, rows, expected in steps:
        revisions = []
        history.apply_batch(batch, packets(spark, rows), revisions.append)
        assert (
            values(revisions[0].windows, "window_start", "all_packets_count", "is_edge")
            == expected
        )


def test_delivery_name_rejects_path_traversal(spark, out):
    with pytest.raises(ValueError, match="file name"):
        maintenance.upsert_window_features("../elsewhere", packets(spark, []), out)


def test_extend_baseline_is_idempotent(spark, data_dir, out):
    first_run = {
        row["label"]: row
        for row in records(maintenance.extend_baseline(spark, data_dir, out))
    }
    for row in records(maintenance.extend_baseline(spark, data_dir, out)):
        total = first_run[row["label"]]["rows_after"]
        assert (row["rows_before"], row["rows_added"], row["rows_after"]) == (
            total,
            0,
            total,
        )

    added, total = (
        sum(row[column] for row in first_run.values())
        for column in ("rows_added", "rows_after")
    )
    stored_df = spark.read.parquet(f"{out}/baseline_windows.parquet")
    assert added and values(stored_df.groupBy("origin").count(), "origin", "count") == [
        ("baseline", total - added),
        ("file", added),
    ]
    assert values(
        read_baseline(spark, f"{out}/baseline_windows.parquet"),
        "count(DISTINCT row_id)",
    ) == [total]
    assert "missing_label" in values(
        Table(spark, out, "rejected_feature_lines").read(), "reason"
    )


def test_backfill_resumes_after_failure_and_restarts_when_settings_change(
    spark, small_data_dir, out
):
    def fail_on_second_batch(batch):
        if batch == 2:
            raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        maintenance.backfill_detection(
            spark, small_data_dir, out, on_written=fail_on_second_batch
        )
    completed_ids = set(
        values(Table(spark, out, "backfill_ledger").read(), "capture_id")
    )
    assert (
        completed_ids
        and set(values(Table(spark, out, "predictions").read(), "capture_id"))
        - completed_ids
    )

    outcomes = records(
        maintenance.backfill_detection(spark, small_data_dir, out, batches=1)
    )
    assert_same_rows(
        outcomes, run_sql(load_statement("capture_outcomes"), small_data_dir)
    )
    assert_same_rows(
        Table(spark, out, "predictions").read(),
        run_sql(load_statement("detect_threats"), small_data_dir),
    )
    ledger_ids = values(Table(spark, out, "backfill_ledger").read(), "capture_id")
    assert ledger_ids == sorted(
        row["capture_id"] for row in outcomes if row["status"] != "no_packets"
    )

    assert_same_rows(
        maintenance.backfill_detection(spark, small_data_dir, out, on_written=stop),
        outcomes,
    )
    no_attacks_df = maintenance.backfill_detection(
        spark, small_data_dir, out, Settings(attack_above=1), batches=1
    )
    assert values(no_attacks_df, "sum(attack_windows)", "sum(window_count)") == [
        (0, sum(row["window_count"] for row in outcomes))
    ]
    assert_same_rows(
        maintenance.backfill_detection(spark, small_data_dir, out, batches=1), outcomes
    )
