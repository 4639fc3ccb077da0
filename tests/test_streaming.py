"""Streams give the batch result whatever the arrival order, even when a finished batch is replayed."""

import random
from dataclasses import replace
from functools import partial
from inspect import signature
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapwatch import schemas
from tapwatch.operators.alerts import MESSAGE_COLUMNS
from tapwatch.operators.scaling import Bounds
from tapwatch.operators.scoring import Detector
from tapwatch.plans.detection import load_archive_detector
from tapwatch.plans.sql import load_statement
from tapwatch.sources.archive import Archive
from tapwatch.sources.gelf import LiveAlertLog
from tapwatch.sources.journal import Journal
from tapwatch.sources.models import DenseNetwork, Layer
from tapwatch.streaming import SQL_FOLDER, hosts, ingest, uploads, windows
from tapwatch.streaming.feed import Feed
from tests.builders import (
    START_MICROS,
    A,
    B,
    at,
    packet,
    packets,
    pcap,
    random_packets,
    tcp_frame,
    with_timestamps,
    write_uploads,
)
from tests.compare import assert_same_rows, counted_rows, run_sql, values


class FailingFeed(Feed):
    """Fails once a batch has written everything, before Spark can record it as done."""

    def start(self, stream, handle, mode="append"):
        def handle_and_fail(rows, number):
            handle(rows, number)
            raise RuntimeError("staged failure")

        return super().start(stream, handle_and_fail, mode)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "source").mkdir()
    return Feed(*(str(tmp_path / name) for name in ("source", "checkpoint", "out")))


@pytest.fixture(scope="module")
def detector(spark, small_data_dir):
    return load_archive_detector(Archive(spark, small_data_dir))


@pytest.fixture(scope="module")
def traffic(small_data_dir):
    recorded = pq.read_table(f"{small_data_dir}/packets.parquet").to_pylist()
    return recorded + [
        row | {"capture_id": row["capture_id"] - 10}
        for row in random_packets(seed=6, count=500, seconds=1500)
    ]


def write_source_file(spark, feed, rows):
    folder = Path(feed.source)
    pq.write_table(
        packets(spark, rows).toArrow(),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def run(start, feed, replayed=False):
    if replayed:
        with pytest.raises(StreamingQueryException, match="staged failure"):
            start(FailingFeed(**vars(feed))).awaitTermination()
    start(feed).awaitTermination()


def run_out_of_order_batches(spark, start, feed, rows):
    rows = random.Random(1).sample(rows, len(rows))
    for part, replayed in ((rows[:400], False), (rows[400:], True)):
        write_source_file(spark, feed, part)
        run(start, feed, replayed)


def stored(spark, feed, name):
    return Journal(spark, feed.out, name).read()


@pytest.fixture
def expected(spark, small_data_dir, traffic):
    return lambda name: run_sql(
        load_statement(name, SQL_FOLDER),
        small_data_dir,
        packets=packets(spark, traffic),
    )


def test_window_features(spark, feed, traffic, expected):
    run_out_of_order_batches(
        spark, partial(windows.start_window_features, spark), feed, traffic
    )
    assert_same_rows(stored(spark, feed, "features"), expected("occupied_windows"))


def test_incidents(spark, feed, traffic, expected, detector):
    run_out_of_order_batches(
        spark, partial(windows.start_incidents, spark, detector=detector), feed, traffic
    )
    assert expected("verdict_incidents").num_rows
    assert_same_rows(stored(spark, feed, "incidents"), expected("verdict_incidents"))


def test_packet_cleaning(spark, feed, traffic, expected):
    run_out_of_order_batches(
        spark, partial(ingest.start_packet_cleaning, spark), feed, traffic
    )
    assert_same_rows(
        ingest.lateness_report(spark, feed.out), expected("lateness_report")
    )


def test_packet_cleaning_reads_and_shuffles_a_batch_once(spark, feed):
    start = partial(ingest.start_packet_cleaning, spark)
    count = 20_000
    # The remembered frames are too many to broadcast, but the few that come again are not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        for first in (0, count - 10):
            write_source_file(
                spark,
                feed,
                [
                    packet(number / 10, frame_no=number)
                    for number in range(first, first + count)
                ],
            )
            with counted_rows(spark) as counts:
                run(start, feed)
            assert (
                count <= counts["read"] < 1.2 * count
                and counts["shuffled"] < 1.2 * count
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert values(stored(spark, feed, "on_time_packets"), "frame_no") == list(
        range(2 * count - 10)
    )


def test_copies_are_caught_across_batches_days_and_blocks_of_numbers(
    spark, feed, no_broadcasts
):
    daily = [packet(86_400 * day, None, None, frame_no=254 + day) for day in range(5)]
    overdue = packet(0, frame_no=-1, received_at=at(151))
    unnumbered = packet(0) | {"frame_no": None}
    resent = [row | {"received_at": at(10**7)} for row in (*daily, overdue)]
    for rows in (
        [],
        [*daily[1::2], overdue, overdue, unnumbered],
        [],
        [*resent, daily[2], unnumbered],
    ):
        write_source_file(spark, feed, rows)
        run(partial(ingest.start_packet_cleaning, spark), feed)
    assert values(stored(spark, feed, "on_time_packets"), "frame_no") == [
        None,
        None,
        255,
        256,
        257,
    ]
    assert values(stored(spark, feed, "late_packets"), "frame_no", "received_at") == [
        (-1, at(151)),
        (254, at(10**7)),
        (258, at(10**7)),
    ]
    assert values(stored(spark, feed, "seen_frames"), "frame_no") == [
        None,
        None,
        -1,
        *range(254, 259),
    ]


def test_pair_inventory(spark, feed, traffic, expected, small_data_dir):
    start = partial(
        hosts.start_pair_inventory,
        spark,
        captures=Archive(spark, small_data_dir).captures,
    )
    run_out_of_order_batches(spark, start, feed, traffic)
    assert_same_rows(stored(spark, feed, "pair_inventory"), expected("pair_inventory"))


def test_scan_watch(spark, feed, traffic, expected):
    run_out_of_order_batches(
        spark, partial(hosts.start_scan_watch, spark), feed, traffic
    )
    assert expected("slow_scans").num_rows
    assert_same_rows(stored(spark, feed, "slow_scans"), expected("slow_scans"))


def test_conversations(spark, feed, traffic, expected):
    run_out_of_order_batches(
        spark, partial(hosts.start_conversations, spark), feed, traffic
    )
    assert_same_rows(stored(spark, feed, "conversations"), expected("conversations"))


def test_a_scan_is_reported_in_the_batch_that_reaches_the_limit(spark, feed):
    steps = [
        ({1: 100, 2: 5_000}, []),
        ({2: 6_000, 3: 9_000}, [(3, at(9_000))]),
        ({3: 7}, [(3, at(5_000))]),
    ]
    for ports, report in steps:
        write_source_file(
            spark,
            feed,
            [packet(seconds, dst_port=port) for port, seconds in ports.items()],
        )
        run(partial(hosts.start_scan_watch, spark, min_ports=3), feed)
        assert (
            values(stored(spark, feed, "slow_scans"), "dst_ports", "crossed_at")
            == report
        )


def test_a_late_packet_joins_two_conversations_across_midnight(spark, feed):
    steps = [
        ([packet(-30), packet(30)], [(at(-30), at(-30), 1, 1), (at(30), at(30), 1, 1)]),
        ([packet(0, None, None)], [(at(-30), at(-30), 1, 1), (at(30), at(30), 1, 1)]),
        ([packet(0, B, A)], [(at(-30), at(30), 3, 2)]),
    ]
    for rows, conversations in steps:
        write_source_file(spark, feed, rows)
        run(partial(hosts.start_conversations, spark), feed)
        assert (
            values(
                stored(spark, feed, "conversations"),
                "first_ts",
                "last_ts",
                "packet_count",
                "packets_from_a",
            )
            == conversations
        )


def test_late_packets_split_join_and_withdraw_incidents(spark, feed, detector):
    # A made-up model whose attack score is the share of small packets.
    inputs = ("small_packet_ratio",)
    share = DenseNetwork(
        "binary", inputs, (Layer("linear", np.ones((1, 1)), np.zeros(1)),)
    )
    flat = DenseNetwork(
        "multiclass", inputs, (Layer("softmax", np.zeros((1, 7)), np.zeros(7)),)
    )
    start = partial(
        windows.start_incidents,
        spark,
        detector=Detector(
            flat, share, detector.classes, Bounds(inputs, (0.0,), (1.0,))
        ),
    )

    def days(length, *numbers):
        return [packet(86_400 * day, length=length) for day in numbers]

    steps = [
        (
            days(60, 0, 1, 3, 4, 5, 7, 9) + days(900, 2, 6),
            [(1, 2, 1), (3, 6, 3), (7, None, 1)],
        ),
        (days(900, 4, 4) + days(60, 6), [(1, 2, 1), (3, 4, 1), (5, None, 2)]),
        (days(900, 1) + days(60, 10), [(3, 4, 1), (5, None, 3)]),
    ]
    for rows, cases in steps:
        write_source_file(spark, feed, rows)
        run(start, feed)
        found = values(
            stored(spark, feed, "incidents"), "opened_at", "closed_at", "attack_windows"
        )
        assert found == [
            (at(86_400 * opened), closed and at(86_400 * closed), n)
            for opened, closed, n in cases
        ]


@pytest.fixture(scope="module")
def share_detector(detector):
    """A made-up model whose attack score is one minus the share of small packets."""
    inputs = ("small_packet_ratio",)
    share = DenseNetwork(
        "binary", inputs, (Layer("linear", -np.ones((1, 1)), np.ones(1)),)
    )
    flat = DenseNetwork(
        "multiclass", inputs, (Layer("softmax", np.zeros((1, 7)), np.zeros(7)),)
    )
    return Detector(flat, share, detector.classes, Bounds(inputs, (0.0,), (1.0,)))


def test_the_first_incidents_need_no_verdict_read_back(spark, feed, share_detector):
    write_source_file(
        spark, feed, [packet(30 * window, length=900) for window in range(100)]
    )
    with counted_rows(spark) as for_features:
        run(
            partial(windows.start_window_features, spark),
            Feed(feed.source, f"{feed.checkpoint}2", f"{feed.out}2"),
        )
    with counted_rows(spark) as for_incidents:
        run(partial(windows.start_incidents, spark, detector=share_detector), feed)
    assert for_incidents["read"] == for_features["read"]
    assert values(stored(spark, feed, "incidents"), "opened_at", "attack_windows") == [
        (at(30), 98)
    ]


def test_a_long_case_counts_each_window_once_despite_copies_and_missing_values(
    spark, feed, share_detector
):
    attack = [packet(30 * window, None, None, length=900) for window in range(40)]
    timeless = packet(0) | {"ts": None}
    lone = packet(0, capture_id=2)
    steps = [
        ([*attack, packet(1_200), packet(30_000), timeless, lone], [(30, 1_200, 39)]),
        ([], [(30, 1_200, 39)]),
        ([attack[5], attack[5], timeless, lone], [(30, 1_200, 39)]),
        ([packet(300), packet(300)], [(30, 300, 9), (330, 1_200, 29)]),
    ]
    for rows, cases in steps:
        write_source_file(spark, feed, rows)
        run(partial(windows.start_incidents, spark, detector=share_detector), feed)
        found = values(
            stored(spark, feed, "incidents"), "opened_at", "closed_at", "attack_windows"
        )
        assert found == [
            (at(opened), at(closed), count) for opened, closed, count in cases
        ]


def test_deadline_alerts_go_out_once_and_ignore_late_packets(
    spark, feed, traffic, expected, detector
):
    start = partial(windows.start_deadline_alerts, spark, detector=detector)
    rows = sorted(traffic, key=lambda row: row["received_at"])
    write_source_file(spark, feed, [*rows[:2_500], packet(10**8, received_at=at(0))])
    run(start, feed, replayed=True)
    early = values(
        LiveAlertLog(spark, feed.out).current(),
        "window_start",
        "alert_id",
        "short_message",
    )
    newest = max(row["ts"] for row in rows[:2_500])
    due = [
        row
        for row in expected("punctual_outcomes").to_pylist()
        if (newest - row["window_start"]).total_seconds() > 210
    ]
    assert len(early) >= len(due) > 0 and (newest - early[-1][0]).total_seconds() >= 150

    write_source_file(spark, feed, rows[2_500:])
    windows.write_heartbeat(spark, feed.source, at(10**8))
    run(start, feed)
    final = LiveAlertLog(spark, feed.out).current()
    assert set(early) < set(values(final, "window_start", "alert_id", "short_message"))
    assert_same_rows(
        final.select(*schemas.WINDOW_KEY, "send_order", "outcome"),
        expected("punctual_outcomes"),
    )


def test_a_fast_sensor_gets_its_alerts_and_late_packets_are_set_aside(
    spark, feed, detector
):
    twins = [
        packet(time + ahead, capture_id=capture, received_at=at(time + 1))
        for capture, ahead in ((1, 0), (2, 40))
        for time in range(0, 180, 30)
    ]
    write_source_file(spark, feed, [*twins, packet(-600, received_at=at(100))])
    windows.write_heartbeat(spark, feed.source, at(1_000))
    run(partial(windows.start_deadline_alerts, spark, detector=detector), feed)
    assert (
        values(LiveAlertLog(spark, feed.out).current(), "capture_id")
        == [1] * 12 + [2] * 12
    )
    assert values(stored(spark, feed, "late_packets"), "ts") == [at(-600)]


def upload(file_id, file_no, uploaded, content, capture_id=1):
    ids = {"file_id": file_id, "capture_id": capture_id, "file_no": file_no}
    return ids | {"uploaded_at": at(uploaded), "content": content}


def test_alerts_from_files_are_revised_and_withdrawn_with_their_uploads(
    spark, feed, detector
):
    def traffic(*seconds, ports=(80,)):
        return pcap(
            [
                (START_MICROS + time * 10**6, tcp_frame(1, port, flags=2))
                for time in seconds
                for port in ports
            ]
        )

    start = partial(uploads.start_file_alerts, spark, detector=detector)
    log = partial(LiveAlertLog, spark, feed.out)
    first_files = [
        upload(1, 1, 0, traffic(0, 40)),
        upload(2, 2, 0, traffic(45, 100, 130)),
    ]
    steps = [
        (first_files, {30: 2, 60: 0, 90: 1}, [30, 60, 90], []),
        (
            [upload(3, 3, 0, traffic(160)), upload(4, 1, -1, b"")],
            {30: 2, 60: 0, 90: 1, 120: 1},
            [120],
            [],
        ),
        (
            [upload(5, 2, 9, traffic(45, 95, ports=range(300))), upload(6, 3, 9, b"")],
            {30: 301, 60: 0},
            [30],
            [90, 120],
        ),
    ]
    for revision, (files, counts, sent, withdrawn) in enumerate(steps, 1):
        write_uploads(Path(feed.source), files)
        run(start, feed, replayed=revision == 3)
        assert values(
            stored(spark, feed, "predictions"), "window_start", "packet_count"
        ) == [(at(time), count) for time, count in counts.items()]
        assert values(
            log().read([revision]), "withdrawn", "window_start", "send_order"
        ) == [
            (flag, at(time), order)
            for flag, some in enumerate((sent, withdrawn))
            for time in some
            for order in (1, 2)
        ]
    assert values(log().current(), "window_start") == [at(30), at(30), at(60), at(60)]
    assert values(
        stored(spark, feed, "replaced_uploads"), "file_id", "replaced_by"
    ) == [(2, 5), (3, 6), (4, 1)]


def test_uploads_replace_earlier_ones_in_any_order_even_when_empty(spark, feed):
    frames = with_timestamps(
        [tcp_frame(1, 2), tcp_frame(1, 22, b"SSH-2.0"), tcp_frame(1, 2)], 86_400
    )
    steps = [
        (
            [
                upload(1, 1, 0, pcap(frames)),
                upload(2, 2, 50, pcap(frames[:2])),
                upload(3, 3, 0, pcap(frames)),
            ],
            False,
        ),
        ([upload(4, 1, 10, pcap(frames)[:-1]), upload(5, 2, 20, pcap(frames))], True),
        (
            [
                upload(6, 3, 0, b""),
                upload(7, 4, 0, pcap(frames[2:])),
                upload(8, 4, 1, pcap(frames[:1])),
            ],
            False,
        ),
    ]
    for files, replayed in steps:
        write_uploads(Path(feed.source), files)
        run(
            partial(uploads.start_capture_files, spark),
            replace(feed, files_per_batch=1 if files is steps[2][0] else None),
            replayed,
        )
    store = uploads.UploadStore(spark, feed.out)
    summary = values(
        store.summary(),
        "file_no",
        "file_id",
        "packet_count",
        "protocol_count",
        "last_ts",
    )
    assert summary == [
        (1, 4, 2, 2, at(86_400)),
        (2, 2, 2, 2, at(86_400)),
        (3, 6, 0, 0, None),
        (4, 8, 1, 1, at(0)),
    ]
    assert values(store.packets(), "file_id") == [2, 2, 4, 4, 8]
    assert values(stored(spark, feed, "rejected_files"), "file_id", "reason") == [
        (4, "damaged"),
        (6, "empty"),
    ]


@pytest.mark.parametrize(
    "start",
    [
        windows.start_window_features,
        windows.start_alerts,
        windows.start_incidents,
        windows.start_deadline_alerts,
        ingest.start_packet_cleaning,
        hosts.start_scan_watch,
        hosts.start_pair_inventory,
        hosts.start_conversations,
        uploads.start_capture_files,
        uploads.start_file_alerts,
    ],
)
def test_one_more_packet_costs_a_small_part_of_the_history(
    spark, feed, detector, small_data_dir, start
):
    """The history has 20,000 host pairs in one capture and day. At most a few Parquet pages of it may be read."""
    given = {"detector": detector, "captures": Archive(spark, small_data_dir).captures}
    start = partial(
        start,
        spark,
        **{
            name: value
            for name, value in given.items()
            if name in signature(start).parameters
        },
    )

    def deliver(numbers):
        if start.func.__module__ == uploads.__name__:
            parts = batched(
                ((START_MICROS + n * 10**5, tcp_frame(1, n)) for n in numbers), 500
            )
            write_uploads(
                Path(feed.source),
                [upload(part[0][0], part[0][0], 0, pcap(part)) for part in parts],
            )
        else:
            write_source_file(
                spark,
                feed,
                [packet(n / 10, f"172.20.1.{n}", dst_port=n) for n in numbers],
            )
        with counted_rows(spark) as counts:
            run(start, feed)
        return counts

    history = deliver(range(20_000))
    one_more = deliver([20_000])
    assert (
        history["read"] >= 20_000
        and one_more["read"] < 4_000
        and one_more["written"] < 30
    )


def test_an_output_folder_is_not_reused_with_a_new_checkpoint(spark, feed, tmp_path):
    write_source_file(spark, feed, [packet(0)])
    run(partial(ingest.start_packet_cleaning, spark), feed)
    with pytest.raises(ValueError, match="new output folder"):
        ingest.start_packet_cleaning(
            spark, replace(feed, checkpoint=str(tmp_path / "other"))
        )


def test_quiet_pairs_are_tracked_without_python_and_stored_once(spark, feed):
    quiet = [packet(5, f"10.0.0.{number}") for number in range(200)]
    for rows in (quiet, [*quiet, packet(1, "10.0.0.7", dst_port=22)]):
        write_source_file(spark, feed, rows)
        query = hosts.start_scan_watch(spark, feed, min_ports=2)
        query.awaitTermination()
        assert not query.lastProgress[
            "stateOperators"
        ] and "Pandas" not in query._jsq.explainInternal(False)
    assert stored(spark, feed, "first_probes").count() == 201
    assert values(
        stored(spark, feed, "slow_scans"), "src_addr", "first_ts", "crossed_at"
    ) == [("10.0.0.7", at(1), at(5))]


def test_many_small_uploads_share_their_packet_files(spark, feed, detector):
    files = [
        upload(n, n, 0, pcap([(START_MICROS + n * 10**6, tcp_frame(1, 80))]))
        for n in range(91)
    ]
    write_uploads(Path(feed.source), files)
    run(partial(uploads.start_file_alerts, spark, detector=detector), feed)
    assert len(list(Path(feed.out, "file_packets").rglob("*.parquet"))) == 1
    assert values(
        stored(spark, feed, "predictions"), "window_start", "packet_count"
    ) == [(at(30), 30), (at(60), 30)]


def test_a_replaced_upload_leaves_no_packet_in_a_shared_file(spark, feed):
    content = pcap(with_timestamps([tcp_frame(1, 2)]))
    steps = [
        ([upload(number, number, 0, content) for number in (1, 2, 3)], [1, 2, 3]),
        ([upload(4, 2, 9, content)], [1, 3, 4]),
        ([upload(5, 2, 10, b"")], [1, 3]),
    ]
    for batch, (files, held) in enumerate(steps, 1):
        write_uploads(Path(feed.source), files)
        run(partial(uploads.start_capture_files, spark), feed)
        on_disk = spark.read.parquet(f"{feed.out}/file_packets")
        assert values(on_disk.where("record_no IS NOT NULL"), "file_id") == held
        assert len(on_disk.inputFiles()) == batch


def test_uploads_do_not_cost_a_task_each(spark, feed):
    content = pcap(with_timestamps([tcp_frame(1, 2)]))
    count = 100 * spark.sparkContext.defaultParallelism
    write_uploads(
        Path(feed.source),
        [upload(number, number, 0, content) for number in range(count)],
    )
    settings = spark.conf.getAll
    with counted_rows(spark) as counts:
        query = uploads.start_capture_files(spark, feed)
        assert spark.streams.get(query.id)
        query.awaitTermination()
    assert counts["tasks"] < count and spark.conf.getAll == settings
    assert values(uploads.UploadStore(spark, feed.out).packets(), "file_id") == list(
        range(count)
    )
