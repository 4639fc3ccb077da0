"""Tests that chunked operators produce the same results as a single pass over each group."""

import itertools
import random

import pytest

from tapwatch.operators.forensics import find_ssh_bursts
from tapwatch.operators.incidents import verdict_incidents
from tapwatch.operators.ordered import (
    assign_balanced_chunks,
    expand_range,
    merge_spans,
    with_running_aggregates,
)
from tapwatch.operators.relational import create_local_df
from tapwatch.operators.traffic import traffic_spikes
from tapwatch.plans.sql import load_statement
from tests.builders import START, at, packet, packets
from tests.compare import assert_same_rows, run_sql, values


def test_expand_range_emits_all_values_and_drops_empty_ranges(spark):
    df = create_local_df(
        spark,
        [(1, -5, 30_000), (2, 7, 7), (3, 8, 7), (4, None, 9)],
        dict.fromkeys("kab", "bigint"),
    )
    expected = [(1, n) for n in range(-5, 30_001, 3)] + [(2, 7)]
    assert values(expand_range(df, "n", "a", "b", 3), "k", "n") == expected


@pytest.mark.parametrize("chunking", ["natural", "balanced"])
def test_running_aggregates_accumulate_across_chunks(spark, chunking):
    choice = random.Random(1).choice
    rows = [
        (choice(["hot", "hot", "cold", None]), i, choice([None, -4, 1, 9, i]))
        for i in range(-300, 700)
    ]
    df = create_local_df(
        spark, rows, {"key": "string", "place": "bigint", "amount": "bigint"}
    )
    if chunking == "natural":
        chunked_df = df.selectExpr("*", "floor(place / 7) AS chunk")
    else:
        chunked_df = assign_balanced_chunks(df, ["place"], 9)
    actual = with_running_aggregates(
        chunked_df,
        ["key"],
        "chunk",
        ["place"],
        total=("sum", "amount"),
        peak=("max", "amount"),
    )
    reference_sql = """SELECT *, (sum(amount) OVER w)::BIGINT AS total, max(amount) OVER w AS peak
        FROM amounts WINDOW w AS (PARTITION BY key ORDER BY place)"""
    assert_same_rows(actual.drop("chunk"), run_sql(reference_sql, amounts=df))


@pytest.mark.parametrize("gap", [0, 1, 3])
def test_spans_merge_across_chunks(spark, gap):
    rng = random.Random(gap)
    spans = [
        ("sparse", start, start + rng.choice([0, 0, 1, 2]))
        for start in rng.choices(range(-20_000, 20_000), k=9_000)
    ]
    spans += [("unbroken", start, start + 1) for start in range(0, 30_000, 1 + gap)]
    spans += [
        ("nested", 0, 25_000),
        ("nested", 13_000, 13_001),
        ("nested", 25_000 + gap, 26_000),
        (None, 5, 5),
        (None, 5, 5),
    ]

    expected = []
    for key, group in itertools.groupby(
        sorted(spans, key=lambda span: (str(span[0]), span[1])), lambda span: span[0]
    ):
        merged = []
        for _, start, end in group:
            if merged and start - merged[-1][1] <= gap:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end), merged[-1][2] + 1)
            else:
                merged.append((start, end, 1))
        expected += [
            {"key": key, "first_ts": at(start), "last_ts": at(end), "n": n}
            for start, end, n in merged
        ]

    schema = {
        "key": "string",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "n": "bigint",
    }
    df = create_local_df(
        spark, [(key, at(start), at(end), 1) for key, start, end in spans], schema
    )
    assert_same_rows(merge_spans(df, ["key"], gap * 10**6, n="sum"), expected)


def test_spike_lookback_includes_previous_chunk(spark):
    boundary = -int(START.timestamp()) % (4_096 * 30)
    rows = [
        packet(boundary + 30 * window)
        for window in range(-15, 15)
        for _ in range(1 + window % 7 * (window % 5))
    ]
    df = packets(spark, rows)
    assert_same_rows(
        traffic_spikes(df), run_sql(load_statement("traffic_spikes"), packets=df)
    )


def test_gap_of_exactly_thirty_seconds_ends_ssh_burst(spark):
    times = [0, 1, 2, 31.999999, 32, 62, 62, 63, 64, 65, 200]
    rows = [
        packet(time, protocol="SSH", dst_port=22, src_port=1000 + i)
        for i, time in enumerate(times)
    ]
    bursts_df = find_ssh_bursts(packets(spark, [*rows, rows[0]]))
    assert values(bursts_df, "first_ts", "last_ts", "connections", "packet_count") == [
        (at(0), at(32), 5, 6),
        (at(62), at(65), 5, 5),
    ]


def test_incident_stays_open_until_normal_verdict_regardless_of_gap(spark):
    scores = [0.1, 0.9, 0.5, 0.7, 0.2, 0.5, 0.3, 0.6, 0.5]
    verdicts = [
        "normal" if score < 0.5 else "attack" if score > 0.5 else "equivocal"
        for score in scores
    ]
    schema = {
        "capture_id": "bigint",
        "window_start": "timestamp",
        "verdict": "string",
        "binary_prediction": "double",
    }
    times = [at(60_000 * i) for i in range(len(scores))]
    incidents_df = verdict_incidents(
        create_local_df(
            spark, zip(itertools.repeat(1), times, verdicts, scores), schema
        )
    )
    assert set(
        values(incidents_df, "opened_at", "closed_at", "attack_windows", "peak_score")
    ) == {
        (times[1], times[4], 2, 0.9),
        (times[7], None, 1, 0.6),
    }
