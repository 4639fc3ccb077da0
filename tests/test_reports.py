"""Tests for reports, using small synthetic datasets and hand-computed expected values."""

import math

import pytest

from tapwatch import schemas
from tapwatch.operators import evaluation, forensics, incidents, profiling
from tapwatch.operators.encoding import parse_protocol_lists
from tapwatch.operators.relational import create_local_df
from tapwatch.operators.scaling import Bounds
from tapwatch.plans import detection, traffic, triage
from tapwatch.plans.sql import load_statement
from tapwatch.settings import BENIGN_LABEL
from tests.builders import EXTERNAL_ADDR, A, B, C, D, at, packet, packets, table
from tests.compare import assert_same_rows, run_sql, values

LABELS = ["Hydra", BENIGN_LABEL, "Docker"]
SCORED_SCHEMA = {
    "capture_id": "bigint",
    "window_start": "timestamp",
    "label": "string",
    "predicted_class_1": "string",
    "max_pred_val": "double",
    "binary_prediction": "double",
    "verdict": "string",
    "all_packets_count": "bigint",
    "predicted_class_2": "string",
    "second_pred_val": "double",
    "top_5_internal_protocols": "array<string>",
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (1, at(0), "Hydra", "Hydra", 1.0, 0.75, "attack", 8),
        (1, at(30), "Hydra", "Hydra", 0.5, 0.5, "equivocal", 2),
        (1, at(60), BENIGN_LABEL, BENIGN_LABEL, 0.5, 0.5, "equivocal", 1),
        (1, at(90), BENIGN_LABEL, "Hydra", 0.75, 0.25, "normal", 1),
        (2, at(0), None, BENIGN_LABEL, 1.0, 1.0, "attack", 1),
        (3, at(30), "hydra", BENIGN_LABEL, 0.5, 0.0, "normal", 1),
    ]
    return table(spark, SCORED_SCHEMA, [dict(zip(SCORED_SCHEMA, row)) for row in rows])


@pytest.fixture(scope="module")
def sensors(spark):
    """Return capture metadata in which capture 2 has a null sensor and capture 3 is missing."""
    return table(
        spark,
        schemas.CAPTURE_SCHEMA,
        [{"capture_id": 1, "sensor": "core"}, {"capture_id": 2}],
    )


@pytest.fixture(scope="module")
def runs(spark):
    """Return attack runs that end on a window boundary (1), lie outside the capture (2) or end before starting (3)."""
    spans = [(1, 10, 60), (2, 500, 600), (3, 100, 95)]
    rows = [
        {"run_id": run_id, "started_at": at(start), "ended_at": at(end)}
        for run_id, start, end in spans
    ]
    return table(
        spark,
        schemas.ATTACK_RUN_SCHEMA,
        [row | {"capture_id": 1, "label": "Hydra"} for row in rows],
    )


def stored(spark, **columns):
    rows = [
        dict(zip(columns, row), row_id=row_id)
        for row_id, row in enumerate(zip(*columns.values()))
    ]
    return parse_protocol_lists(table(spark, schemas.BASELINE_SCHEMA, rows))


def all_values(df):
    return values(df, *df.columns)


def test_confusion_matrix_counts_only_exact_label_matches(scored):
    matrix_df = evaluation.confusion_matrix(scored, LABELS)
    assert all_values(
        matrix_df.filter("window_count > 0 OR label = predicted_class_1")
    ) == [
        ("Docker", "Docker", 0, None, None),
        ("Hydra", "Hydra", 2, 1.0, 2 / 3),
        (BENIGN_LABEL, "Hydra", 1, 0.5, 1 / 3),
        (BENIGN_LABEL, BENIGN_LABEL, 1, 0.5, 1.0),
    ]


def test_score_equal_to_threshold_does_not_trigger_alarm(scored):
    assert all_values(
        evaluation.threshold_sweep(scored, LABELS).filter(
            "threshold_percent IN (24, 49, 50, 75)"
        )
    ) == [
        (24, 2, 2, 0, 0, 1.0, 1.0, 0.5),
        (49, 2, 1, 0, 1, 1.0, 0.5, 2 / 3),
        (50, 1, 0, 1, 2, 0.5, 0.0, 1.0),
        (75, 0, 0, 2, 2, 0.0, 0.0, None),
    ]


def test_auc_counts_ties_as_half(scored):
    assert all_values(evaluation.attack_score_auc(scored)) == [
        ("Hydra", 2, 2, 3.5 / 4),
        ("hydra", 1, 2, 0.0),
    ]


def test_label_summary_groups_unlabelled_windows_separately(scored):
    summary_df = evaluation.summarise_by_label(scored, LABELS).filter(
        f"predicted_class_1 = '{BENIGN_LABEL}'"
    )
    actual = values(summary_df, "label", "is_known", "label_share")
    assert actual == [
        (BENIGN_LABEL, True, 0.5),
        ("hydra", False, 1.0),
        (None, False, 1.0),
    ]


def test_attack_run_end_time_is_exclusive(scored, runs):
    actual = all_values(evaluation.evaluate_run_detection(scored, runs))
    assert actual == [(1, 1, "Hydra", 2, 2, 2, 20.0), (2, 1, "Hydra", 0, 0, 0, None)]


def test_false_alarm_rates_group_null_sensors_with_unmatched_captures(
    scored, runs, sensors
):
    actual = all_values(evaluation.false_alarm_rates(scored, runs, sensors))
    assert actual == [("core", 2, 1, 0, 0.5), (None, 2, 0, 1, 0.5)]


def test_comparison_reports_attacks_missed_by_always_normal_variant(scored):
    variant_df = scored.selectExpr(
        *schemas.WINDOW_KEY,
        "'Hydra' predicted_class_1",
        "'normal' verdict",
        "0D binary_prediction",
    )
    assert all_values(evaluation.compare_predictions(scored, variant_df))[0] == (
        1,
        4,
        1,
        3,
        1,
        0.5,
        0.0,
    )


def test_benign_window_ends_incident(scored):
    assert all_values(incidents.merge_incidents(scored)) == [
        (1, at(0), at(60), "Hydra", 2, 1, 1.0, 10),
        (1, at(90), at(120), "Hydra", 1, 0, 0.75, 1),
    ]


def test_top_talkers_breaks_ties_by_address(spark, scored):
    pairs = [(D, A)] * 4 + [(B, A), (A, C), (A, B), (None, A)]
    df = packets(spark, [*(packet(29, *pair) for pair in pairs), packet(60)])
    actual = values(
        incidents.top_talkers(scored, df),
        "talker_rank",
        "src_addr",
        "dst_addr",
        "packet_share",
    )
    assert actual == [(1, D, A, 0.5), (2, A, B, 0.125), (3, A, C, 0.125)]


def test_top_talkers_filters_packets_with_shuffled_hash_semi_join(
    spark, scored, no_broadcasts
):
    actual = incidents.top_talkers(
        scored,
        packets(spark, [packet(29, D, A), packet(29, D, A), packet(29), packet(60)]),
    )
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert [
        "ShuffledHashJoin" in line for line in plan.splitlines() if "LeftSemi" in line
    ] == [True]
    assert values(actual, "talker_rank", "src_addr", "dst_addr", "packet_count") == [
        (1, D, A, 2),
        (2, A, B, 1),
    ]


def test_alert_rollup_groups_captures_without_sensor(scored, sensors):
    actual = all_values(
        incidents.alert_rollup(scored, sensors).filter("sensor IS NULL")
    )
    assert actual == [(None, at(0), BENIGN_LABEL, 2, 2, 1, 0, 1, 0.75, at(30))]


def test_model_disagreements_exclude_equivocal_verdicts(scored):
    actual = values(
        incidents.find_model_disagreements(scored), *schemas.WINDOW_KEY, "disagreement"
    )
    assert actual == [(1, at(90), "unconfirmed_threat"), (2, at(0), "unknown_threat")]


def test_reports_can_use_stored_scores(spark, small_data_dir, out):
    detection.store_scored_features(spark, small_data_dir, out)
    actual = triage.model_disagreements(spark, "a folder without packets", scored=out)
    assert_same_rows(
        actual, run_sql(load_statement("model_disagreements"), small_data_dir)
    )


def test_ratio_with_zero_denominator_must_be_zero(spark):
    df = stored(
        spark,
        arp_count=[1.0, 1.0, 1.0],
        all_packets_count=[4.0, 4.0, 0.0],
        arp_packet_ratio=[0.25, 0.3, 1.0],
    )
    actual = all_values(profiling.find_inconsistent_features(df))
    assert actual == [
        (1, "arp_packet_ratio", 0.3, 0.25),
        (2, "arp_packet_ratio", 1.0, 0.0),
    ]


def test_feature_profiles_treat_null_and_nan_as_zero(spark):
    df = stored(spark, label=[None] * 4, arp_count=[None, math.nan, 3.0, 9.0])
    actual = all_values(
        profiling.feature_profiles(df, ["label"]).filter("feature = 'arp_count'")
    )
    assert actual == [(None, "arp_count", 4, 2, 0.0, 9.0, 3.0, 1.5)]


def test_feature_drift_reports_kolmogorov_smirnov_distance(spark):
    drift_df = profiling.feature_drift(
        stored(spark, arp_count=[1.0, 2.0, 3.0, 4.0]),
        stored(spark, arp_count=[3.0, 9.0]),
    )
    assert all_values(drift_df.filter("ks_distance > 0")) == [
        ("arp_count", 2.5, 6.0, 0.5)
    ]


def test_correlation_is_defined_only_for_non_constant_features(spark):
    actual = profiling.feature_correlations(
        stored(spark, arp_count=[1.0, 2.0, 3.0], ssh_count=[1.0, 3.0, 2.0])
    )
    assert all_values(actual.filter("correlation IS NOT NULL")) == [
        ("arp_count", "ssh_count", pytest.approx(0.5))
    ]


def test_value_equal_to_bound_is_in_range(spark):
    windows_df = stored(spark, arp_count=[2.0, 5.0, 7.0, None]).selectExpr(
        "1L AS capture_id", "*"
    )
    actual = profiling.capture_bounds(
        windows_df, Bounds(("arp_count",), (2.0,), (5.0,))
    )
    assert all_values(actual) == [(1, "arp_count", 0.0, 7.0, 1, 1)]


def test_vocabulary_drift_and_manifest_coverage_report_indicator_presence(spark):
    schema = {
        "model_name": "string",
        "input_no": "int",
        "feature": "string",
        "kind": "string",
    }
    inputs_df = create_local_df(
        spark,
        [("m", 1, "protocol_1_A", "indicator"), ("m", 2, "protocol_1_Z", "indicator")],
        schema,
    )
    datasets = stored(spark, top_5_protocols=["A", "B"]), stored(
        spark, top_5_protocols=["B", "C"]
    )
    drift_df = profiling.vocabulary_drift(inputs_df, *datasets).filter(
        "startswith(indicator, 'protocol_1')"
    )
    assert values(drift_df, "right(indicator, 1)", "status") == [
        ("A", "gone"),
        ("B", "both"),
        ("C", "new"),
        ("Z", "never"),
    ]
    assert values(
        profiling.manifest_coverage(inputs_df, *datasets), "input_no", "always_zero"
    ) == [(1, False), (2, True)]


def test_http_response_matches_latest_request_on_same_connection(spark):
    response_fields = {"src": B, "dst": A, "src_port": 80, "http_status": 200}
    rows = [
        packet(1, http_method="GET"),
        packet(2, http_method="PUT"),
        *(
            packet(time, dst_port=port, **response_fields)
            for time, port in ((0, 40000), (2, 40000), (3, 40001))
        ),
    ]
    actual = values(
        forensics.match_http_exchanges(packets(spark, rows)),
        "frame_no",
        "http_method",
        "delay_micros",
    )
    assert actual == [(3, None, None), (4, "PUT", 0), (5, None, None)]


def test_host_sweep_counts_other_subnet_hosts_and_replies_in_same_window(spark):
    rows = [
        *(packet(0, A, target) for target in (A, B, B, C, D, EXTERNAL_ADDR)),
        packet(29, B, A),
        packet(30, C, A),
    ]
    assert all_values(
        forensics.find_host_sweeps(packets(spark, rows), min_targets=3)
    ) == [(1, at(0), A, 3, 2)]


def test_port_scan_ranking_excludes_edge_windows(spark):
    ports_by_time = {0: range(9), 30: [1, 2], 90: [1, None], 120: [1]}
    df = packets(
        spark,
        [
            packet(time, dst_port=port)
            for time, ports in ports_by_time.items()
            for port in ports
        ],
    )
    actual = values(
        forensics.rank_port_scan_windows(df),
        "scan_rank",
        "window_start",
        "all_dst_ports_count",
    )
    assert actual == [(1, at(30), 2), (2, at(90), 2), (3, at(60), 0)]


def test_quality_report_counts_duplicates_missing_frames_and_out_of_order_timestamps(
    spark, tmp_path
):
    rows = [
        packet(time, frame_no=frame_no)
        for frame_no, time in ((1, 5), (1, 5), (2, 4), (5, 100))
    ]
    packets(spark, rows).write.parquet(str(tmp_path / "packets.parquet"))
    report_df = traffic.packet_quality_report(spark, str(tmp_path))
    assert values(
        report_df, "row_count", "repeated_rows", "missing_frames", "backward_steps"
    ) == [(4, 1, 2, 1)]
