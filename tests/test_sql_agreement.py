"""Check that every job expressible in SQL returns the same rows as its reference SQL query."""

import itertools

import pytest

from tapwatch import schemas
from tapwatch.operators.relational import create_local_df
from tapwatch.plans import (
    detection,
    evaluation,
    features,
    ingest,
    maintenance,
    profiling,
    traffic,
    training,
    triage,
)
from tapwatch.plans.sql import load_statement
from tests.builders import (
    at,
    create_data_folder,
    feature_csv_text,
    packets,
    random_packets,
    random_windows,
    table,
)
from tests.compare import assert_same_rows, read_table, run_sql

JOBS = [
    detection.detect_threats,
    detection.detect_threats_from_dissector,
    detection.model_inputs,
    detection.score_baseline,
    detection.score_windows,
    evaluation.attack_run_detection,
    evaluation.attack_score_auc,
    evaluation.confusion_matrix,
    evaluation.false_alarm_rates,
    evaluation.input_importance,
    evaluation.legacy_rule_impact,
    evaluation.scaling_mode_comparison,
    evaluation.threshold_sweep,
    evaluation.unknown_attack_summary,
    features.baseline_bounds,
    features.encode_protocols,
    features.export_labelled_features,
    features.load_baseline,
    features.multi_length_features,
    features.sliding_window_features,
    features.window_features,
    ingest.ingest_dissected_frames,
    ingest.ingest_packet_lines,
    maintenance.extend_baseline,
    profiling.capture_bounds,
    profiling.class_feature_profiles,
    profiling.feature_correlations,
    profiling.feature_drift,
    profiling.manifest_coverage,
    profiling.validate_stored_features,
    profiling.vocabulary_drift,
    traffic.approx_length_quantiles,
    traffic.first_packets,
    traffic.flow_counts,
    traffic.heavy_hitter_pairs,
    traffic.host_components,
    traffic.host_sweeps,
    traffic.http_exchanges,
    traffic.internal_packets,
    traffic.packet_quality_report,
    traffic.port_scan_sources,
    traffic.port_scan_windows,
    traffic.protocol_histogram,
    traffic.scan_spread,
    traffic.skip_first_packet,
    traffic.ssh_bruteforce_bursts,
    traffic.traffic_rollup,
    traffic.traffic_spikes,
    traffic.unusual_http_packets,
    training.select_model_inputs,
    triage.alert_rollup,
    triage.alert_top_talkers,
    triage.attack_incidents,
    triage.model_disagreements,
]


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", JOBS, ids=name_of)
def test_job_matches_reference_sql(result_of, data_dir, job):
    expected = run_sql(load_statement(job.__name__), data_dir)
    assert expected.num_rows
    assert_same_rows(result_of(job, data_dir), expected)


@pytest.fixture(scope="module")
def awkward_dir(spark, small_data_dir, tmp_path_factory):
    attack_runs = [
        (1, 1, "Hydra", at(-100), at(45)),
        (2, 1, "Hydra", at(-100), at(45)),
        (3, 1, ' odd, "label" ', at(45), at(60)),
        (4, 1, "Docker", at(100.5), at(10**9)),
        (5, 2, "", at(0), at(90)),
        (6, 2, "Exploit", at(90), at(90)),
        (7, 2, "Exploit", None, at(90)),
        (8, 99, "Exploit", at(0), at(90)),
    ]
    windows = random_windows(seed=2, count=120)
    feature_files = [
        (1, "a.csv", feature_csv_text(windows[60:100])),
        (2, "a.csv", feature_csv_text(windows[90:])),
    ]
    # Give the manifests a duplicate feature, an unknown feature and a quoted numeric feature.
    renames = {
        "ports_ratio": "ssh_count",
        "tcp_packet_ratio": "TCP_packet_ratio",
        "http_4xx_count": "'http_4xx_count'",
    }
    models = read_table(small_data_dir, "stored_models").to_pylist()
    for model, (old_name, new_name) in itertools.product(models, renames.items()):
        model["manifest"] = model["manifest"].replace(old_name, new_name)
    return create_data_folder(
        tmp_path_factory.mktemp("awkward"),
        small_data_dir,
        packets=packets(spark, random_packets(seed=1, count=6000)),
        baseline_windows=table(spark, schemas.BASELINE_SCHEMA, windows[:80]),
        feature_files=create_local_df(
            spark, feature_files, schemas.FEATURE_FILE_SCHEMA
        ),
        stored_models=table(spark, schemas.STORED_MODEL_SCHEMA, models),
        attack_runs=create_local_df(spark, attack_runs, schemas.ATTACK_RUN_SCHEMA),
    )


@pytest.mark.parametrize("job", JOBS, ids=name_of)
def test_job_matches_reference_sql_on_edge_cases(result_of, awkward_dir, job):
    assert_same_rows(
        result_of(job, awkward_dir), run_sql(load_statement(job.__name__), awkward_dir)
    )
