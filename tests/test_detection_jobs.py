"""End-to-end tests for jobs that read folders of raw files."""

from collections import defaultdict
from pathlib import Path

import pytest

from tapwatch import Settings, schemas
from tapwatch.operators.alerts import MESSAGE_COLUMNS
from tapwatch.operators.decode import load_rules
from tapwatch.operators.features import window_features
from tapwatch.operators.scoring import predict_captures
from tapwatch.plans import detection, ingest
from tapwatch.plans.sql import load_statement
from tapwatch.sources.archive import Archive
from tapwatch.sources.feature_csv import HEADER
from tapwatch.sources.gelf import AlertLog
from tapwatch.sources.models import ModelError
from tapwatch.sources.tables import Table
from tests import brute_force
from tests.builders import (
    at,
    onnx_model,
    pcap,
    pcapng,
    table,
    tcp_frame,
    with_timestamps,
    write_uploads,
)
from tests.compare import assert_same_rows, read_table, records, run_sql, values


@pytest.fixture(scope="module")
def files(data_dir):
    return read_table(data_dir, "capture_files").to_pylist()


@pytest.fixture(scope="module")
def capture_folder(files, tmp_path_factory):
    return write_uploads(tmp_path_factory.mktemp("captures"), files)


@pytest.fixture(scope="module")
def rules(spark, data_dir):
    return load_rules(Archive(spark, data_dir).protocol_rules)


@pytest.fixture(scope="module")
def decoded(files, data_dir):
    return brute_force.build_labelled_packets(
        files, read_table(data_dir, "protocol_rules").to_pylist()
    )


@pytest.fixture(scope="module")
def predictions(spark, decoded, data_dir):
    return run_sql(
        load_statement("detect_threats"),
        data_dir,
        packets=table(spark, schemas.PACKET_SCHEMA, decoded),
    ).to_pylist()


def test_ingest_numbers_frames_across_files_and_is_idempotent(
    spark, capture_folder, files, decoded, rules, out
):
    for _ in range(2):
        packets_df = ingest.ingest_capture_folder(spark, capture_folder, out, rules)
    assert_same_rows(
        packets_df,
        [brute_force.select_columns(row, *schemas.PACKET_SCHEMA) for row in decoded],
    )
    assert {path.name for path in Path(out, "packets").glob("packet*")} == {
        f"packet_date={row['ts'].date()}" for row in decoded
    }
    expected_rejects = [
        (row["file_id"], row["status"])
        for row in brute_force.build_audit_table(files)
        if row["status"] != "ok" and not row["replaced"]
    ]
    assert expected_rejects and values(
        Table(spark, out, "rejected_files").read(), "file_id", "reason"
    ) == sorted(expected_rejects)


def test_detection_writes_predictions_and_alerts_from_captures(
    spark, capture_folder, data_dir, predictions, rules, out
):
    baseline_path = f"{data_dir}/baseline_windows.parquet"
    for _ in range(2):
        result_df = detection.detect_threats_in_folder(
            spark, capture_folder, data_dir, baseline_path, out, rules=rules
        )
    assert_same_rows(result_df.drop(*MESSAGE_COLUMNS), predictions)
    assert_same_rows(Table(spark, out, "predictions").read(), predictions)
    logged_alerts = values(
        AlertLog(spark, out).read(), *schemas.WINDOW_KEY, "send_order", "outcome"
    )
    assert logged_alerts == sorted(
        (row["capture_id"], row["window_start"], send_order, row[outcome_column])
        for row in predictions
        for send_order, outcome_column in ((1, "predicted_class_1"), (2, "verdict"))
    )
    assert "protocol_4_SCTP" in Path(out, "filled_inputs.txt").read_text().split()


def test_format_and_rotation_do_not_change_predictions(spark, small_data_dir, tmp_path):
    port_scan = with_timestamps(
        [tcp_frame(40000, port, flags=2) for port in range(200)], 0.5
    )
    contents = {
        "rec_1_1.pcap": pcap(port_scan),
        "rec_2_1.pcapng": pcapng(port_scan[:70], ">", nanos=True),
        "rec_2_2.pcap": pcap(port_scan[70:], ">"),
        "rec_3_1.pcap": b"made-up bytes that are no capture",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    baseline_path = f"{small_data_dir}/baseline_windows.parquet"
    result_df = detection.detect_threats_in_folder(
        spark,
        str(tmp_path),
        small_data_dir,
        baseline_path,
        settings=Settings(window_seconds=20),
    )
    single_file_df, rotated_df = (
        result_df.where(f"capture_id = {capture_id}").drop("capture_id")
        for capture_id in (1, 2)
    )
    assert values(result_df, "window_start") == [
        at(20),
        at(20),
        at(40),
        at(40),
        at(60),
        at(60),
    ]
    assert records(single_file_df.orderBy("window_start")) == records(
        rotated_df.orderBy("window_start")
    )


def test_stored_windows_are_scored_per_file(spark, data_dir, tmp_path, out):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for file in read_table(data_dir, "feature_files").to_pylist():
        (csv_dir / f"file_id={file['file_id']},{file['file_name']}").write_bytes(
            (file["content"] or "").encode()
        )
    result_df = detection.score_feature_folder(
        spark, str(csv_dir), data_dir, f"{data_dir}/baseline_windows.parquet", out
    )
    assert_same_rows(
        result_df, run_sql(load_statement("stored_window_predictions"), data_dir)
    )


def test_onnx_models_with_csv_baseline_match_stored_model_predictions(
    spark, small_data_dir, tmp_path
):
    pytest.importorskip("onnxruntime")
    for model in read_table(small_data_dir, "stored_models").to_pylist():
        (tmp_path / f"{model['model_name']}.onnx").write_bytes(
            onnx_model(model["layers"])
        )
        (tmp_path / f"{model['model_name']}.txt").write_text(
            model["manifest"].replace("ssh_count", "SSH_count")
        )
    baseline_pdf = read_table(small_data_dir, "baseline_windows").to_pandas()
    baseline_pdf.to_csv(
        tmp_path / "baseline.csv",
        header=HEADER,
        index=False,
        date_format="%Y-%m-%d %H:%M:%S",
    )

    detector = detection.load_detector(
        spark, str(tmp_path), str(tmp_path / "baseline.csv")
    )
    actual = predict_captures(
        window_features(Archive(spark, small_data_dir).packets), detector
    )
    actual = records(actual.orderBy(*schemas.WINDOW_KEY))
    expected = run_sql(
        f"{load_statement('detect_threats')} ORDER BY ALL", small_data_dir
    ).to_pylist()
    assert [row["predicted_class_1"] for row in actual] == [
        row["predicted_class_1"] for row in expected
    ]
    # Allow a tolerance because ONNX Runtime computes in float32.
    assert [row["binary_prediction"] for row in actual] == pytest.approx(
        [row["binary_prediction"] for row in expected], abs=1e-5
    )

    (tmp_path / "binary.txt").write_text("ssh_count")
    with pytest.raises(ModelError, match="takes 40 inputs, but its manifest names 1"):
        detection.load_detector(spark, str(tmp_path), str(tmp_path / "baseline.csv"))


def test_evidence_files_match_attack_window_frames(
    spark, data_dir, decoded, predictions, out
):
    attack_windows = {
        (row["capture_id"], row["window_start"])
        for row in predictions
        if row["verdict"] == "attack"
    }
    expected = defaultdict(list)
    for row in decoded:
        window_key = (
            row["capture_id"],
            row["ts"].replace(second=row["ts"].second // 30 * 30, microsecond=0),
        )
        if window_key in attack_windows and row["link_type"] == 1:
            expected[window_key].append(
                brute_force.select_columns(row, "ts", "length", "frame")
            )

    detection.export_alert_evidence(spark, data_dir, out)
    assert detection.export_alert_evidence(
        spark, data_dir, out, Settings(attack_above=1)
    ).isEmpty()
    assert not any(
        brute_force.read_capture(path.read_bytes())[2]
        for path in Path(out, "evidence").iterdir()
    )
    summaries = records(detection.export_alert_evidence(spark, data_dir, out))
    assert (
        len(summaries)
        == len(expected)
        == len(list(Path(out, "evidence").iterdir()))
        > 0
    )
    for row in summaries:
        frames = expected[row["capture_id"], row["window_start"]]
        file_format, status, exported = brute_force.read_capture(
            Path(out, "evidence", row["file_name"]).read_bytes()
        )
        assert (file_format, status) == ("pcap", "ok")
        assert [
            brute_force.select_columns(record, "ts", "length", "frame")
            for record in exported
        ] == frames
        timestamps = [frame["ts"] for frame in frames]
        byte_totals = [
            sum(frame["length"] for frame in frames),
            sum(len(frame["frame"]) for frame in frames),
        ]
        assert list(row.values())[3:] == [
            len(frames),
            *byte_totals,
            min(timestamps),
            max(timestamps),
        ]
