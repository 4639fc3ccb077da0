import json
import re
import socket
import uuid
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tapwatch import Settings, schemas
from tapwatch.operators import alerts
from tapwatch.operators.relational import create_local_df
from tapwatch.plans import detection
from tapwatch.plans.sql import load_statement
from tapwatch.sources.gelf import AlertLog, tcp_sender
from tests.builders import at
from tests.compare import assert_same_rows, read_table, records, run_sql, values

CLASSES = {"Hydra": "Somebody's guessing passwords", "Regular_traffic": "All is well"}
PREDICTION_SCHEMA = dict(
    zip(
        (*schemas.WINDOW_KEY, *schemas.PREDICTION_COLUMNS),
        "bigint timestamp string string double double double string".split(),
    )
)
WINDOWS = [
    (1, at(0), "Hydra", "Regular_traffic", 0.57, 0.29, 0.97125, "attack"),
    (2, at(0), "Regular_traffic", "Hydra", 1.0, 0.0, 0.00001, "normal"),
    (3, at(90_000), "Hydra", "Regular_traffic", 0.99, 0.0, 0.5, "equivocal"),
]


def build_log_records(spark, windows):
    captures_df = create_local_df(
        spark, [(1, 'tap "süd"\n'), (2, "")], schemas.CAPTURE_SCHEMA
    )
    return alerts.to_log_records(
        alerts.with_messages(
            create_local_df(spark, windows, PREDICTION_SCHEMA), CLASSES
        ),
        captures_df,
    )


def parse_log_records(content):
    *raw_records, remainder = content.split(b"\0")
    assert remainder == b""
    return [json.loads(record) for record in raw_records]


def test_messages_include_only_applicable_fields(spark):
    messages_df = alerts.with_messages(
        create_local_df(spark, WINDOWS, PREDICTION_SCHEMA), CLASSES
    )
    assert [
        row[1:] for row in values(messages_df, "capture_id", *alerts.MESSAGE_COLUMNS)
    ] == [
        (
            "Somebody's guessing passwords (confidence 57.0%). Runner-up: Regular_traffic (29.0%).",
            "Verdict: attack (score 97.13%).",
        ),
        ("All is well (confidence 100.0%).", "Verdict: normal (score 0.0%)."),
        (
            "Somebody's guessing passwords (confidence 99.0%). Runner-up: Regular_traffic (0.0%).",
            "Verdict: equivocal.",
        ),
    ]


def test_alert_log_is_nul_terminated_gelf(spark, out):
    input_df = build_log_records(spark, WINDOWS)
    log = AlertLog(spark, out)
    log.publish(input_df)
    written = [
        record
        for path in sorted(Path(out, "alerts").glob("*/part-*"))
        for record in parse_log_records(path.read_bytes())
    ]
    assert [(record["_capture_id"], record["_send_order"]) for record in written] == [
        (capture_id, send_order) for capture_id in (1, 2, 3) for send_order in (1, 2)
    ]
    assert written[1] == {
        "version": "1.1",
        "timestamp": at(0).timestamp(),
        "host": 'tap "süd"\n',
        "short_message": "Unknown threat detection module: Verdict: attack (score 97.13%).",
        "level": 7,
        "_alert_id": written[1]["_alert_id"],
        "_capture_id": 1,
        "_module": "Unknown threat detection module",
        "_send_order": 2,
        "_outcome": "attack",
    }
    assert {record["host"] for record in written[2:]} == {"unknown"}
    assert len({record["_alert_id"] for record in written}) == 6
    assert_same_rows(log.read(), input_df)


def test_sends_only_new_and_updated_alerts(spark, tmp_path, out):
    def publish(windows):
        sink_dir = tmp_path / uuid.uuid4().hex
        sink_dir.mkdir()
        AlertLog(spark, out).publish(
            build_log_records(spark, windows),
            lambda payloads: (sink_dir / uuid.uuid4().hex).write_bytes(
                b"".join(payloads)
            ),
        )
        return [
            record
            for path in sink_dir.iterdir()
            for record in parse_log_records(path.read_bytes())
        ]

    initial_alerts = publish(WINDOWS)
    assert [record["_send_order"] for record in initial_alerts] == [1, 2] * 3
    assert [record["_capture_id"] for record in initial_alerts[::2]] == [
        record["_capture_id"] for record in initial_alerts[1::2]
    ]
    assert publish(WINDOWS) == []
    (updated_alert,) = publish([(*WINDOWS[2][:-2], 0.9, "attack")])
    assert updated_alert["_alert_id"] in {
        record["_alert_id"]
        for record in initial_alerts
        if record["_outcome"] == "equivocal"
    }
    assert values(AlertLog(spark, out).read().filter("send_order = 2"), "outcome") == [
        "attack",
        "attack",
        "normal",
    ]


def test_alerts_are_not_logged_when_send_fails(spark, out):
    def failing_sender(_):
        raise ConnectionError("log server is down")

    with pytest.raises(Exception, match="log server is down"):
        AlertLog(spark, out).publish(build_log_records(spark, WINDOWS), failing_sender)
    assert not AlertLog(spark, out).exists


def test_tcp_sender_connects_only_when_it_has_records(monkeypatch):
    mock_connect = MagicMock()
    monkeypatch.setattr(socket, "create_connection", mock_connect)
    tcp_sender("logs.test", 12201)(iter([]))
    mock_connect.assert_not_called()
    tcp_sender("logs.test", 12201)(iter([b"a\0", b"b\0"]))
    assert [
        call.args[0]
        for call in mock_connect.return_value.__enter__.return_value.sendall.mock_calls
    ] == [b"a\0", b"b\0"]


def test_archive_alerts_match_reference(spark, data_dir, out):
    messages = records(detection.alert_messages(spark, data_dir))
    facts = [
        {name: value for name, value in row.items() if name != "message"}
        for row in messages
    ]
    assert_same_rows(facts, run_sql(load_statement("alert_facts"), data_dir))

    descriptions = {
        row["label"]: row["description"]
        for row in read_table(data_dir, "threat_classes").to_pylist()
    }
    for row in messages:
        percents = [
            row[name]
            for name in ("score_percent", "runner_up_percent")
            if row[name] is not None
        ]
        assert [
            float(number) for number in re.findall(r"([\d.]+)%", row["message"])
        ] == percents
        assert descriptions.get(row["outcome"], row["outcome"]) in row["message"]
        assert (row["runner_up"] or "") in row["message"]

    sensors = {
        row["capture_id"]: row["sensor"]
        for row in read_table(data_dir, "captures").to_pylist()
    }
    published = values(
        detection.publish_alerts(spark, data_dir, out),
        *schemas.WINDOW_KEY,
        "outcome",
        "host",
        "short_message",
    )
    assert published == sorted(
        (
            row["capture_id"],
            row["window_start"],
            row["outcome"],
            sensors.get(row["capture_id"]) or "unknown",
            f"{row['module']}: {row['message']}",
        )
        for row in messages
    )


def test_rerun_with_different_window_size_removes_stale_alerts(
    spark, small_data_dir, out
):
    first_run, second_run, third_run = (
        records(
            detection.publish_alerts(
                spark, small_data_dir, out, Settings(window_seconds=seconds)
            )
        )
        for seconds in (30, 60, 30)
    )
    assert 0 < len(second_run) < len(first_run) / 2 and all(
        row["window_start"].second == 0 for row in second_run
    )
    assert_same_rows(third_run, first_run)
