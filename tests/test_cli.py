"""Tests for the CLI and for running each job against empty traffic tables."""

import pytest

from tapwatch.cli import COMMANDS, JOBS, main
from tapwatch.sources.archive import Archive
from tapwatch.sources.gelf import LiveAlertLog
from tapwatch.sources.tables import Table
from tests.builders import (
    ALL_TABLES,
    at,
    create_data_folder,
    packet,
    packets,
    pcap,
    tcp_frame,
    with_timestamps,
)
from tests.compare import values

# Reports that emit one row per feature, model input, class pair or threshold, even on empty input.
FIXED_ROW_COUNTS = {
    "confusion_matrix": 49,
    "feature_correlations": 528,
    "feature_drift": 33,
    "input_importance": 111,
    "list_model_inputs": 111,
    "manifest_coverage": 111,
    "threshold_sweep": 101,
    "vocabulary_drift": 43,
}


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "--out" in capsys.readouterr().out


def test_train_detect_and_watch_end_to_end(spark, small_data_dir, tmp_path, capsys):
    models_dir, captures_dir, source_dir = (
        tmp_path / name for name in ("models", "captures", "source")
    )
    captures_dir.mkdir()
    (captures_dir / "lab.pcap").write_bytes(
        pcap(with_timestamps([tcp_frame(40000, port) for port in range(40)]))
    )
    packets(spark, [packet(0), packet(30), packet(60)]).write.parquet(str(source_dir))

    main(["train-detector", small_data_dir, "--out", str(models_dir)], spark)
    main(
        [
            "detect",
            str(captures_dir),
            "--models",
            str(models_dir),
            "--out",
            f"{tmp_path}/batch",
            "--window-seconds",
            "10",
        ],
        spark,
    )
    assert values(
        Table(spark, f"{tmp_path}/batch", "predictions").read(), "window_start"
    ) == [at(10), at(20)]
    assert "predicted_class_1" in capsys.readouterr().out
    main(
        [
            "watch-alerts",
            str(source_dir),
            "--models",
            str(models_dir),
            "--checkpoint",
            f"{tmp_path}/state",
            "--out",
            f"{tmp_path}/live",
        ],
        spark,
    )
    assert values(LiveAlertLog(spark, f"{tmp_path}/live").read(), "window_start") == [
        at(30),
        at(30),
    ]


def test_report_is_written_to_table_of_same_name(spark, small_data_dir, out):
    main(["first-packets", small_data_dir, "--out", out, "--show", "0"], spark)
    assert values(Table(spark, out, "first_packets").read(), "max(packet_rank)") == [10]


@pytest.fixture(scope="module")
def empty_dir(spark, small_data_dir, tmp_path_factory):
    empty_tables = {
        name: spark.read.parquet(Archive(spark, small_data_dir).path(name)).limit(0)
        for name in ALL_TABLES[:-3]
    }
    return create_data_folder(
        tmp_path_factory.mktemp("empty"), small_data_dir, **empty_tables
    )


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in JOBS.items()
        if name != "train_detector"
    ],
)
def test_every_job_handles_empty_tables(result_of, empty_dir, job):
    assert result_of(job, empty_dir).num_rows == FIXED_ROW_COUNTS.get(job.__name__, 0)
