"""Tests for reading dissector output, packet exports and feature CSV files. The malformed rows are synthetic."""

import csv
from pathlib import Path

import pytest

from tapwatch import schemas
from tapwatch.plans import features, ingest
from tapwatch.plans.sql import load_statement
from tapwatch.sources import exports, feature_csv
from tapwatch.sources.archive import read_baseline
from tapwatch.sources.folders import read_lines
from tapwatch.sources.tables import Table
from tests.builders import START, at, table
from tests.compare import assert_same_rows, records, run_sql, values

FEATURE_HEADER = ",".join(feature_csv.HEADER)


def feature_line(
    date="2024-01-01 00:00:30",
    number="92",
    protocols="['TCP' 'ARP']",
    label="slow_probe",
):
    return ",".join(["0", date, number, *["13.0"] * 32, protocols, "", label])


def test_validates_dissected_frames(spark):
    ports = {"srcport": "443.0", "dstport": "65536"}
    cases = [
        (
            {"layers": ["eth", "tcp", "data-text-lines"], "tcp": ports},
            ("TCP", 443, None, None),
        ),
        (
            {"layers": ["eth", "DATA", "data"], "tcp": {}, "udp": ports},
            ("DATA", None, None, None),
        ),
        ({"udp": {"srcport": "53\n", "dstport": "000053"}}, ("ETH", None, 53, None)),
        ({"layers": ["data"]}, (None, None, None, "missing_layer")),
        ({"layers": ["eth", None]}, (None, None, None, "missing_layer")),
        ({"layers": []}, (None, None, None, "missing_layer")),
        ({"length": "1234567890"}, ("ETH", None, None, "bad_length")),
        ({"length": "٦٠"}, ("ETH", None, None, "bad_length")),
        ({"sniff_time": None}, ("ETH", None, None, "missing_time")),
    ]
    defaults = {
        "capture_id": 1,
        "sniff_time": START,
        "layers": ["eth"],
        "src_addr": "",
        "dst_addr": "Broadcast",
        "length": "60",
    }
    frames_df = table(
        spark,
        schemas.DISSECTED_FRAME_SCHEMA,
        [defaults | row | {"frame_no": i} for i, (row, _) in enumerate(cases)],
    )
    validated_df = exports.validate_dissected_frames(frames_df)
    actual_rows = values(
        validated_df, "frame_no", "protocol", "src_port", "dst_port", "reason"
    )
    assert [row[1:] for row in actual_rows] == [expected for _, expected in cases]
    sql_result = run_sql(
        load_statement("ingest_dissected_frames"), dissected_frames=frames_df
    )
    assert_same_rows(
        exports.filter_valid_rows(validated_df), sql_result.drop_columns("pair")
    )


def test_ingests_packet_exports_from_folder(spark, tmp_path, out):
    reason_by_line = {
        ",".join(exports.PACKET_CSV_COLUMNS): "header",
        "2024-01-01 23:59:59.5,TCP,a -> b -> c,443.0,70000,60,get,404.0": None,
        "2024-01-02 00:00:00,ARP, -> ,,,42,,": None,
        "": "empty_line",
        "2024-01-01 00:00:00,TCP,a -> b,1,2,60,,,": "wrong_cell_count",
        "2023-02-29 00:00:00,TCP,a -> b,1,2,60,,": "bad_date",
        "2024-01-01 24:00:00,TCP,a -> b,1,2,60,,": "bad_date",
        "2024-01-01 00:00:00.1234567,TCP,a -> b,1,2,60,,": "bad_date",
        "2024-01-01 00:00:00,,a -> b,1,2,60,,": "missing_protocol",
        "2024-01-01 00:00:00,TCP,a->b,1,2,60,,": "bad_pair",
        "2024-01-01 00:00:00,TCP,a -> b,1,2, 60,,": "bad_length",
    }
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "capture_id=7.csv").write_bytes(
        "\r\n".join(reason_by_line).encode()
    )
    for _ in range(2):
        packets_df = ingest.ingest_packet_folder(spark, str(tmp_path / "csv"), out)
    assert values(packets_df, *schemas.PACKET_SCHEMA) == [
        (7, 2, at(86_399.5), "TCP", "a", "b -> c", 443, None, 60, "get", 404),
        (7, 3, at(86_400), "ARP", None, None, None, None, 42, None, None),
    ]
    assert sorted(path.name for path in Path(out, "packets").glob("p*")) == [
        "packet_date=2024-01-01",
        "packet_date=2024-01-02",
    ]
    rejected_rows = values(
        Table(spark, out, "rejected_packet_lines").read(), "frame_no", "raw", "reason"
    )
    assert [row[1:] for row in rejected_rows] == list(reason_by_line.items())[3:]


def test_ingests_feature_lines_from_table_and_folder(spark, tmp_path, out):
    reason_by_line = {
        feature_line(): None,
        feature_line(date="", number="", label=""): None,
        feature_line(
            number="7.5e-05", protocols="\"['TCP', 'ARP']\"", label=" padded\\ "
        ): None,
        feature_line(number='"-.5"', protocols='""', label='"a ""b"", c"'): None,
        feature_line(label='"' + "," * 30_000 + '"'): None,
        feature_line() + ",extra": "wrong_cell_count",
        feature_line() + "," * 30_000: "wrong_cell_count",
        feature_line()[:90]: "wrong_cell_count",
        feature_line().rsplit(",", 2)[0] + ",\"['TCP', 'AR": "wrong_cell_count",
        " ": "wrong_cell_count",
        feature_line(date="01.01.2024 00:00"): "bad_date",
        feature_line(date="2024-04-31 00:00:00"): "bad_date",
        **{
            feature_line(number=value): "bad_number"
            for value in ("#VALUE!", "NaN", "inf", "1e999", " 1", "1d", "0x10")
        },
    }
    content = (
        "\r\n".join([FEATURE_HEADER, "", *reason_by_line, FEATURE_HEADER])
        + "\n"
        + feature_line()
    )
    files_df = table(
        spark,
        schemas.FEATURE_FILE_SCHEMA,
        [
            {"file_id": 5, "content": content},
            {"file_id": 6},
            {"file_id": 7, "content": ""},
        ],
    )
    validated_df = feature_csv.validate_feature_lines(
        feature_csv.explode_lines(files_df)
    )
    assert values(validated_df, "line_no", "reason") == [
        *enumerate(reason_by_line.values(), 3),
        (len(reason_by_line) + 4, None),
    ]

    windows_df = feature_csv.stored_windows(validated_df)
    assert values(
        windows_df,
        "line_no",
        "window_start",
        "all_pairs_count",
        "top_5_protocols",
        "label",
    )[:4] == [
        (3, at(30), 92.0, "['TCP' 'ARP']", "slow_probe"),
        (4, None, None, "['TCP' 'ARP']", None),
        (5, at(30), 7.5e-05, "['TCP', 'ARP']", " padded\\ "),
        (6, at(30), -0.5, None, 'a "b", c'),
    ]
    assert_same_rows(
        windows_df, run_sql(load_statement("stored_windows"), feature_files=files_df)
    )

    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "file_id=5.csv").write_bytes(content.encode())
    assert_same_rows(
        ingest.ingest_feature_folder(spark, str(tmp_path / "csv"), out), windows_df
    )
    rejected_rows = values(
        Table(spark, out, "rejected_feature_lines").read(), "raw", "reason"
    )
    assert dict(rejected_rows) == {
        line: reason for line, reason in reason_by_line.items() if reason
    }


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    for name in ("a b.txt", "c.txt"):
        (tmp_path / name).write_text(
            "".join(
                f"{line_no}\n" if line_no % 10 else "\n" for line_no in range(1, 5_001)
            )
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines_df = read_lines(session, str(tmp_path))
    assert values(lines_df, "line_no", "line") == sorted(
        [(line_no, str(line_no) if line_no % 10 else "") for line_no in range(1, 5_001)]
        * 2
    )


def test_reads_each_csv_file_once_regardless_of_name_prefix(spark, tmp_path):
    names = ["plain.csv", "_lab.csv", ".lab.CSV", "_site/a b.csv", "_tag=1/_id=2.csv"]
    for name in (*names, "_SUCCESS", ".DS_Store", "_temporary/part.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(f"\ufeff{name}\r\n\nlast é".encode())
    expected = [line for name in names for line in ((1, name), (2, ""), (3, "last é"))]
    assert sorted(
        values(read_lines(spark, str(tmp_path)), "line_no", "line")
    ) == sorted(expected)
    assert (
        values(read_lines(spark, str(tmp_path / "_lab.csv")), "line_no", "line")
        == expected[3:6]
    )


def test_exported_features_round_trip_as_baseline(spark, small_data_dir, out):
    exported_df = features.export_labelled_features(spark, small_data_dir, out)
    for path in Path(out, "labelled_features").glob("*.csv"):
        header, *lines = path.read_text().splitlines()
        assert (
            header.startswith(",Date,All_pairs_count,")
            and ",Internal_TCP_count,SSH_count,HTTP_5xx_count," in header
        )
        assert {len(cells) for cells in csv.reader([header, *lines])} == {38}
    baseline_df = read_baseline(spark, f"{out}/labelled_features")
    assert_same_rows(
        baseline_df.drop("row_id"),
        schemas.enforce_schema(exported_df, schemas.LABELLED_WINDOW_SCHEMA, "export"),
    )
    assert len({row["row_id"] for row in records(baseline_df)}) == exported_df.count()
    expected_unusable_runs = run_sql(
        "SELECT run_id FROM attack_runs WHERE (label != '' AND started_at < ended_at) IS NOT TRUE",
        small_data_dir,
    )
    assert_same_rows(
        Table(spark, out, "unusable_runs").read().select("run_id"),
        expected_unusable_runs,
    )


def test_rejects_baseline_with_missing_feature_column(spark, small_data_dir, tmp_path):
    path = str(tmp_path / "baseline.parquet")
    spark.read.parquet(f"{small_data_dir}/baseline_windows.parquet").drop(
        "ssh_count"
    ).write.parquet(path)
    with pytest.raises(schemas.SchemaError, match="ssh_count is missing"):
        read_baseline(spark, path)
