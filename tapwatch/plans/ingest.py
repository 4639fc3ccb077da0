"""Jobs that ingest raw captures and third-party exports into typed tables and quarantine invalid input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tapwatch.functions.expressions import aliased_columns
from tapwatch.functions.traffic import format_address_pair
from tapwatch.operators import decode
from tapwatch.operators.decode import DEFAULT_RULES, ProtocolRule
from tapwatch.schemas import PACKET_SCHEMA, UPLOAD_SCHEMA
from tapwatch.session import run_concurrently, output_folder, stage
from tapwatch.sources import captures, exports, feature_csv
from tapwatch.sources.archive import Archive
from tapwatch.sources.tables import PacketTable, Table, quarantine_table


def ingest_capture_folder(
    spark: SparkSession,
    capture_folder: str,
    out: str | None = None,
    rules: Sequence[ProtocolRule] = DEFAULT_RULES,
    any_recorder: bool = False,
) -> DataFrame:
    """Decode a folder of rotated pcap and pcapng files into the ``packets`` table and return the table.

    Duplicate uploads resolve to the latest one. Corrupt files are reported, but their complete records are
    kept. A rerun overwrites the packets of the captures in the folder. With ``any_recorder``, gzip files
    are decompressed, Linux cooked, raw IP and loopback frames are decoded, and a ``link_type`` column is added.
    """
    out = output_folder(spark, out)
    uploads = captures.list_uploads(spark, capture_folder)
    records = decode_uploads(captures.get_latest_uploads(uploads), rules, any_recorder)
    packets = decode.number_frames(captures.drop_status_rows(records)).select(
        *PACKET_SCHEMA, *["link_type"] * any_recorder
    )
    table = PacketTable(spark, out)
    run_concurrently(
        spark,
        lambda: table.replace(packets, uploads.select("capture_id")),
        lambda: write_file_reports(uploads, records, out),
    )
    return table.read()


def decode_uploads(
    uploads: DataFrame, rules: Sequence[ProtocolRule], any_recorder: bool = False
) -> DataFrame:
    """Decode uploads into labelled records and status rows, staged so the raw bytes are read only once."""
    records = captures.cut_records(uploads, unpack=any_recorder)
    return stage(
        decode.label_frames(records, rules, any_link=any_recorder).drop("frame")
    )


def write_file_reports(uploads: DataFrame, records: DataFrame, out: str) -> None:
    """Report all input that was not decoded into packets, overwriting earlier reports for the same captures.

    ``rejected_files`` lists corrupt files with a rejection reason. ``file_report`` has one row per upload,
    with ``replaced_by`` if it was superseded, or its ``frames`` and ``undecoded_frames`` counts otherwise.
    """
    spark = uploads.sparkSession
    capture_ids = uploads.select("capture_id")
    count_exprs = aliased_columns(
        frames="count(record_no)",
        undecoded_frames="count(IF(protocol = 'UNKNOWN', record_no, NULL))",
    )
    report = (
        uploads.select(*UPLOAD_SCHEMA)
        .join(captures.find_superseded_ids(uploads), "file_id", "left")
        .join(records.groupBy("file_id").agg(*count_exprs), "file_id", "left")
    )
    partitioning = {"fate": expr("IF(replaced_by IS NULL, 'read', 'replaced')")}
    run_concurrently(
        spark,
        lambda: quarantine_table(spark, out, "rejected_files").replace(
            captures.find_unreadable_files(records, uploads), capture_ids
        ),
        lambda: Table(spark, out, "file_report", partitioning).replace(
            report, capture_ids
        ),
    )


def ingest_dissected_frames(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load dissector output into the ``packets`` table and return the table with a ``pair`` column added.

    Rows missing a timestamp, length or protocol are quarantined in ``rejected_frames``.
    """
    frames = Archive(spark, data_dir).dissected_frames
    validated = exports.validate_dissected_frames(frames)
    rejected_rows = exports.rejected(validated, "capture_id", "frame_no")
    stored_packets = _store_packets(
        exports.filter_valid_rows(validated),
        rejected_rows,
        "rejected_frames",
        frames,
        output_folder(spark, out),
    )
    return stored_packets.withColumn("pair", format_address_pair())


def ingest_packet_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the archived lines of CSV packet exports into the ``packets`` table and return the table."""
    return _ingest_lines(
        Archive(spark, data_dir).packet_lines, output_folder(spark, out)
    )


def ingest_packet_folder(
    spark: SparkSession, csv_folder: str, out: str | None = None
) -> DataFrame:
    """Load a folder of CSV packet exports, one file per capture, into the ``packets`` table and return the table."""
    return _ingest_lines(
        exports.read_packet_lines(spark, csv_folder), output_folder(spark, out)
    )


def _ingest_lines(lines: DataFrame, out: str) -> DataFrame:
    validated = exports.validate_packet_lines(lines)
    rejected_rows = exports.rejected(validated, "capture_id", "frame_no")
    return _store_packets(
        exports.filter_valid_rows(validated),
        rejected_rows,
        "rejected_packet_lines",
        lines,
        out,
    )


def _store_packets(
    packets: DataFrame,
    rejected_rows: DataFrame,
    quarantine_name: str,
    source: DataFrame,
    out: str,
) -> DataFrame:
    """Overwrite the stored packets and rejected rows of every capture in ``source``."""
    spark = packets.sparkSession
    capture_ids = source.select("capture_id")
    table = PacketTable(spark, out)
    run_concurrently(
        spark,
        lambda: table.replace(packets, capture_ids),
        lambda: quarantine_table(spark, out, quarantine_name).replace(
            rejected_rows, capture_ids
        ),
    )
    return table.read()


def ingest_feature_folder(
    spark: SparkSession, csv_folder: str, out: str | None = None
) -> DataFrame:
    """Load a folder of labelled feature CSV files as the ``stored_windows`` table and return the table.

    Malformed lines are quarantined in ``rejected_feature_lines`` with their file, line number and reason.
    """
    out = output_folder(spark, out)
    validated = feature_csv.validate_feature_lines(
        feature_csv.read_feature_lines(spark, csv_folder)
    )
    rejected_rows = exports.rejected(validated, "file_id", "file_name", "line_no")
    windows, _ = run_concurrently(
        spark,
        lambda: Table(spark, out, "stored_windows").write(
            feature_csv.stored_windows(validated)
        ),
        lambda: Table(spark, out, "rejected_feature_lines").write(rejected_rows),
    )
    return windows


def capture_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse every archived capture file into the ``frames`` table and return each frame's metadata and MD5."""
    records = captures.drop_status_rows(
        captures.cut_records(Archive(spark, data_dir).capture_files)
    )
    frames = Table(spark, output_folder(spark, out), "frames").write(records)
    return frames.selectExpr(
        "file_id",
        "record_no",
        "capture_id",
        "ts",
        "link_type",
        "length",
        "captured_length",
        "md5(frame) AS frame_md5",
    )


def decode_frame_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the innermost layer, addresses, ports and payload length of every archived frame."""
    records = captures.drop_status_rows(
        captures.cut_records(Archive(spark, data_dir).capture_files)
    )
    return decode.decode_headers(records).selectExpr(
        "file_id",
        "record_no",
        "layer",
        "src_addr",
        "dst_addr",
        "src_port",
        "dst_port",
        "length(payload) AS payload_length",
    )


def capture_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archived capture file for format, corruption, replacement, truncated frames and time range."""
    uploads = Archive(spark, data_dir).capture_files
    superseded_ids = captures.find_superseded_ids(uploads)
    audit = captures.audit_files(captures.cut_records(uploads, with_frames=False)).join(
        superseded_ids, "file_id", "left"
    )
    return audit.select(
        "file_id",
        "capture_id",
        "file_format",
        "status",
        *aliased_columns(replaced=col("replaced_by").isNotNull()),
        "record_count",
        "snapped_records",
        "first_ts",
        "last_ts",
    )
