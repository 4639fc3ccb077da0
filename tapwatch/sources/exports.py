"""Readers for packets already dissected by another tool: nested dissector output and CSV exports.

Both readers return *validated* rows: the packet table's columns, the ``raw`` input, and a rejection
``reason`` that is null for valid rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import with_columns, aliased_columns, evaluate_once
from tapwatch.functions.numbers import parse_port, parse_unsigned_int
from tapwatch.functions.times import parse_utc
from tapwatch.functions.traffic import PAIR_SEPARATOR, highest_layer, split_address_pair
from tapwatch.schemas import DISSECTED_FRAME_SCHEMA, PACKET_LINE_SCHEMA, enforce_schema
from tapwatch.sources.folders import path_tag, read_lines, stable_id_sql

# Header columns of a packet CSV export, in order.
PACKET_CSV_COLUMNS = (
    "Date",
    "Protocol",
    "Pair",
    "Src_port",
    "Dst_port",
    "Length",
    "HTTP_method",
    "HTTP_response",
)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter("reason IS NULL").drop("raw", "reason")


def rejected(validated_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows that failed validation, with their key columns, rejection reason and raw input."""
    return validated_df.filter("reason IS NOT NULL").select(*keys, "reason", "raw")


def validate_dissected_frames(frames: DataFrame) -> DataFrame:
    """Parse and validate dissector output. TCP ports take precedence if a tunnelled frame has both TCP and UDP."""
    parsed_df = enforce_schema(
        frames, DISSECTED_FRAME_SCHEMA, "dissected frames"
    ).select(
        "capture_id",
        "frame_no",
        *aliased_columns(
            ts="sniff_time",
            protocol=highest_layer("layers"),
            src_addr="nullif(src_addr, '')",
            dst_addr="nullif(dst_addr, '')",
            src_port=parse_port("coalesce(tcp, udp).srcport"),
            dst_port=parse_port("coalesce(tcp, udp).dstport"),
            length=parse_unsigned_int("length").cast("bigint"),
            http_method="nullif(http.request_method, '')",
            http_status=parse_unsigned_int("http.response_code"),
            raw=f"to_json(struct({', '.join(DISSECTED_FRAME_SCHEMA)}))",
        ),
    )
    reason = """CASE
        WHEN ts IS NULL THEN 'missing_time'
        WHEN length IS NULL THEN 'bad_length'
        WHEN protocol IS NULL THEN 'missing_layer' END"""
    return with_columns(parsed_df, reason=reason)


def read_packet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of packet CSV exports. Each file is one capture; a ``capture_id=7`` path tag sets its ID."""
    capture_id = f"coalesce({path_tag('capture_id')}, {stable_id_sql('path')})"
    return read_lines(spark, folder).select(
        *aliased_columns(capture_id=capture_id), "line_no", "line"
    )


def validate_packet_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate packet CSV lines, skipping headers. Fields are assumed to be unquoted."""
    data_lines = enforce_schema(lines, PACKET_LINE_SCHEMA, "packet lines").filter(
        f"NOT line <=> '{','.join(PACKET_CSV_COLUMNS)}'"
    )
    field_exprs = {
        name: f"get(cells, {index})" for index, name in enumerate(PACKET_CSV_COLUMNS)
    }
    src_addr, dst_addr = split_address_pair(field_exprs["Pair"])
    parsed_df = with_columns(
        data_lines, cells=evaluate_once("split(line, ',')")
    ).select(
        "capture_id",
        *aliased_columns(
            frame_no="line_no",
            ts=parse_utc(field_exprs["Date"], fraction=True),
            protocol=f"nullif({field_exprs['Protocol']}, '')",
            src_addr=src_addr,
            dst_addr=dst_addr,
            src_port=parse_port(field_exprs["Src_port"]),
            dst_port=parse_port(field_exprs["Dst_port"]),
            length=parse_unsigned_int(field_exprs["Length"]).cast("bigint"),
            http_method=f"nullif({field_exprs['HTTP_method']}, '')",
            http_status=parse_unsigned_int(field_exprs["HTTP_response"]),
            raw="line",
        ),
        "cells",
    )
    reason = f"""CASE
        WHEN coalesce(raw, '') = '' THEN 'empty_line'
        WHEN size(cells) != {len(field_exprs)} THEN 'wrong_cell_count'
        WHEN ts IS NULL THEN 'bad_date'
        WHEN protocol IS NULL THEN 'missing_protocol'
        WHEN NOT contains({field_exprs["Pair"]}, '{PAIR_SEPARATOR}') THEN 'bad_pair'
        WHEN length IS NULL THEN 'bad_length' END"""
    return with_columns(parsed_df, reason=reason).drop("cells")
