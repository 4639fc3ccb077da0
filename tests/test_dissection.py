"""Tests for mixed-format captures, TCP reassembly and message parsing. All handcrafted traffic is synthetic."""

import gzip
import random
import struct
import tracemalloc
import zlib
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from tapwatch import schemas
from tapwatch.operators import streams
from tapwatch.operators.decode import load_rules
from tapwatch.operators.walks import iter_row_dicts
from tapwatch.plans import detection, dissection, ingest
from tapwatch.plans.sql import load_statement
from tapwatch.session import checkpoint
from tapwatch.sources import captures
from tapwatch.sources.archive import Archive
from tapwatch.sources.framing import Cursor, MessageParser
from tapwatch.sources.tables import Table
from tests import brute_force
from tests.builders import (
    at,
    ipv4,
    link_frame,
    pcap,
    table,
    tcp,
    tcp_frame,
    with_timestamps,
    uploads,
    write_uploads,
)
from tests.compare import assert_same_rows, read_table, records, run_sql, values

DECOY_PAYLOAD = (
    b"HTTP/1.1 500 No\r\nContent-Length: 900\r\n\r\n\x17\x03\x03\x01\x00\r\n5\r\n" * 12
)
# Each case is (raw message, kind, request). The request is (host, decoded target, body), or None for non-requests.
MESSAGE_CASES = [
    (
        b"get /a%20b+%zz%ff%2541 HTTP/1.1\r\nhOST: \tOne \r\nHost: two\r\n\r\n",
        "HTTP",
        ("One", "/a b+%zz�%41", b""),
    ),
    (
        b"PUT / HTTP/1.0\r\nContent-Length: %d\r\n\r\n%b"
        % (len(DECOY_PAYLOAD), DECOY_PAYLOAD),
        "HTTP",
        (None, "/", DECOY_PAYLOAD),
    ),
    (
        b"POST * HTTP/1.1\r\nX: %b\r\nContent-Type: a/JSON\r\nTransfer-Encoding: Chunked\r\n\r\n"
        % (b"x" * 300)
        + b"2;a=b\r\n{}\r\n" * 30
        + b"0\r\nSum: 1\r\n\r\n",
        "JSON",
        (None, "*", b"{}" * 30),
    ),
    (b"HTTP/1.1 204\r\nContent-Type: a/json\r\n\r\n", "HTTP", None),
    (b"\x17\x03\x03\x00\x00", "TLS", None),
    (b"\x16\x03\x01\x01\x00" + DECOY_PAYLOAD[:256], "TLS", None),
]
RPC_RECORD = struct.pack(">I2sI200s", 2, b"", 2**31 + 200, b"")
MALFORMED_MESSAGES = [
    b"GET  / HTTP/1.1\r\n\r\n",
    b"PUT / HTTP/1.1\r\nContent-Length: 1x\r\n\r\n",
    b"\x17\x04\x00\x00\x00",
    b"\x00",
]


def find_message_ends(chunks, is_rpc=False):
    cursor = Cursor("message", 0)
    offset = 0
    end_offsets = []
    for chunk in chunks:
        if cursor:
            parser = MessageParser(chunk, offset, cursor, is_rpc)
            cursor = parser.cursor
            offset = offset + len(chunk)
            end_offsets += [part.end for part in parser.parts if part.end]
    return end_offsets


@pytest.mark.parametrize("broken", MALFORMED_MESSAGES)
def test_parser_resumes_at_any_offset_and_stops_at_first_malformed_message(broken):
    valid_data = b"".join(message for message, _, _ in MESSAGE_CASES)
    data = valid_data + broken + valid_data[:100]
    end_offsets = [
        valid_data.index(message) + len(message) for message, _, _ in MESSAGE_CASES
    ]
    assert all(
        find_message_ends([data[:offset], data[offset:]]) == end_offsets
        for offset in range(1, len(data))
    )
    assert find_message_ends(bytes([byte]) for byte in data) == end_offsets
    assert find_message_ends(
        (bytes([byte]) for byte in RPC_RECORD * 2 + broken), is_rpc=True
    ) == [210, 420]


def reassemble_streams_naively(packets):
    """Reassemble TCP streams byte by byte and return each stream's metadata and payload."""
    all_streams, active_streams = [], {}
    for row in (row for row in packets if row["layer"] == "TCP"):
        stream = active_streams.get(
            key := (row["capture_id"], *(row[name] for name in streams.ENDPOINTS))
        )
        if not stream or (row["is_syn"] and row["seq"] != stream["syn"]):
            stream = active_streams[key] = {
                "first": row,
                "syn": None,
                "seq": row["seq"],
                "bytes": {},
                "counts": [0, 0],
            }
            all_streams.append(stream)
        stream["syn"] = row["seq"] if row["is_syn"] else stream["syn"]
        unwrapped_seqs = (
            row["seq"] + (stream["seq"] // 2**32 + wrap_delta) * 2**32
            for wrap_delta in (-1, 0, 1)
        )
        stream["seq"], previous_size = min(
            unwrapped_seqs, key=lambda seq: abs(seq - stream["seq"])
        ), len(stream["bytes"])
        for offset, byte in enumerate(row["payload"], stream["seq"] + row["is_syn"]):
            stream["bytes"].setdefault(offset, (byte, row["frame_no"]))
        stream["counts"][0] += 1
        stream["counts"][1] += (
            bool(row["payload"]) and len(stream["bytes"]) == previous_size
        )
    return all_streams


def described(stream):
    first_packet = stream["first"]
    offsets = sorted(stream["bytes"])
    missing_bytes = offsets[-1] + 1 - offsets[0] - len(offsets) if offsets else 0
    checksum = zlib.crc32(bytes(stream["bytes"][offset][0] for offset in offsets))
    endpoints = (first_packet[name] for name in streams.ENDPOINTS)
    return (
        first_packet["capture_id"],
        first_packet["frame_no"],
        *endpoints,
        *stream["counts"],
        len(offsets),
        missing_bytes,
        checksum,
    )


def logged(stream):
    """Parse each contiguous byte range in one pass and return each message's stream key, number, last frame and size."""
    messages = []
    for _, run in groupby(
        enumerate(sorted(stream["bytes"])), lambda pair: pair[1] - pair[0]
    ):
        content, frame_nos = zip(*(stream["bytes"][offset] for _, offset in run))
        end_offsets = find_message_ends(
            [bytes(content)],
            111 in (stream["first"]["src_port"], stream["first"]["dst_port"]),
        )
        messages += [
            (max(frame_nos[start:end]), end - start)
            for start, end in zip([0, *end_offsets], end_offsets)
        ]
    return [
        (*described(stream)[:2], message_no, *message)
        for message_no, message in enumerate(messages, 1)
    ]


def assert_reassembly_matches_naive(streams_df, messages_df, packets):
    expected_streams = reassemble_streams_naively(packets)
    assert values(streams_df, *streams_df.columns) == sorted(
        map(described, expected_streams)
    )
    actual_messages = values(
        messages_df, *streams.STREAM_KEY, "message_no", "frame_no", "byte_count"
    )
    assert actual_messages == sorted(
        message for stream in expected_streams for message in logged(stream)
    )


def test_inline_file_is_decoded_by_multiple_tasks(spark):
    files_df = uploads(spark, [pcap(with_timestamps([tcp_frame(9, 80)] * 12_000))])
    decoded_df = captures.drop_status_rows(dissection.Dissection(files_df).records)
    rows_per_task = values(
        decoded_df.selectExpr("input_file_name() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(rows_per_task) == 12_000 and len(rows_per_task) > 1


def test_range_reads_of_large_inline_files_match_full_reads(spark):
    rng = random.Random(1)
    content = pcap(
        with_timestamps([tcp_frame(9, 80, rng.randbytes(60)) for _ in range(200)])
    )
    compressed = gzip.compress(content)
    # The truncated files are synthetic test data.
    files_df = uploads(
        spark,
        [
            content,
            compressed,
            content[:-9],
            compressed[:-900],
            pcap(with_timestamps([tcp_frame(9, 80)])),
            b"",
            None,
        ],
    )
    actual_df = checkpoint(
        captures.distribute_records(files_df, unpack=True, row_range_bytes=4_096)
    )
    expected_df = captures.cut_records(files_df, unpack=True)
    assert_same_rows(
        captures.drop_status_rows(actual_df), captures.drop_status_rows(expected_df)
    )
    assert_same_rows(captures.audit_files(actual_df), captures.audit_files(expected_df))
    assert (
        actual_df.filter("record_no IS NULL")
        .groupBy("file_id")
        .count()
        .filter("count > 1")
        .count()
        == 4
    )


def test_small_files_in_one_split_are_repartitioned_before_parsing(spark, monkeypatch):
    files_df = uploads(spark, [pcap(with_timestamps([tcp_frame(9, 80)] * 5))] * 200)
    original_cut_records = captures.cut_records
    partition_sizes = []

    def spy_cut_records(df, **options):
        partition_sizes.extend(
            values(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
        )
        return original_cut_records(df, **options)

    monkeypatch.setattr(captures, "cut_records", spy_cut_records)
    assert (
        captures.drop_status_rows(
            captures.distribute_records(files_df.coalesce(1), row_range_bytes=4_096)
        ).count()
        == 1_000
    )
    assert max(partition_sizes) < 30


def test_iter_row_dicts_does_not_materialize_entire_batch():
    batch = pa.record_batch({"content": [bytes(20_000)] * 1_000})
    tracemalloc.start()
    total_bytes = sum(len(row["content"]) for row in iter_row_dicts([batch]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == 20_000_000 and peak_bytes < total_bytes / 5


def test_reassembles_and_parses_out_of_order_streams_across_blocks(spark):
    rng, frames = random.Random(0), []
    cases = rng.sample(MESSAGE_CASES * 2, 12)
    web_payload = b"".join(message for message, _, _ in cases)
    for port, data, dropped_offset in (
        (80, web_payload + MALFORMED_MESSAGES[1] + web_payload, None),
        (81, web_payload, 600),
        (111, RPC_RECORD * 6, None),
    ):
        starts = [start for start in range(0, len(data), 50) if start != dropped_offset]
        starts = sorted(
            starts + starts[::5], key=lambda start: start + rng.randrange(200)
        )
        frames += [tcp_frame(9, port, seq=2**32 - 301, flags=2)] * 2
        frames += [
            tcp_frame(
                9, port, data[start : start + rng.randrange(50, 90)], seq=start - 300
            )
            for start in starts
        ]
        frames += [
            tcp_frame(9, port, b"other bytes", seq=-290),
            tcp_frame(9, port, b"again", seq=7, flags=2),
        ]
    files_df = uploads(
        spark,
        [
            pcap(with_timestamps(frames[:99], 0)),
            gzip.compress(pcap(with_timestamps(frames[99:], 0))),
        ],
    )
    result = dissection.Dissection(files_df, block_bytes=256)
    messages_df = result.messages.numbered()
    packets = brute_force.build_labelled_packets(
        records(files_df), [], any_recorder=True
    )
    assert_reassembly_matches_naive(
        streams.describe_streams(result.rebuilt), messages_df, packets
    )

    assert values(messages_df.filter("stream_no = 1"), "message_no", "kind") == [
        (n, case[1]) for n, case in enumerate(cases, 1)
    ]
    window_df = table(
        spark,
        {"capture_id": "bigint", "window_start": "timestamp"},
        [{"capture_id": 1, "window_start": at(0)}],
    )
    requests_df = dissection.find_requests_in_windows(result, window_df).filter(
        "stream_no = 1"
    )
    assert [
        tuple(row.values())
        for row in records(
            requests_df.orderBy("message_no").select("host", "decoded_target", "body")
        )
    ] == [request for _, _, request in cases if request]


@pytest.fixture(scope="module")
def files(data_dir):
    return read_table(data_dir, "mixed_capture_files").to_pylist()


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    return write_uploads(tmp_path_factory.mktemp("mixed"), files)


@pytest.fixture(scope="module")
def decoded(files, data_dir):
    return brute_force.build_labelled_packets(
        files, read_table(data_dir, "protocol_rules").to_pylist(), any_recorder=True
    )


@pytest.fixture(scope="module")
def rules(spark, data_dir):
    return load_rules(Archive(spark, data_dir).protocol_rules)


def test_mixed_archive_packets_match_reference(spark, folder, decoded, rules, out):
    packets_df = ingest.ingest_capture_folder(
        spark, folder, out, rules, any_recorder=True
    )
    assert_same_rows(
        packets_df,
        [
            brute_force.select_columns(row, *schemas.PACKET_SCHEMA, "link_type")
            for row in decoded
        ],
    )
    undecoded_counts = defaultdict(int)
    for row in decoded:
        undecoded_counts[row["file_id"]] += row["protocol"] == "UNKNOWN"
    report_df = Table(spark, out, "file_report").read().filter("frames > 0")
    assert dict(values(report_df, "file_id", "undecoded_frames")) == undecoded_counts


def test_mixed_archive_streams_and_messages_match_reference(
    spark, data_dir, decoded, out
):
    streams_df = dissection.reassemble_tcp_streams(spark, data_dir, out)
    assert_reassembly_matches_naive(
        streams_df, dissection.application_messages(spark, data_dir, out), decoded
    )
    assert values(
        Table(spark, out, "stream_bytes").read(), "sum(length(content))"
    ) == values(streams_df, "sum(byte_count)")


def test_detection_uses_reassembled_labels_and_identifies_web_attack_requests(
    spark, data_dir, folder, rules
):
    labelled_df = dissection.Dissection(
        Archive(spark, data_dir).mixed_capture_files, rules
    ).packets
    result_df = dissection.detect_with_reassembly(
        spark, folder, data_dir, f"{data_dir}/baseline_windows.parquet", rules=rules
    )
    expected = run_sql(load_statement("detect_threats"), data_dir, packets=labelled_df)
    assert_same_rows(
        result_df.select(*schemas.WINDOW_KEY, *schemas.PREDICTION_COLUMNS), expected
    )
    assert {"JSON", "PORTMAP"} <= set(values(result_df, "explode(top_5_protocols)"))

    requests = values(
        dissection.web_attack_requests(spark, data_dir),
        *schemas.WINDOW_KEY,
        "threat_class",
    )
    attacks_df = result_df.filter(
        result_df["predicted_class_1"].isin(*dissection.WEB_THREATS)
    )
    assert requests and set(requests) <= set(
        values(attacks_df, *schemas.WINDOW_KEY, "predicted_class_1")
    )


def test_port_scan_prediction_is_consistent_across_link_types(
    spark, small_data_dir, tmp_path
):
    for link_type in (0, 1, 101, 108, 113, 228, 276):
        probes = [
            link_frame(link_type, ipv4(6, tcp(40000, port, flags=2)))
            for port in range(1_800)
        ]
        (tmp_path / f"rec_{link_type}_1.pcap").write_bytes(
            gzip.compress(pcap(with_timestamps(probes, 0.05), link_type=link_type))
        )
    baseline_path = f"{small_data_dir}/baseline_windows.parquet"
    result_df = detection.detect_threats_in_folder(
        spark, str(tmp_path), small_data_dir, baseline_path, any_recorder=True
    )
    assert (
        values(result_df, "predicted_class_1", "verdict") == [("Nmap_sV", "attack")] * 7
    )
