"""Tests for parsing capture files into records. All corrupt files are synthetic."""

import gzip
import os
import random
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tapwatch.plans import ingest
from tapwatch.sources import captures
from tapwatch.sources.packed import GzipSource
from tapwatch.sources.pcap import CaptureReader
from tapwatch.sources.tables import Table
from tests import brute_force
from tests.builders import (
    START_MICROS,
    at,
    block,
    pcap,
    pcapng,
    tcp_frame,
    with_timestamps,
    uploads,
)
from tests.compare import assert_same_rows, read_table, records, values

RECORDS = with_timestamps(
    [tcp_frame(40000, 80, bytes(size)) for size in (0, 1, 2, 3, 700)], 0.000_123
)


def read(content):
    reader = CaptureReader(pa.BufferReader(content))
    parsed_records = list(reader.records())
    return reader.file_format, reader.status, parsed_records


def test_parses_handcrafted_pcap():
    content = bytes.fromhex(
        "d4c3b2a1 02000400 00000000 00000000 03000000 01000000 80009265 2a000000 03000000 ea050000 aabbcc"
    )
    assert read(content) == (
        "pcap",
        "ok",
        [(START_MICROS + 42, 1, 1514, b"\xaa\xbb\xcc")],
    )


@pytest.mark.parametrize("nanos", [False, True])
@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("write", [pcap, pcapng])
def test_records_match_across_formats_byte_orders_and_resolutions(write, order, nanos):
    expected = [(micros, 1, len(frame), frame) for micros, frame in RECORDS]
    assert read(write(RECORDS, order, nanos)) == (write.__name__, "ok", expected)


@pytest.mark.parametrize("write", [pcap, pcapng])
def test_truncation_at_any_offset_preserves_complete_records(write):
    content = write(RECORDS)
    for size in range(len(content)):
        file_format, status, expected = brute_force.read_capture(content[:size])
        assert read(content[:size]) == (
            file_format,
            status,
            read(content)[2][: len(expected)],
        )


@pytest.mark.parametrize("write", [pcap, pcapng])
def test_records_can_span_or_exceed_read_buffer(write):
    sizes = [3 << 20, 3 << 20, 9 << 20, 60]
    _, status, parsed_records = read(
        write(with_timestamps([bytes(size) for size in sizes]))
    )
    assert (status, [len(record[3]) for record in parsed_records]) == ("ok", sizes)


def test_new_section_resets_byte_order_and_interfaces():
    _, status, parsed_records = read(
        pcapng(RECORDS[:2], "<") + pcapng(RECORDS[2:], ">", nanos=True)
    )
    assert (status, [record[0] for record in parsed_records]) == (
        "ok",
        [micros for micros, _ in RECORDS],
    )


def test_applies_binary_resolution_and_time_offset():
    options = struct.pack("<HHB3xHHq", 9, 1, 0x80 | 10, 14, 8, 100)
    content = (
        pcapng([])
        + block(1, struct.pack("<HHI", 1, 0, 0) + options)
        + block(6, struct.pack("<5I", 2, 0, 1536, 0, 0))
    )
    assert read(content)[2] == [(101_500_000, 1, 0, b"")]


@pytest.mark.parametrize(
    "broken",
    [
        block(6, bytes(16)),
        block(6, struct.pack("<5I", 1, 0, 0, 9, 9) + bytes(8)),
        block(6, struct.pack("<5I", 7, 0, 0, 0, 0)),
        block(1, bytes(4)),
        block(0x0A0D0D0A, bytes(16)),
        struct.pack("<3I", 5, 0, 0),
    ],
    ids=[
        "short packet",
        "overlong frame",
        "unknown interface",
        "short interface",
        "no byte order",
        "zero size",
    ],
)
def test_reader_stops_at_malformed_block(broken):
    _, status, parsed_records = read(pcapng(RECORDS[:2]) + broken + pcapng(RECORDS[2:]))
    assert (status, len(parsed_records)) == ("damaged", 2)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.sampled_from([pcap, pcapng]),
    st.lists(st.tuples(st.integers(0, 400), st.integers(0, 255)), max_size=12),
)
def test_reader_never_raises_on_corrupt_input(write, mutations):
    content = bytearray(write(RECORDS, nanos=True))
    for offset, value in mutations:
        content[offset] = value
    assert read(bytes(content))[1] in ("ok", "damaged", "unknown_format")


def test_archive_records_and_audit_match_reference(spark, data_dir, out):
    files = read_table(data_dir, "capture_files").to_pylist()
    assert_same_rows(
        ingest.capture_records(spark, data_dir, out),
        brute_force.build_record_table(files),
    )
    assert_same_rows(
        ingest.capture_file_audit(spark, data_dir), brute_force.build_audit_table(files)
    )
    assert "frame" in spark.read.parquet(f"{out}/frames").columns


def test_audit_reports_status_of_empty_and_invalid_files(spark):
    contents = [
        None,
        b"",
        b"not a capture",
        pcap([])[:10],
        pcap([]),
        pcap(RECORDS)[:-1],
    ]
    audit_df = captures.audit_files(captures.cut_records(uploads(spark, contents)))
    assert values(audit_df, "file_id", "status", "record_count") == [
        (0, "empty", 0),
        (1, "empty", 0),
        (2, "unknown_format", 0),
        (3, "damaged", 0),
        (4, "ok", 0),
        (5, "damaged", 4),
    ]


def test_keeps_latest_upload_and_breaks_ties_by_highest_id(spark):
    files_df = uploads(
        spark,
        [b""] * 5,
        file_no=[1, 1, 2, 2, 3],
        uploaded_at=[at(9), at(1), at(5), at(5), at(0)],
    )
    assert values(captures.get_latest_uploads(files_df), "file_id") == [0, 3, 4]
    assert values(captures.get_latest_uploads(files_df.drop("content")), "file_id") == [
        0,
        3,
        4,
    ]


def test_range_reads_of_large_files_match_full_reads(spark, tmp_path):
    rng = random.Random(5)
    random_records = with_timestamps(
        [tcp_frame(40000, 80, rng.randbytes(rng.randrange(300))) for _ in range(400)]
    )
    # Transferring a capture file embeds valid record headers in the frame payloads.
    nested_records = with_timestamps(
        [tcp_frame(40000, 20, pcap(random_records[:30])[24:]) for _ in range(12)]
    )
    contents = [
        pcap(random_records, ">", nanos=True),
        pcapng(random_records),
        pcap(nested_records),
        pcapng(random_records[:200]) + pcapng(random_records[200:], ">", nanos=True),
        pcap(random_records[:150])
        + struct.pack("<4I", 1, 1, 2**31, 60)
        + pcap(random_records[150:])[24:],
        pcapng(random_records)[:-50],
        rng.randbytes(30_000),
        pcapng(random_records[:9])
        + block(1, bytes(8))
        + block(6, struct.pack("<5I", 2, 0, 0, 0, 0)) * 3_000,
    ]
    for file_id, content in enumerate(contents):
        (
            tmp_path / f"capture_id=1,file_no={file_id},file_id={file_id}.pcap"
        ).write_bytes(content)

    range_read_df = captures.cut_records(
        captures.list_uploads(spark, str(tmp_path)), range_bytes=9_000
    )
    full_read_df = captures.cut_records(uploads(spark, contents))
    assert_same_rows(
        captures.drop_status_rows(range_read_df),
        captures.drop_status_rows(full_read_df),
    )
    assert_same_rows(
        captures.audit_files(range_read_df), captures.audit_files(full_read_df)
    )
    status_row_counts = dict(
        values(
            range_read_df.filter("record_no IS NULL").groupBy("file_id").count(),
            "file_id",
            "count",
        )
    )
    assert all(
        status_row_counts[intact_id] >= len(contents[intact_id]) // 9_000
        for intact_id in (0, 1, 2, 3, 7)
    )


@pytest.mark.parametrize("write", [pcap, pcapng])
def test_probes_find_record_boundaries_despite_nested_capture(write):
    inner = write(
        with_timestamps([tcp_frame(1, 2, bytes(size % 90)) for size in range(1_500)])
    )
    content = write(
        with_timestamps(
            [
                tcp_frame(40000, 20, inner[offset : offset + 1_460])
                for offset in range(0, len(inner), 1_460)
            ]
        )
    )
    starts = range(0, len(content) - 9_000, 9_000)
    probes = [
        CaptureReader(pa.BufferReader(content)).probe(start, start + 9_000)
        for start in starts
    ]
    assert [probe.entry for probe in probes[1:]] == [
        probe.exit for probe in probes[:-1]
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.sampled_from([pcap, pcapng]),
    st.lists(st.tuples(st.integers(0, 900), st.integers(0, 255)), max_size=4),
)
def test_range_reads_match_full_read_on_corrupt_input(write, mutations):
    content = bytearray(write(RECORDS[:4] * 5))
    for offset, value in mutations:
        content[offset] = value
    source = pa.BufferReader(bytes(content))
    parsed_records = []
    probes = [
        (start + 200, CaptureReader(source).probe(start, start + 200))
        for start in range(0, len(content), 200)
    ]
    for state, stop, record_offset in CaptureReader(source).ranges(probes):
        (reader := CaptureReader(source)).resume(state)
        assert record_offset == len(parsed_records)
        parsed_records += reader.records(stop)
    assert (reader.file_format, reader.status, parsed_records) == read(bytes(content))


def test_skips_large_non_packet_block(tmp_path):
    block_size = 300 << 20
    prefix = pcapng(RECORDS[:2])
    with open(tmp_path / "sparse", "wb") as file:
        file.write(prefix + struct.pack("<2I", 0xBAD, block_size))
        file.seek(len(prefix) + block_size)
        file.write(pcapng(RECORDS[2:]))
    reader = CaptureReader(pa.OSFile(str(tmp_path / "sparse")))
    assert (len(list(reader.records())), reader.status) == (5, "ok")


def test_concatenates_gzip_members_up_to_first_corruption():
    data = random.Random(0).randbytes(50_000)
    compressed = gzip.compress(data[:20_000]) + gzip.compress(data[20_000:])
    readable_size = 20_000 + len(
        zlib.decompressobj(31).decompress(gzip.compress(data[20_000:])[:-500])
    )
    cases = [
        (compressed + bytes(9), 50_000, False),
        (compressed[:-500], readable_size, True),
        (compressed[:-8] + bytes(8), 50_000, True),
    ]
    for content, size, is_damaged in cases:
        source = GzipSource(pa.BufferReader(content))
        assert (source.size(), source.is_damaged) == (size, is_damaged)
        assert (source.read_at(9, 40_000), source.read_at(10**6, 5)) == (
            data[40_000:40_009],
            data[5:size],
        )


def test_reads_large_gzip_file_in_ranges(spark, tmp_path):
    rng = random.Random(1)
    content = gzip.compress(
        pcap(with_timestamps([rng.randbytes(100) for _ in range(400)]))
    )
    (tmp_path / "lab.pcap.gz").write_bytes(content[:-4])
    records_df = captures.cut_records(
        captures.list_uploads(spark, str(tmp_path)), unpack=True, range_bytes=9_000
    )
    assert values(
        records_df, "count(DISTINCT record_no)", "count(status)", "min(status)"
    ) == [(400, 6, "damaged")]


def test_files_with_similar_names_are_not_deduplicated(spark, tmp_path, out):
    names = [
        "lab_00001_20240304120000.pcapng",
        "lab_00001_20240305090000.pcapng",
        "a/rec_1_1.pcap",
        "b/rec_1_1.pcap",
    ]
    tagged_names = [
        f"capture_id=5,file_no=1,file_id={number},uploaded_at={number}.pcap"
        for number in (1, 2)
    ]
    for path in (
        tmp_path / "in" / name for name in (*names, "a/rec_1_01.pcap", *tagged_names)
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(pcap(RECORDS * 20))
    packets_df = ingest.ingest_capture_folder(spark, str(tmp_path / "in"), out)
    assert values(
        packets_df, "count(DISTINCT capture_id, frame_no)", "count(DISTINCT capture_id)"
    ) == [(600, 4)]
    report = values(Table(spark, out, "file_report").read(), "replaced_by", "frames")
    assert report == [(2, None), *[(None, 100)] * 6]


def test_infers_capture_id_and_rotation_number_from_file_names(spark, tmp_path):
    names = [
        "rec_7_00002.pcap",
        "capture_id=8/file_no=3,file_id=31,uploaded_at=1000000.pcap",
        "site a/lab_00001_20240304120000.pcapng",
        "site a/lab_00002_20240304121000.pcapng",
        "dump.pcap",
        "dump.pcap1",
        "traffic2_29_04.pcap",
        "_old/.lab.pcap",
        ".partial-upload",
        "_temporary/lab.pcap",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
        os.utime(tmp_path / name, (0, at(5).timestamp()))
    uploads_by_name = {
        row["file_name"]: row
        for row in records(captures.list_uploads(spark, str(tmp_path)))
    }
    assert set(uploads_by_name) == set(names[:8])
    assert [uploads_by_name[name]["file_no"] for name in names[:7]] == [
        2,
        3,
        20240304120000_00001,
        20240304121000_00002,
        0,
        1,
        0,
    ]
    ids = [uploads_by_name[name]["capture_id"] for name in names[:7]]
    assert (
        ids[:2] == [7, 8]
        and ids[2] == ids[3]
        and ids[4] == ids[5]
        and len(set(ids)) == 5
    )
    assert (
        uploads_by_name[names[1]]["file_id"],
        uploads_by_name[names[1]]["uploaded_at"].timestamp(),
    ) == (31, 1)
    assert uploads_by_name[names[0]]["uploaded_at"] == at(5)


def test_ids_match_for_file_and_folder_input_but_differ_across_folders(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "dump.pcap").touch()
    monday_ids, single_file_ids, tuesday_ids = (
        values(
            captures.list_uploads(spark, f"{tmp_path}/{path}"), "capture_id", "file_id"
        )
        for path in ("monday", "monday/dump.pcap", "tuesday")
    )
    assert monday_ids == single_file_ids and not set(monday_ids[0]) & set(
        tuesday_ids[0]
    )


def test_writer_preserves_frame_order_and_overwrites_existing_files(spark, tmp_path):
    frames_df = captures.drop_status_rows(
        captures.cut_records(uploads(spark, [pcapng(RECORDS[:2]), pcap(RECORDS[2:])]))
    )
    for df in (frames_df.limit(1), frames_df.repartition(3)):
        captures.write_capture_files(
            df.withColumn("file_name", lit("one.pcap")), str(tmp_path)
        )
    assert os.listdir(tmp_path) == ["one.pcap"]
    assert (tmp_path / "one.pcap").read_bytes()[24:] == pcap(RECORDS, ">")[24:]
