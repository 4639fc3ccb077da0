"""Read raw capture files from a table or folder into a DataFrame of records.

An *uploads* DataFrame has the columns of ``schemas.UPLOAD_SCHEMA`` plus either each file's ``content``
or its ``uri`` and ``size``. Files in a folder can be any size, as large files are read in byte ranges.
Folder-based uploads also have a ``slot``, the deduplication key shared by versions of the same file.
"""

import itertools
import json
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from tapwatch.functions.expressions import with_columns, aliased_columns, quoted
from tapwatch.functions.times import MICROS_PER_SECOND
from tapwatch.functions.wire import word
from tapwatch.operators.walks import iter_row_dicts
from tapwatch.session import checkpoint, scratch_folder, stage, staging_path
from tapwatch.sources import filesystem
from tapwatch.sources.folders import list_files, path_tag, stable_id_sql
from tapwatch.sources.packed import GzipSource, is_gzip
from tapwatch.sources.pcap import FILE_HEADER, CaptureReader, Probe

RANGE_BYTES = 128 << 20
_ROW_RANGE_BYTES = 16 << 20
_BATCH_BYTES = 8 << 20
_RECORDS_PER_BLOCK = 1 << 10
_RECORDS_PER_PART = 1 << 16

_FILE_KEY = ("file_id", "capture_id", "file_no")
_RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "capture_id": pa.int64(),
        "file_no": pa.int64(),
        "record_no": pa.int64(),
        "ts": pa.timestamp("us", "UTC"),
        "link_type": pa.int32(),
        "length": pa.int64(),
        "captured_length": pa.int64(),
        "frame": pa.binary(),
        "file_format": pa.string(),
        "status": pa.string(),
    }
)

# File name patterns for rotated captures. Groups: recording, rotation number and, for ring buffers, timestamp.
_NUMBERED_RECORDING = r"^(.*/rec_\d+)_(\d+)\.\w+(?:\.gz)?$"
_RING_BUFFER = r"^(.*)_(\d{5})_(\d{14})\.\w+(?:\.gz)?$"
_NUMBERED_SUFFIX = r"^(.*\.(?:pcapng|pcap|cap))(\d*)(?:\.gz)?$"


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in a folder as uploads."""
    return identify_uploads(list_files(spark, folder))


def identify_uploads(files: DataFrame) -> DataFrame:
    """Derive each listed file's IDs and sequence number within its recording from its path.

    Path tags take precedence: ``capture_id=7/file_no=2,file_id=31,uploaded_at=<epoch microseconds>.pcap``.
    Otherwise, common rotation patterns are recognised (``rec_7_00002.pcap``,
    ``lab_00002_20240304120000.pcapng``, ``lab.pcap2``), and any other file is a separate recording.
    IDs missing from the path are hashed from the URI, so identical names in different folders get
    different IDs. Ring buffer files are ordered by timestamp first, because their numbering resets on
    every restart. Only files tagged with the same capture ID and file number supersede each other.
    """

    def extract_group(pattern: str, group: int) -> str:
        return f"nullif(regexp_extract(uri, r'{pattern}', {group}), '')"

    patterns = (_NUMBERED_RECORDING, _RING_BUFFER, _NUMBERED_SUFFIX)
    recording_key = (
        f"coalesce({', '.join(extract_group(pattern, 1) for pattern in patterns)}, uri)"
    )
    recording_no = (
        r"try_cast(regexp_extract(path, r'^rec_(\d+)_\d+\.[^/]+$') AS bigint)"
    )
    ring_sort_key = (
        f"{extract_group(_RING_BUFFER, 3)} || {extract_group(_RING_BUFFER, 2)}"
    )
    rotation_no = f"try_cast(coalesce({extract_group(_NUMBERED_RECORDING, 2)}, {ring_sort_key}, {extract_group(_NUMBERED_SUFFIX, 2)}) AS bigint)"
    return files.select(
        *aliased_columns(
            file_id=f"coalesce({path_tag('file_id')}, {stable_id_sql('uri')})",
            capture_id=f"coalesce({path_tag('capture_id')}, {recording_no}, {stable_id_sql(recording_key)})",
            file_no=f"coalesce({path_tag('file_no')}, {rotation_no}, 0L)",
            file_name="path",
            uploaded_at=f"coalesce(timestamp_micros({path_tag('uploaded_at')}), modified_at)",
            slot=stable_id_sql(
                f"coalesce({path_tag('capture_id')} || '/' || {path_tag('file_no')}, uri)"
            ),
        ),
        "uri",
        "size",
    )


def find_superseded_ids(uploads: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each superseded upload, with the ID of its latest version as ``replaced_by``."""
    dedup_keys = ["slot"] if "slot" in uploads.columns else ["capture_id", "file_no"]
    latest = uploads.groupBy(*dedup_keys).agg(
        *aliased_columns(replaced_by="max(struct(uploaded_at, file_id)).file_id")
    )
    return (
        uploads.select("file_id", *dedup_keys)
        .join(latest, dedup_keys)
        .where("file_id != replaced_by")
        .drop(*dedup_keys)
    )


def replaced_uploads(uploads: DataFrame) -> DataFrame:
    """Return the superseded uploads, each with the ID of its replacement in ``replaced_by``."""
    return uploads.select(*_FILE_KEY, "file_name", "uploaded_at").join(
        find_superseded_ids(uploads), "file_id"
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads, keeping the latest version of each file."""
    if "slot" not in uploads.columns:
        # Staging tells Spark how small the ID set is, so it broadcasts the IDs instead of shuffling file contents.
        return uploads.join(stage(find_superseded_ids(uploads)), "file_id", "left_anti")
    latest = uploads.groupBy("slot").agg(
        *aliased_columns(
            upload=f"max_by(struct({', '.join(uploads.columns)}), struct(uploaded_at, file_id))"
        )
    )
    return checkpoint(latest.select("upload.*"))


def cut_records(
    uploads: DataFrame,
    *,
    with_frames: bool = True,
    unpack: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse uploads into one row per complete record, plus at least one *status row* per file.

    A status row has a null ``record_no`` and holds the file's ``file_format`` and ``status``, so a single
    scan yields both the packets (``drop_status_rows``) and the integrity report (``audit_files``).
    With ``unpack``, gzip files are decompressed as far as they can be decoded.
    """
    if "content" in uploads.columns:
        splits = uploads.select(*_FILE_KEY, "content")
    else:
        splits = _plan_byte_ranges(
            uploads.select(*_FILE_KEY, "uri", "size"), range_bytes, unpack
        )

    def read_split(split: dict) -> Iterator[tuple]:
        file_key = [split[name] for name in _FILE_KEY]
        is_damaged = split.get("is_damaged")
        with _open(split) as source:
            if split.get("state"):
                reader = CaptureReader(source)
                reader.resume(split["state"])
            elif unpack and is_gzip(source):
                reader = CaptureReader(gzip_source := GzipSource(source))
                is_damaged = gzip_source.is_damaged
            else:
                reader = CaptureReader(source)
            numbered_records = enumerate(
                reader.records(split.get("stop")),
                (split.get("records_before") or 0) + 1,
            )
            for record_no, (micros, link_type, length, frame) in numbered_records:
                output_frame = frame if with_frames else b""
                yield *file_key, record_no, micros, link_type, length, len(
                    frame
                ), output_frame, None, None
        status = "damaged" if is_damaged else reader.status
        yield *file_key, None, None, None, None, None, b"", reader.file_format, status

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            itertools.chain.from_iterable(map(read_split, iter_row_dicts(batches)))
        )

    return splits.mapInArrow(parse_partition, from_arrow_schema(_RECORD_SCHEMA))


def distribute_records(
    uploads: DataFrame, *, unpack: bool = False, row_range_bytes: int = _ROW_RANGE_BYTES
) -> DataFrame:
    """Return the rows of ``cut_records``, balanced across partitions even if one table row holds most of them.

    Files larger than ``row_range_bytes`` are copied from their rows to shared storage and read in byte ranges.
    Smaller files reach Python in partitions of about that size, however many a compressed input split contains.
    Records are then repartitioned in blocks so that a single file can be decoded in parallel.
    """
    if "content" not in uploads.columns:
        return cut_records(uploads, unpack=unpack)
    size = expr("coalesce(length(content), 0)")
    total_size, max_size = uploads.agg(F.sum(size), F.max(size)).first()
    tasks = max(
        uploads.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_size or 0) / row_range_bytes),
    )
    small_files = uploads.where(size <= row_range_bytes)
    if (total_size or 0) > row_range_bytes:
        small_files = small_files.repartition(tasks, "file_id")
    records = cut_records(small_files, unpack=unpack)
    if (max_size or 0) > row_range_bytes:
        large_files = _store_contents(uploads.where(size > row_range_bytes))
        records = records.union(
            cut_records(large_files, unpack=unpack, range_bytes=row_range_bytes)
        )
    return records.repartition(
        tasks, "file_id", expr(f"record_no DIV {_RECORDS_PER_BLOCK}")
    )


def drop_status_rows(records: DataFrame) -> DataFrame:
    """Drop the status rows and their columns, keeping only packet records."""
    return records.where("record_no IS NOT NULL").drop("file_format", "status")


def audit_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its format, status, record counts and time range."""
    return records.groupBy(*_FILE_KEY).agg(
        *aliased_columns(
            file_format="max(file_format)",
            status="coalesce(max(nullif(status, 'ok')), 'ok')",
            record_count="count(record_no)",
            snapped_records="count_if(captured_length < length)",
            first_ts="min(ts)",
            last_ts="max(ts)",
        )
    )


def find_unreadable_files(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the files that could not be read completely, each with the failure ``reason``."""
    reasons = (
        records.where("status != 'ok'")
        .selectExpr("file_id", "status AS reason")
        .distinct()
    )
    return uploads.select(*_FILE_KEY, "file_name", "uploaded_at").join(
        reasons, "file_id"
    )


def _open(split: dict) -> pa.NativeFile:
    if "content" in split:
        return pa.BufferReader(split["content"] or b"")
    fs, path = filesystem.get_arrow_fs_and_path(split["uri"])
    return fs.open_input_file(path)


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    frame_index = _RECORD_SCHEMA.get_field_index("frame")
    buffer = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[frame_index]) + 256
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)


def _store_contents(uploads: DataFrame) -> DataFrame:
    """Write each upload's ``content`` to shared storage and return the resulting ``uri`` and ``size``."""
    folder = filesystem.qualify_path(
        uploads.sparkSession, staging_path(uploads.sparkSession)
    )
    output_schema = pa.schema(
        [
            *map(_RECORD_SCHEMA.field, _FILE_KEY),
            ("uri", pa.string()),
            ("size", pa.int64()),
        ]
    )

    def write_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_row_dicts(batches):
            uri = f"{folder}/{uuid.uuid4().hex}"
            size = filesystem.write_from_task(uri, [file.pop("content")])
            yield pa.RecordBatch.from_pylist(
                [file | {"uri": uri, "size": size}], output_schema
            )

    return stage(
        uploads.select(*_FILE_KEY, "content").mapInArrow(
            write_contents, from_arrow_schema(output_schema)
        )
    )


def _plan_byte_ranges(files: DataFrame, range_bytes: int, unpack: bool) -> DataFrame:
    """Distribute files across tasks by size, splitting large files into byte ranges for parallel reads.

    Range partitioning keeps consecutive files of a capture together, so each task writes packets for only a few days.
    """
    total_size, max_size = files.agg(F.sum("size"), F.max("size")).first()
    tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_size or 0) / range_bytes),
    )
    small_files = files.where(f"size <= {range_bytes}").repartitionByRange(
        tasks, "capture_id", "file_no", "file_id"
    )
    if (max_size or 0) <= range_bytes:
        return small_files
    large_files = with_columns(files.where(f"size > {range_bytes}"), is_damaged="false")
    splits = _split_large_files(
        _decompress_large_files(large_files, tasks) if unpack else large_files,
        range_bytes,
        tasks,
    )
    return small_files.unionByName(
        splits.repartition(tasks, "uri", "stop"), allowMissingColumns=True
    )


def _decompress_large_files(files: DataFrame, tasks: int) -> DataFrame:
    """Decompress gzip files to shared storage, so that only decompression is limited to one task per file."""
    folder = filesystem.qualify_path(
        files.sparkSession, staging_path(files.sparkSession)
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with _open(file) as source:
                    if is_gzip(source):
                        gzip_source, uri = (
                            GzipSource(source),
                            f"{folder}/{uuid.uuid4().hex}",
                        )
                        size = filesystem.write_from_task(uri, gzip_source.blocks())
                        file |= {
                            "uri": uri,
                            "size": size,
                            "is_damaged": gzip_source.is_damaged,
                        }
                yield pa.RecordBatch.from_pylist([file], batch.schema)

    return stage(files.repartition(tasks, "uri").mapInArrow(decompress, files.schema))


def _split_large_files(files: DataFrame, range_bytes: int, tasks: int) -> DataFrame:
    """Split large files at verified record boundaries. Only per-split summaries are shuffled to one task per file."""

    def probe_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in iter_row_dicts(batches):
            with _open(split) as source:
                probe = CaptureReader(source).probe(
                    split["stop"] - range_bytes, split["stop"]
                )
            yield pa.record_batch(
                {
                    "uri": [split["uri"]],
                    "stop": [split["stop"]],
                    "probe": [json.dumps(probe)],
                }
            )

    def verify_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri, splits in itertools.groupby(
            iter_row_dicts(batches), lambda split: split["uri"]
        ):
            probes = ((split["stop"], json.loads(split["probe"])) for split in splits)
            with _open({"uri": uri}) as source:
                for state, stop, records_before in CaptureReader(source).ranges(
                    (s, p and Probe(*p)) for s, p in probes
                ):
                    yield pa.record_batch(
                        {
                            "uri": [uri],
                            "state": [state],
                            "stop": [stop],
                            "records_before": [records_before],
                        }
                    )

    stop_offsets = f"explode(sequence({range_bytes}L, greatest(size, 1) + {range_bytes - 1}, {range_bytes}L)) AS stop"
    verified_splits = (
        files.selectExpr("uri", stop_offsets)
        .repartition(tasks, "uri", "stop")
        .mapInArrow(probe_splits, "uri string, stop bigint, probe string")
        .repartition(tasks, "uri")
        .sortWithinPartitions("uri", "stop")
        .mapInArrow(
            verify_boundaries,
            "uri string, state string, stop bigint, records_before bigint",
        )
    )
    return files.join(verified_splits, "uri")


def write_capture_files(frames: DataFrame, folder: str) -> DataFrame:
    """Write Ethernet frames to classic pcap files and return the files as uploads.

    ``frames`` has ``file_name``, ``file_no`` and ``record_no`` (the sort keys within a file), ``ts``,
    ``length`` and ``frame``. A row with only a file name ensures the file is created even if it has
    no records. Records are sorted and written in parallel to part files of bounded size, so the final
    task for each file only has to concatenate them. Existing files with the same name are overwritten.
    """
    root = filesystem.qualify_path(frames.sparkSession, folder)
    temp_dir = scratch_folder(frames.sparkSession, "parts")

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_name, file_no, part), records in itertools.groupby(
            _iter_row_tuples(batches), lambda row: row[:3]
        ):
            uri = f"{temp_dir}/{uuid.uuid4().hex}"
            filesystem.write_from_task(uri, (row[3] or b"" for row in records))
            yield pa.record_batch(
                {
                    "path": [file_name],
                    "place": [[file_no or 0, part or 0]],
                    "uri": [uri],
                }
            )

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, parts in itertools.groupby(
            _iter_row_tuples(batches), lambda row: row[0]
        ):
            blocks = (
                block for *_, uri in parts for block in filesystem.read_from_task(uri)
            )
            size = filesystem.write_from_task(
                f"{root}/{path}", itertools.chain([FILE_HEADER], blocks)
            )
            yield pa.record_batch({"path": [path], "size": [size]})

    header_fields = (
        "unix_seconds(ts)",
        f"pmod(unix_micros(ts), {MICROS_PER_SECOND})",
        "length(frame)",
        "length",
    )
    written_files = (
        with_columns(frames, part=f"record_no DIV {_RECORDS_PER_PART}")
        .repartition("file_name", "file_no", "part")
        .sortWithinPartitions("file_name", "file_no", "record_no")
        .selectExpr(
            "file_name",
            "file_no",
            "part",
            f"concat({', '.join(map(word, header_fields))}, frame) AS record",
        )
        .mapInArrow(write_parts, "path string, place array<bigint>, uri string")
        .repartition(frames.sparkSession.sparkContext.defaultParallelism, "path")
        .sortWithinPartitions("path", "place")
        .mapInArrow(concat_parts, "path string, size bigint")
    )
    files = with_columns(
        written_files,
        uri=f"{quoted(root + '/')} || path",
        modified_at="current_timestamp()",
    )
    return stage(identify_uploads(files))


def _iter_row_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
