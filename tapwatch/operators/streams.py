"""TCP reassembly: reconstruct the byte stream for each direction of each connection.

Window functions over the segment headers identify streams and unwrap sequence numbers. Payloads
are then shuffled by stream and *block*, a fixed-size range of byte offsets, so that a connection
that dominates a capture is reassembled across many tasks.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tapwatch.functions.checksums import crc32_contribution
from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.wire import field, read_uint
from tapwatch.operators.ordered import with_running_aggregates
from tapwatch.operators.relational import null_safe_join
from tapwatch.operators.walks import map_sorted_groups
from tapwatch.session import stage

ENDPOINTS = ("src_addr", "dst_addr", "src_port", "dst_port")
FRAME_KEY = ["capture_id", "frame_no"]
STREAM_KEY = ["capture_id", "stream_no"]
FRAME_CHUNK = "shiftright(frame_no, 16)"
BLOCK_BYTES = 4 << 20

# TCP flags.
FIN, SYN, PUSH, ACK = 0x01, 0x02, 0x08, 0x10
_SEQUENCE_SPACE = 1 << 32
_EXTENT_SCHEMA = "position long, size long, content binary, frames array<long>, ends array<long>, pushed array<boolean>"


@dataclass(frozen=True)
class Reassembly:
    """Reassembled TCP streams for a set of captures.

    Attributes:
        streams: One row per stream, with its endpoints, ``segment_count`` and ``payload_count``.
        stretches: Contiguous byte ranges (extents), split at gaps and block boundaries. Each has a
            ``position`` (offset from the stream's first byte), ``size`` and ``content``. Three parallel arrays
            describe its fragments: source frames (``frames``), end offsets (``ends``) and PSH/FIN flags (``pushed``).
        block_bytes: Block size in bytes.
    """

    streams: DataFrame
    stretches: DataFrame
    block_bytes: int


def with_tcp_fields(decoded: DataFrame) -> DataFrame:
    """Add the ``seq`` and ``flags`` columns for TCP frames."""
    return with_columns(
        decoded,
        seq=f"IF(layer = 'TCP', {read_uint('frame', 'transport_at + 4', 4)}, NULL)",
        flags=f"IF(layer = 'TCP', int({read_uint('frame', 'transport_at + 13', 1)}), NULL)",
    )


def reassemble(frames: DataFrame, block_bytes: int = BLOCK_BYTES) -> Reassembly:
    """Reassemble TCP streams from numbered frames with TCP fields and ``payload``.

    A stream is one direction of a connection. It starts at the first segment between two endpoints, or at
    any SYN that is not a retransmission of the previous SYN, and is identified by that frame's number.
    Where segments overlap, each byte comes from the earliest frame, even if later copies differ.
    """
    tcp_frames = frames.filter("layer = 'TCP'")
    segments = stage(
        _assign_stream_offsets(
            tcp_frames.selectExpr(
                *FRAME_KEY, *ENDPOINTS, "seq", "flags", "length(payload) AS size"
            )
        )
    )
    aggregates = aliased_columns(
        segment_count="count(*)",
        payload_count="count_if(size > 0)",
        origin="min(IF(size > 0, start, NULL))",
    )
    streams = stage(segments.groupBy(*STREAM_KEY, *ENDPOINTS).agg(*aggregates))

    deduplicated = (
        segments.filter("size > 0")
        .groupBy(*STREAM_KEY, "start", "size")
        .agg(*aliased_columns(frame_no="min(frame_no)"))
    )
    origins = streams.select(*STREAM_KEY, "src_port", "dst_port", "origin")
    rebased = with_columns(
        null_safe_join(deduplicated, origins, STREAM_KEY), start="start - origin"
    )
    payloads = rebased.join(
        tcp_frames.filter("length(payload) > 0").select(*FRAME_KEY, "flags", "payload"),
        FRAME_KEY,
    )
    blocks = with_columns(
        payloads,
        block=f"explode(sequence(start DIV {block_bytes}, (start + size - 1) DIV {block_bytes}))",
    )
    start_expr = f"greatest(start, block * {block_bytes})"
    end_expr = f"least(start + size, (block + 1) * {block_bytes})"
    keys = [*STREAM_KEY, "src_port", "dst_port", "block"]
    parts = blocks.selectExpr(
        *keys,
        "frame_no",
        f"{start_expr} AS position",
        f"{field('payload', f'int({start_expr} - start)', f'int({end_expr} - {start_expr})')} AS payload",
        f"flags & {PUSH | FIN} != 0 AND {end_expr} = start + size AS pushed",
    )
    return Reassembly(
        streams,
        stage(
            map_sorted_groups(
                parts, keys, "frame_no", _merge_segments, _EXTENT_SCHEMA
            ).drop("block")
        ),
        block_bytes,
    )


def _assign_stream_offsets(segments: DataFrame) -> DataFrame:
    """Add each segment's ``stream_no`` and payload ``start`` offset, correcting for sequence number wraparound."""
    flow_keys = ("capture_id", *ENDPOINTS)
    half_range = _SEQUENCE_SPACE // 2
    is_syn = f"flags & {SYN} != 0"
    lagged = with_running_aggregates(
        segments,
        flow_keys,
        FRAME_CHUNK,
        ["frame_no"],
        inclusive=False,
        previous=("max", "struct(frame_no, seq)"),
        previous_syn=("max", f"IF({is_syn}, struct(frame_no, seq), NULL)"),
    )
    seq_deltas = with_columns(
        lagged,
        step=f"coalesce(pmod(seq - previous.seq + {half_range}, {_SEQUENCE_SPACE}) - {half_range}, 0)",
        opens=f"previous IS NULL OR {is_syn} AND NOT seq <=> previous_syn.seq",
    )
    offsets = with_running_aggregates(
        stage(seq_deltas.drop("previous", "previous_syn", "seq")),
        flow_keys,
        FRAME_CHUNK,
        ["frame_no"],
        stream_no=("max", "IF(opens, frame_no, NULL)"),
        start=("sum", "step"),
    )
    return with_columns(offsets, start=f"start + int({is_syn})").drop(
        "step", "opens", "flags"
    )


def _merge_segments(parts: Iterator[dict]) -> Iterator[dict]:
    """Merge a block's parts into contiguous extents. Parts arrive in frame order and only fill remaining gaps."""
    boundaries, fragments = [], []
    for part in parts:
        start, end = part["position"], part["position"] + len(part["payload"])
        # ``boundaries`` alternates extent start and end offsets, so an even insertion index falls in a gap.
        low = bisect_left(boundaries, start)
        high = bisect_right(boundaries, end)
        start_boundary = [start][low % 2 :]
        end_boundary = [end][high % 2 :]
        gaps = [*start_boundary, *boundaries[low:high], *end_boundary]
        for gap_start, gap_end in zip(gaps[::2], gaps[1::2]):
            if gap_start < gap_end:
                content = part["payload"][gap_start - start : gap_end - start]
                fragments.append(
                    (
                        gap_end,
                        content,
                        part["frame_no"],
                        part["pushed"] and gap_end == end,
                    )
                )
        boundaries[low:high] = start_boundary + end_boundary
    fragments.sort()
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        low, high = (
            bisect_right(fragments, bound, key=lambda fragment: fragment[0])
            for bound in (start, end)
        )
        ends, contents, frames, pushed = zip(*fragments[low:high])
        metadata = {"frames": frames, "ends": ends, "pushed": pushed}
        yield {
            "position": start,
            "size": end - start,
            "content": b"".join(contents),
            **metadata,
        }


def describe_streams(reassembly: Reassembly) -> DataFrame:
    """Return each stream's segment and retransmission counts, captured and missing bytes, and content CRC-32."""
    checksums = stage(
        reassembly.stretches.selectExpr(
            *STREAM_KEY, "position", "size", "crc32(content) AS crc"
        )
    )
    chunk_expr = f"-(position DIV {256 * reassembly.block_bytes})"
    suffix_sums = with_running_aggregates(
        checksums, STREAM_KEY, chunk_expr, [desc("position")], rest=("sum", "size")
    )
    by_stream = suffix_sums.withColumn(
        "share", crc32_contribution("crc", "rest - size")
    ).groupBy(*STREAM_KEY)
    aggregates = aliased_columns(
        byte_count="sum(size)",
        missing_bytes="max(position + size) - sum(size)",
        crc="bit_xor(share)",
    )
    source_frames = reassembly.stretches.selectExpr(
        *STREAM_KEY, "explode(frames) AS frame_no"
    ).distinct()
    return (
        reassembly.streams.join(by_stream.agg(*aggregates), STREAM_KEY, "left")
        .join(source_frames.groupBy(*STREAM_KEY).count(), STREAM_KEY, "left")
        .fillna(0, ["byte_count", "missing_bytes", "crc", "count"])
        .selectExpr(
            *STREAM_KEY,
            *ENDPOINTS,
            "segment_count",
            "payload_count - count AS retransmissions",
            "byte_count",
            "missing_bytes",
            "crc AS content_crc32",
        )
    )
