"""Parsing of HTTP, JSON, TLS and RPC messages from reassembled streams.

A message's start offset depends on all earlier messages, so long streams are parsed speculatively
in parallel. Each block guesses its exit state from bytes that look like a message. The next block
starts from that state, and blocks are reparsed until every entry state matches the previous exit state.
Only a stream's parser states are gathered in a single task, never its full payload.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame

from tapwatch.functions.expressions import aliased_columns
from tapwatch.operators.ordered import with_running_aggregates
from tapwatch.operators.relational import null_safe_join
from tapwatch.operators.streams import STREAM_KEY, Reassembly
from tapwatch.operators.walks import map_sorted_groups, map_partitions
from tapwatch.session import stage
from tapwatch.sources.framing import RPC_PORT, Cursor, MessageParser, guess_cursor

MESSAGE_KEY = [*STREAM_KEY, "start"]
MESSAGE_LOG_COLUMNS = (
    *STREAM_KEY,
    "message_no",
    "frame_no",
    "kind",
    "byte_count",
    "http_method",
    "http_status",
)

_EXTENT_KEY = [*STREAM_KEY, "position"]
_CURSOR_TYPE = "struct<step: string, position: bigint, pending: binary>"
_STATE_SCHEMA = f"position bigint, size bigint, entry {_CURSOR_TYPE}, exit {_CURSOR_TYPE}, last_start bigint"
_FIELDS = {
    "kind": "string",
    "http_method": "string",
    "http_status": "int",
    "host": "string",
    "target": "string",
    "decoded_target": "string",
}
# The transaction id, the direction, the protocol version and the program.
_RPC_HEADER_BYTES = 16
# Casting between binary and string is lossless, so this concatenates a message's parts byte for byte.
_CONCAT_BODY_SQL = "binary(array_join(sort_array(collect_list(struct(position, string(body) AS body))).body, ''))"


class Messages:
    """Messages parsed from a reassembly. Each contiguous run is parsed up to its first malformed or unknown message.

    Attributes:
        whole: One row per complete message: its ``start`` offset in the stream, ``kind``, ``byte_count``, the
            ``frame_no`` that completed it, its HTTP fields and its ``rpc_header``.
    """

    def __init__(self, reassembly: Reassembly):
        self._stretches = _with_entry_cursors(reassembly)
        self._parts = stage(_parse_message_parts(self._stretches, with_bodies=False))
        field_aggregates = {name: f"max({name})" for name in _FIELDS}
        messages = self._parts.groupBy(*MESSAGE_KEY).agg(
            *aliased_columns(
                byte_count="max(stop) - start",
                frame_no="max(array_max(frames))",
                rpc_header=_CONCAT_BODY_SQL,
                **field_aggregates,
            )
        )
        self.whole = stage(messages.filter("byte_count IS NOT NULL"))
        self._block_bytes = reassembly.block_bytes

    def numbered(self) -> DataFrame:
        """Return the complete messages with ``message_no``, their 1-based index within the stream."""
        return with_running_aggregates(
            self.whole,
            STREAM_KEY,
            f"start DIV {self._block_bytes}",
            ["start"],
            message_no=("sum", "1L"),
        )

    def frames(self) -> DataFrame:
        """Return the frames (as ``supplier``) that contributed bytes to each message, complete or not."""
        return self._parts.selectExpr(*MESSAGE_KEY, "explode(frames) AS supplier")

    def with_bodies(self, messages: DataFrame) -> DataFrame:
        """Add ``body``, without chunk framing, to the given messages. Only their extents are reparsed."""
        parts_by_extent = null_safe_join(
            self._parts, messages.select(*MESSAGE_KEY), MESSAGE_KEY
        ).groupBy(*_EXTENT_KEY)
        matched_extents = self._stretches.join(
            stage(parts_by_extent.agg(*aliased_columns(starts="collect_list(start)"))),
            _EXTENT_KEY,
        )
        return messages.join(
            _parse_message_parts(matched_extents, with_bodies=True)
            .groupBy(*MESSAGE_KEY)
            .agg(*aliased_columns(body=_CONCAT_BODY_SQL)),
            MESSAGE_KEY,
        )


def _with_entry_cursors(reassembly: Reassembly) -> DataFrame:
    """Add the verified ``entry`` cursor and the open message's offset, ``open_start``, to each continuation extent."""
    block_bytes = reassembly.block_bytes
    boundary_extents = reassembly.stretches.filter(
        f"position > 0 AND position % {block_bytes} = 0 OR (position + size) % {block_bytes} = 0"
    )
    if boundary_extents.isEmpty():
        return reassembly.stretches

    def compute_states(extents: DataFrame) -> DataFrame:
        return map_partitions(
            extents,
            lambda rows: map(_compute_parser_state, rows),
            f"capture_id bigint, stream_no bigint, {_STATE_SCHEMA}",
        )

    propagated_schema = (
        f"{_STATE_SCHEMA}, continues boolean, open_start bigint, is_due boolean"
    )
    states = compute_states(boundary_extents)
    while True:
        propagated_states = stage(
            map_sorted_groups(
                states, STREAM_KEY, "position", _propagate_cursors, propagated_schema
            )
        )
        stale_extents = propagated_states.filter("is_due").select(*_EXTENT_KEY, "entry")
        if stale_extents.isEmpty():
            entry_cursors = propagated_states.filter("continues").select(
                *_EXTENT_KEY, "continues", "entry", "open_start"
            )
            return reassembly.stretches.join(entry_cursors, _EXTENT_KEY, "left")
        states = compute_states(
            boundary_extents.join(stale_extents, _EXTENT_KEY)
        ).unionByName(propagated_states.filter("NOT is_due").select(states.columns))


def _is_rpc(stretch: dict) -> bool:
    return RPC_PORT in (stretch["src_port"], stretch["dst_port"])


def _compute_parser_state(stretch: dict) -> dict:
    """Compute an extent's exit state by parsing from its ``entry`` cursor, or guess it if there is none."""
    content = stretch["content"]
    position = stretch["position"]
    state = {name: stretch[name] for name in (*_EXTENT_KEY, "size")}
    if "entry" not in stretch:
        return state | {"exit": guess_cursor(content, position, _is_rpc(stretch))}
    parser = MessageParser(
        content, position, Cursor(**stretch["entry"]), _is_rpc(stretch)
    )
    return state | {
        "entry": stretch["entry"],
        "exit": parser.cursor,
        "last_start": parser.parts[-1].start,
    }


def _propagate_cursors(states: Iterator[dict]) -> Iterator[dict]:
    """Set each extent's entry cursor to the previous exit cursor, flagging ``is_due`` if not yet parsed from it."""
    end = None
    cursor = None
    open_start = None
    is_verified = True
    for state in states:
        is_contiguous = state["position"] == end
        end = state["position"] + state["size"]
        if not is_contiguous:
            cursor = Cursor("message", state["position"])._asdict()
            is_verified = True
        updated_state = state | {
            "entry": cursor,
            "continues": is_contiguous,
            "open_start": open_start,
            "is_due": False,
        }
        if cursor is None:
            # After a failed guess, later blocks can still be checked against each other.
            cursor = None if is_verified else state["exit"]
        elif cursor["position"] > end:
            updated_state |= {"exit": cursor, "last_start": None}
        else:
            updated_state["is_due"] = state["entry"] != cursor
            cursor = state["exit"]
            is_verified = is_verified and not updated_state["is_due"]
            open_start = (
                open_start if state["last_start"] is None else state["last_start"]
            )
        yield updated_state


def _parse_message_parts(extents: DataFrame, with_bodies: bool) -> DataFrame:
    field_schema = ", ".join(map(" ".join, _FIELDS.items()))
    key_schema = "capture_id bigint, stream_no bigint, position bigint, start bigint"
    parse_extent = partial(_parts, with_bodies=with_bodies)
    output_schema = (
        f"{key_schema}, stop bigint, frames array<bigint>, body binary, {field_schema}"
    )
    return map_partitions(
        extents,
        lambda rows: (part for row in rows for part in parse_extent(row)),
        output_schema,
    )


def _parts(stretch: dict, with_bodies: bool) -> Iterator[dict]:
    """Yield one row per message part in an extent. Unless ``with_bodies`` is set, ``body`` holds only RPC headers."""
    content = stretch["content"]
    position = stretch["position"]
    frame_ends = stretch["ends"]
    if stretch.get("continues") and not stretch["entry"]:
        return
    entry_cursor = (
        Cursor(**stretch["entry"])
        if stretch.get("continues")
        else Cursor("message", position)
    )
    requested_starts = set(stretch.get("starts", ()))
    view = memoryview(content)
    for part in MessageParser(content, position, entry_cursor, _is_rpc(stretch)).parts:
        start = stretch["open_start"] if part.start is None else part.start
        if with_bodies and start not in requested_starts:
            continue
        row = (
            {name: stretch[name] for name in _EXTENT_KEY}
            | part.fields
            | {"start": start, "stop": part.end}
        )
        row["frames"] = stretch["frames"][
            bisect_right(frame_ends, start) : bisect_left(
                frame_ends, part.end or frame_ends[-1]
            )
            + 1
        ]
        if with_bodies or _is_rpc(stretch):
            body = b"".join(
                view[body_start - position : body_end - position]
                for body_start, body_end in part.body
            )
            row["body"] = body if with_bodies else body[:_RPC_HEADER_BYTES]
        if row.get("target"):
            row["decoded_target"] = unquote_to_bytes(row["target"])
        decoded_fields = {
            name: row[name].decode(errors="replace")
            for name in _FIELDS
            if isinstance(row.get(name), bytes)
        }
        yield row | decoded_fields
