"""Stateful protocol classification based on reassembled messages and conversation history.

Port and prefix rules evaluate each frame in isolation. They miss services on non-standard ports after
the initial bytes, miss prefixes split across segments, and count retransmissions as new application
traffic. This module labels a frame by the message it completes. Other payloads are matched by the
signature of their reassembled bytes, then by the conversation's last detected protocol, with the
rules as the final fallback. No step buffers an entire connection.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.wire import as_text, field, read_uint
from tapwatch.operators.decode import (
    DECODED_COLUMNS,
    ProtocolRule,
    apply_rules,
    decode_headers,
)
from tapwatch.operators.messages import MESSAGE_KEY, Messages
from tapwatch.operators.ordered import with_running_aggregates
from tapwatch.operators.relational import null_safe_join
from tapwatch.operators.streams import (
    ACK,
    ENDPOINTS,
    FRAME_CHUNK,
    FRAME_KEY,
    STREAM_KEY,
    SYN,
    Reassembly,
    with_tcp_fields,
)
from tapwatch.operators.walks import map_partitions
from tapwatch.schemas import PACKET_SCHEMA
from tapwatch.session import run_concurrently, stage

_ENDPOINTS_SQL = "src_addr || ' ' || src_port, dst_addr || ' ' || dst_port"
_CONNECTION_KEY_SQL = f"least({_ENDPOINTS_SQL}) || ' ' || greatest({_ENDPOINTS_SQL})"

# Assigned RPC program numbers that map to a dedicated protocol label.
_RPC_PROGRAMS = {100_000: "PORTMAP", 100_003: "NFS"}

# Regexes for the leading bytes of each protocol's messages. The first match takes precedence.
_RPC_CALL = r"(?:.{4}){1,2}\x00{7}\x02"
_SIGNATURES = {
    "HTTP": r"HTTP/1\.[01] \d{3}|(?i:GET|POST|PUT|DELETE|HEAD|OPTIONS|PATCH|TRACE|PROPFIND) (?:[/*]|http)",
    "JSON": r'\[?\{\s*"',
    "TLS": r"[\x14-\x17]\x03[\x00-\x04]",
    "SSH": r"SSH-\d\.",
    "VNC": r"RFB \d{3}\.",
    "SMB": r"\x00.{3}[\xfe\xff]SMB",
    "MYSQL": r".{2}\x00\x00\x0a\d+\.\d",
    "PORTMAP": _RPC_CALL + r"\x00\x01\x86\xa0",
    "NFS": _RPC_CALL + r"\x00\x01\x86\xa3",
    "RPC": _RPC_CALL + r"\x00\x01",
    "GQUIC": r"\x0d(?:.{8})?Q0",
    "QUIC": r"[\xc0-\xff]\x00\x00\x00\x01",
}
_ANY_SIGNATURE = re.compile(
    "|".join(
        f"(?P<{name}>{pattern})" for name, pattern in _SIGNATURES.items()
    ).encode(),
    re.DOTALL,
)


def dissect(
    records: DataFrame, rules: Sequence[ProtocolRule], any_link: bool = False
) -> DataFrame:
    """Label frames like ``decode.label_frames``, replacing the raw frame with ``layer``, TCP fields and ``payload``."""
    labelled = with_tcp_fields(apply_rules(decode_headers(records, any_link), rules))
    return labelled.select(
        *records.columns, *DECODED_COLUMNS, "layer", "seq", "flags", "payload"
    ).drop("frame")


def label_conversations(
    frames: DataFrame, reassembly: Reassembly, messages: Messages
) -> DataFrame:
    """Build the packet table from dissected, numbered frames, with ``layer``, ``application`` and ``evidence``.

    ``application`` is the payload's application protocol, or null if unknown. ``protocol`` is the label a
    dissector would show: retransmissions and segments that do not complete a message remain TCP.
    A frame that completes multiple messages is labelled by the first. ``evidence`` is one of ``message``,
    ``signature``, ``conversation``, ``rule``, ``segment``, ``retransmission`` or ``header``.
    """
    connection_frames, message_frames, burst_frames = run_concurrently(
        frames.sparkSession,
        lambda: stage(_with_connections(frames)),
        lambda: stage(_map_frames_to_messages(reassembly, messages)),
        lambda: stage(_burst_frames(reassembly)),
    )
    enriched = with_columns(
        connection_frames.join(message_frames, FRAME_KEY, "left").join(
            burst_frames, FRAME_KEY, "left"
        ),
        signature="coalesce(completed.label, part_of, burst_signature, signature)",
    )
    forward_filled = with_running_aggregates(
        stage(enriched.drop("burst_signature")),
        ("capture_id", "layer", "conversation", "connection"),
        FRAME_CHUNK,
        ["frame_no"],
        last_seen=("max", "IF(signature IS NULL, NULL, struct(frame_no, signature))"),
    )
    classified = with_columns(
        forward_filled,
        application="IF(has_payload, coalesce(last_seen.signature, nullif(protocol, layer)), NULL)",
        evidence="""CASE
            WHEN NOT has_payload THEN 'header'
            WHEN completed IS NOT NULL THEN 'message'
            WHEN layer = 'TCP' AND ends_burst IS NULL THEN 'retransmission'
            WHEN part_of IS NOT NULL OR NOT ends_burst THEN 'segment'
            WHEN signature IS NOT NULL THEN 'signature'
            WHEN last_seen IS NOT NULL THEN 'conversation'
            WHEN protocol != layer THEN 'rule'
            ELSE 'header' END""",
    )
    is_identified = "evidence IN ('message', 'signature', 'conversation', 'rule')"
    http_fields = {
        name: f"CASE WHEN completed IS NOT NULL THEN completed.{name} "
        f"WHEN {is_identified} AND application = 'HTTP' THEN {name} END"
        for name in ("http_method", "http_status")
    }
    labelled = with_columns(
        classified, protocol=f"IF({is_identified}, application, layer)", **http_fields
    )
    return labelled.select(*PACKET_SCHEMA, "layer", "application", "evidence")


def _with_connections(frames: DataFrame) -> DataFrame:
    """Identify connections by their initial SYN to handle port reuse, and match UDP payload signatures."""
    when_clauses = " ".join(
        f"WHEN datagram RLIKE r'(?s)^(?:{pattern})' THEN '{name}'"
        for name, pattern in _SIGNATURES.items()
    )
    annotated = with_columns(
        frames, datagram=as_text("IF(layer = 'UDP', payload, NULL)")
    ).select(
        *PACKET_SCHEMA,
        "layer",
        *aliased_columns(
            conversation=_CONNECTION_KEY_SQL,
            opening=f"IF(flags & {SYN | ACK} = {SYN}, struct(frame_no, seq), NULL)",
            has_payload="(length(payload) > 0) <=> true",
            signature=f"CASE {when_clauses} END",
        ),
    )
    keys = ("capture_id", "layer", "conversation")
    with_latest_syn = with_running_aggregates(
        annotated, keys, FRAME_CHUNK, ["frame_no"], connection=("max", "opening")
    )
    return with_columns(with_latest_syn, connection="connection.seq").drop("opening")


def _map_frames_to_messages(reassembly: Reassembly, messages: Messages) -> DataFrame:
    """Map each frame of a complete message to the first message it ``completed`` and one it is ``part_of``."""
    non_rpc = with_columns(messages.whole.filter("kind != 'RPC'"), label="kind")
    labelled = non_rpc.unionByName(
        _label_rpc(messages.whole.filter("kind = 'RPC'"), reassembly).select(
            non_rpc.columns
        )
    )
    metadata = labelled.selectExpr(
        *MESSAGE_KEY,
        "frame_no",
        "struct(start, label, http_method, http_status) AS about",
    )
    return (
        null_safe_join(messages.frames(), metadata, MESSAGE_KEY)
        .groupBy("capture_id", "supplier")
        .agg(
            *aliased_columns(
                completed="min(IF(supplier = frame_no, about, NULL))",
                part_of="min(about).label",
            )
        )
        .withColumnRenamed("supplier", "frame_no")
    )


def _label_rpc(records: DataFrame, reassembly: Reassembly) -> DataFrame:
    """Label RPC records by program. Replies use the latest call with the same XID in the opposite direction."""
    message_type = field("rpc_header", 4, 4)
    is_call = f"{message_type} = X'00000000' AND length(rpc_header) >= 16"
    forward_key = "src_addr, src_port, dst_addr, dst_port"
    reverse_key = "dst_addr, dst_port, src_addr, src_port"
    keyed = with_columns(
        null_safe_join(
            records, reassembly.streams.select(*STREAM_KEY, *ENDPOINTS), STREAM_KEY
        ),
        xid=field("rpc_header", 0, 4),
        caller=f"CASE WHEN {is_call} THEN concat_ws(' ', {forward_key}) "
        f"WHEN {message_type} = X'00000001' THEN concat_ws(' ', {reverse_key}) END",
    )
    call_expr = f"IF({is_call}, struct(frame_no, start, {read_uint('rpc_header', 12, 4)} AS program), NULL)"
    matched = with_running_aggregates(
        keyed,
        ("capture_id", "caller", "xid"),
        FRAME_CHUNK,
        ["frame_no", "start"],
        call=("max", call_expr),
    )
    when_clauses = " ".join(
        f"WHEN {number} THEN '{name}'" for number, name in _RPC_PROGRAMS.items()
    )
    return with_columns(
        matched, label=f"CASE call.program {when_clauses} ELSE 'RPC' END"
    )


def _burst_frames(reassembly: Reassembly) -> DataFrame:
    """For each frame that contributed bytes, return whether it ends a burst and the signature of any it starts.

    A burst ends at a PSH or FIN flag, or at the end of a contiguous extent.
    """
    output_schema = (
        "capture_id bigint, frame_no bigint, ends_burst boolean, signature string"
    )
    fragments = map_partitions(
        reassembly.stretches,
        lambda rows: (fragment for row in rows for fragment in _pieces(row)),
        output_schema,
    )
    return fragments.groupBy(*FRAME_KEY).agg(
        *aliased_columns(
            ends_burst="bool_or(ends_burst)", burst_signature="min(signature)"
        )
    )


def _pieces(extent: dict) -> Iterator[dict]:
    burst_offset = 0
    for frame_no, end, pushed in zip(
        extent["frames"], extent["ends"], extent["pushed"]
    ):
        match = (
            None
            if burst_offset is None
            else _ANY_SIGNATURE.match(extent["content"], burst_offset)
        )
        yield {
            "capture_id": extent["capture_id"],
            "frame_no": frame_no,
            "ends_burst": pushed or end == extent["ends"][-1],
            "signature": match and match.lastgroup,
        }
        burst_offset = end - extent["position"] if pushed else None
