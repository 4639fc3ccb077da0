"""Decode raw frames into the packet table using column expressions over the frame bytes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tapwatch.functions.expressions import with_columns, aliased_columns, quoted
from tapwatch.functions.wire import (
    as_text,
    field,
    format_ipv4_address,
    ipv6_address,
    mac_address,
    starts_with,
    read_uint,
)
from tapwatch.operators.ordered import with_running_aggregates
from tapwatch.operators.relational import collect_bounded
from tapwatch.session import stage
from tapwatch.sources.pcap import ETHERNET

DECODED_COLUMNS = (
    "protocol",
    "src_addr",
    "dst_addr",
    "src_port",
    "dst_port",
    "http_method",
    "http_status",
)
_MAX_RULES = 10_000

# EtherType values: customer and service VLAN tags, then the supported network protocols.
_VLAN_TAGS = ("8100", "88A8")
_IPV4 = "X'0800'"
_ARP = "X'0806'"
_IPV6 = "X'86DD'"
_FIRST_ETHER_TYPE = "X'0600'"
# Non-Ethernet link types: Linux cooked capture (SLL), and those with IP at a fixed offset (raw IP and loopback).
_COOKED = 113
_COOKED_V2 = 276
_COOKED_LLC = "X'0004'"
_IP_OFFSETS = {0: 4, 101: 0, 108: 4, 228: 0, 229: 0}
# IP protocol numbers.
_ICMP = "X'01'"
_TCP = "X'06'"
_UDP = "X'11'"
_ICMPV6 = "X'3A'"
# ARP header prefix: hardware type, protocol type and both address lengths.
_ARP_FOR_ETHERNET_AND_IPV4 = "X'000108000604'"
# Patterns that capture the method of an HTTP request line and the code of a status line.
_HTTP_METHOD = r"^([A-Za-z]+) "
_HTTP_STATUS = r"^HTTP/1\.[01] (\d{3})"


class ProtocolRule(NamedTuple):
    """Identifies the application protocol of a TCP or UDP payload. A port or prefix of None is a wildcard."""

    transport: str
    port: int | None
    payload_prefix: bytes | None
    protocol: str


# Registered ports of services commonly found in office and lab networks.
_TCP_SERVICES = {
    20: "FTP-DATA",
    21: "FTP",
    22: "SSH",
    23: "TELNET",
    25: "SMTP",
    53: "DNS",
    80: "HTTP",
    111: "RPC",
    139: "NBSS",
    443: "TLS",
    445: "SMB",
    3306: "MYSQL",
    5900: "VNC",
}
_UDP_SERVICES = {
    53: "DNS",
    67: "DHCP",
    69: "TFTP",
    111: "PORTMAP",
    123: "NTP",
    137: "NBNS",
    138: "BROWSER",
    161: "SNMP",
    443: "QUIC",
    1900: "SSDP",
    5353: "MDNS",
    5355: "LLMNR",
    17500: "DB-LSP-DISC",
}
_HTTP_PREFIXES = (
    "GET ",
    "POST ",
    "PUT ",
    "DELETE ",
    "HEAD ",
    "OPTIONS ",
    "PATCH ",
    "CONNECT ",
    "TRACE ",
    "HTTP/1.",
)

PORT_RULES = (
    *(ProtocolRule("TCP", port, None, name) for port, name in _TCP_SERVICES.items()),
    *(ProtocolRule("UDP", port, None, name) for port, name in _UDP_SERVICES.items()),
)
DEFAULT_RULES = (
    *(ProtocolRule("TCP", None, prefix.encode(), "HTTP") for prefix in _HTTP_PREFIXES),
    ProtocolRule("TCP", None, b"SSH-", "SSH"),
    *PORT_RULES,
)


def load_rules(rules: DataFrame) -> list[ProtocolRule]:
    """Collect the rule table to the driver and return the rules in evaluation order."""
    rows = sorted(
        collect_bounded(rules, _MAX_RULES, "protocol rules"),
        key=lambda row: row.rule_no,
    )
    return [ProtocolRule(*(row[name] for name in ProtocolRule._fields)) for row in rows]


def decode_link_layer(records: DataFrame, any_link: bool = False) -> DataFrame:
    """Add ``link``, ``network_at`` (the offset after any VLAN tags), ``ether_type`` and ``src_mac_at``.

    ``link`` is set only for a complete link-layer header: ETH, or also SLL if ``any_link`` is true. Raw IP and
    loopback frames have a null ``link``, and with ``any_link`` their ``ether_type`` is inferred from the IP version.
    """
    if not any_link:
        header_columns = {
            "link": f"IF(link_type = {ETHERNET} AND length(frame) >= 14, 'ETH', NULL)",
            "src_mac_at": "6",
        }
        return _skip_vlan_tags(
            with_columns(records, **header_columns, link_size="14", type_at="12")
        )

    header_sizes = {ETHERNET: 14, _COOKED: 16, _COOKED_V2: 20, **_IP_OFFSETS}
    with_offsets = with_columns(
        records,
        link_size=f"CASE link_type {' '.join(f'WHEN {link} THEN {size}' for link, size in header_sizes.items())} END",
        type_at=f"IF(link_type = {_COOKED_V2}, 0, IF(link_type = {_COOKED}, 14, 12))",
        src_mac_at=f"""CASE WHEN link_type = {ETHERNET} THEN 6
            WHEN link_type = {_COOKED} AND {field("frame", 4, 2)} = X'0006' THEN 6
            WHEN link_type = {_COOKED_V2} AND {field("frame", 11, 1)} = X'06' THEN 12 END""",
    )
    link = f"""CASE WHEN length(frame) < link_size THEN NULL
        WHEN link_type = {ETHERNET} THEN 'ETH' WHEN link_type IN ({_COOKED}, {_COOKED_V2}) THEN 'SLL' END"""
    inferred_type = f"CASE left(hex({field('frame', 'link_size', 1)}), 1) WHEN '4' THEN {_IPV4} WHEN '6' THEN {_IPV6} END"
    decoded = _skip_vlan_tags(with_columns(with_offsets, link=link))
    return with_columns(
        decoded,
        ether_type=f"IF(link_type IN {tuple(_IP_OFFSETS)}, {inferred_type}, ether_type)",
    )


def _skip_vlan_tags(frames: DataFrame) -> DataFrame:
    def is_vlan_tag(offset: str) -> str:
        return f"{field('frame', offset, 2)} IN ({', '.join(f'X{quoted(tag)}' for tag in _VLAN_TAGS)})"

    inner_tags = f"regexp_extract(hex(substring(frame, link_size + 3)), '^(?:(?:{'|'.join(_VLAN_TAGS)}).{{4}})*+', 0)"
    tag_bytes = f"""CASE WHEN link IS NULL OR NOT {is_vlan_tag("type_at")} THEN 0
        WHEN NOT {is_vlan_tag("link_size + 2")} THEN 4 WHEN NOT {is_vlan_tag("link_size + 6")} THEN 8
        ELSE 4 + int(length({inner_tags}) / 2) END"""
    with_offset = with_columns(frames, network_at=f"link_size + {tag_bytes}")
    inner_type = field(
        "frame", "IF(network_at = link_size, type_at, network_at - 2)", 2
    )
    return with_columns(
        with_offset,
        ether_type=f"IF(link IS NOT NULL AND length(frame) >= network_at, {inner_type}, NULL)",
    )


def decode_headers(records: DataFrame, any_link: bool = False) -> DataFrame:
    """Add ``layer``, addresses, ports, ``payload`` and the offsets ``transport_at`` and ``payload_at``.

    ``layer`` is the innermost decoded layer. Truncated headers are ignored, and decoding stops at
    IPv6 extension headers and at non-initial IPv4 fragments. The payload ends at ``datagram_end``,
    which is derived from the length field of the IP header, so Ethernet padding is excluded.
    Only Ethernet frames are decoded by default; ``any_link`` adds Linux cooked, raw IP and loopback frames.
    """
    ipv4_header_size = "int(shiftright(ip_start, 48) & 15) * 4"
    frames = with_columns(
        decode_link_layer(records, any_link),
        ip_start=f"IF(ether_type IN ({_IPV4}, {_IPV6}), {read_uint('frame', 'network_at', 7)}, NULL)",
    )
    frames = with_columns(
        frames,
        is_ipv4=f"(ether_type = {_IPV4} AND {ipv4_header_size} >= 20 AND length(frame) >= network_at + {ipv4_header_size}) <=> true",
        is_ipv6=f"(ether_type = {_IPV6} AND length(frame) >= network_at + 40) <=> true",
    )
    has_zero_fragment_offset = (
        f"(ip_start & 31) = 0 AND {field('frame', 'network_at + 7', 1)} = X'00'"
    )
    frames = with_columns(
        frames,
        transport_at=f"network_at + CASE WHEN is_ipv4 THEN {ipv4_header_size} WHEN is_ipv6 THEN 40 END",
        datagram_end="network_at + int(IF(is_ipv4, shiftright(ip_start, 24) & 65535, "
        "40 + (shiftright(ip_start, 8) & 65535)))",
        ip_protocol=f"CASE WHEN is_ipv4 AND {has_zero_fragment_offset} THEN {field('frame', 'network_at + 9', 1)} "
        f"WHEN is_ipv6 THEN {field('frame', 'network_at + 6', 1)} END",
        src_ipv4=f"IF(is_ipv4, {read_uint('frame', 'network_at + 12', 4)}, NULL)",
        dst_ipv4=f"IF(is_ipv4, {read_uint('frame', 'network_at + 16', 4)}, NULL)",
    )
    frames = with_columns(
        frames,
        header_size=f"CASE ip_protocol WHEN {_UDP} THEN 8 "
        f"WHEN {_TCP} THEN int(shiftright({read_uint('frame', 'transport_at + 12', 1)}, 4)) * 4 END",
    )
    has_full_header = f"header_size >= IF(ip_protocol = {_TCP}, 20, 8) AND length(frame) >= transport_at + header_size"
    frames = with_columns(
        frames,
        payload_at=f"IF({has_full_header}, transport_at + header_size, NULL)",
        ports=f"IF({has_full_header}, {read_uint('frame', 'transport_at', 4)}, NULL)",
    )
    layer = f"""CASE
        WHEN payload_at IS NOT NULL THEN IF(ip_protocol = {_TCP}, 'TCP', 'UDP')
        WHEN ip_protocol = {_ICMP} THEN 'ICMP'
        WHEN ip_protocol = {_ICMPV6} THEN 'ICMPV6'
        WHEN is_ipv4 THEN 'IP'
        WHEN is_ipv6 THEN 'IPV6'
        WHEN ether_type = {_ARP} THEN 'ARP'
        WHEN IF(link = 'ETH', ether_type < {_FIRST_ETHER_TYPE}, ether_type = {_COOKED_LLC}) THEN 'LLC'
        ELSE coalesce(link, 'UNKNOWN') END"""
    return frames.select(
        *records.columns,
        "transport_at",
        "payload_at",
        "datagram_end",
        *aliased_columns(
            layer=layer,
            src_addr=_address_sql(
                "src_ipv4",
                ipv6_at=8,
                mac_at="src_mac_at",
                has_mac="isnotnull(link) AND src_mac_at > 0",
            ),
            dst_addr=_address_sql(
                "dst_ipv4", ipv6_at=24, mac_at="0", has_mac="link = 'ETH'"
            ),
            src_port="int(shiftright(ports, 16))",
            dst_port="int(ports & 65535)",
            payload=field(
                "frame", "payload_at", "greatest(datagram_end - payload_at, 0)"
            ),
        ),
    )


def _address_sql(ipv4_column: str, ipv6_at: int, mac_at: str, has_mac: str) -> str:
    return (
        f"CASE WHEN is_ipv4 THEN {format_ipv4_address(ipv4_column)} "
        f"WHEN is_ipv6 THEN {ipv6_address('frame', f'network_at + {ipv6_at}')} "
        f"WHEN {has_mac} THEN {mac_address('frame', mac_at)} END"
    )


def match_protocol_sql(rules: Sequence[ProtocolRule], payload: str = "payload") -> str:
    """Build a SQL expression that returns the protocol of the first rule matching a decoded frame, or null."""
    cases = []
    for rule in rules:
        conditions = [f"layer = {quoted(rule.transport)}"]
        if rule.port is not None:
            conditions.append(f"(src_port = {rule.port} OR dst_port = {rule.port})")
        if rule.payload_prefix is not None:
            conditions.append(starts_with(payload, rule.payload_prefix))
        cases.append(f"WHEN {' AND '.join(conditions)} THEN {quoted(rule.protocol)}")
    return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS string)"


def apply_rules(decoded: DataFrame, rules: Sequence[ProtocolRule]) -> DataFrame:
    """Add ``protocol`` and the HTTP fields to decoded frames. Frames without a payload fall back to ``layer``."""
    labelled = with_columns(
        decoded,
        protocol=f"coalesce(IF(length(payload) > 0, {match_protocol_sql(rules)}, NULL), layer)",
    )

    def extract_http_field(pattern: str) -> str:
        return f"IF(protocol = 'HTTP', nullif(regexp_extract({as_text('payload')}, r'{pattern}'), ''), NULL)"

    return with_columns(
        labelled,
        http_method=extract_http_field(_HTTP_METHOD),
        http_status=f"int({extract_http_field(_HTTP_STATUS)})",
    )


def label_frames(
    records: DataFrame, rules: Sequence[ProtocolRule], any_link: bool = False
) -> DataFrame:
    """Add all packet table columns except ``frame_no``."""
    return apply_rules(decode_headers(records, any_link), rules).select(
        *records.columns, *DECODED_COLUMNS
    )


def number_frames(records: DataFrame) -> DataFrame:
    """Add ``frame_no``, the 1-based sequence number of each record across a capture's rotated files.

    Uses a running total of per-file record counts to avoid sorting the records. The input is
    read twice, so callers should stage it first.
    """
    counts = records.groupBy("file_id", "capture_id", "file_no").agg(
        *aliased_columns(record_count="count(*)")
    )
    order_by = ["file_no", "file_id"]
    running_totals = with_running_aggregates(
        counts,
        ["capture_id"],
        "shiftright(file_no, 12)",
        order_by,
        so_far=("sum", "record_count"),
    )
    offsets = stage(
        running_totals.selectExpr("file_id", "so_far - record_count AS frames_before")
    )
    return with_columns(
        records.join(offsets, "file_id"), frame_no="frames_before + record_no"
    ).drop("frames_before")


def extract_arp_claims(records: DataFrame) -> DataFrame:
    """Extract the sender's ``ip_addr`` and ``mac_addr`` from complete Ethernet/IPv4 ARP messages, skipping 0.0.0.0."""
    messages = decode_link_layer(records).filter(
        f"ether_type = {_ARP} AND length(frame) >= network_at + 28 "
        f"AND {field('frame', 'network_at', 6)} = {_ARP_FOR_ETHERNET_AND_IPV4}"
    )
    senders = with_columns(
        messages, sender_ip=read_uint("frame", "network_at + 14", 4)
    ).filter("sender_ip != 0")
    return senders.select(
        "capture_id",
        "ts",
        *aliased_columns(
            ip_addr=format_ipv4_address("sender_ip"),
            mac_addr=mac_address("frame", "network_at + 8"),
        ),
    )
