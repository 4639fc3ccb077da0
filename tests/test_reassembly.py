"""Tests for protocol labelling from stream reassembly and conversation state. All conversations are synthetic."""

import struct

import pytest

from tapwatch.operators.decode import PORT_RULES
from tapwatch.plans import dissection
from tests import brute_force
from tests.builders import (
    A,
    B,
    arp,
    ethernet,
    ipv4,
    pcap,
    tcp_frame,
    with_timestamps,
    udp,
    uploads,
)
from tests.compare import read_table, records

MORE, SYN = 0x10, 0x02
TLS_HELLO = b"\x16\x03\x01\x00\x05hello"
JSON_REQUEST = b"POST /v1 HTTP/1.1\r\nHost: lab.test\r\nContent-Type: application/json\r\nContent-Length: 6\r\n\r\n"
JSON_RESPONSE = (
    b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\nContent-Type: application/json\r\n\r\n{}"
)


def client(payload=b"", seq=1, **fields):
    return tcp_frame(40000, 7777, payload, seq=seq, **fields)


def server_frame(payload, seq=1):
    return tcp_frame(7777, 40000, payload, B, A, seq=seq)


def rpc_call(program):
    return struct.pack(">6I", 77, 0, 2, program, 2, 3)


def udp_frame(payload, back=False):
    return ethernet(
        0x0800,
        (
            ipv4(17, udp(900, 901, payload))
            if not back
            else ipv4(17, udp(901, 900, payload), B, A)
        ),
    )


SCENARIOS = {
    "an opening split over segments": [
        (client(b"G", 1, flags=MORE), "TCP", "segment"),
        (client(b"ET", 2, flags=MORE), "TCP", "segment"),
        (client(b" / HTTP/1.1\r\n\r\n", 4), "HTTP", "message"),
    ],
    "segments out of order": [
        (client(b"SS", 1, flags=MORE), "TCP", "segment"),
        (client(b"2.0-lab\r\n", 5), "SSH", "conversation"),
        (client(b"H-", 3, flags=MORE), "TCP", "segment"),
    ],
    "sequence numbers that wrap around": [
        (client(b"RF", 2**32 - 2, flags=MORE), "TCP", "segment"),
        (client(b"B 003.008\n", 0), "VNC", "conversation"),
    ],
    "a service on an unusual port is remembered": [
        (client(b"before", 1), "TCP", "header"),
        (client(TLS_HELLO, 7), "TLS", "signature"),
        (server_frame(b"\x99 opaque bytes"), "TLS", "conversation"),
        (client(seq=17, flags=MORE), "TCP", "header"),
    ],
    "a retransmission": [
        (client(TLS_HELLO), "TLS", "message"),
        (client(TLS_HELLO), "TCP", "retransmission"),
    ],
    "reused ports start afresh": [
        (client(seq=0, flags=SYN), "TCP", "header"),
        (client(TLS_HELLO), "TLS", "message"),
        (client(seq=5000, flags=SYN), "TCP", "header"),
        (client(b"something else", 5001), "TCP", "header"),
    ],
    "a signature in the middle of a message": [
        (client(b"\x17\x03\x03\x00\x13hello", 1), "TCP", "segment"),
        (client(b"GET / HTTP/1.1", 11), "TLS", "message"),
    ],
    "a signature that needs many bytes": [
        (client(b"{" + b" " * 40 + b'"a":1}'), "JSON", "signature")
    ],
    **{
        f"a message split after byte {offset}": [
            (server_frame(JSON_RESPONSE[:offset]), "TCP", "segment"),
            (server_frame(JSON_RESPONSE[offset:], 1 + offset), "JSON", "message"),
        ]
        for offset in range(1, len(JSON_RESPONSE))
    },
    "replies take the program of their call": [
        (
            tcp_frame(900, 111, b"\x80\x00\x00\x18" + rpc_call(100_000)),
            "PORTMAP",
            "message",
        ),
        (
            tcp_frame(111, 900, struct.pack(">3I", 2**31 + 8, 78, 1), B, A),
            "RPC",
            "message",
        ),
        (
            tcp_frame(111, 900, struct.pack(">3I", 2**31 + 8, 77, 1), B, A, seq=13),
            "PORTMAP",
            "message",
        ),
    ],
    "a JSON body": [
        (client(JSON_REQUEST, 1, flags=MORE), "TCP", "segment"),
        (client(b"[1, 2]", 1 + len(JSON_REQUEST)), "JSON", "message"),
        (server_frame(b"HTTP/1.1 204 Done\r\n\r\n"), "HTTP", "message"),
    ],
    "remote procedure calls and their replies": [
        (client(b"\x80\x00\x00\x18" + rpc_call(100_021)), "RPC", "signature"),
        (udp_frame(rpc_call(100_000)), "PORTMAP", "signature"),
        (udp_frame(struct.pack(">3I", 77, 1, 0), back=True), "PORTMAP", "conversation"),
    ],
    "ports and headers as a last resort": [
        (tcp_frame(40000, 3306, b"\x01\x00\x00\x00\x0e"), "MYSQL", "rule"),
        (arp(1, A), "ARP", "header"),
        (b"runt", "UNKNOWN", "header"),
    ],
}


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled packets, using one capture per scenario and one pcap file per frame."""
    files = [
        (capture_id, pcap([record]))
        for capture_id, scenario in enumerate(SCENARIOS.values())
        for record in with_timestamps([frame for frame, _, _ in scenario])
    ]
    uploads_df = uploads(
        spark,
        [content for _, content in files],
        capture_id=[capture_id for capture_id, _ in files],
    )
    return records(
        dissection.Dissection(uploads_df, PORT_RULES).packets.orderBy("frame_no")
    )


@pytest.mark.parametrize("scene", SCENARIOS)
def test_scenario_yields_expected_protocol_and_evidence(labelled, scene):
    actual = [
        (row["protocol"], row["evidence"])
        for row in labelled
        if row["capture_id"] == list(SCENARIOS).index(scene)
    ]
    assert actual == [step[1:] for step in SCENARIOS[scene]]


def test_all_archived_frames_are_labelled_and_mostly_match_rule_based_labels(
    spark, data_dir
):
    files, rules = (
        read_table(data_dir, name).to_pylist()
        for name in ("capture_files", "protocol_rules")
    )
    reference = {
        (row["capture_id"], row["frame_no"]): row
        for row in brute_force.build_labelled_packets(files, rules)
    }
    actual = records(dissection.reassembled_protocol_labels(spark, data_dir))
    pairs = [
        (row, reference.pop((row["capture_id"], row["frame_no"]))) for row in actual
    ]
    assert not reference
    assert all(
        row["layer"] == expected["layer"] and row["ts"] == expected["ts"]
        for row, expected in pairs
    )
    assert sum(
        row["protocol"] == expected["protocol"] for row, expected in pairs
    ) > 0.95 * len(pairs)
