"""Tests for header decoding and packet labelling. All frames and their corruption are synthetic."""

import itertools
import random

from tapwatch.operators import decode, forensics
from tapwatch.operators.decode import DEFAULT_RULES, ProtocolRule
from tapwatch.plans import ingest, traffic
from tapwatch.sources.captures import cut_records, drop_status_rows
from tests import brute_force
from tests.builders import (
    A,
    B,
    C,
    arp,
    ethernet,
    ipv4,
    ipv6,
    pcap,
    tcp,
    tcp_frame,
    with_timestamps,
    udp,
    uploads,
)
from tests.compare import assert_same_rows, read_table, records, values

HEADER_COLUMNS = ("layer", "src_addr", "dst_addr", "src_port", "dst_port", "payload")
LAYER_CASES = [
    ("ARP", arp(1, A)),
    ("LLC", ethernet(38, bytes(38))),
    ("ETH", ethernet(0x88CC, bytes(30))),
    ("ICMP", ethernet(0x0800, ipv4(1, bytes(8)), tags=1)),
    ("IP", ethernet(0x0800, ipv4(17, udp(1, 2, b"later fragment"), fragment=185))),
    ("IP", ethernet(0x0800, ipv4(132, bytes(12)))),
    (
        "UDP",
        ethernet(
            0x0800, ipv4(17, udp(53, 40000, b"first fragment"), fragment=0x2000), tags=2
        ),
    ),
    (
        "UDP",
        ethernet(0x0800, ipv4(17, udp(0, 65535), "0.0.0.0", "255.255.255.255"), tags=5)
        + bytes(18),
    ),
    (
        "TCP",
        ethernet(
            0x0800,
            ipv4(6, tcp(1, 2, b"\xff\x00payload", options=bytes(12)), options=bytes(4)),
        ),
    ),
    ("TCP", ethernet(0x86DD, ipv6(6, tcp(443, 50000, b"six"))) + bytes(4)),
    ("ICMPV6", ethernet(0x86DD, ipv6(58, bytes(8)))),
    ("IPV6", ethernet(0x86DD, ipv6(0, bytes([17, 0]) + bytes(6) + udp(1, 2)))),
]


def frames_to_records(spark, frames, **options):
    return drop_status_rows(
        cut_records(uploads(spark, [pcap(with_timestamps(frames), **options)]))
    )


def assert_decoding_matches_brute_force(spark, frames):
    headers_df = decode.decode_headers(frames_to_records(spark, frames)).select(
        "record_no", *HEADER_COLUMNS
    )
    expected = [
        {"record_no": record_no}
        | brute_force.select_columns(brute_force.decode(frame), *HEADER_COLUMNS)
        for record_no, frame in enumerate(frames, 1)
    ]
    assert_same_rows(headers_df, expected)


def test_decodes_each_layer(spark):
    headers_df = decode.decode_headers(
        frames_to_records(spark, [frame for _, frame in LAYER_CASES])
    )
    assert [layer for _, layer in values(headers_df, "record_no", "layer")] == [
        layer for layer, _ in LAYER_CASES
    ]
    assert values(headers_df.filter("record_no = 9"), *HEADER_COLUMNS) == [
        ("TCP", A, B, 1, 2, b"\xff\x00payload")
    ]


def test_decodes_frames_truncated_at_every_length(spark):
    assert_decoding_matches_brute_force(
        spark,
        [frame[:size] for _, frame in LAYER_CASES for size in range(len(frame) + 1)],
    )


def test_decodes_frames_with_corrupt_headers(spark):
    rng, frames = random.Random(2), []
    for _, frame in LAYER_CASES * 300:
        corrupted = bytearray(frame)
        for offset in rng.sample(range(12, len(frame)), 3):
            corrupted[offset] = rng.choice(
                [0, 1, 6, 17, 0x45, 0x81, 0xFF, rng.randrange(256)]
            )
        frames.append(bytes(corrupted))
    assert_decoding_matches_brute_force(spark, frames)


def test_ipv6_addresses_are_canonical_for_every_pattern_of_zeros(spark):
    addresses = [
        ":".join(groups)
        for nonzero in ("a0", "b")
        for groups in itertools.product(["0", nonzero], repeat=8)
    ]
    frames = [
        ethernet(0x86DD, ipv6(58, b"", src=address))
        for address in (*addresses, "::ffff:10.0.0.1")
    ]
    assert_decoding_matches_brute_force(spark, frames)


def test_unsupported_link_type_decodes_as_unknown(spark):
    headers_df = decode.decode_headers(
        frames_to_records(spark, [tcp_frame(1, 2)], link_type=147)
    )
    assert values(headers_df, *HEADER_COLUMNS) == [
        ("UNKNOWN", None, None, None, None, None)
    ]


def test_labels_application_protocol_and_extracts_http_fields(spark):
    cases = [
        (tcp_frame(40000, 80, flags=2), "TCP", None, None),
        (tcp_frame(40000, 9000, b"GET / HTTP/1.1"), "HTTP", "GET", None),
        (tcp_frame(40000, 80, b"q" * 1200 + b" /"), "HTTP", "q" * 1200, None),
        (tcp_frame(40000, 80, b"G\xc9T /"), "HTTP", None, None),
        (tcp_frame(80, 40000, b"HTTP/1.0 4041"), "HTTP", None, 404),
        (tcp_frame(80, 40000, b"HTTP/1.2 404 x"), "HTTP", None, None),
        (tcp_frame(40000, 21, b"USER nobody"), "FTP", None, None),
        (tcp_frame(40000, 443, b"SSH-2.0"), "SSH", None, None),
        (ethernet(0x0800, ipv4(17, udp(53, 40000, b"\x00"))), "DNS", None, None),
        (ethernet(0x0800, ipv4(17, udp(7, 80, b"GET /"))), "UDP", None, None),
    ]
    labelled_df = decode.label_frames(
        frames_to_records(spark, [case[0] for case in cases]), DEFAULT_RULES
    )
    labels = values(labelled_df, "record_no", "protocol", "http_method", "http_status")
    assert [label[1:] for label in labels] == [case[1:] for case in cases]


def test_rules_can_be_empty_or_contain_special_characters(spark):
    frames_df = frames_to_records(spark, [tcp_frame(1, 2, b"x")])
    assert values(decode.label_frames(frames_df, []), "protocol") == ["TCP"]
    protocol = "it's \\ ${odd}"
    assert values(
        decode.label_frames(frames_df, [ProtocolRule("TCP", None, b"", protocol)]),
        "protocol",
    ) == [protocol]


def test_archive_headers_match_reference(spark, data_dir):
    files = read_table(data_dir, "capture_files").to_pylist()
    assert_same_rows(
        ingest.decode_frame_headers(spark, data_dir),
        brute_force.build_header_table(files),
    )


def test_archive_arp_conflicts_match_reference(spark, data_dir):
    expected = brute_force.arp_conflicts(
        read_table(data_dir, "capture_files").to_pylist()
    )
    assert expected
    assert_same_rows(traffic.arp_claim_conflicts(spark, data_dir), expected)


def test_arp_claims_exclude_probes_and_truncated_messages(spark):
    frames = [
        arp(1, A),
        arp(1, A),
        arp(2, A),
        arp(3, C),
        arp(4, C)[:-1],
        arp(5, "0.0.0.0"),
        arp(6, "0.0.0.0"),
    ]
    conflicts = records(
        forensics.find_arp_conflicts(
            decode.extract_arp_claims(frames_to_records(spark, frames))
        )
    )
    assert {
        (row["ip_addr"], row["mac_addr"], row["claimants"], row["claim_count"])
        for row in conflicts
    } == {
        (A, "02:00:00:00:00:01", 2, 2),
        (A, "02:00:00:00:00:02", 2, 1),
    }
