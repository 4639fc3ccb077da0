"""Builders for small test inputs. All addresses, payloads and corrupt files are synthetic."""

import csv
import io
import ipaddress
import itertools
import math
import random
import shutil
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapwatch.operators.relational import create_local_df
from tapwatch.schemas import (
    CAPTURE_FILE_SCHEMA,
    DELIVERED_PACKET_SCHEMA,
    NUMERIC_FEATURES,
    Schema,
)
from tapwatch.sources.feature_csv import HEADER

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MICROS = int(START.timestamp()) * 10**6
A, B, C, D = (f"172.20.1.{host}" for host in range(1, 5))
EXTERNAL_ADDR = "198.51.100.1"

ALL_TABLES = (
    "packets",
    "captures",
    "attack_runs",
    "capture_files",
    "mixed_capture_files",
    "dissected_frames",
    "packet_lines",
    "baseline_windows",
    "feature_files",
    "stored_models",
    "threat_classes",
    "protocol_rules",
)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def packet(seconds: float, src: str | None = A, dst: str | None = B, **fields) -> dict:
    defaults = {
        "capture_id": 1,
        "protocol": "TCP",
        "src_port": 40000,
        "dst_port": 80,
        "length": 60,
    }
    return {
        **defaults,
        "ts": at(seconds),
        "received_at": at(seconds + 1),
        "src_addr": src,
        "dst_addr": dst,
        **fields,
    }


def packets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of delivered packets. ``frame_no`` defaults to the row's 1-based position."""
    return table(
        spark,
        DELIVERED_PACKET_SCHEMA,
        [{"frame_no": frame_no, **row} for frame_no, row in enumerate(rows, 1)],
    )


def random_packets(seed: int, count: int, seconds: int = 600) -> list[dict]:
    """Generate edge-case packets: nulls, similar subnets, tied times, window boundaries, late data and duplicates."""
    choice = random.Random(seed).choice
    hosts = [A, B, C, D, "172.20.10.5", EXTERNAL_ADDR, "", None]
    rows = []
    for index in range(count):
        offset_seconds = choice(range(-seconds, seconds, 5)) + choice([0, 0, 0.25])
        row = packet(
            offset_seconds,
            choice(hosts),
            choice(hosts),
            capture_id=choice([1, 1, 1, 2, -3]),
            frame_no=index * 700,
            protocol=choice(
                [
                    "TCP",
                    "TCP",
                    "UDP",
                    "ARP",
                    "ARP/RARP",
                    "SSH",
                    "SSH",
                    "HTTP",
                    "tcp",
                    "it's",
                ]
            ),
            src_port=choice([22, 80, 40000, 40001, 40002, 40003, None]),
            dst_port=choice([22, 22, 80, 40000, None]),
            length=choice([0, 60, 99, 100, 1500, 70_000]),
            http_method=choice([None, None, "", "GET", "get", "POST", "PUT"]),
            http_status=choice([None, None, 42, 200, 399, 400, 499, 500, 599, 600]),
            received_at=at(offset_seconds + choice([1, 1, 1, 150, 90_000])),
        )
        rows += [row] * choice([1] * 9 + [3])
    return rows


def random_windows(seed: int, count: int) -> list[dict]:
    """Generate labelled windows that cover edge cases.

    These include non-finite and negative values, a constant feature, unusual lists and labels, and duplicates.
    """
    rng = random.Random(seed)
    protocol_lists = [
        None,
        "",
        "[]",
        "['TCP', 'ARP']",
        "[TCP\tARP]",
        "['tcp' 'É\u00a0X']",
        "['A' 'B' 'C' 'D' 'E' 'F']",
        "A,B,C,D,E",
    ]
    rows = []
    while len(rows) < count:
        feature_values = [
            None,
            math.nan,
            math.inf,
            -0.0,
            -3.5,
            1.0,
            *(rng.uniform(0, 50) for _ in range(20)),
        ]
        row = {name: rng.choice(feature_values) for name in NUMERIC_FEATURES} | {
            "window_start": rng.choice([None, START]),
            "http_5xx_count": 0.1,
            "top_5_protocols": rng.choice(protocol_lists),
            "top_5_internal_protocols": rng.choice(protocol_lists[3:5]),
            "label": rng.choice(
                [
                    None,
                    "",
                    "Hydra",
                    "hydra",
                    "Docker",
                    "Regular_traffic",
                    "Regular_traffic",
                    "new",
                ]
            ),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, -7)]


def feature_csv_text(windows: list[dict]) -> str:
    """Serialise windows as feature CSV text, leaving non-finite values blank."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(HEADER)
    for row in windows:
        date = row["window_start"] and f"{row['window_start']:%Y-%m-%d %H:%M:%S}"
        feature_values = (
            row[name] if math.isfinite(row[name] or 0) else None
            for name in NUMERIC_FEATURES
        )
        writer.writerow(
            [
                0,
                date,
                *feature_values,
                row["top_5_protocols"],
                row["top_5_internal_protocols"],
                row["label"],
            ]
        )
    return buffer.getvalue()


def create_data_folder(folder: Path, base: str, **tables: DataFrame) -> str:
    """Write the given tables to a data folder and copy the remaining tables from ``base``."""
    folder.mkdir(exist_ok=True)
    for name in ALL_TABLES:
        if name in tables:
            pq.write_table(tables[name].toArrow(), folder / f"{name}.parquet")
        else:
            shutil.copyfile(f"{base}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def ethernet(ether_type: int, body: bytes, tags: int = 0) -> bytes:
    return (
        bytes.fromhex("0200000000bb0200000000aa")
        + b"\x81\x00\x00\x07" * tags
        + struct.pack(">H", ether_type)
        + body
    )


def link_frame(link_type: int, datagram: bytes) -> bytes:
    """Encapsulate an IP datagram in a frame of the given link type."""
    ether_type = 0x86DD if datagram[:1] == b"\x60" else 0x0800
    address = bytes.fromhex("0200000000aa0000")
    headers = {
        0: b"\2\0\0\0",
        1: ethernet(ether_type, b""),
        108: b"\0\0\0\2",
        113: struct.pack(">3H8sH", 0, 1, 6, address, ether_type),
        276: struct.pack(">2HIH2B8s", ether_type, 0, 1, 1, 0, 6, address),
    }
    return headers.get(link_type, b"") + datagram


def ipv4(
    protocol: int,
    body: bytes,
    src: str = A,
    dst: str = B,
    options: bytes = b"",
    fragment: int = 0,
) -> bytes:
    header_size = 20 + len(options)
    header = struct.pack(
        ">BBHHHBBH",
        0x40 | header_size // 4,
        0,
        header_size + len(body),
        1,
        fragment,
        64,
        protocol,
        0,
    )
    return header + _packed(src) + _packed(dst) + options + body


def ipv6(
    protocol: int, body: bytes, src: str = "2001:db8::1", dst: str = "fe80::2"
) -> bytes:
    return (
        struct.pack(">IHBB", 6 << 28, len(body), protocol, 64)
        + _packed(src)
        + _packed(dst)
        + body
    )


def tcp(
    src: int,
    dst: int,
    payload: bytes = b"",
    seq: int = 1,
    flags: int = 0x18,
    options: bytes = b"",
) -> bytes:
    offset = (20 + len(options)) // 4 << 4
    return (
        struct.pack(">HHIIBBHHH", src, dst, seq % 2**32, 0, offset, flags, 1024, 0, 0)
        + options
        + payload
    )


def udp(src: int, dst: int, payload: bytes = b"") -> bytes:
    return struct.pack(">4H", src, dst, 8 + len(payload), 0) + payload


def arp(mac_suffix: int, ip: str) -> bytes:
    sender = bytes([2, 0, 0, 0, 0, mac_suffix]) + _packed(ip)
    return ethernet(
        0x0806, bytes.fromhex("0001080006040002") + sender + bytes(6) + _packed(B)
    )


def tcp_frame(
    src_port: int,
    dst_port: int,
    payload: bytes = b"",
    src: str = A,
    dst: str = B,
    **fields,
) -> bytes:
    return ethernet(
        0x0800, ipv4(6, tcp(src_port, dst_port, payload, **fields), src, dst)
    )


def _packed(address: str) -> bytes:
    return ipaddress.ip_address(address).packed


def with_timestamps(
    frames: list[bytes], step_seconds: float = 1
) -> list[tuple[int, bytes]]:
    """Pair each frame with a timestamp in epoch microseconds."""
    return list(zip(itertools.count(START_MICROS, round(step_seconds * 10**6)), frames))


def pcap(
    records: list[tuple[int, bytes]],
    order: str = "<",
    nanos: bool = False,
    link_type: int = 1,
) -> bytes:
    parts = [
        struct.pack(
            order + "IHHiIII",
            0xA1B23C4D if nanos else 0xA1B2C3D4,
            2,
            4,
            0,
            0,
            65535,
            link_type,
        )
    ]
    for micros, frame in records:
        seconds, fraction = divmod(micros, 10**6)
        parts += [
            struct.pack(
                order + "4I",
                seconds,
                fraction * 1000 + 999 if nanos else fraction,
                len(frame),
                len(frame),
            ),
            frame,
        ]
    return b"".join(parts)


def block(block_type: int, body: bytes, order: str = "<") -> bytes:
    body += bytes(-len(body) % 4)
    size = struct.pack(order + "I", len(body) + 12)
    return struct.pack(order + "I", block_type) + size + body + size


def pcapng(
    records: list[tuple[int, bytes]], order: str = "<", nanos: bool = False
) -> bytes:
    """Build a pcapng section with two interfaces: an unused one with an unsupported link type, then Ethernet."""
    resolution = struct.pack(order + "HHB3xI", 9, 1, 9, 0) if nanos else b""
    parts = [
        block(0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1), order),
        block(1, struct.pack(order + "HHI", 147, 0, 0), order),
        block(1, struct.pack(order + "HHI", 1, 0, 0) + resolution, order),
    ]
    for micros, frame in records:
        ts_high, ts_low = divmod(micros * 1000 + 999 if nanos else micros, 2**32)
        parts.append(
            block(
                6,
                struct.pack(order + "5I", 1, ts_high, ts_low, len(frame), len(frame))
                + frame,
                order,
            )
        )
    return b"".join([*parts, block(5, bytes(12), order)])


def uploads(
    spark: SparkSession, contents: list[bytes | None], **overrides: list
) -> DataFrame:
    """Create a capture file DataFrame. Without column ``overrides``, the rows are rotated files of one capture."""
    rows = [
        {
            "file_id": index,
            "capture_id": 1,
            "file_no": index,
            "file_name": "a.pcap",
            "uploaded_at": START,
            "content": content,
        }
        | {name: column[index] for name, column in overrides.items()}
        for index, content in enumerate(contents)
    ]
    return table(spark, CAPTURE_FILE_SCHEMA, rows)


def write_uploads(folder: Path, files: list[dict]) -> str:
    """Write capture file rows to a folder, encoding their ids and upload times in the file names."""
    for file in files:
        tags = {name: file[name] for name in ("capture_id", "file_no", "file_id")}
        tags["uploaded_at"] = START_MICROS + (file["uploaded_at"] - START) // timedelta(
            microseconds=1
        )
        name = ",".join(f"{tag}={value}" for tag, value in tags.items())
        (folder / f"{name}.pcap").write_bytes(file["content"] or b"")
    return str(folder)


def onnx_model(layers: list[dict]) -> bytes:
    """Serialise a dense network as an ONNX protobuf, as another framework would export it."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
        parts = []
        for field_number, value in fields:
            body = value.encode() if isinstance(value, str) else value
            parts += (
                [encode_varint(field_number * 8), encode_varint(body)]
                if isinstance(body, int)
                else [
                    encode_varint(field_number * 8 + 2),
                    encode_varint(len(body)),
                    body,
                ]
            )
        return b"".join(parts)

    def encode_tensor(name: str, values: list) -> bytes:
        array = np.array(values, np.float32)
        return encode_message(
            *((1, size) for size in array.shape),
            (2, 1),
            (8, name),
            (9, array.tobytes()),
        )

    def encode_value_info(name: str, width: int) -> bytes:
        shape = encode_message(
            (1, encode_message((2, "rows"))), (1, encode_message((1, width)))
        )
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, 1), (2, shape)))))
        )

    graph = [
        (2, "dense"),
        (11, encode_value_info("x0", len(layers[0]["weights"]))),
        (12, encode_value_info(f"x{len(layers)}", len(layers[-1]["bias"]))),
    ]
    for n, layer in enumerate(layers):
        graph += [
            (
                1,
                encode_message(
                    (1, f"x{n}"), (1, f"w{n}"), (1, f"b{n}"), (2, f"z{n}"), (4, "Gemm")
                ),
            ),
            (
                1,
                encode_message(
                    (1, f"z{n}"), (2, f"x{n + 1}"), (4, layer["activation"].title())
                ),
            ),
            (5, encode_tensor(f"w{n}", layer["weights"])),
            (5, encode_tensor(f"b{n}", layer["bias"])),
        ]
    return encode_message(
        (1, 8), (7, encode_message(*graph)), (8, encode_message((2, 13)))
    )
