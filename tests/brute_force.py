"""Naive single-machine reference implementations of the capture jobs that cannot be expressed in SQL."""

import hashlib
import io
import ipaddress
import re
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def read_capture(content: bytes | None) -> tuple[str | None, str, list[dict]]:
    """Parse a capture file and return its format, status and complete records."""
    if not content:
        return None, "empty", []
    if content[:4] == b"\n\r\r\n":
        file_format = "pcapng"
        read_records = _read_pcapng_records
    elif content[:4].hex() in ("a1b2c3d4", "d4c3b2a1", "a1b23c4d", "4d3cb2a1"):
        file_format = "pcap"
        read_records = _read_pcap_records
    else:
        return None, "unknown_format", []
    records = []
    try:
        for micros, link_type, length, frame in read_records(
            io.BytesIO(content), len(content)
        ):
            ts = EPOCH + timedelta(microseconds=micros)
            records.append(
                {
                    "record_no": len(records) + 1,
                    "ts": ts,
                    "link_type": link_type,
                    "length": length,
                    "frame": frame,
                }
            )
    except EOFError:
        return file_format, "damaged", records
    return file_format, "ok", records


def _take(stream: io.BytesIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise EOFError
    return data


def _read_uints(stream: io.BytesIO, byte_order: str, *sizes: int) -> list[int]:
    return [int.from_bytes(_take(stream, size), byte_order) for size in sizes]


def _read_pcap_records(stream: io.BytesIO, size: int):
    magic = _take(stream, 4)
    byte_order = "big" if magic[0] == 0xA1 else "little"
    divisor = 1000 if b"\x4d" in magic else 1
    _, link_type = _read_uints(stream, byte_order, 16, 4)
    while stream.tell() < size:
        seconds, fraction, captured_length, length = _read_uints(
            stream, byte_order, 4, 4, 4, 4
        )
        yield seconds * 10**6 + fraction // divisor, link_type, length, _take(
            stream, captured_length
        )


def _read_pcapng_records(stream: io.BytesIO, size: int):
    while stream.tell() < size:
        header = _take(stream, 12)
        if header[:4] == b"\n\r\r\n":
            byte_order = "big" if header[8] == 0x1A else "little"
            interfaces = []
        block_type, block_length = _read_uints(io.BytesIO(header), byte_order, 4, 4)
        body = io.BytesIO((header + _take(stream, block_length - 12))[8:-4])
        if block_type == 1:
            link_type = _read_uints(body, byte_order, 2, 6)[0]
            ticks_per_second = 10**6
            while body.tell() < block_length - 12:
                option_code, length = _read_uints(body, byte_order, 2, 2)
                value = _take(body, (length + 3) // 4 * 4)
                if option_code == 9:
                    ticks_per_second = (
                        10 ** value[0] if value[0] < 128 else 2 ** (value[0] - 128)
                    )
            interfaces.append((link_type, ticks_per_second))
        elif block_type == 6:
            interface_id, ts_high, ts_low, captured_length, length = _read_uints(
                body, byte_order, 4, 4, 4, 4, 4
            )
            link_type, ticks_per_second = interfaces[interface_id]
            yield (
                ts_high * 2**32 + ts_low
            ) * 10**6 // ticks_per_second, link_type, length, _take(
                body, captured_length
            )


def decode(frame: bytes, link_type: int = 1) -> dict:
    """Decode an Ethernet frame's headers layer by layer."""
    fields = dict.fromkeys(("src_addr", "dst_addr", "src_port", "dst_port", "payload"))
    if link_type != 1 or len(frame) < 14:
        return fields | {"layer": "UNKNOWN"}
    fields |= {
        "layer": "ETH",
        "dst_addr": frame[:6].hex(":"),
        "src_addr": frame[6:12].hex(":"),
    }
    rest = frame[12:]
    while rest[:2] in (b"\x81\x00", b"\x88\xa8"):
        rest = rest[4:]
    if len(rest) < 2:
        return fields
    ether_type = int.from_bytes(rest[:2])
    rest = rest[2:]
    if ether_type < 1536:
        return fields | {"layer": "LLC"}
    if ether_type == 0x0806:
        return fields | {"layer": "ARP", "arp": rest}

    if ether_type == 0x0800 and rest and 20 <= rest[0] % 16 * 4 <= len(rest):
        addresses, ip_header_size, total_length = (
            (rest[12:16], rest[16:20]),
            rest[0] % 16 * 4,
            int.from_bytes(rest[2:4]),
        )
        fields["layer"], protocol = "IP", (
            None if int.from_bytes(rest[6:8]) % 8192 else rest[9]
        )
    elif ether_type == 0x86DD and len(rest) >= 40:
        addresses, ip_header_size, total_length = (
            (rest[8:24], rest[24:40]),
            40,
            40 + int.from_bytes(rest[4:6]),
        )
        fields["layer"], protocol = "IPV6", rest[6]
    else:
        return fields
    fields["src_addr"], fields["dst_addr"] = (
        str(ipaddress.ip_address(address)) for address in addresses
    )

    rest = rest[ip_header_size:]
    if protocol in (1, 58):
        return fields | {"layer": "ICMP" if protocol == 1 else "ICMPV6"}
    if protocol == 17 and len(rest) >= 8:
        fields["layer"], transport_header_size = "UDP", 8
    elif protocol == 6 and len(rest) >= 20 and 20 <= rest[12] // 16 * 4 <= len(rest):
        fields["layer"], transport_header_size = "TCP", rest[12] // 16 * 4
        fields |= {"seq": int.from_bytes(rest[4:8]), "is_syn": bool(rest[13] & 2)}
    else:
        return fields
    payload = rest[transport_header_size : max(total_length - ip_header_size, 0)]
    return fields | {
        "src_port": int.from_bytes(rest[:2]),
        "dst_port": int.from_bytes(rest[2:4]),
        "payload": payload,
    }


def decode_any(frame: bytes, link_type: int) -> dict:
    """Decode a frame of any supported link type by converting it to an Ethernet frame."""
    if link_type in (0, 101, 108, 228, 229):
        datagram = frame[4:] if link_type in (0, 108) else frame
        fields = decode(
            bytes(12)
            + {"4": b"\x08\x00", "6": b"\x86\xdd"}.get(datagram.hex()[:1], b"??")
            + datagram
        )
        return decode(b"") if fields["layer"] == "ETH" else fields
    if link_type == 113 and len(frame) >= 16:
        address = int.from_bytes(frame[4:6]) == 6 and frame[6:12]
        rest = frame[14:]
    elif link_type == 276 and len(frame) >= 20:
        address = frame[11] == 6 and frame[12:18]
        rest = frame[:2] + frame[20:]
    else:
        return decode(frame, link_type)
    fields = decode(bytes(12) + rest)
    if fields["layer"] not in ("ETH", "LLC", "ARP"):
        return fields
    layer = (
        "ARP" if fields["layer"] == "ARP" else "LLC" if rest[:2] == b"\0\4" else "SLL"
    )
    return fields | {
        "layer": layer,
        "src_addr": address.hex(":") if address else None,
        "dst_addr": None,
    }


def gunzip(content: bytes | None) -> bytes | None:
    """Decompress all members of a possibly truncated gzip file. Return other content unchanged."""
    if not content or content[:2] != b"\x1f\x8b":
        return content
    decompressed = b""
    while content:
        decompressor = zlib.decompressobj(31)
        decompressed = decompressed + decompressor.decompress(content)
        content = decompressor.unused_data
    return decompressed


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def decode_records(files: list[dict], any_recorder: bool = False) -> list[dict]:
    """Return every record with its file's columns and its decoded headers."""
    return [
        file
        | record
        | (decode_any if any_recorder else decode)(record["frame"], record["link_type"])
        for file in files
        for record in read_capture(
            gunzip(file["content"]) if any_recorder else file["content"]
        )[2]
    ]


def get_latest_uploads(files: list[dict]) -> list[dict]:
    """Return the latest upload for each capture and file number, in rotation order."""
    sorted_files = sorted(
        files, key=lambda file: (file["uploaded_at"], file["file_id"])
    )
    return [
        file
        for _, file in sorted(
            {
                (file["capture_id"], file["file_no"]): file for file in sorted_files
            }.items()
        )
    ]


def build_record_table(files: list[dict]) -> list[dict]:
    return [
        select_columns(
            record, "file_id", "record_no", "capture_id", "ts", "link_type", "length"
        )
        | {
            "captured_length": len(record["frame"]),
            "frame_md5": hashlib.md5(record["frame"]).hexdigest(),
        }
        for record in decode_records(files)
    ]


def build_header_table(files: list[dict]) -> list[dict]:
    return [
        select_columns(
            record,
            "file_id",
            "record_no",
            "layer",
            "src_addr",
            "dst_addr",
            "src_port",
            "dst_port",
        )
        | {
            "payload_length": (
                None if record["payload"] is None else len(record["payload"])
            )
        }
        for record in decode_records(files)
    ]


def build_audit_table(files: list[dict]) -> list[dict]:
    latest_file_ids = {file["file_id"] for file in get_latest_uploads(files)}
    rows = []
    for file in files:
        file_format, status, records = read_capture(file["content"])
        timestamps = [record["ts"] for record in records]
        rows.append(
            select_columns(file, "file_id", "capture_id")
            | {
                "file_format": file_format,
                "status": status,
                "replaced": file["file_id"] not in latest_file_ids,
                "record_count": len(records),
                "snapped_records": sum(
                    len(record["frame"]) < record["length"] for record in records
                ),
                "first_ts": min(timestamps, default=None),
                "last_ts": max(timestamps, default=None),
            }
        )
    return rows


def build_labelled_packets(
    files: list[dict], rules: list[dict], any_recorder: bool = False
) -> list[dict]:
    """Return the decoded records of the latest uploads, with all columns of the packet table."""
    frame_counts, rows = Counter(), []
    for record in decode_records(get_latest_uploads(files), any_recorder):
        payload = record["payload"] or b""
        matching_rules = [
            (rule["rule_no"], rule["protocol"])
            for rule in rules
            if payload
            and rule["transport"] == record["layer"]
            and rule["port"] in (None, record["src_port"], record["dst_port"])
            and payload.startswith(rule["payload_prefix"] or b"")
        ]
        protocol = min(matching_rules)[1] if matching_rules else record["layer"]
        method_match = protocol == "HTTP" and re.match(rb"([A-Za-z]+) ", payload)
        status_match = protocol == "HTTP" and re.match(
            rb"HTTP/1\.[01] ([0-9]{3})", payload
        )
        frame_counts[record["capture_id"]] += 1
        rows.append(
            record
            | {
                "frame_no": frame_counts[record["capture_id"]],
                "protocol": protocol,
                "http_method": method_match[1].decode() if method_match else None,
                "http_status": int(status_match[1]) if status_match else None,
            }
        )
    return rows


def arp_conflicts(files: list[dict]) -> list[dict]:
    timestamps_by_claim = defaultdict(list)
    for record in decode_records(get_latest_uploads(files)):
        message = record.get("arp", b"")
        if (
            len(message) >= 28
            and message[:6] == b"\x00\x01\x08\x00\x06\x04"
            and any(message[14:18])
        ):
            ip_addr = ".".join(map(str, message[14:18]))
            timestamps_by_claim[
                record["capture_id"], ip_addr, message[8:14].hex(":")
            ].append(record["ts"])
    mac_counts = Counter(key[:2] for key in timestamps_by_claim)
    return [
        dict(zip(("capture_id", "ip_addr", "mac_addr"), key))
        | {
            "claimants": mac_counts[key[:2]],
            "claim_count": len(timestamps),
            "first_ts": min(timestamps),
            "last_ts": max(timestamps),
        }
        for key, timestamps in timestamps_by_claim.items()
        if mac_counts[key[:2]] > 1
    ]
