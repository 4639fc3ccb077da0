"""Record framing for the pcap and pcapng file formats.

Each record's offset depends on the previous record's size, so this step cannot be a column
expression. This module only splits a file into frames; Spark decodes their contents.
"""

import json
import struct
from collections.abc import Generator, Iterable, Iterator
from typing import NamedTuple, Protocol

from tapwatch.functions.times import DAY_SECONDS, MICROS_PER_SECOND

ETHERNET = 1

# Maps each classic pcap magic number to its byte order and timestamp resolution in ticks per second.
_PCAP_MAGICS = {
    b"\xa1\xb2\xc3\xd4": (">", 10**6),
    b"\xd4\xc3\xb2\xa1": ("<", 10**6),
    b"\xa1\xb2\x3c\x4d": (">", 10**9),
    b"\x4d\x3c\xb2\xa1": ("<", 10**9),
}
# pcapng block types, their minimum sizes, and the section header's byte-order magic.
_SECTION, _INTERFACE, _PACKET = 0x0A0D0D0A, 1, 6
_MIN_BLOCK_BYTES = {_SECTION: 28, _INTERFACE: 20, _PACKET: 32}
_BYTE_ORDERS = {b"\x1a\x2b\x3c\x4d": ">", b"\x4d\x3c\x2b\x1a": "<"}
_RESOLUTION_OPTION, _OFFSET_OPTION = 9, 14

_MAX_SNAP_LENGTH = 262_144
_READ_BYTES = 16 * _MAX_SNAP_LENGTH
# Number of consecutive plausible headers needed to accept a record boundary, pending later validation.
_MIN_RESYNC_RECORDS = 8
# Years 1 to 9999, the range supported by a timestamp column.
_VALID_MICROS = range(
    -62_135_596_800 * MICROS_PER_SECOND, 253_402_300_800 * MICROS_PER_SECOND
)

# Header for files written by this library: big-endian, microsecond timestamps, Ethernet.
FILE_HEADER = struct.pack(
    ">IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, _MAX_SNAP_LENGTH, ETHERNET
)

# Epoch microseconds, link type, original length, captured bytes.
Record = tuple[int, int, int, bytes]


class _Interface(NamedTuple):
    link_type: int
    ticks_per_second: int = MICROS_PER_SECOND
    offset_seconds: int = 0


class ByteSource(Protocol):
    """Random-access interface to a file's bytes."""

    def size(self) -> int: ...

    def read_at(self, num_bytes: int, offset: int) -> bytes: ...


class Probe(NamedTuple):
    """The result of scanning a byte range's framing without knowing previously declared interfaces.

    ``exit`` is None if the framing is corrupt. ``witnesses`` holds the offsets of the few blocks that must
    be parsed to propagate interface state across the range and validate all of its packets.
    """

    entry: int
    order: str
    exit: int | None
    records: int
    witnesses: list[int]


class CaptureReader:
    """Reads a capture file record by record, stopping at corrupt data without raising.

    Large files are read in parallel in three steps: ``probe`` scans each byte range, a single reader
    validates the probes with ``ranges``, and each resulting split is read after calling ``resume``.
    """

    def __init__(self, source: ByteSource):
        self._source, self._size = source, source.size()
        self._position = 0
        self._order = "<"
        self._interfaces = []
        self.file_format, self.status = None, (
            "unknown_format" if self._size else "empty"
        )
        header = self._read(0, 24)
        if header[:4] == _SECTION.to_bytes(4, "big"):
            self.file_format, self.status = "pcapng", "ok"
        elif header[:4] in _PCAP_MAGICS:
            self.file_format = "pcap"
            self.status = "ok" if len(header) == 24 else "damaged"
            if self.status == "ok":
                self._order, ticks_per_second = _PCAP_MAGICS[header[:4]]
                self._interfaces = [
                    _Interface(
                        *struct.unpack_from(self._order + "i", header, 20),
                        ticks_per_second,
                    )
                ]
                self._position = 24

    def records(self, stop: int | None = None) -> Iterator[Record]:
        """Yield the records that start between the current position and byte offset ``stop`` (exclusive)."""
        stop = self._size if stop is None else min(stop, self._size)
        parse = self._walk_pcap if self.file_format == "pcap" else self._walk_pcapng
        while self.status == "ok" and self._position < stop:
            data = self._read(
                self._position,
                min(_READ_BYTES, stop - self._position + _MAX_SNAP_LENGTH),
            )
            consumed = yield from parse(data, stop - self._position)
            if not consumed:
                block_type, size, _ = self._framing(data, 0, self._order)
                if len(data) < size <= self._size - self._position:
                    consumed = (
                        (yield from parse(self._read(self._position, size), 1))
                        if block_type in _MIN_BLOCK_BYTES
                        else size
                    )
            self._position += consumed
            if not consumed:
                self.status = "damaged"

    def probe(self, start: int, stop: int) -> Probe | None:
        """Scan a byte range from its first record, located heuristically because records have no sync marker."""
        if self.status != "ok":
            return None
        boundary = (
            self._guess(start, min(stop - start, 2 * _MAX_SNAP_LENGTH))
            if start
            else (self._position, self._order)
        )
        return boundary and self._probe_from(*boundary, stop)

    def ranges(
        self, probes: Iterable[tuple[int, Probe | None]]
    ) -> Iterator[tuple[str, int, int]]:
        """Yield each split's ``resume`` state, stop offset and number of preceding records.

        ``probes`` holds ``(stop, probe)`` pairs in file order. A probe is valid if it starts where the
        previous one ended. Only ranges without a valid probe are rescanned.
        """
        preceding_count = 0
        for index, (stop, probe) in enumerate(probes):
            if index and self._position >= stop:
                continue
            yield json.dumps(
                [self._position, self._order, self._interfaces]
            ), stop, preceding_count
            if self.status != "ok":
                return
            if not probe or (probe.entry, probe.order) != (self._position, self._order):
                probe = self._probe_from(self._position, self._order, stop)
            for block_offset in probe.witnesses:
                self._position = block_offset
                list(self.records(block_offset + 1))
            if self.status != "ok" or probe.exit is None:
                return
            self._position, preceding_count = (
                probe.exit,
                preceding_count + probe.records,
            )

    def resume(self, state: str) -> None:
        """Restore the reader to the start of a split, using a state from ``ranges``."""
        self._position, self._order, interfaces = json.loads(state)
        self._interfaces = [_Interface(*interface) for interface in interfaces]

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        return self._source.read_at(size, offset) if size > 0 else b""

    def _framing(
        self, data: bytes, offset: int, byte_order: str
    ) -> tuple[int, int, str]:
        """Return the type, size and byte order of the record or block at ``offset``, with size 0 if invalid."""
        if self.file_format == "pcap":
            return (
                _PACKET,
                (
                    16 + struct.unpack_from(byte_order + "I", data, offset + 8)[0]
                    if offset + 16 <= len(data)
                    else 0
                ),
                byte_order,
            )
        if offset + 12 > len(data):
            return 0, 0, byte_order
        if data[offset : offset + 4] == _SECTION.to_bytes(4, "big"):
            if data[offset + 8 : offset + 12] not in _BYTE_ORDERS:
                return _SECTION, 0, byte_order
            byte_order = _BYTE_ORDERS[data[offset + 8 : offset + 12]]
        block_type, size = struct.unpack_from(byte_order + "2I", data, offset)
        return (
            block_type,
            size if size >= _MIN_BLOCK_BYTES.get(block_type, 12) else 0,
            byte_order,
        )

    def _walk_pcap(self, data: bytes, stop: int) -> Generator[Record, None, int]:
        unpack_header = struct.Struct(self._order + "4I").unpack_from
        link_type, ticks_per_second, _ = self._interfaces[0]
        offset = 0
        ticks_per_micro = ticks_per_second // MICROS_PER_SECOND
        while offset < stop and offset + 16 <= len(data):
            seconds, fraction, captured_len, original_len = unpack_header(data, offset)
            end = offset + 16 + captured_len
            if end > len(data):
                break
            yield seconds * MICROS_PER_SECOND + fraction // ticks_per_micro, link_type, original_len, data[
                offset + 16 : end
            ]
            offset = end
        return offset

    def _walk_pcapng(self, data: bytes, stop: int) -> Generator[Record, None, int]:
        offset = 0
        while offset < stop and offset + 12 <= len(data):
            block_type, size = struct.unpack_from(self._order + "2I", data, offset)
            if block_type == _SECTION:
                if data[offset + 8 : offset + 12] not in _BYTE_ORDERS:
                    break
                self._order, self._interfaces = (
                    _BYTE_ORDERS[data[offset + 8 : offset + 12]],
                    [],
                )
                (size,) = struct.unpack_from(self._order + "I", data, offset + 4)
            if size < _MIN_BLOCK_BYTES.get(block_type, 12) or offset + size > len(data):
                break
            if block_type == _INTERFACE:
                self._interfaces.append(
                    self._describe_interface(data[offset + 8 : offset + size - 4])
                )
            elif block_type == _PACKET:
                interface_id, ts_high, ts_low, captured_len, original_len = (
                    struct.unpack_from(self._order + "5I", data, offset + 8)
                )
                if captured_len > size - 32 or interface_id >= len(self._interfaces):
                    break
                link_type, ticks_per_second, offset_seconds = self._interfaces[
                    interface_id
                ]
                micros = (
                    (ts_high << 32 | ts_low) * MICROS_PER_SECOND // ticks_per_second
                    + offset_seconds * MICROS_PER_SECOND
                )
                if micros not in _VALID_MICROS:
                    break
                yield micros, link_type, original_len, data[
                    offset + 28 : offset + 28 + captured_len
                ]
            offset += size
        return offset

    def _describe_interface(self, body: bytes) -> _Interface:
        interface = _Interface(*struct.unpack_from(self._order + "H", body))
        offset = 8
        while offset + 4 <= len(body):
            option_code, size = struct.unpack_from(self._order + "2H", body, offset)
            value = body[offset + 4 : offset + 4 + size]
            if option_code == 0:
                break
            if option_code == _RESOLUTION_OPTION and value:
                interface = interface._replace(
                    ticks_per_second=(2 if value[0] & 0x80 else 10) ** (value[0] & 0x7F)
                )
            elif option_code == _OFFSET_OPTION and len(value) == 8:
                interface = interface._replace(
                    offset_seconds=struct.unpack(self._order + "q", value)[0]
                )
            offset += 4 + size + -size % 4
        return interface

    def _probe_from(self, start: int, start_byte_order: str, stop: int) -> Probe:
        offset = start
        byte_order = start_byte_order
        record_count = 0
        data = b""
        buffer_start = start
        metadata_offsets = []
        earliest = {}
        latest = {}
        while offset < min(stop, self._size):
            if offset - buffer_start + 20 > len(data):
                data = self._read(offset, _READ_BYTES)
                buffer_start = offset
            block_type, size, byte_order = self._framing(
                data, offset - buffer_start, byte_order
            )
            if not size or offset + size > self._size:
                return Probe(start, start_byte_order, None, record_count, [])
            record_count += block_type == _PACKET
            if block_type in (_SECTION, _INTERFACE):
                metadata_offsets.append(offset)
            elif block_type == _PACKET and self.file_format == "pcapng":
                interface_id, *timestamp = struct.unpack_from(
                    byte_order + "3I", data, offset - buffer_start + 8
                )
                interface_key = (len(metadata_offsets), interface_id)
                packet = (timestamp, offset)
                earliest[interface_key] = min(
                    earliest.get(interface_key, packet), packet
                )
                latest[interface_key] = max(latest.get(interface_key, packet), packet)
            offset += size
        min_max_ts_offsets = {
            packet_offset for _, packet_offset in (*earliest.values(), *latest.values())
        }
        return Probe(
            start,
            start_byte_order,
            offset,
            record_count,
            sorted({*metadata_offsets, *min_max_ts_offsets}),
        )

    def _guess(self, start: int, lookback_bytes: int) -> tuple[int, str] | None:
        """Return the offset and byte order of the first likely record boundary at or after ``start``.

        The search begins up to ``lookback_bytes`` earlier. This lets a false header chain inside a payload
        (e.g. a capture file being transferred) fail or converge on the real boundaries before ``start``.
        """
        buffer_start = max(start - lookback_bytes, self._position)
        data = self._read(buffer_start, start - buffer_start + 4 * _MAX_SNAP_LENGTH)
        offset, prev_offset, candidates = 0, 0, []
        while offset < len(data) and len(candidates) < _MIN_RESYNC_RECORDS:
            size, byte_order = self._sensible_header(data, offset, buffer_start)
            if not size:
                offset = prev_offset + 1
                prev_offset = prev_offset + 1
                candidates = []
                continue
            if buffer_start + offset >= start:
                candidates.append((buffer_start + offset, byte_order))
            offset, prev_offset = offset + size, offset
        return candidates[0] if candidates else None

    def _sensible_header(
        self, data: bytes, offset: int, buffer_start: int
    ) -> tuple[int, str]:
        """Return the size and byte order of the record at ``offset``, with size 0 if its header is implausible."""
        if self.file_format == "pcap" and offset + 16 <= len(data):
            seconds, fraction, captured_len, original_len = struct.unpack_from(
                self._order + "4I", data, offset
            )
            if (
                seconds
                and fraction < self._interfaces[0].ticks_per_second
                and captured_len <= original_len <= _MAX_SNAP_LENGTH
            ):
                next_offset = (
                    offset + 16 + captured_len
                    if offset + 20 + captured_len <= len(data)
                    else offset
                )
                is_within_day = (
                    abs(
                        struct.unpack_from(self._order + "I", data, next_offset)[0]
                        - seconds
                    )
                    < DAY_SECONDS
                )
                return (16 + captured_len) * is_within_day, self._order
        elif self.file_format == "pcapng" and (buffer_start + offset) % 4 == 0:
            for block_type, size, byte_order in (
                self._framing(data, offset, byte_order) for byte_order in "<>"
            ):
                is_standard_block = size and (
                    0 < block_type <= 10 or block_type == _SECTION
                )
                if (
                    is_standard_block
                    and data[offset + size - 4 : offset + size]
                    == data[offset + 4 : offset + 8]
                ):
                    return size, byte_order
        return 0, self._order
