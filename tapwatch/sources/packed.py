"""Streaming decompression of gzip files."""

import zlib
from collections.abc import Iterator
from functools import cached_property

from tapwatch.sources.pcap import ByteSource

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, which bounds the decompressed size of each chunk.
_STEP_BYTES = 1 << 14
_READ_BYTES = 1 << 22


def is_gzip(source: ByteSource) -> bool:
    """Return whether a file starts with the gzip magic number, regardless of its extension."""
    return source.size() >= 2 and source.read_at(2, 0) == _GZIP_MAGIC


class GzipSource:
    """A byte source over a gzip file's concatenated members, up to any corruption. Optimized for forward reads."""

    def __init__(self, compressed_source: ByteSource):
        self._packed = compressed_source
        self.is_damaged = False
        self._rewind()

    def _rewind(self) -> None:
        self._blocks, self._held, self._held_from = self.blocks(), bytearray(), 0

    def blocks(self) -> Iterator[bytes]:
        """Yield decompressed blocks from the start. ``is_damaged`` is reliable once the iterator is exhausted."""
        decompressor = zlib.decompressobj(_GZIP_WRAPPER)
        compressed_size = self._packed.size()
        for offset in range(0, compressed_size, _READ_BYTES):
            data = self._packed.read_at(
                min(_READ_BYTES, compressed_size - offset), offset
            )
            for chunk_start in range(0, len(data), _STEP_BYTES):
                chunk = data[chunk_start : chunk_start + _STEP_BYTES]
                while chunk := chunk.lstrip(b"\0") if decompressor.eof else chunk:
                    decompressor = (
                        zlib.decompressobj(_GZIP_WRAPPER)
                        if decompressor.eof
                        else decompressor
                    )
                    snapshot = decompressor.copy()
                    try:
                        yield decompressor.decompress(chunk)
                    except zlib.error:
                        self.is_damaged = True
                        yield _decompress_until_error(snapshot, chunk)
                        return
                    chunk = decompressor.unused_data
        self.is_damaged = not decompressor.eof

    @cached_property
    def _size(self) -> int:
        return sum(map(len, self.blocks()))

    def size(self) -> int:
        """Return the decompressed size. The first call decompresses the whole file and discards the output."""
        return self._size

    def read_at(self, num_bytes: int, offset: int) -> bytes:
        """Read ``num_bytes`` decompressed bytes at ``offset``, or fewer at end of file."""
        if offset < self._held_from:
            self._rewind()
        while True:
            bytes_to_skip = min(offset - self._held_from, len(self._held))
            del self._held[:bytes_to_skip]
            self._held_from += bytes_to_skip
            if (
                len(self._held) >= num_bytes
                or (block := next(self._blocks, None)) is None
            ):
                return bytes(self._held[:num_bytes])
            self._held += block


def _decompress_until_error(decompressor: "zlib._Decompress", chunk: bytes) -> bytes:
    """Decompress a chunk up to its first error, one byte at a time because a failed call returns no output."""
    recovered = bytearray()
    try:
        for offset in range(len(chunk)):
            recovered += decompressor.decompress(chunk[offset : offset + 1])
    except zlib.error:
        pass
    return bytes(recovered)
