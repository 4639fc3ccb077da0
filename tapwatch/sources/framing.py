"""Find HTTP, TLS and RPC message boundaries in a TCP byte stream.

As with capture files, framing depends on the preceding bytes. Parsing can stop at the end of any
slice of the stream and resume in the next slice from a small ``Cursor``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

RPC_PORT = 111
_LAST_FRAGMENT = 1 << 31
_LARGEST_BODY = 1 << 62

_START_LINE = re.compile(rb"(?:([A-Za-z]+) ([^ ]+) HTTP/1\.\d\Z|HTTP/1\.\d (\d{3}))")
_UNFINISHED_START_LINE = re.compile(
    rb"[A-Za-z]++(?: [^ ]*+(?: .{0,9})?)?\Z|HTTP/(?:.{0,6}\Z|1\.\d \d{3})", re.DOTALL
)
_CHUNK_LINE = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;|\Z)")

# Heuristic patterns for the start of a message or chunk. Each group is named after the parser step that reads it.
_LIKELY_STARTS = re.compile(
    rb"(?P<message>HTTP/1\.\d \d{3}|[A-Z] /[^ ]{0,2048}+ HTTP/1\.\d\r\n|[\x14-\x17]\x03[\x00-\x04])"
    rb"|(?<=\r\n)(?P<chunk>[0-9A-Fa-f]{1,8}[;\r])"
)
_LIKELY_RPC_STARTS = re.compile(
    rb"(?P<message>[\x00\x80][\x00-\x1f].{6}\x00{3}[\x00\x01]\x00{3}[\x00-\x02])",
    re.DOTALL,
)


class Cursor(NamedTuple):
    """Resumable parser state: the next ``step``, its stream ``position`` and the ``pending`` bytes buffered from there."""

    step: str
    position: int
    pending: bytes = b""


@dataclass
class MessagePart:
    """The part of a message within one stream slice. ``start`` and ``end`` are None if they fall in another slice."""

    start: int | None
    end: int | None = None
    fields: dict = field(default_factory=dict)
    body: list[tuple[int, int]] = field(default_factory=list)


class _MalformedMessageError(Exception):
    pass


class _IncompleteMessageError(Exception):
    pass


class MessageParser:
    """Parse one stream slice into message ``parts``. ``cursor`` is the end state, or None if the stream is malformed."""

    def __init__(self, content: bytes, position: int, entry: Cursor, is_rpc: bool):
        self._data = entry.pending + content
        self._base = position - len(entry.pending)
        self._is_rpc, self._step, self.reached = (
            is_rpc,
            entry.step,
            max(entry.position, self._base),
        )
        end = position + len(content)
        self.parts = (
            []
            if entry.step == "message"
            else [MessagePart(None, body=[(position, max(entry.position, position))])]
        )
        try:
            while self.reached < end or (self.reached == end and self._step == "end"):
                self._step = getattr(self, f"_read_{self._step}")()
        except _IncompleteMessageError:
            pass
        except _MalformedMessageError:
            self.cursor = None
            return
        self.cursor = Cursor(
            self._step, self.reached, self._data[self.reached - self._base :]
        )

    def _take(self, num_bytes: int) -> bytes:
        data = self._data[
            self.reached - self._base : self.reached - self._base + num_bytes
        ]
        if len(data) < num_bytes:
            raise _IncompleteMessageError
        self.reached += num_bytes
        return data

    def _take_through(self, delimiter: bytes) -> bytes:
        index = self._data.find(delimiter, self.reached - self._base)
        if index < 0:
            raise _IncompleteMessageError
        return self._take(self._base + index + len(delimiter) - self.reached)[
            : -len(delimiter)
        ]

    def _pass_body(self, size: int) -> None:
        if size > _LARGEST_BODY:
            raise _MalformedMessageError
        self.parts[-1].body.append((self.reached, self.reached + size))
        self.reached += size

    def _read_message(self) -> str:
        self.parts.append(MessagePart(self.reached))
        if self._is_rpc:
            return "fragment"
        return "record" if 20 <= self._data[self.reached - self._base] <= 23 else "head"

    def _read_end(self) -> str:
        self.parts[-1].end = self.reached
        return "message"

    def _read_fragment(self) -> str:
        record_marker = int.from_bytes(self._take(4))
        self.parts[-1].fields = {"kind": "RPC"}
        self._pass_body(record_marker % _LAST_FRAGMENT)
        return "end" if record_marker >= _LAST_FRAGMENT else "fragment"

    def _read_record(self) -> str:
        header = self._take(5)
        if header[1] != 3:
            raise _MalformedMessageError
        self.parts[-1].fields = {"kind": "TLS"}
        self._pass_body(int.from_bytes(header[3:]))
        return "end"

    def _read_head(self) -> str:
        offset = self.reached - self._base
        line_end = self._data.find(b"\r\n", offset)
        if line_end < 0:
            raise (
                _IncompleteMessageError
                if _UNFINISHED_START_LINE.match(self._data, offset)
                else _MalformedMessageError
            )
        if not (start_line := _START_LINE.match(self._data, offset, line_end)):
            raise _MalformedMessageError
        headers = {}
        for name, colon, value in (
            line.partition(b":")
            for line in self._take_through(b"\r\n\r\n").split(b"\r\n")[1:]
        ):
            if colon:
                headers.setdefault(name.strip(b" \t").lower(), value.strip(b" \t"))
        is_chunked = b"chunked" in headers.get(b"transfer-encoding", b"").lower()
        content_length = b"0" if is_chunked else headers.get(b"content-length", b"0")
        if not content_length.isdigit():
            raise _MalformedMessageError
        # Truncate to 20 digits: that already exceeds the maximum body size, and int() rejects thousands of digits.
        size = int(b"0" + content_length.lstrip(b"0")[:20])
        is_json = (is_chunked or size) and b"json" in headers.get(
            b"content-type", b""
        ).lower()
        method, target, status = start_line.groups()
        self.parts[-1].fields = {
            "kind": "JSON" if is_json else "HTTP",
            "http_method": method and method.decode(),
            "http_status": status and int(status),
            "host": headers.get(b"host"),
            "target": target,
        }
        self._pass_body(size)
        return "chunk" if is_chunked else "end"

    def _read_chunk(self) -> str:
        if not (size_match := _CHUNK_LINE.match(self._take_through(b"\r\n"))):
            raise _MalformedMessageError
        self._pass_body(size := int(size_match[1], 16))
        return "chunk_end" if size else "trailer"

    def _read_chunk_end(self) -> str:
        if self._take(2) != b"\r\n":
            raise _MalformedMessageError
        return "chunk"

    def _read_trailer(self) -> str:
        return "trailer" if self._take_through(b"\r\n") else "end"


def guess_cursor(content: bytes, position: int, is_rpc: bool) -> Cursor | None:
    """Guess the end cursor of a slice with unknown initial state, using the first candidate start that parses cleanly."""
    return next(
        (
            parser.cursor
            for parser in _iter_candidate_parses(content, position, is_rpc)
            if parser.cursor
        ),
        None,
    )


def _iter_candidate_parses(
    content: bytes, position: int, is_rpc: bool
) -> Iterator[MessageParser]:
    pattern = _LIKELY_RPC_STARTS if is_rpc else _LIKELY_STARTS
    offset = 0
    while candidate := pattern.search(content, offset):
        yield (
            parser := MessageParser(
                content,
                position,
                Cursor(candidate.lastgroup, position + candidate.start()),
                is_rpc,
            )
        )
        offset = (
            max(
                [
                    candidate.start() + position,
                    *(part.start for part in parser.parts[:-1] if part.start),
                ]
            )
            - position
            + 1
        )
