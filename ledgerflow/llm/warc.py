"""Fault-tolerant record scanner for a single WARC file (ISO 28500).

A file is a sequence of records, each either uncompressed or in its own gzip member. If a record cannot be parsed,
scanning resumes at the next candidate start, so every byte belongs to exactly one record or unreadable range.
Data is read in chunks of about 1 MiB, so neither a file nor a record has to fit in memory. A record's header must
fit in a single chunk.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_MAX_START_MARKER_BYTES = len(b"WARC/1.0\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]+\r\n){1,200}\r\n")
_FIELD = re.compile(
    rb"(?i)\n(content-length|warc-record-id|warc-target-uri|warc-block-digest):[ \t]*([^\r]*)"
)
_LENGTH = re.compile("[0-9]{1,18}")
_RECORD_END = b"\r\n\r\n"
_INFLATE_BYTES = 8 << 10
_CHUNK_BYTES = 1 << 20
_BUFFER_BYTES = 16 << 20


class FileBytes:
    """Sliceable byte view of an open file. Buffers one large window at a time to avoid many small reads."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._start, self._window = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> memoryview:
        start, stop, _ = byte_range.indices(self._size)
        if start >= stop:
            return self._window[:0]
        if start < self._start or stop > self._start + len(self._window):
            end = min(max(stop, start + _BUFFER_BYTES), self._size)
            self._start, self._window = start, memoryview(
                self._file.read_at(end - start, start)
            )
        return self._window[start - self._start : stop - self._start]


class _GzipMember:
    """Forward-only sliceable view of a gzip member's decompressed bytes. Raises `zlib.error` on corrupt data."""

    def __init__(self, content: Content, offset: int) -> None:
        self._content, self._position = content, offset
        self._inflater = zlib.decompressobj(wbits=31)
        self._start, self._window = 0, bytearray()

    def __getitem__(self, byte_range: slice) -> bytes:
        while True:
            bytes_to_skip = min(byte_range.start - self._start, len(self._window))
            del self._window[:bytes_to_skip]
            self._start += bytes_to_skip
            if self._inflater.eof or self._start + len(self._window) >= byte_range.stop:
                return bytes(self._window[: byte_range.stop - byte_range.start])
            self._window += self._inflate()

    def finish(self) -> int:
        """Consume the rest of the member, including the gzip checksum, and return its end offset in the file."""
        while not self._inflater.eof:
            self._inflate()
        return self._position - len(self._inflater.unused_data)

    def _inflate(self) -> bytes:
        if not (
            chunk := self._content[self._position : self._position + _INFLATE_BYTES]
        ):
            raise zlib.error("The member is cut off.")
        self._position += len(chunk)
        return self._inflater.decompress(chunk)


Content = bytes | memoryview | FileBytes | _GzipMember


@dataclass
class Segment:
    """A byte range in a file. `sound` is true if it is a complete record that passes checksum validation."""

    offset: int
    length: int
    sound: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def iter_segments(content: Content) -> Iterator[Segment]:
    """Yield records and unreadable byte ranges in order, covering the entire file."""
    prev_end = position = 0
    while (start := _find_next_record_start(content, position)) is not None:
        parse_record = (
            _parse_gzip_record
            if _matches_at(content, start, _GZIP_MAGIC)
            else _parse_plain_record
        )
        if (record := parse_record(content, start)) is None:
            position = start + 1
            continue
        if record.offset > prev_end:
            yield Segment(prev_end, record.offset - prev_end)
        yield record
        prev_end = position = record.offset + record.length
    if prev_end < len(content):
        yield Segment(prev_end, len(content) - prev_end)


def iter_chunks(
    content: Content, start: int, stop: int
) -> Iterator[bytes | memoryview]:
    """Iterate over the bytes from `start` to `stop` in chunks."""
    return (
        content[offset : min(offset + _CHUNK_BYTES, stop)]
        for offset in range(start, stop, _CHUNK_BYTES)
    )


def _find_next_record_start(content: Content, position: int) -> int | None:
    """Find the first candidate record start at or after `position`. Chunks overlap, as a marker may span a boundary."""
    for offset in range(position, len(content), _CHUNK_BYTES):
        if match := _RECORD_START.search(
            content[offset : offset + _CHUNK_BYTES + _MAX_START_MARKER_BYTES]
        ):
            return offset + match.start()
    return None


def _matches_at(content: Content, offset: int, expected: bytes) -> bool:
    return content[offset : offset + len(expected)] == expected


def _parse_plain_record(content: Content, offset: int) -> Segment | None:
    fields, block_start = _parse_header_fields(content, offset)
    if not _LENGTH.fullmatch(length := fields.get(b"content-length", "")):
        return None
    block_end = block_start + int(length)
    if not _matches_at(content, block_end, _RECORD_END):
        return None
    is_valid = _matches_digest(
        iter_chunks(content, block_start, block_end),
        fields.get(b"warc-block-digest", ""),
    )
    return _build_segment(
        fields, offset, block_end + len(_RECORD_END) - offset, is_valid
    )


def _parse_gzip_record(content: Content, offset: int) -> Segment | None:
    """Parse a gzip member, applying the plain-record checks during decompression and verifying the gzip checksum."""
    member = _GzipMember(content, offset)
    is_valid = False
    try:
        fields, block_start = _parse_header_fields(member, 0)
        if not fields:
            return None
        if _LENGTH.fullmatch(length := fields.get(b"content-length", "")):
            block_end = block_start + int(length)
            chunks = takewhile(len, iter_chunks(member, block_start, block_end))
            is_valid = _matches_digest(
                chunks, fields.get(b"warc-block-digest", "")
            ) and _matches_at(member, block_end, _RECORD_END)
        return _build_segment(fields, offset, member.finish() - offset, is_valid)
    except zlib.error:
        return None


def _parse_header_fields(content: Content, offset: int) -> tuple[dict[bytes, str], int]:
    """Parse the header at `offset` and return the relevant fields and the header's end offset."""
    if not (header := _HEADER.match(content[offset : offset + _CHUNK_BYTES])):
        return {}, offset
    matches = _FIELD.findall(header[0])
    return {
        name.lower(): value.decode(errors="replace").strip() for name, value in matches
    }, offset + header.end()


def _build_segment(
    fields: dict[bytes, str], offset: int, length: int, is_valid: bool
) -> Segment:
    return Segment(
        offset,
        length,
        is_valid,
        fields.get(b"warc-record-id"),
        fields.get(b"warc-target-uri"),
    )


def _matches_digest(chunks: Iterator[bytes | memoryview], expected_digest: str) -> bool:
    """Check a block against its hex or Base32 digest. Return True if the digest is missing or its algorithm unknown."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    digest = hasher.digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
