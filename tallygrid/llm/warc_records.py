"""Parse a single WARC file into records within a task, using bounded reads and recovering from corruption."""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_HEADER_FIELDS = (
    b"warc-record-id",
    b"warc-target-uri",
    b"warc-block-digest",
    b"content-length",
)
_READ_BYTES, _WINDOW_BYTES = 1 << 14, 1 << 22

# Larger fields and blocks are loaded into memory only on a second pass, once the record is known to be well-formed.
_PROBE_BYTES = 1 << 20


class WarcRecord(NamedTuple):
    """A parsed WARC record. The defaults represent an unparseable byte range."""

    sound: bool = False
    record_id: str | None = None
    url: str | None = None
    block: bytes | None = None


class WarcReader:
    """A buffered reader for one open WARC file."""

    def __init__(self, file: pa.NativeFile, compressed: bool, keep_blocks: bool):
        self._file = file
        self._size = file.size()
        self._compressed = compressed
        self._keep_blocks = keep_blocks
        self._start, self._window = 0, b""

    def records(self) -> Iterator[tuple[int, int, WarcRecord]]:
        """Yield `(start, end, record)` for each record or unparseable byte range. Always yields at least once."""
        start = 0
        while True:
            end, record = self._record_at(start) or (
                self._next_record(start),
                WarcRecord(),
            )
            yield start, end, record
            if (start := end) >= self._size:
                return

    def sha256(self, start: int, end: int) -> bytes:
        """Return the SHA-256 digest of a range of stored bytes."""
        digest = hashlib.sha256()
        for offset in range(start, end, _WINDOW_BYTES):
            digest.update(self.read(offset, min(_WINDOW_BYTES, end - offset)))
        return digest.digest()

    def read(self, offset: int, length: int) -> bytes:
        """Read `length` stored bytes from `offset`, or fewer at the end of the file."""
        end = min(offset + length, self._size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._window):
            self._start, self._window = offset, self._file.read_at(
                min(max(length, _WINDOW_BYTES), self._size - offset), offset
            )
        return self._window[offset - self._start : end - self._start]

    def _next_record(self, start: int) -> int:
        magic = GZIP_MAGIC if self._compressed else WARC_MAGIC
        for offset in range(start + 1, self._size, _READ_BYTES):
            chunk = self.read(offset, _READ_BYTES + len(magic) - 1)
            match_index = -1
            while (match_index := chunk.find(magic, match_index + 1)) >= 0:
                if self._record_at(offset + match_index):
                    return offset + match_index
        return self._size

    def _record_at(
        self, start: int, limit: float = _PROBE_BYTES
    ) -> tuple[int, WarcRecord] | None:
        raw_stream = _RecordStream(self, start, self._compressed)
        stream = io.BufferedReader(raw_stream, _READ_BYTES)
        max_length = math.inf if self._compressed else self._size - start
        try:
            record, is_complete = _parse_record(
                stream, max_length, self._keep_blocks, limit
            )
            _require_valid_record(not self._compressed or not stream.read(1))
        except (ValueError, zlib.error):
            return None
        if not is_complete:
            return self._record_at(start, math.inf)
        return raw_stream.tell() if self._compressed else stream.tell(), record


class _RecordStream(io.RawIOBase):
    """A stream of the raw bytes from an offset, or of the gzip member at that offset, decompressed lazily."""

    def __init__(self, reader: WarcReader, start: int, compressed: bool):
        self._archive, self._at = reader, start
        self._inflater = zlib.decompressobj(wbits=31) if compressed else None

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        if self._inflater is None:
            content = self._archive.read(self._at, len(buffer))
            self._at += len(content)
        else:
            content = self._inflate(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def _inflate(self, length: int) -> bytes:
        inflater, content = self._inflater, b""
        while not content and not inflater.eof:
            chunk = self._archive.read(self._at, _READ_BYTES)
            content = inflater.decompress(chunk, length)
            _require_valid_record(chunk or content)
            self._at += len(chunk) - len(
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        return content


def _parse_record(
    stream: io.BufferedReader, max_length: float, keep_block: bool, limit: float
) -> tuple[WarcRecord, bool]:
    """Parse one record of at most `max_length` bytes. Also return whether all requested values fit within `limit`."""
    _require_valid_record(_VERSION_LINE.fullmatch(stream.readline(16)))
    fields = _read_header_fields(stream, limit)
    record_id, url, block_digest, content_length = (
        fields[name].decode(errors="replace").strip() if name in fields else None
        for name in _HEADER_FIELDS
    )
    _require_valid_record(
        content_length
        and content_length.isdecimal()
        and (length := int(content_length)) <= max_length
    )

    algorithm, _, expected = (block_digest or "").lower().rstrip("=").partition(":")
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if is_supported else "sha1")
    chunks = []
    for remaining in range(length, 0, -_READ_BYTES):
        _require_valid_record(chunk := stream.read(min(remaining, _READ_BYTES)))
        digest.update(chunk)
        if keep_block and length <= limit:
            chunks.append(chunk)
    _require_valid_record(stream.read(len(BLANK_LINE)) == BLANK_LINE)

    # Digests may be hex or Base32. A missing or unsupported digest cannot be verified, so it is treated as valid.
    encoded_digests = digest.hexdigest(), base64.b32encode(
        digest.digest()
    ).decode().lower().rstrip("=")
    record = WarcRecord(
        not is_supported or expected in encoded_digests,
        record_id,
        url,
        b"".join(chunks) if keep_block else None,
    )
    return record, max(length * keep_block, *map(len, fields.values())) <= limit


def _read_header_fields(
    stream: io.BufferedReader, limit: float
) -> dict[bytes, bytearray]:
    """Read the `_HEADER_FIELDS` by lowercase name, truncating each just past `limit`. Other fields are skipped."""
    fields, value, at_line_start = {}, None, True
    while (chunk := stream.readline(_READ_BYTES)) != b"\r\n" or not at_line_start:
        _require_valid_record(chunk)
        starts_field = at_line_start and chunk[:1] not in b" \t"
        at_line_start = chunk.endswith(b"\n")
        if starts_field:
            name, colon, chunk = chunk.partition(b":")
            _require_valid_record(colon)
            value = None
            if name.lower() in _HEADER_FIELDS:
                value = fields[name.lower()] = bytearray()
        if value is not None and len(value) <= limit:
            value += chunk
    return fields


def _require_valid_record(condition: object) -> None:
    if not condition:
        raise ValueError("These bytes are not a WARC record")
