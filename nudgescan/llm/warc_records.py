"""Writer and streaming reader for WARC 1.1 records (ISO 28500), one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24
# Maximum size of a single value in Spark.
_MAX_BLOCK_BYTES = 2**31 - 1


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A verified record, or the ``error`` for a corrupt one. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    # None if the payload is not stored in this record.
    payload: bytes | None = None
    error: str | None = None


def gzip_member(data: bytes) -> bytes:
    """Compress data as a single gzip member with no filename or timestamp."""
    return zlib.compress(data, wbits=_GZIP_WBITS)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and adding the block digest and length."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, without seeking and with one in memory at a time.

    A corrupt region yields a single record with an ``error``; reading resumes at the next member.
    """
    reader = _GzipMemberReader(stream)
    in_corrupt_region = False
    while reader.begin_next():
        offset = reader.offset
        member = io.BufferedReader(_InflatedStream(reader))
        try:
            if member.peek(1):
                yield _read_record(member, offset)
            in_corrupt_region = False
        except (CorruptRecordError, zlib.error) as error:
            if not in_corrupt_region:
                yield Record(offset, error=str(error))
            in_corrupt_region = not reader.ended
            if in_corrupt_region:
                reader.skip_damage()


class _GzipMemberReader:
    """Incrementally decompresses the gzip members of a stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._input, self._bytes_read = b"", 0

    @property
    def offset(self) -> int:
        return self._bytes_read - len(self._input)

    @property
    def ended(self) -> bool:
        return self._inflater.eof

    def begin_next(self) -> bool:
        self._inflater, self._start = zlib.decompressobj(_GZIP_WBITS), self.offset
        return bool(self._input) or self._read_more()

    def inflate(self, size: int) -> bytes:
        """Return up to ``size`` decompressed bytes; empty only at the end of the current member."""
        inflater = self._inflater
        while not self.ended:
            data = inflater.decompress(self._input, size)
            self._input = (
                inflater.unused_data if self.ended else inflater.unconsumed_tail
            )
            if data:
                return data
            if not self.ended and not self._read_more():
                raise CorruptRecordError("the archive ends inside a record")
        return b""

    def skip_damage(self) -> None:
        """Skip corrupt data by scanning forward to the next gzip magic bytes."""
        self._input = self._input[self.offset == self._start :]
        while (magic_index := self._input.find(_GZIP_MAGIC)) < 0:
            self._input = self._input[1 - len(_GZIP_MAGIC) :]
            if not self._read_more():
                magic_index = len(self._input)
                break
        self._input = self._input[magic_index:]

    def _read_more(self) -> bool:
        data = self._stream.read(_READ_BYTES)
        self._input += data
        self._bytes_read += len(data)
        return bool(data)


class _InflatedStream(io.RawIOBase):
    """File-like view of the current gzip member's decompressed bytes."""

    def __init__(self, reader: _GzipMemberReader) -> None:
        self._members = reader

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._members.inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _read_record(member: BinaryIO, offset: int) -> Record:
    version, headers = _read_headers(member)
    length = headers.get("content-length", "")
    has_valid_length = length.isdecimal() and float(length) <= _MAX_BLOCK_BYTES
    if not version.startswith("WARC/") or not has_valid_length:
        raise CorruptRecordError("no WARC header with a usable Content-Length")
    block = member.read(int(length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")
    _verify_digest(headers, "warc-block-digest", block)

    body, http_headers = io.BytesIO(block), {}
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers = _read_headers(body)
    if headers.get("warc-type") == "revisit":
        return Record(offset, headers, http_headers)
    payload = body.read()
    if "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def _read_headers(stream: BinaryIO) -> tuple[str, dict[str, str]]:
    """Read the start line and the header fields up to the next blank line."""
    lines, remaining_bytes = [], _MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes).rstrip(b"\r\n"):
        lines.append(line.decode(errors="replace"))
        remaining_bytes -= len(line)
    fields = (line.partition(":") for line in lines[1:])
    return "".join(lines[:1]), {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def _verify_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    """Verify data against the hex or Base32 digest in header ``name``, if present."""
    if name in headers:
        algorithm, _, expected = headers[name].lower().replace("-", "").partition(":")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            raise CorruptRecordError(f"{name} has the unknown algorithm {algorithm}")
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise CorruptRecordError(f"{name} does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
