"""Encode and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when an archive is corrupt and reading cannot continue."""


class Record(NamedTuple):
    """A parsed record: file offset, header fields keyed by lowercase name, payload, and error message, if any."""

    offset: int
    fields: dict[str, str]
    payload: bytes | None
    damage: str | None


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in the ``algorithm:base32`` format used by WARC digest fields."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def gzip_member(data: bytes) -> bytes:
    """Compress data deterministically into a single gzip member."""
    return zlib.compress(data, wbits=_GZIP_WBITS)


def encode_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize and compress a record, omitting fields that are None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip_member(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    )


class _GzipMemberReader:
    """Sequential reader that lazily decompresses the gzip members of a stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._fetched = 0
        self._inflater = None

    def _fetch(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._fetched += len(self._pending)
        return bool(self._pending)

    def begin(self) -> int | None:
        """Start reading the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fetched - len(self._pending) if self._fetch() else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes from the current member, or fewer if it ends first."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            if not self._fetch():
                raise CorruptArchiveError("the file ends within a record")
            chunks.append(inflater.decompress(self._pending, size))
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)


def _fields(header: bytes) -> dict[str, str]:
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal() or len(length) > 18:
        raise CorruptArchiveError("a record has no version or no length")
    return fields


def _parse_member(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes | None]:
    """Read one member: the record's fields, and its block if that has the declared length."""
    data = reader.read(_READ_BYTES)
    while _BLANK_LINE not in data:
        if len(data) > _MAX_HEADER_BYTES or not (chunk := reader.read(len(data))):
            raise CorruptArchiveError("a record's header has no end")
        data += chunk
    header, _, body = data.partition(_BLANK_LINE)
    fields = _fields(header)
    length = int(fields["content-length"])
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    while reader.read(_READ_BYTES):
        pass
    return fields, body[:length] if body[length:] == _BLANK_LINE else None


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check a base32 or hex digest against the data. Missing digests and unsupported algorithms pass."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )


def _validate_record(
    offset: int, fields: dict[str, str], block: bytes | None
) -> Record:
    if block is None:
        return Record(
            offset, fields, None, "the block does not have its declared length"
        )
    if not _digest_matches(fields.get("warc-block-digest"), block):
        return Record(
            offset, fields, None, "the block does not have its declared digest"
        )
    if fields.get("warc-type") == "revisit":
        return Record(offset, fields, None, None)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(fields.get("warc-payload-digest"), payload):
        return Record(
            offset, fields, None, "the payload does not have its declared digest"
        )
    return Record(offset, fields, payload, None)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, keeping only one in memory at a time.

    Reading continues after a length or digest mismatch. Corrupt gzip data or a malformed header ends iteration with
    a final record whose ``damage`` field describes the error.
    """
    reader = _GzipMemberReader(stream)
    while (offset := reader.begin()) is not None:
        try:
            yield _validate_record(offset, *_parse_member(reader))
        except (CorruptArchiveError, zlib.error) as error:
            yield Record(offset, {}, None, f"unreadable from here: {error}")
            return
