"""Encode and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_FORMAT = 31
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_LEVEL = 3
CHUNK_BYTES = 2**13
MAX_LINE_BYTES = 2**20

RECORD_END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. ``offset`` is the byte offset of its gzip member in the file."""

    offset: int
    status: str
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    date: str | None = None
    payload: bytes | None = None


def encode_record(
    record_id: str,
    url: str | None,
    date: str,
    payload: bytes,
    refers_to: str | None = None,
) -> bytes:
    """Encode one gzip member: a response, or a revisit with no payload if ``refers_to`` is set."""
    block = HTTP_HEAD % len(payload) + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=URI_PUNCTUATION),
        **(
            {"WARC-Refers-To": refers_to, "WARC-Profile": REVISIT_PROFILE}
            if refers_to
            else {}
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END
    return zlib.compress(record, GZIP_LEVEL, GZIP_FORMAT)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, keeping only one in memory at a time.

    Each corrupt byte range yields one record with an error status, and reading resumes at the next
    gzip member. Archives compressed as a single gzip member are also supported.
    """
    offset, in_corrupt_range = 0, False
    while _has_bytes_at(file, offset):
        member = _GzipMember(file)
        stream = io.BufferedReader(member)
        try:
            while stream.peek(1):
                record = _read_record(stream, offset)
                # Peek to trigger the end-of-member CRC check before accepting the record.
                stream.peek(1)
                in_corrupt_range = False
                yield record
            offset = member.end
        except (zlib.error, _CorruptRecordError) as error:
            if not in_corrupt_range:
                yield Record(
                    offset,
                    (
                        str(error)
                        if isinstance(error, _CorruptRecordError)
                        else "bad_gzip"
                    ),
                )
            offset, in_corrupt_range = _find_next_member(file, offset + 1), True


class _CorruptRecordError(Exception):
    """Raised when bytes cannot be parsed as a record. The message is the status to report."""


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(GZIP_FORMAT)

    @property
    def end(self) -> int:
        """The offset of the next member. Only valid once this member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(CHUNK_BYTES)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise _CorruptRecordError("truncated")
        return 0


def _has_bytes_at(file: BinaryIO, offset: int) -> bool:
    file.seek(offset)
    next_byte = file.read(1)
    file.seek(offset)
    return bool(next_byte)


def _find_next_member(file: BinaryIO, offset: int) -> int:
    """Return the position of the first gzip magic number at or after ``offset``, or of EOF."""
    while True:
        file.seek(offset)
        chunk = file.read(CHUNK_BYTES)
        if (magic_index := chunk.find(GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(chunk) < CHUNK_BYTES:
            return offset + len(chunk)
        offset += CHUNK_BYTES - len(GZIP_MAGIC)


def _read_record(stream: BinaryIO, offset: int) -> Record:
    fields = _read_header_fields(stream)
    block = _read_block(stream, fields.get("content-length", ""))
    if fields.get("warc-type") == "revisit":
        payload = None
    elif fields.get("content-type", "").startswith("application/http"):
        blank_line = re.search(rb"\r?\n\r?\n", block)
        payload = block[blank_line.end() :] if blank_line else b""
    else:
        payload = block
    status = (
        _check_digest(fields.get("warc-block-digest"), block, "bad_block_digest")
        or _check_digest(
            fields.get("warc-payload-digest"), payload, "bad_payload_digest"
        )
        or "ok"
    )
    field_names = (
        "warc-type",
        "warc-record-id",
        "warc-refers-to",
        "warc-target-uri",
        "warc-date",
    )
    return Record(offset, status, *map(fields.get, field_names), payload)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse a WARC header into a dict keyed by lowercase field name."""
    if not stream.readline(MAX_LINE_BYTES).startswith(b"WARC/"):
        raise _CorruptRecordError("bad_header")
    fields, name = {}, None
    while (line := stream.readline(MAX_LINE_BYTES).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip()
        else:
            raise _CorruptRecordError("bad_header")
    return fields


def _read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read a block in chunks, so a bad length cannot allocate more memory than the member needs."""
    if not re.fullmatch("[0-9]{1,18}", declared_length):
        raise _CorruptRecordError("bad_header")
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, MAX_LINE_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise _CorruptRecordError("bad_length")
    return b"".join(chunks)


def _check_digest(
    declared_digest: str | None, content: bytes | None, mismatch_status: str
) -> str | None:
    """Verify a declared hex or Base32 digest, returning ``mismatch_status`` if it differs."""
    if declared_digest is None or content is None:
        return None
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return "unknown_digest"
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return None
    base32 = base64.b32encode(digest).decode().lower()
    return None if expected.rstrip("=") == base32.rstrip("=") else mismatch_status
