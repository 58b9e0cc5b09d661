"""Web archive record formats: an ARC v1/v2 reader and a WARC 1.1 reader and writer."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256
from typing import BinaryIO

from runlore.errors import IntegrityError

MAX_LINE_BYTES = 1 << 20
GZIP_LEVEL = 3
DIGEST_PREFIX = "sha256:"

# Record header patterns by ARC version. Legacy crawlers left spaces in URLs and content types.
_ARC_START = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<type>.*?)"
_ARC_HEADERS = {
    1: re.compile(_ARC_START + rb" (?P<length>\d+)\r?\n"),
    2: re.compile(
        _ARC_START + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d+)\r?\n"
    ),
}
_HTTP_HEAD = re.compile(rb"HTTP/\d(?:\.\d)? +\d{3}.*?\r?\n\r?\n", re.DOTALL)


@dataclass(frozen=True)
class ArcRecord:
    """A captured resource, or the archive's file header if the URL scheme is ``filedesc``."""

    offset: int
    version: int
    url: str
    ip: str
    captured_at: datetime
    content_type: str
    block: bytes
    is_truncated: bool


class ArcReader:
    """Iterates over the records of an ARC stream and counts the unparseable bytes it skips.

    Each ``filedesc`` record sets the version for subsequent headers. Blocks are read to their
    declared length regardless of content. After a corrupt record, reading resumes at the next
    header line. If the stream ends mid-record, that record is returned and marked as truncated.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, offset = 1, 0
        while line := _read_line(self._stream):
            start, offset = offset, offset + len(line)
            is_filedesc = line.startswith(b"filedesc:")
            if is_filedesc:
                version = 2 if _ARC_HEADERS[2].fullmatch(line) else 1
            header = _ARC_HEADERS[version].fullmatch(line)
            if not (captured_at := header and _parse_arc_timestamp(header["date"])):
                self.skipped_bytes += len(line.strip())
                continue
            block = _read_block(self._stream, int(header["length"]))
            offset += len(block)
            url, ip, content_type = (
                _percent_encode(header[name]) for name in ("url", "ip", "type")
            )
            is_truncated = len(block) < int(header["length"])
            url = url.replace(" ", "%20")
            yield ArcRecord(
                start, version, url, ip, captured_at, content_type, block, is_truncated
            )


def maybe_decompress(stream: BinaryIO) -> BinaryIO:
    """Return a buffered stream, decompressing it if it starts with the gzip magic bytes."""
    buffered = io.BufferedReader(stream, 1 << 20)
    return (
        gzip.GzipFile(fileobj=buffered)
        if buffered.peek(2)[:2] == b"\x1f\x8b"
        else buffered
    )


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers (empty if not HTTP) and its payload."""
    head = _HTTP_HEAD.match(block)
    return (head[0], block[head.end() :]) if head else (b"", block)


def digest(data: bytes) -> str:
    """Return the SHA-256 digest with the algorithm prefix used in WARC headers."""
    return DIGEST_PREFIX + sha256(data).hexdigest()


def encode_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a WARC record as a standalone gzip member for random access, omitting empty fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return zlib.compress(record, GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` with lowercase field names; raise ``IntegrityError`` if corrupt."""
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise IntegrityError(f"Expected a WARC record, but found {line[:40]!r}.")
        fields, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and fields:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        is_sha256 = re.fullmatch(DIGEST_PREFIX + "[0-9a-f]{64}", expected_digest)
        if len(block) < length or (is_sha256 and expected_digest != digest(block)):
            raise IntegrityError(
                f"The record {fields.get('warc-record-id')} is damaged."
            )
        yield fields, block


def _read_line(stream: BinaryIO) -> bytes:
    with suppress(EOFError):
        return stream.readline(MAX_LINE_BYTES)
    return b""


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a bad length or truncated file loses no data."""
    block = bytearray()
    with suppress(EOFError):
        while chunk := stream.read1(min(length - len(block), 1 << 20)):
            block += chunk
    return bytes(block)


def _parse_arc_timestamp(digits: bytes) -> datetime | None:
    with suppress(ValueError):
        return datetime.fromisoformat(
            (digits[:8] + b"T" + digits[8:]).decode()
        ).replace(tzinfo=UTC)
    return None


def _percent_encode(field: bytes) -> str:
    """Percent-encode bytes outside printable ASCII, since ARC does not specify an encoding."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()
