"""Parse and serialize individual WARC records and their index lines."""

import base64
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

# WARC header that stores the page id.
PAGE_ID_HEADER = "Page-ID"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_URL_PATTERN = re.compile(
    r"\w+://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


@dataclass(frozen=True)
class Record:
    """A WARC record: headers keyed by lowercase name, and the content block."""

    headers: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse one plain or gzipped record. Raises ``ValueError`` if it is corrupt or truncated."""
        try:
            data = (
                zlib.decompress(data, _GZIP_WBITS)
                if data.startswith(_GZIP_MAGIC)
                else data
            )
        except zlib.error as error:
            raise ValueError(f"a record cannot be unpacked: {error}") from error
        headers, body = _split_message(data)
        length = headers.get("content-length", "")
        if (
            not data.startswith(b"WARC/")
            or not length.isdigit()
            or int(length) > len(body)
        ):
            raise ValueError("a record is damaged or cut off")
        return cls(headers, body[: int(length)])

    def payload(self) -> bytes:
        """Return the HTTP body with any chunked transfer encoding removed. Non-HTTP blocks are returned unchanged."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        headers, body = _split_message(self.block)
        return (
            _decode_chunked(body)
            if "chunked" in headers.get("transfer-encoding", "").lower()
            else body
        )


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member to allow random access. Headers set to None are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record_header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        record_header.encode() + block + b"\r\n\r\n", level=1, wbits=_GZIP_WBITS
    )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_index_line(url: str, timestamp: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line. The key is the URL in SURT form (host labels reversed), so a site's pages sort together."""
    url_key = url.lower()
    if url_match := _URL_PATTERN.match(url_key):
        url_key = f"{','.join(reversed(url_match[1].split('.')))}{url_match[2] or ''})/{url_match[3]}"
    return f"{url_key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_entries(
    chunks: Iterable[bytes], gzipped: bool
) -> Iterator[tuple[str, str, int, int]]:
    """Yield the URL, file name, offset and length of each record in a CDXJ or 11-field CDX index."""
    for line in _iter_lines(_gunzip(chunks) if gzipped else chunks):
        if not line.strip() or line.lstrip().startswith(("!", "CDX ")):
            continue
        if (entry := line.split(" ", 2)[-1]).startswith("{"):
            fields = json.loads(entry)
            yield fields.get("url"), fields["filename"], int(fields["offset"]), int(
                fields["length"]
            )
        else:
            url, *_, length, offset, filename = entry.split()
            yield url, filename, int(offset), int(length)


def _split_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers and body, skipping the start line."""
    raw_headers, *body = _BLANK_LINE.split(data, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}, b"".join(
        body
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is if not chunked: some crawlers decode the body but keep the header."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,15})(;.*)?\s*", stream.readline()
    ):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(chunk_size))
        stream.readline()
    return body


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[str]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (line.decode() for line in lines)
    yield partial_line.decode()
