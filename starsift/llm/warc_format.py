"""Stream WARC 1.1 records (ISO 28500) in chunks, without loading whole payloads into memory."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import Any, BinaryIO
from urllib.parse import quote

# Maps chunk table columns to WARC header fields.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or has a payload digest mismatch."""


def write_record(
    file: BinaryIO, record: Mapping[str, Any], chunks: Iterable[bytes]
) -> None:
    """Write a record as a separate gzip member. A revisit has HTTP headers but no payload."""
    is_revisit = record["record_type"] == "revisit"
    http_header = _HTTP_HEADER_TEMPLATE.format(record["payload_bytes"])
    fields = {name: record[column] for column, name in FIELDS.items()} | {
        "WARC-Target-URI": quote(record["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    file.write(
        compressor.compress(f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode())
    )
    for chunk in chunks:
        file.write(compressor.compress(chunk))
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(file: io.BufferedReader, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield chunk table rows from a plain or gzipped archive, at least one per record."""
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if file.peek(2)[:2] == _GZIP_MAGIC
        else file
    )
    try:
        while version := stream.readline(_MAX_HEADER_BYTES):
            if not version.startswith(b"WARC/"):
                raise CorruptArchiveError(f"A record starts with {version[:20]!r}")
            yield from _record_chunks(stream, chunk_bytes)
    except (EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise CorruptArchiveError(str(error)) from error


def _record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    fields, _ = _read_headers(stream, _MAX_HEADER_BYTES)
    record = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError(f"Record {record['record_id']} has no length")
    payload_bytes = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        payload_bytes -= _read_headers(stream, min(payload_bytes, _MAX_HEADER_BYTES))[1]

    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        chunk = stream.read(read_size)
        bytes_read += read_size
        if len(chunk) < read_size or (
            bytes_read == payload_bytes and stream.read(4) != _RECORD_END
        ):
            raise CorruptArchiveError(f"Record {record['record_id']} is cut off")
        digest.update(chunk)
        row = {
            "chunk_no": chunk_no,
            "chunk": chunk,
            "is_last": bytes_read == payload_bytes,
        }
        yield record | row | {
            "bytes_so_far": bytes_read,
            "sha256_so_far": digest.hexdigest(),
        }
        if bytes_read == payload_bytes:
            break

    algorithm, _, declared_digest = (
        (record["declared_digest"] or "").lower().partition(":")
    )
    is_verifiable = (record["record_type"], algorithm, len(declared_digest)) == (
        "response",
        "sha256",
        64,
    )
    if is_verifiable and declared_digest != digest.hexdigest():
        raise CorruptArchiveError(
            f"Record {record['record_id']} doesn't match its digest"
        )


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read headers up to a blank line; return them by lower-case name, with the byte count."""
    fields, bytes_read = {}, 0
    while True:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        if not line.strip():
            return fields, bytes_read
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
