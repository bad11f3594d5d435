"""Parse and serialise WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

Fields = dict[str, str]

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class WarcFormatError(ValueError):
    """Raised for malformed input. The message is a short error code."""


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting fields that are None."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}\r\n"
        for name, value in header_fields.items()
        if value is not None
    ]
    header = "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode()
    return gzip.compress(header + block + 2 * _LINE_END, compresslevel=1, mtime=0)


def read_records(archive: io.BufferedReader) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block from a plain or gzip file."""
    is_gzip = archive.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
    stream = gzip.GzipFile(fileobj=archive, mode="rb") if is_gzip else archive
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("not_a_record")
            fields = _read_fields(stream)
            length = parse_count(fields.get("content-length"))
            if length is None:
                raise WarcFormatError("not_a_record")
            yield fields, _read_exactly(stream, length)
    except EOFError as error:
        raise WarcFormatError("truncated") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("bad_compression") from error


def parse_count(value: str | None) -> int | None:
    """Parse a field value as a non-negative integer, or return None if missing or invalid."""
    return int(value) if value and value.isdecimal() and len(value) <= 18 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message without transfer framing, chunk extensions or trailers."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise WarcFormatError("bad_http")
    position = header_end.end()
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[position:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(message, position):
        start = size_line.end()
        end = start + int(size_line[1], 16)
        if end == start:
            return b"".join(chunks)
        line_end = end < len(message) and _CHUNK_END.match(message, end)
        if not line_end:
            break
        chunks.append(message[start:end])
        position = line_end.end()
    raise WarcFormatError("bad_chunks")


def _read_fields(stream: io.BufferedIOBase) -> Fields:
    fields, name = {}, None
    while not (line := stream.readline()).isspace():
        if not line.endswith(b"\n"):
            raise EOFError
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 1 << 24)))
        if not chunks[-1]:
            raise EOFError
        length -= len(chunks[-1])
    return b"".join(chunks)
