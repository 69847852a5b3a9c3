"""Read WARC records (ISO 28500) from a stream and write each one as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20

_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at end of stream."""
    while (first_line := stream.readline(CHUNK_BYTES)).isspace():
        pass
    if not first_line:
        return None
    if not first_line.startswith(b"WARC/"):
        raise ValueError(
            f"a record starts with {first_line[:40]!r}, not with a WARC version"
        )
    lines, fields, name = [first_line], {}, ""
    while (line := stream.readline()).rstrip(b"\r\n"):
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    if not line or not fields.get("content-length", "").isdecimal():
        raise ValueError("a record's header is cut off, or has no length")
    return b"".join([*lines, line]), fields


def copy_as_members(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Write each record of a decompressed stream as a gzip member, and yield its offset, length and fields.

    Records are copied in chunks, so they can be arbitrarily large.
    """
    while parsed := read_header(source):
        (header, fields), offset = parsed, target.tell()
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        target.write(compressor.compress(header))
        remaining = int(fields["content-length"])
        while remaining:
            chunk = source.read(min(remaining, CHUNK_BYTES))
            if not chunk:
                raise ValueError(f"the last record lacks {remaining} bytes")
            target.write(compressor.compress(chunk))
            remaining -= len(chunk)
        target.write(compressor.compress(BLANK_LINE) + compressor.flush())
        yield offset, target.tell() - offset, fields
