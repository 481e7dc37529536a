"""Encode and parse WARC records (ISO 28500): named headers and a content block, gzipped per record."""

import gzip
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import quote

# A gzip header with the extra field `sl`, which stores the member's compressed and uncompressed lengths.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_LENGTHS_FIELD_HEADER = b"\x0c\x00sl\x08\x00"
_UINT32_PAIR_FORMAT = "<II"
_MEMBER_HEADER_BYTES = 24
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHARACTER_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member that stores its length. Control characters in headers are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        _CONTROL_CHARACTER_PATTERN.sub(lambda match: quote(match[0]), line)
        for line in lines
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    compressed = zlib.compress(record, compression_level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    lengths = struct.pack(
        _UINT32_PAIR_FORMAT,
        _MEMBER_HEADER_BYTES + len(compressed) + len(trailer),
        len(record),
    )
    return b"".join(
        [_GZIP_HEADER_PREFIX, _SKIP_LENGTHS_FIELD_HEADER, lengths, compressed, trailer]
    )


def scan_records(
    file: BufferedReader,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a block reader valid until the next record.

    Unread blocks are skipped without decompression if the gzip member stores its length, skipped by seeking
    in uncompressed files, and otherwise decompressed and discarded. Raises on a corrupt or truncated file.
    """
    while True:
        prefix = file.read(_MEMBER_HEADER_BYTES)
        if (
            prefix[:4] != _GZIP_HEADER_PREFIX[:4]
            or prefix[10:16] != _SKIP_LENGTHS_FIELD_HEADER
        ):
            break
        length = int.from_bytes(prefix[16:20], "little")
        yield _open_member(prefix + _read_exactly(file, length - _MEMBER_HEADER_BYTES))

    file.seek(file.tell() - len(prefix))
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix[:2] == _GZIP_HEADER_PREFIX[:2]
        else file
    )
    while header_bytes := _read_header_bytes(stream):
        headers = _parse_headers(header_bytes)
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield headers, partial(_read_exactly, stream, length)
        stream.seek(block_end)
        _read_exactly(stream, 2)


def _open_member(member: bytes) -> tuple[dict[str, str], Callable[[], bytes]]:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, 512)
    while _BLANK_LINE not in buffer and (
        chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    ):
        buffer += chunk
    header_bytes, _, prefix = buffer.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)

    def read_block() -> bytes:
        data = prefix + decompressor.decompress(decompressor.unconsumed_tail)
        length = int(headers["content-length"])
        if len(data) < length or not decompressor.eof:
            raise ValueError("a record is shorter than its Content-Length")
        return data[:length]

    return headers, read_block


def _read_header_bytes(stream: BinaryIO) -> bytes:
    """Skip leading blank lines and read up to the next blank line. Return empty bytes at EOF."""
    lines = []
    while line := stream.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            break
    return b"".join(lines)


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = (
        re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace"))
        .strip()
        .split("\n")
    )
    headers = {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(
            f"expected a WARC record with a Content-Length, found {header_bytes[:60]!r}"
        )
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) != length:
        raise ValueError("the file ends inside a record")
    return data
