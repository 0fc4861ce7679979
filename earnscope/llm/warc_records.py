"""Serialize and parse WARC records (ISO 28500), either uncompressed or one per gzip member."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
CRLF_CRLF = b"\r\n\r\n"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_INFLATE_BYTES = 8_192


class WarcRecord(NamedTuple):
    """A parsed record: header fields by lowercase name, content block and next record's offset."""

    fields: dict[str, str]
    block: bytes
    end: int


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting fields set to ``None`` and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + CRLF_CRLF + block + CRLF_CRLF
    return record if gzip_level is None else gzip.compress(record, gzip_level, mtime=0)


def detect_magic_bytes(file: BinaryIO) -> bytes:
    """Return the magic bytes that start each record in the file, either gzip or plain WARC."""
    file.seek(0)
    return GZIP_MAGIC if file.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC


def find_next_record_offset(
    file: BinaryIO, offset: int, size: int, magic: bytes
) -> int | None:
    """Return the end offset of the candidate record at ``offset``, or ``None`` if it is invalid."""
    file.seek(offset)
    if magic == GZIP_MAGIC:
        try:
            for _ in _decompress_gzip_member(file):
                pass
        except zlib.error:
            return None
        return file.tell()
    if not (fields := _read_header_fields(file)):
        return None
    end = file.tell() + int(fields["content-length"]) + len(CRLF_CRLF)
    return end if end <= size else None


def read_record(
    file: BinaryIO, offset: int, size: int, magic: bytes
) -> WarcRecord | None:
    """Read the record at ``offset`` in a file of ``size`` bytes, or return ``None`` if corrupt."""
    file.seek(offset)
    if magic == GZIP_MAGIC:
        try:
            content = b"".join(_decompress_gzip_member(file))
        except zlib.error:
            return None
        record = read_record(io.BytesIO(content), 0, len(content), PLAIN_MAGIC)
        return (
            record._replace(end=file.tell())
            if record and record.end == len(content)
            else None
        )
    if not (fields := _read_header_fields(file)):
        return None
    block = file.read(min(int(fields["content-length"]), size))
    is_complete = file.read(len(CRLF_CRLF)) == CRLF_CRLF
    return WarcRecord(fields, block, file.tell()) if is_complete else None


def _read_header_fields(file: BinaryIO) -> dict[str, str] | None:
    """Parse a WARC header; return ``None`` if it is malformed or has no valid content length."""
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _decompress_gzip_member(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the current gzip member, then seek to the member's end."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    while not decompressor.eof:
        if not (compressed := file.read(_INFLATE_BYTES)):
            raise zlib.error("The file ends inside a member.")
        yield decompressor.decompress(compressed)
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
