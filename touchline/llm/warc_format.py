"""Encode and decode WARC records in Zstandard frames, per "Zstandard Compression for WARC Files 1.0" (IIPC).

A file may begin with a skippable frame containing an optionally compressed dictionary. Each record is a
separate frame, so files can be read record by record and corruption affects only the frames it overlaps.
"""

import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers of skippable frames, one of which identifies a dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"
_HEADER_BYTES = 8

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 1 << 15
_READ_BYTES = 1 << 12


class WarcFormatError(ValueError):
    """Raised when a frame or record is malformed."""


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message: a start line, headers, a blank line and a body."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record."""
    return format_message(
        _SUPPORTED_VERSIONS[-1],
        {**headers, "Content-Length": len(block)},
        block + _BLANK_LINE,
    )


def parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a message into its start line, headers and body, lowercasing the header names."""
    head, blank_line, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = [line.partition(":") for line in lines]
    if not blank_line or not all(name and colon for name, colon, _ in fields):
        raise WarcFormatError("malformed headers")
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers and block, validating the version, required headers and length."""
    version, headers, body = parse_message(record)
    if version not in _SUPPORTED_VERSIONS:
        raise WarcFormatError("unknown version")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcFormatError(f"missing {missing[0]}")
    if parse_content_length(headers) != len(body) - len(
        _BLANK_LINE
    ) or not body.endswith(_BLANK_LINE):
        raise WarcFormatError("wrong content length")
    return headers, body.removesuffix(_BLANK_LINE)


def parse_content_length(headers: Mapping[str, str]) -> int | None:
    """Return the Content-Length from parsed headers, or None if it is missing or invalid."""
    value = headers.get("content-length", "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def check_digest(payload: bytes, declared_digest: str) -> str:
    """Return the payload's SHA-256 hex digest, verifying it against ``declared_digest`` if that is also hex SHA-256."""
    digest = hashlib.sha256(payload).hexdigest()
    if parse_hex_digest(declared_digest) not in (None, digest):
        raise WarcFormatError("wrong payload digest")
    return digest


def parse_hex_digest(declared_digest: str) -> str | None:
    """Extract the value from a ``sha256:<hex>`` digest. Return None for other algorithms and encodings."""
    algorithm, _, value = declared_digest.lower().partition(":")
    return value if algorithm == "sha256" and len(value) == 64 else None


def begin_archive(file: BinaryIO, samples: Sequence[bytes]) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples``, unless there are too few, and return the record compressor."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    file.write(
        struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed))
        + compressed
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_frames(
    file: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | WarcFormatError]]:
    """Yield each frame's offset and content from a seekable file. On corruption, yield the error and skip to the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    file_size = file.seek(0, 2)
    while offset < file_size:
        file.seek(offset)
        magic, length = struct.unpack(
            _SKIPPABLE_HEADER_FORMAT, file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
        )
        end = offset + _HEADER_BYTES + length
        try:
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                content, end = _decode_frame(file, offset, decompressor, max_bytes)
                yield offset, content
            elif end > file_size:
                raise WarcFormatError("truncated frame")
            elif magic == _DICTIONARY_MAGIC:
                decompressor = _load_dictionary(file, length, max_bytes)
        except WarcFormatError as error:
            yield offset, error
            end = _find_next_frame(file, offset + 1, file_size)
        offset = end


def _load_dictionary(
    file: BinaryIO, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    offset = file.tell()
    content = file.read(min(length, max_bytes))
    if content.startswith(zstandard.FRAME_HEADER):
        content, _ = _decode_frame(
            file, offset, zstandard.ZstdDecompressor(), max_bytes
        )
    try:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
        )
    except zstandard.ZstdError as error:
        raise WarcFormatError("unreadable dictionary") from error


def _decode_frame(
    file: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    file.seek(offset)
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise WarcFormatError("truncated frame")
        try:
            content += frame.decompress(compressed)
        except zstandard.ZstdError as error:
            raise WarcFormatError("unreadable frame") from error
        if len(content) > max_bytes:
            raise WarcFormatError("record too large")
    return bytes(content), file.tell() - len(frame.unused_data)


def _find_next_frame(file: BinaryIO, offset: int, file_size: int) -> int:
    for chunk_start in range(offset, file_size, _READ_BYTES):
        file.seek(chunk_start)
        match_index = file.read(_READ_BYTES + len(zstandard.FRAME_HEADER)).find(
            zstandard.FRAME_HEADER
        )
        if match_index >= 0:
            return chunk_start + match_index
    return file_size
