"""The Zstandard WARC file format: a dictionary in a skippable frame, followed by one frame per record.

See ISO 28500 (WARC 1.1), RFC 8878 (Zstandard) and the IIPC's "Zstandard Compression for WARC Files".
"""

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 512 * 1024 * 1024

# Magic numbers for a standard frame, the skippable frame that holds the dictionary, and any skippable frame.
_FRAME_MAGIC = 0xFD2FB528
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_RLE_BLOCK_TYPE = 1
_DICTIONARY_BYTES = 110 * 1024

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_HEADER_FIELD = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive or one of its records is corrupt."""


class Record(NamedTuple):
    """A WARC record and its frame's location in the file. A corrupt record has only a location and an ``error``."""

    offset: int
    frame_bytes: int | None
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``headers`` whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return b"\r\n".join([_VERSIONS[-1], *lines]) + _BLANK_LINE + block + _BLANK_LINE


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples``, if there are enough, and return the compressor for the records."""
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(
            dict_size, list(samples), k=1024, d=8, level=level
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(level, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    return zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_records(
    stream: BinaryIO,
    max_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    end: float = math.inf,
) -> Iterator[Record]:
    """Yield the records from frame offset ``start`` up to ``end`` (exclusive), holding one in memory at a time.

    Reading continues after a corrupt record. If frame boundaries are lost, it yields a final error record and stops.
    """
    offset = start
    try:
        decompressor = _create_decompressor(stream, max_bytes)
        stream.seek(start)
        while offset < end and (frame := _read_frame(stream, max_bytes)):
            if _parse_magic(frame) == _FRAME_MAGIC:
                yield _decode_frame(frame, offset, decompressor, max_bytes)
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield Record(offset, None, error=f"{error}; the rest of the file was not read")


def find_split_offsets(
    stream: BinaryIO, length: int, split_bytes: int, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[int]:
    """Yield the frame offsets that divide an archive of ``length`` bytes into splits of about ``split_bytes``.

    Boundaries are found by parsing frame headers. Scanning for the magic number is unsafe because a record may contain
    a nested archive. Splitting stops at unrecoverable corruption, so reading the splits matches a sequential read.
    """
    offset = split_start = 0
    with suppress(WarcError, zstandard.ZstdError):
        _create_decompressor(stream, max_bytes)
        stream.seek(0)
        while length - split_start > split_bytes and (
            frame := _read_frame(stream, max_bytes)
        ):
            offset += len(frame)
            if split_start + split_bytes <= offset < length:
                yield (split_start := offset)


def _parse_magic(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")


def _read_exact(
    stream: BinaryIO, size: int, max_bytes: int = MAX_RECORD_BYTES
) -> bytes:
    if size > max_bytes:
        raise WarcError("frame is over the size limit")
    if len(data := stream.read(size)) < size:
        raise WarcError("file ends inside a frame")
    return data


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the next frame, or empty bytes at EOF. Block headers give its length, so nothing is decompressed."""
    if not (magic := stream.read(4)):
        return b""
    if _parse_magic(magic) in _SKIPPABLE_FRAME_MAGICS:
        length = _read_exact(stream, 4)
        return (
            magic
            + length
            + _read_exact(stream, int.from_bytes(length, "little"), max_bytes)
        )
    if _parse_magic(magic) != _FRAME_MAGIC:
        raise WarcError("not a Zstandard frame")
    frame = bytearray(magic + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = _read_exact(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        frame += header + _read_exact(
            stream, 1 if block_type == _RLE_BLOCK_TYPE else size, max_bytes - len(frame)
        )
    return bytes(frame + _read_exact(stream, 4 * has_checksum))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError("record is over the size limit")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_decompressor(
    stream: BinaryIO, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using the raw or compressed dictionary in the archive's first frame if present."""
    stream.seek(0)
    if _parse_magic(stream.read(4)) != _DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    content = _read_exact(
        stream, int.from_bytes(_read_exact(stream, 4), "little"), max_bytes
    )
    if _parse_magic(content) == _FRAME_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_frame(
    frame: bytes, offset: int, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record:
    try:
        return Record(
            offset,
            len(frame),
            *parse_record(_decompress(frame, decompressor, max_bytes)),
        )
    except (WarcError, zstandard.ZstdError) as error:
        return Record(offset, len(frame), error=str(error))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record. Return its headers, keyed by lower-cased name, and its payload."""
    head, _, rest = record.partition(_BLANK_LINE)
    version, _, lines = head.partition(b"\r\n")
    if version not in _VERSIONS:
        raise WarcError("unknown WARC version")
    unfolded = re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace"))
    fields = [_HEADER_FIELD.fullmatch(line) for line in unfolded.split("\r\n")]
    if not all(fields):
        raise WarcError("malformed header line")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing header {', '.join(missing)}")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise WarcError("Content-Length does not match the record")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers.get("warc-block-digest", ""), block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest", ""), payload)
    return headers, payload


def _check_digest(digest_header: str, content: bytes) -> None:
    """Verify ``content`` against a hexadecimal or Base32 digest. Unknown algorithms are skipped."""
    algorithm, _, expected = digest_header.lower().rstrip("=").partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{algorithm} digest does not match")
