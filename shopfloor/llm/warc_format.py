"""Serialize WARC 1.1 records as gzip members and parse them sequentially from a stream."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class WarcError(ValueError):
    """Raised when a record is malformed or fails digest verification."""


class Record(NamedTuple):
    """A parsed record with lowercase header names. If ``fault`` is set, the offset is the only other valid field."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    fault: str | None = None


def format_headers(first_line: str, headers: dict[str, object]) -> bytes:
    """Serialize a header block with its terminating blank line, omitting headers whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def compress_record(headers: dict[str, object], block: bytes) -> bytes:
    """Compress a record into a single gzip member, adding the block's digest and length to its ``headers``."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        format_headers("WARC/1.1", headers | block_headers) + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable stream, holding only one in memory at a time.

    Each corrupt region yields a single record with ``fault`` set, and reading resumes at the next valid member.
    """
    buffer, in_corrupt_region = b"", False
    while buffer := buffer or source.read(_READ_BYTES):
        offset = source.tell() - len(buffer)
        member = _GzipMember(source, buffer)
        try:
            record = _parse_record(offset, member)
        except (WarcError, zlib.error) as error:
            if not in_corrupt_region:
                yield Record(offset, {}, {}, b"", str(error))
            buffer, in_corrupt_region = _find_member(source, offset + 1), True
        else:
            yield record
            buffer, in_corrupt_region = member.bytes_after, False


class _GzipMember:
    """A reader that lazily decompresses a single gzip member."""

    def __init__(self, source: BinaryIO, initial_bytes: bytes):
        self._source = source
        self._compressed = initial_bytes
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()

    @property
    def bytes_after(self) -> bytes:
        return self._inflater.unused_data

    def read(self, size: int) -> bytes:
        """Return the next ``size`` bytes, or fewer if the member ends first."""
        while len(self._inflated) < size and not self._inflater.eof:
            self._inflate()
        content = bytes(self._inflated[:size])
        del self._inflated[:size]
        return content

    def read_headers(self) -> bytes:
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if self._inflater.eof or len(self._inflated) > _MAX_HEADER_BYTES:
                raise WarcError("The record's headers do not end")
            self._inflate()
        return self.read(end + len(_BLANK_LINE))

    def _inflate(self) -> None:
        compressed = self._compressed or self._source.read(_READ_BYTES)
        if not compressed:
            raise WarcError("The file ends within a record")
        self._inflated += self._inflater.decompress(compressed, _INFLATE_BYTES)
        self._compressed = self._inflater.unconsumed_tail


def _parse_record(offset: int, member: _GzipMember) -> Record:
    header_block = member.read_headers()
    headers = _parse_headers(header_block)
    length = parse_int64(headers.get("content-length"))
    if not header_block.startswith(b"WARC/") or length is None or length < 0:
        raise WarcError("The member is not a WARC record with a Content-Length")
    block = member.read(length)
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("The record does not end where its Content-Length says")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_header_block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if headers.get("warc-type") != "revisit" and headers.keys().isdisjoint(
        {"warc-truncated", "warc-segment-number"}
    ):
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in fields}


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    """Verify a hex- or base32-encoded digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, expected = (
        headers.get(header_name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"The content does not match its {header_name}")


def _find_member(source: BinaryIO, start: int) -> bytes:
    """Scan from ``start`` for a gzip signature and return the buffered bytes starting at it, or empty bytes at EOF."""
    source.seek(start)
    window = b""
    while chunk := source.read(_READ_BYTES):
        window = window[1 - len(_GZIP_SIGNATURE) :] + chunk
        if (index := window.find(_GZIP_SIGNATURE)) >= 0:
            return window[index:]
    return b""
