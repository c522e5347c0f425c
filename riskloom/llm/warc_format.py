"""Parse and serialise individual WARC records (ISO 28500), uncompressed or one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from pyarrow import fs

MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 16 << 10
_VERSION_RE = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_FIELD_RE = re.compile(r"^([^:\s]+):[ \t]*(.*?)\r?$", re.MULTILINE)
_CONTENT_LENGTH_RE = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    uri = re.sub("^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(
        quote(uri, safe=":/@") if re.match(r"\w+:/", uri) else uri
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in the WARC format ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def render_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null header fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header, _, body = message.partition(BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    return {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD_RE.findall(unfolded)
    }, body


class ArchiveSplit:
    """Reader for a byte range of an archive. Records that start in the range are read in full."""

    def __init__(self, path: str, start: int, stop: int):
        file_system, fs_path = resolve_filesystem(path)
        self._file = file_system.open_input_file(fs_path)
        self._size = self._file.size()
        self._start = start
        self._stop = stop
        self._held = b""
        self._compressed = self._read(0, len(GZIP_MAGIC)) == GZIP_MAGIC
        self._held = self._read(start, stop - start + _CHUNK_BYTES)

    def close(self) -> None:
        self._file.close()

    def magic_offsets(self) -> Iterator[int]:
        """Return every offset in the range where a record's magic bytes occur."""
        magic = re.escape(GZIP_MAGIC if self._compressed else MAGIC)
        offsets = (
            self._start + match.start() for match in re.finditer(magic, self._held)
        )
        return (offset for offset in offsets if offset < self._stop)

    def successor(self, offset: int, chunks: list[bytes] | None = None) -> int | None:
        """Return the end offset of the record at ``offset``, or None if invalid or truncated.

        If ``chunks`` is given, the record's uncompressed bytes are appended to it.
        """
        return (self._member_end if self._compressed else self._plain_end)(
            offset, chunks
        )

    def _plain_end(self, offset: int, chunks: list[bytes] | None) -> int | None:
        header = self._read(offset, 1024)
        if not _VERSION_RE.match(header):
            return None
        while BLANK_LINE not in header:
            chunk = self._read(offset + len(header), len(header))
            if not chunk or b"\n" + MAGIC in header:
                return None
            header += chunk
        header = header[: header.index(BLANK_LINE) + len(BLANK_LINE)]
        if not (length_match := _CONTENT_LENGTH_RE.search(header)):
            return None
        end = offset + len(header) + int(length_match[1]) + len(BLANK_LINE)
        if self._read(end - len(BLANK_LINE), len(BLANK_LINE)) != BLANK_LINE:
            return None
        if chunks is not None:
            chunks.append(self._read(offset, end - offset))
        return end

    def _member_end(self, offset: int, chunks: list[bytes] | None) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        while not decompressor.eof:
            compressed = self._read(offset, _CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            prefix = (prefix + decompressed[: len(MAGIC)])[: len(MAGIC)]
            if not compressed or not MAGIC.startswith(prefix):
                return None
            if chunks is not None:
                chunks.append(decompressed)
            offset += len(compressed)
        return offset - len(decompressor.unused_data) if prefix == MAGIC else None

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if num_bytes <= 0:
            return b""
        if 0 <= (buffer_offset := offset - self._start) <= len(self._held) - num_bytes:
            return self._held[buffer_offset : buffer_offset + num_bytes]
        return self._file.read_at(num_bytes, offset)
