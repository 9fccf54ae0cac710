"""Read and write WARC (ISO 28500) records, uncompressed or gzip-compressed."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

MAX_HEADER_BYTES = 16 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field holds the member's compressed and uncompressed lengths.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_HEADER_STEP = 512
_STORED_STEP = 1 << 13
_DISCARD_STEP = 1 << 20


class WarcError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


class WarcFile:
    """Iterates over record headers. A content block is decoded only if ``block`` is called."""

    def __init__(self, file: BinaryIO) -> None:
        is_gzip = file.read(2) == _GZIP_MAGIC
        size = file.seek(0, 2)
        file.seek(0)
        self._source = (
            _GzipMemberStream(file, size)
            if is_gzip
            else _UncompressedStream(file, size)
        )
        self._buffer = bytearray()
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while raw_header := self._next_head():
            version, headers = parse_header(raw_header)
            length = headers.get("content-length", "")
            if not version.startswith("WARC/") or not length.isdecimal():
                raise WarcError("expected a WARC version line and a Content-Length")
            self._unread = int(length) + len(_BLANK_LINE)
            yield headers
            self._source.skip(max(0, self._unread - len(self._buffer)))
            del self._buffer[: self._unread]

    def block(self) -> bytes:
        """Read the current record's content block. Call at most once per record."""
        while len(self._buffer) < self._unread:
            if not self._fill(self._unread - len(self._buffer)):
                raise WarcError("the file ends within a record")
        block = bytes(self._buffer[: self._unread - len(_BLANK_LINE)])
        del self._buffer[: self._unread]
        self._unread = 0
        return block

    def _next_head(self) -> bytes:
        search_start = 0
        while True:
            while self._buffer.startswith((b"\r", b"\n")):
                del self._buffer[0]
            if (end := self._buffer.find(_BLANK_LINE, search_start)) >= 0:
                raw_header = bytes(self._buffer[:end])
                del self._buffer[: end + len(_BLANK_LINE)]
                return raw_header
            search_start = max(0, len(self._buffer) - len(_BLANK_LINE))
            if search_start > MAX_HEADER_BYTES or not self._fill(_HEADER_STEP):
                if self._buffer:
                    raise WarcError("a record's header does not end")
                return b""

    def _fill(self, size: int) -> bool:
        data = self._source.read(size)
        self._buffer += data
        return bool(data)


class _UncompressedStream:
    """A byte stream over an uncompressed file."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def read(self, size: int) -> bytes:
        return self._file.read(size)

    def skip(self, size: int) -> None:
        self._seek(self._file.tell() + size)

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise WarcError("the file ends within a record")
        self._file.seek(position)


class _GzipMemberStream(_UncompressedStream):
    """Decompresses gzip members. Members that declare their lengths can be skipped by seeking."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        super().__init__(file, size)
        self._inflater = None
        self._member_end = self._member_rest = 0

    def read(self, size: int) -> bytes:
        while self._inflater is not None or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(_STORED_STEP)
            data = self._inflater.decompress(compressed, size)
            self._member_rest -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not data:
                raise WarcError("the file ends within a gzip member")
            if data:
                return data
        return b""

    def skip(self, size: int) -> None:
        while size:
            if 0 < self._member_rest <= size:
                size -= self._member_rest
                self._seek(self._member_end)
                self._inflater, self._member_rest = None, 0
            elif data := self.read(min(size, _DISCARD_STEP)):
                size -= len(data)
            else:
                raise WarcError("the file ends within a record")

    def _open_member(self) -> bool:
        start = self._file.tell()
        if start >= self._size:
            return False
        header = self._file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        *markers, gzip_size, raw_size = struct.unpack(_MEMBER_HEADER_FORMAT, header)
        has_sizes = (
            markers == [_GZIP_WITH_EXTRA, _SKIP_FIELD]
            and gzip_size > _MEMBER_HEADER_BYTES
        )
        self._member_end, self._member_rest = (
            (start + gzip_size, raw_size) if has_sizes else (0, 0)
        )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return True


def parse_header(raw_header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its start line and fields keyed by lowercase name.

    Folded lines are unfolded, and the values of a repeated field are joined by commas.
    """
    text = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = text.split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def parse_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into status, headers and payload, decoding a chunked body."""
    raw_header, _, body = block.partition(_BLANK_LINE)
    start_line, fields = parse_header(raw_header)
    code = start_line.partition(" ")[2][:3]
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _dechunk(body)
    return (
        int(code) if start_line.startswith("HTTP/") and code.isdecimal() else None,
        fields,
        body,
    )


def encode_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and percent-encoding line breaks in fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header = "\r\n".join(["WARC/1.1", *escaped_lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that declares its lengths so readers can skip it."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEADER_BYTES + len(deflated) + len(trailer)
    header = struct.pack(
        _MEMBER_HEADER_FORMAT, _GZIP_WITH_EXTRA, _SKIP_FIELD, size, len(record)
    )
    return header + deflated + trailer


def _dechunk(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning it unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    try:
        while (
            size := int(
                body[pos : (end := body.index(b"\r\n", pos))].split(b";")[0], 16
            )
        ) > 0:
            chunks.append(body[end + 2 : end + 2 + size])
            pos = end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)
