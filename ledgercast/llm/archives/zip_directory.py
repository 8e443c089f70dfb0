"""Parse a ZIP file's central directory so that its members can be read without extracting them."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 2**20

_ZIP64_FIELD = 1
_IN_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_UTF8_NAME = 0x800


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its packaging prevents reading records in place."""


class ZipMember(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_size: int


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the struct format of the fields needed for reading."""

    mark: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, position: int = 0) -> tuple[int, ...]:
        if len(data) < position + self.size or not data.startswith(self.mark, position):
            raise ArchiveError(
                f"a ZIP record that should begin with {self.mark!r} is damaged"
            )
        return struct.unpack_from(self.fields, data, position)


_EOCD = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI (not percent-encoded) to an Arrow filesystem and path."""
    scheme, separator, rest = uri.partition("://")
    if not separator or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest or uri.removeprefix("file:")
    authority, _, path = rest.partition("/")
    file_system, root = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


def open_archive(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)


def read_members(file: pa.NativeFile) -> list[ZipMember]:
    """Read the central directory entries."""
    count, size, offset = _find_central_directory(file)
    directory = file.read_at(min(size, file.size()), min(offset, file.size()))
    position = 0
    members = []
    for _ in range(count):
        flags, method, stored_size, raw_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_HEADER.unpack(directory, position)
        )
        name_end = position + _CENTRAL_DIRECTORY_HEADER.size + lengths[0]
        name = directory[position + _CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, stored_size, header_offset = _apply_zip64_extra(
            [raw_size, stored_size, header_offset],
            directory[name_end : name_end + lengths[1]],
        )
        members.append(ZipMember(name, method, header_offset, stored_size))
        position += _CENTRAL_DIRECTORY_HEADER.size + sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Extra fields may differ between its local header and its directory entry."""
    header = file.read_at(_LOCAL_FILE_HEADER.size, member.header_offset)
    return (
        member.header_offset
        + _LOCAL_FILE_HEADER.size
        + sum(_LOCAL_FILE_HEADER.unpack(header))
    )


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, reading in chunks. A ``.gz`` member is also gunzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    start = data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(CHUNK_BYTES, end - offset), offset)
        for offset in range(start, end, CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _find_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_start = max(
        file.size() - _ZIP64_EOCD_LOCATOR.size - _EOCD.size - _MAX_COMMENT, 0
    )
    tail = file.read_at(file.size() - tail_start, tail_start)
    position = len(tail) - _EOCD.size + 1
    while (
        position := tail.rfind(_EOCD.mark, 0, max(position + len(_EOCD.mark) - 1, 0))
    ) >= 0:
        *directory_info, comment_length = _EOCD.unpack(tail, position)
        # The signature can also appear inside the comment. The real EOCD record's comment ends exactly at EOF.
        if position + _EOCD.size + comment_length != len(tail):
            continue
        if position < _ZIP64_EOCD_LOCATOR.size or not tail.startswith(
            _ZIP64_EOCD_LOCATOR.mark, position - _ZIP64_EOCD_LOCATOR.size
        ):
            return tuple(directory_info)
        (offset,) = _ZIP64_EOCD_LOCATOR.unpack(
            tail, position - _ZIP64_EOCD_LOCATOR.size
        )
        return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, offset))
    raise ArchiveError("no ZIP directory was found")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    overflow_count = values.count(_IN_ZIP64)
    position = 0
    while overflow_count and position + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, position)
        if tag == _ZIP64_FIELD and 8 * overflow_count <= min(
            size, len(extra) - position - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64 else value for value in values
            ]
        position += 4 + size
    return values


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ArchiveError("a compressed member is cut short")
