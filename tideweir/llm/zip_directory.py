"""Locate the members of a ZIP file with a few range reads, following the public ZIP format specification."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, offset)


# ZIP record signatures and struct formats. Only the fields used by this module are unpacked.
_END = _RecordLayout(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<16xI20xQQ")
_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_IS_ENCRYPTED, _HAS_UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_bytes: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members in the central directory. Raises `ValueError` for corrupt, encrypted or multi-disk files."""
    offset, size = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    while pos < size:
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _ENTRY.parse(directory, pos)
        if flags & _IS_ENCRYPTED:
            raise ValueError("the ZIP file is encrypted")
        extra_pos = pos + _ENTRY.size + name_len
        name = directory[extra_pos - name_len : extra_pos].decode(
            "utf-8" if flags & _HAS_UTF8_NAME else "cp437"
        )
        _, compressed_size, header_offset = _apply_zip64_extra(
            (file_size, compressed_size, header_offset),
            directory[extra_pos : extra_pos + extra_len],
        )
        members.append(Member(name, method, header_offset, compressed_size))
        pos = extra_pos + extra_len + comment_len
    return members


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's offset and size from the end record, or the ZIP64 one if a locator is present."""
    tail_len = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_len, tail_len)
    pos = max(0, tail_len - _END.size + len(_END.signature))
    # The archive comment may also contain the signature; the real record is the one whose comment ends at EOF.
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        disk_number, size, offset, comment_len = _END.parse(tail, pos)
        if pos + _END.size + comment_len == tail_len:
            break
    else:
        raise ValueError("there is no ZIP directory")
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        (end_offset,) = _ZIP64_LOCATOR.parse(tail, locator_pos)
        disk_number, size, offset = _ZIP64_END.parse(
            read_range(file, end_offset, _ZIP64_END.size)
        )
    if disk_number:
        raise ValueError("the ZIP file spans several disks")
    return offset, size


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with the 64-bit values from the ZIP64 extra field, in order."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        field_data = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(
                struct.unpack_from(f"<{len(field_data) // 8}Q", field_data)
            )
    return [
        zip64_values.pop(0) if value == _SEE_ZIP64 and zip64_values else value
        for value in values
    ]


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    size = _LOCAL_HEADER.size
    return (
        member.header_offset
        + size
        + sum(_LOCAL_HEADER.parse(read_range(file, member.header_offset, size)))
    )


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset + length > file.size():
        raise ValueError("the ZIP file is cut off")
    return file.read_at(length, offset)


def read_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, reading in bounded chunks. The member may also be gzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    start = data_offset(file, member)
    end = start + member.stored_bytes
    chunks = (
        read_range(file, pos, min(_CHUNK_BYTES, end - pos))
        for pos in range(start, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise ValueError("a compressed member is cut off")
