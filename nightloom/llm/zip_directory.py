"""Locate the members of a ZIP file from its central directory using a few range reads."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from nightloom.llm.storage import read_range

STORED, DEFLATED = 0, 8


@dataclass(frozen=True)
class _RecordLayout:
    """A ZIP record type: its signature and the ``struct`` format of its fixed-size part, skipping unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(read_range(file, offset, self.size).to_pybytes())


_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF_8 = 1, 1 << 11

_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive. Its data starts at ``offset`` and occupies ``packed_size`` bytes."""

    name: str
    method: int
    offset: int
    packed_size: int
    crc: int

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the decompressed content in chunks. A CRC mismatch raises ``ValueError`` after the last chunk."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is packed by the unsupported method {self.method}"
            )
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        crc = 0
        for bytes_read in range(0, self.packed_size, _CHUNK_BYTES):
            raw_chunk = read_range(
                file,
                self.offset + bytes_read,
                min(_CHUNK_BYTES, self.packed_size - bytes_read),
            )
            chunk = (
                raw_chunk.to_pybytes()
                if self.method == STORED
                else decompressor.decompress(raw_chunk)
            )
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ValueError(f"{self.name} does not match its checksum")


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members of a single-disk ZIP or ZIP64 file. Any other input raises ``ValueError``."""
    entry_count, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size).to_pybytes()
    position = 0
    members = []
    for _ in range(entry_count):
        flags, method, crc, packed_size, unpacked_size, *lengths, header_offset = (
            _CENTRAL_HEADER.unpack(directory, position)
        )
        name_offset = position + _CENTRAL_HEADER.size
        extra_offset = name_offset + lengths[0]
        position = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF_8 else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, packed_size, header_offset = _resolve_zip64_values(
            [unpacked_size, packed_size, header_offset],
            directory[extra_offset : extra_offset + lengths[1]],
        )
        local_lengths = _LOCAL_HEADER.read(file, header_offset)
        members.append(
            ZipMember(
                name,
                method,
                header_offset + _LOCAL_HEADER.size + sum(local_lengths),
                packed_size,
                crc,
            )
        )
    return members


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size).to_pybytes()
    # The archive comment may contain the signature too, so accept an EOCD record only if its comment ends at EOF.
    eocd_offset = len(tail) - _EOCD.size + 1
    while (
        eocd_offset > 0
        and (eocd_offset := tail.rfind(_EOCD.signature, 0, eocd_offset + 3)) >= 0
    ):
        disk_number, *directory_info, comment_length = _EOCD.unpack(tail, eocd_offset)
        if eocd_offset + _EOCD.size + comment_length != len(tail):
            continue
        if (
            locator_offset := eocd_offset - _ZIP64_EOCD_LOCATOR.size
        ) >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_offset):
            (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_offset)
            disk_number, *directory_info = _ZIP64_EOCD.read(file, zip64_eocd_offset)
        if disk_number:
            raise ValueError("the ZIP file spans several disks")
        return tuple(directory_info)
    raise ValueError("the end of the ZIP directory is missing")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == _ZIP64_EXTRA_ID and len(field) >= 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", field))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
    if overflow_count:
        raise ValueError("a ZIP64 extra field is missing")
    return values
