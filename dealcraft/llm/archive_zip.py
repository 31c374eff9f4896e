"""Read stored members of ZIP files by range, without extracting them.

Only the end of the file, its directory and the wanted ranges are read, so a member may
be larger than memory.  Archives over 4 GB or 65,535 members use the ZIP64 records.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

_END, _END64, _END64_PLACE, _ENTRY, _LOCAL = (b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04")
_WIDE, _WIDE16 = 0xFFFFFFFF, 0xFFFF


class Member(NamedTuple):
    """A file in an archive; ``header`` is the place of its local header."""

    name: str
    method: int
    compressed: int
    size: int
    header: int


def _read(source: BinaryIO, start: int, length: int) -> bytes:
    source.seek(start)
    data = source.read(length)
    if len(data) < length:
        raise ValueError(f"archive ends within the range {start} + {length}")
    return data


def _directory(source: BinaryIO, size: int) -> tuple[int, int]:
    """Place and length of the central directory."""
    length = min(size, 22 + _WIDE16)  # the end record may be followed by a comment
    tail = _read(source, size - length, length)
    at = tail.rfind(_END)
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail.ljust(at + 22, b"\0"), at + 20)[0] != length:
        at = tail.rfind(_END, 0, at)
    if at < 0:
        raise ValueError("no ZIP archive: it has no end record")
    entries, extent, start = struct.unpack_from("<HII", tail, at + 10)
    place = size - length + at - 20
    if (entries == _WIDE16 or extent == _WIDE or start == _WIDE) and place >= 0:
        locator = _read(source, place, 20)
        if locator[:4] == _END64_PLACE:
            record = _read(source, struct.unpack_from("<Q", locator, 8)[0], 56)
            if record[:4] != _END64:
                raise ValueError("the ZIP64 end record is damaged")
            extent, start = struct.unpack_from("<QQ", record, 40)
    return start, extent


def members(source: BinaryIO, size: int) -> list[Member]:
    """All members in the order of the central directory."""
    start, extent = _directory(source, size)
    data, at, found = _read(source, start, extent), 0, []
    while at < len(data):
        if data[at:at + 4] != _ENTRY:
            raise ValueError("the central directory is damaged")
        flags, method = struct.unpack_from("<HH", data, at + 8)
        compressed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", data, at + 20)
        header = struct.unpack_from("<I", data, at + 42)[0]
        name = data[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, end = at + 46 + n_name, at + 46 + n_name + n_extra
        while extra + 4 <= end:
            tag, length = struct.unpack_from("<HH", data, extra)
            if tag == 1:  # holds only the values that do not fit above, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", data, extra + 4))
                plain = next(wide) if plain == _WIDE else plain
                compressed = next(wide) if compressed == _WIDE else compressed
                header = next(wide) if header == _WIDE else header
            extra += 4 + length
        found.append(Member(name, method, compressed, plain, header))
        at = end + n_comment
    return found


def stored_start(source: BinaryIO, member: Member) -> int:
    """Place of the first byte of a member that is stored as it is."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed and can't be read by range")
    local = _read(source, member.header, 30)
    if local[:4] != _LOCAL:
        raise ValueError(f"the local header of {member.name} is damaged")
    return member.header + 30 + sum(struct.unpack_from("<HH", local, 26))
