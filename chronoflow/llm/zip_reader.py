"""Reading stored members of a ZIP archive in place, by byte range."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
#: In a field of the older layout: the value is in the ZIP64 part.
IN_ZIP64, SHORT_IN_ZIP64 = 0xFFFFFFFF, 0xFFFF


class Member(NamedTuple):
    offset: int
    size: int


def read_at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends within a range: {size} bytes at {offset}")
    return data


def stored_members(file: BinaryIO) -> dict[str, Member]:
    """Where the content of each member lies.  Compressed or encrypted members are an error."""
    length = file.seek(0, 2)
    tail = read_at(file, start := max(0, length - 22 - 0xFFFF), length - start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("no end of a central directory: not a ZIP archive, or cut off")
    count, size, offset = struct.unpack_from("<HII", tail, at + 10)
    if SHORT_IN_ZIP64 == count or IN_ZIP64 in (size, offset):
        sign, _, where = struct.unpack("<4sIQ", read_at(file, start + at - 20, 16))
        record = read_at(file, where, 56)
        if sign != LOCATOR64 or record[:4] != END64:
            raise ValueError("the ZIP64 end of the central directory is missing")
        count, size, offset = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read_at(file, offset, size), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("the central directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, used = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, the values that did not fit
                wide = iter(struct.unpack_from(f"<{used // 8}Q", extra, 4))
                full = next(wide) if full == IN_ZIP64 else full
                packed = next(wide) if packed == IN_ZIP64 else packed
                local = next(wide) if local == IN_ZIP64 else local
            extra = extra[4 + used:]
        if method or flags & 1:
            raise ValueError(f"{name} is compressed or encrypted: only stored members can be read in place")
        header = read_at(file, local, 30)
        if header[:4] != LOCAL:
            raise ValueError(f"no local header for {name}")
        members[name] = Member(local + 30 + sum(struct.unpack_from("<HH", header, 26)), full)
        at += 46 + name_size + extra_size + note_size
    return members
