"""Random access to the members of a ZIP package that are stored uncompressed.

The reader parses the package's directory and then reads byte ranges of a
member in place, so a package of many gigabytes is never unpacked. Sizes and
offsets beyond 4 GB are taken from the ZIP64 records.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

END, END64, LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
MEMBER, LOCAL = b"PK\x01\x02", b"PK\x03\x04"
# Longest trailing comment plus the end record itself.
_TAIL = 65_535 + 22
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass
class Member:
    name: str
    size: int
    header: int  # offset of the local header
    stored: bool


class StoredZip:
    """``file`` needs ``size()`` and ``read_at(length, offset)``."""

    def __init__(self, file):
        self.file = file
        self.members = {member.name: member for member in self._directory()}
        self._starts: dict[str, int] = {}

    def _directory(self):
        size = self.file.size()
        tail = self.file.read_at(min(size, _TAIL), max(0, size - _TAIL))
        at = tail.rfind(END)
        if at < 0:
            raise ValueError("not a ZIP package")
        count, length, offset = struct.unpack_from("<HII", tail, at + 10)
        if _FULL16 == count or _FULL32 in (length, offset):
            place = max(0, size - _TAIL) + at - 20
            locator = self.file.read_at(20, place) if place >= 0 else b""
            if locator[:4] == LOCATOR64:
                (record,) = struct.unpack_from("<Q", locator, 8)
                head = self.file.read_at(56, record)
                if head[:4] != END64:
                    raise ValueError("the ZIP64 directory record is missing")
                length, offset = struct.unpack_from("<QQ", head, 40)
        entries, at = self.file.read_at(length, offset), 0
        while entries[at:at + 4] == MEMBER:
            method, = struct.unpack_from("<H", entries, at + 10)
            packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", entries, at + 20)
            header, = struct.unpack_from("<I", entries, at + 42)
            name = entries[at + 46:at + 46 + name_size].decode()
            extra = entries[at + 46 + name_size:at + 46 + name_size + extra_size]
            plain, packed, header = _widen(extra, [plain, packed, header])
            yield Member(name, packed, header, method == 0)
            at += 46 + name_size + extra_size + note_size

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        """Bytes of a stored member, from ``start`` on."""
        member = self.members[name]
        if not member.stored:
            raise ValueError(f"{name} is compressed and can't be read by range")
        if name not in self._starts:
            head = self.file.read_at(30, member.header)
            if head[:4] != LOCAL:
                raise ValueError(f"{name} has no local header")
            self._starts[name] = member.header + 30 + sum(struct.unpack_from("<HH", head, 26))
        length = member.size - start if length is None else min(length, member.size - start)
        return self.file.read_at(length, self._starts[name] + start)


def _widen(extra: bytes, values: list[int]) -> list[int]:
    """Replace the values that did not fit 32 bits by those of the ZIP64 field, which has them in this order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == _FULL32 else value for value in values]
        at += 4 + size
    return values
