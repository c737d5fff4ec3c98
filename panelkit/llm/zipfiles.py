"""Read members of a ZIP archive in place, with range reads only.

``fetch(offset, length)`` returns bytes of the archive. Directories of either
size are understood: the classic one and ZIP64, which takes over where a count,
size or offset does not fit 16 or 32 bits.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

Fetch = Callable[[int, int], bytes]

_END = "<4s4H2LH"  # end of the central directory
_LOCATOR = "<4sLQL"  # where the ZIP64 end record is
_END64 = "<4sQ2H2L4Q"
_ENTRY = "<4s6H3L5H2L"  # one member in the central directory
_LOCAL = "<4s5H3L2H"
_MAX_COMMENT = 0xFFFF
_FULL32 = 0xFFFFFFFF
_STORED = 0


@dataclass
class Member:
    name: str
    size: int
    header: int
    stored: bool


def _directory(fetch: Fetch, size: int) -> tuple[int, int]:
    """Offset and length of the central directory."""
    start = max(0, size - _MAX_COMMENT - struct.calcsize(_END))
    tail = fetch(start, size - start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    *_, length, offset, _ = struct.unpack_from(_END, tail, at)
    where = start + at - struct.calcsize(_LOCATOR)
    if where >= 0:
        mark, _, end64, _ = struct.unpack(_LOCATOR, fetch(where, struct.calcsize(_LOCATOR)))
        if mark == b"PK\x06\x07":
            *_, length, offset = struct.unpack(_END64, fetch(end64, struct.calcsize(_END64)))
    return offset, length


def _wide(extra: bytes, *values: int) -> list[int]:
    """The values, with those that are at their 32-bit limit from the ZIP64 field."""
    out, at = list(values), 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            field = at + 4
            for i, v in enumerate(values):
                if v == _FULL32:
                    out[i], field = struct.unpack_from("<Q", extra, field)[0], field + 8
        at += 4 + length
    return out


def members(fetch: Fetch, size: int) -> dict[str, Member]:
    """The archive's members by name."""
    offset, length = _directory(fetch, size)
    data, at, out = fetch(offset, length), 0, {}
    while at < length:
        mark, _, _, _, method, _, _, _, packed, full, n_name, n_extra, n_note, _, _, _, header = struct.unpack_from(_ENTRY, data, at)
        if mark != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        at += struct.calcsize(_ENTRY)
        name = data[at:at + n_name].decode("utf-8", "replace")
        full, packed, header = _wide(data[at + n_name:at + n_name + n_extra], full, packed, header)
        out[name] = Member(name, packed, header, method == _STORED)
        at += n_name + n_extra + n_note
    return out


def data_start(fetch: Fetch, member: Member) -> int:
    """Offset of a stored member's first byte in the archive."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed, so its parts cannot be read in place")
    *_, n_name, n_extra = struct.unpack(_LOCAL, fetch(member.header, struct.calcsize(_LOCAL)))
    return member.header + struct.calcsize(_LOCAL) + n_name + n_extra
