"""Pack small raw files into standard ZIP archives to avoid using a disk block per file."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from zipfile import BadZipFile, ZipFile, ZipInfo

# Roll over to a new pack once the current one reaches this size.
PACK_BYTES = 4 << 20

# Standard ZIP timestamps are in local time with two-second resolution. The NTFS extra field
# stores 100 ns ticks since 1601, in UTC.
_NTFS_TIMES_HEADER = struct.pack("<HHLHH", 0x000A, 32, 0, 1, 24)
_UNIX_EPOCH_TICKS = 116_444_736_000_000_000
_CORRUPT_ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)

# File name, content, and modification time in nanoseconds since the Unix epoch.
ZipMember = tuple[str, bytes | None, int | None]


def pack_files(files: Iterable[ZipMember]) -> Iterator[bytes]:
    """Pack ``files`` into uncompressed archives of about ``PACK_BYTES``, never splitting a file."""
    files = iter(files)
    for first_file in files:
        with ZipFile(buffer := io.BytesIO(), "w") as zip_file:
            for name, content, mtime_ns in chain([first_file], files):
                member = ZipInfo(name)
                if mtime_ns is not None:
                    ticks = struct.pack("<Q", _UNIX_EPOCH_TICKS + mtime_ns // 100)
                    member.extra = _NTFS_TIMES_HEADER + 3 * ticks
                zip_file.writestr(member, content or b"")
                if buffer.tell() >= PACK_BYTES:
                    break
        yield buffer.getvalue()


def unpack_files(archive: bytes) -> list[ZipMember] | None:
    """Return the archive's files, or None if it is invalid. A corrupt member's content is None."""
    try:
        zip_file = ZipFile(io.BytesIO(archive))
    except _CORRUPT_ZIP_ERRORS:
        return None

    def read_member(member: ZipInfo) -> bytes | None:
        try:
            return zip_file.read(member)
        except _CORRUPT_ZIP_ERRORS:
            return None

    members = (member for member in zip_file.filelist if not member.is_dir())
    return [
        (member.filename, read_member(member), _get_mtime_ns(member))
        for member in members
    ]


def _get_mtime_ns(member: ZipInfo) -> int | None:
    ticks = member.extra.partition(_NTFS_TIMES_HEADER)[2][:8]
    return (
        100 * (int.from_bytes(ticks, "little") - _UNIX_EPOCH_TICKS) if ticks else None
    )
