"""Find the gzip members that start in a byte range of a file, without reading the file from the beginning."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# The two gzip magic bytes, followed by the compression method byte for deflate.
MAGIC = b"\x1f\x8b\x08"
# Maximum payload size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 65_535

_STEP_BYTES = 1 << 13
_WINDOW_BYTES = 1 << 20


class GzipMember(NamedTuple):
    """A byte range of a file and its decompressed ``content``, which is ``None`` if the range is corrupt."""

    start: int
    stop: int
    content: bytes | None


class GzipMemberScanner:
    """Scans a seekable file of ``size`` bytes for gzip members whose content starts with ``content_prefix``."""

    def __init__(self, file: BinaryIO, size: int, content_prefix: bytes):
        self._file = file
        self._size = size
        self._lead = content_prefix
        self._window_start, self._window = 0, b""

    def owned(self, start: int, stop: int) -> Iterator[GzipMember]:
        """Yield the members that start in ``[start, stop)``, wherever they end, and any corrupt ranges following them.

        However the file is split, scanning all splits gives the same result as scanning the whole file.
        """
        expected_start = 0 if start == 0 else None
        first_member = self._first_sure_member(start, stop)
        for member in self._chain(
            first_member or (self._next(stop, self._size) if start == 0 else None)
        ):
            if expected_start is not None and member.start > expected_start:
                yield GzipMember(expected_start, member.start, None)
            if member.start >= stop:
                return
            if member.start >= start:
                yield member
                expected_start = member.stop
        if expected_start is not None and expected_start < self._size:
            yield GzipMember(expected_start, self._size, None)

    def _first_sure_member(self, start: int, stop: int) -> GzipMember | None:
        """Find a top-level (not nested) member at or before the first member in the range.

        A nested archive can appear verbatim where deflate stored it uncompressed, but only within one stored block. A
        member is therefore confirmed as top-level if a contiguous run of members from it exceeds that block size or
        reaches EOF. Otherwise, the scan retries from an earlier offset.
        """
        member = self._next(start, stop)
        lookback = STORED_BLOCK_BYTES
        while member and start > 0 and not self._is_sure(member):
            start = max(0, start - lookback)
            lookback = 2 * lookback
            member = self._next(start, stop)
        return member

    def _is_sure(self, candidate: GzipMember) -> bool:
        member = candidate
        while (
            member
            and member.stop < self._size
            and member.stop - candidate.start <= STORED_BLOCK_BYTES
        ):
            member = self._inflate(member.stop)
        return member is not None

    def _chain(self, member: GzipMember | None) -> Iterator[GzipMember]:
        while member:
            yield member
            member = self._next(member.stop, self._size)

    def _next(self, position: int, stop: int) -> GzipMember | None:
        """Return the first valid member that starts in ``[position, stop)``, or ``None``."""
        while position < stop:
            magic_offset = self._read(position, _STEP_BYTES + len(MAGIC) - 1).find(
                MAGIC
            )
            if (
                magic_offset >= 0
                and position + magic_offset < stop
                and (member := self._inflate(position + magic_offset))
            ):
                return member
            position += _STEP_BYTES if magic_offset < 0 else magic_offset + 1
        return None

    def _inflate(self, start: int) -> GzipMember | None:
        """Decompress the member at ``start``. Return ``None`` if its header, content prefix or checksum is invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = start
        while not decompressor.eof:
            data = self._read(position, _STEP_BYTES)
            position += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not self._lead.startswith(content[: len(self._lead)]):
                return None
        is_valid = content.startswith(self._lead)
        return (
            GzipMember(start, position - len(decompressor.unused_data), bytes(content))
            if is_valid
            else None
        )

    def _read(self, position: int, num_bytes: int) -> bytes:
        stop = min(position + num_bytes, self._size)
        if position < self._window_start or stop > self._window_start + len(
            self._window
        ):
            self._file.seek(position)
            self._window_start, self._window = position, self._file.read(_WINDOW_BYTES)
        return self._window[position - self._window_start : stop - self._window_start]
