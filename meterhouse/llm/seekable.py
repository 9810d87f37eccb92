"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is stored in a trailing skippable frame, so any Zstandard tool can read the file
sequentially, while a format-aware reader can decompress individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Packs whole records into frames of about ``frame_bytes``. Larger records get their own frame."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int = 3) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self.end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self._pending = bytearray()

    def finish(self) -> None:
        self.end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            _FRAME_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Provides random access to frames through the seek table.

    Raises:
        ValueError: If the trailing seek table is missing or inconsistent with the file size.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - _FOOTER.size
        if footer_offset < _FRAME_HEADER.size:
            raise ValueError("the file is too short for a seek table")
        n_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, footer_offset)
        )
        entry_size = _ENTRY.size + (4 if flags & _HAS_CHECKSUMS else 0)
        table_offset = footer_offset - n_frames * entry_size
        if magic != _SEEKABLE_MAGIC or table_offset < _FRAME_HEADER.size:
            raise ValueError("the file does not end in a seek table")
        seek_table = source.read_at(n_frames * entry_size, table_offset)
        self._sizes = [
            _ENTRY.unpack_from(seek_table, pos)
            for pos in range(0, len(seek_table), entry_size)
        ]
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in self._sizes),
        ]
        if self._starts[-1] != table_offset - _FRAME_HEADER.size:
            raise ValueError("the seek table does not match the frames")

    def __len__(self) -> int:
        return len(self._sizes)

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size = self._sizes[index]
        data = self._source.read_at(compressed_size, self._starts[index])
        return self._decompressor.decompress(data, max_output_size=decompressed_size)
