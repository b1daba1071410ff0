"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can still read the file sequentially.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from threadmill.llm.chunks import counts_to_offsets

# Struct layouts and magic numbers from the format specification.
_TABLE_HEADER = "<II"
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class CorruptFileError(ValueError):
    """Raised when the seek table is invalid or a frame does not match it."""


class FrameWriter:
    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def __len__(self) -> int:
        return len(self._entries) // _ENTRY_BYTES

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        seek_table = self._entries + struct.pack(
            _FOOTER, len(self), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Random-access reader that loads the seek table once and reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        frame_count, flags, magic = struct.unpack(_FOOTER, self._tail(_FOOTER_BYTES))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "The file does not end with a seek table that has checksums"
            )
        seek_table = self._tail(frame_count * _ENTRY_BYTES + _FOOTER_BYTES)[
            :-_FOOTER_BYTES
        ]
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._file_offsets = counts_to_offsets(compressed_sizes)
        self.content_offsets = counts_to_offsets(content_sizes)

    def __len__(self) -> int:
        return len(self._checksums)

    def read(self, frame_index: int) -> bytes:
        start, stop = self._file_offsets[frame_index : frame_index + 2].tolist()
        self._file.seek(start)
        try:
            content = zstandard.decompress(self._file.read(stop - start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"Frame {frame_index} does not match its checksum")
        return content

    def _tail(self, size: int) -> bytes:
        file_size = self._file.seek(0, 2)
        if size > file_size:
            raise CorruptFileError("The file is shorter than its seek table")
        self._file.seek(file_size - size)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
