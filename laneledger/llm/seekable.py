"""Read and write token files in the Zstandard seekable format.

    data frame, ..., data frame, document index, seek table

Each data frame holds the little-endian token IDs of complete documents and is compressed
independently. The last two sections are skippable frames, so `zstd -d` outputs only the token IDs.
The index stores each document's ID, frame and token count. The seek table stores each frame's
compressed size, decompressed size and checksum.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import accumulate, groupby
from struct import calcsize, iter_unpack, pack, unpack, unpack_from
from typing import BinaryIO, NamedTuple

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts of the seekable format; the index uses its own skippable magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"  # magic, content size
_SEEK_ENTRY = "<III"  # compressed size, decompressed size, checksum
_FOOTER = "<IBI"  # frame count, flags, magic
_INDEX_HEADER = "<BI"  # bytes per token ID, checksum of the entries
_INDEX_ENTRY = "<?qII"  # doc_id is not null, doc_id, frame index, token count


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or corrupt."""


class StoredDocument(NamedTuple):
    doc_id: int | None
    start: int
    packed_ids: bytes


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to a file, starting a new frame once the current reaches `frame_bytes`."""

    def __init__(self, file: BinaryIO, dtype: np.dtype, frame_bytes: int) -> None:
        self._file = file
        self._id_bytes = dtype.itemsize
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._frame = bytearray()
        self._index = bytearray()
        self._seek_entries: list[bytes] = []

    def add(self, doc_id: int | None, packed_ids: bytes) -> None:
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        frame = len(self._seek_entries)
        n_tokens = len(packed_ids) // self._id_bytes
        self._index += pack(
            _INDEX_ENTRY, doc_id is not None, doc_id or 0, frame, n_tokens
        )
        self._frame += packed_ids

    def finish(self) -> None:
        self._end_frame()
        header = pack(_INDEX_HEADER, self._id_bytes, _checksum(self._index))
        self._write_frame(
            _pack_skippable_frame(_INDEX_MAGIC, header + self._index), b""
        )
        footer = pack(_FOOTER, len(self._seek_entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._file.write(
            _pack_skippable_frame(
                _SEEK_TABLE_MAGIC, b"".join(self._seek_entries) + footer
            )
        )

    def _end_frame(self) -> None:
        self._write_frame(self._compressor.compress(self._frame), self._frame)
        self._frame = bytearray()

    def _write_frame(self, encoded: bytes, content: bytes) -> None:
        self._file.write(encoded)
        self._seek_entries.append(
            pack(_SEEK_ENTRY, len(encoded), len(content), _checksum(content))
        )


class TokenFileReader:
    """Loads a file's seek table and document index, then reads data frames on demand."""

    def __init__(self, file: BinaryIO, file_size: int) -> None:
        self._file = file
        table_end = file_size - calcsize(_FOOTER)
        n_frames, _, magic = unpack(_FOOTER, self._read(table_end, calcsize(_FOOTER)))
        if magic != _FOOTER_MAGIC:
            raise CorruptTokenFile("The file does not end in a seek table.")
        table_bytes = n_frames * calcsize(_SEEK_ENTRY)
        seek_table = self._read(table_end - table_bytes, table_bytes)
        compressed_sizes, self._sizes, self._checksums = zip(
            *iter_unpack(_SEEK_ENTRY, seek_table)
        )
        self._offsets = [0, *accumulate(compressed_sizes)]
        index = self._stored_frame(n_frames - 1)[calcsize(_SKIPPABLE_HEADER) :]
        id_bytes, checksum = unpack_from(_INDEX_HEADER, index)
        self._index = index[calcsize(_INDEX_HEADER) :]
        if _checksum(self._index) != checksum:
            raise CorruptTokenFile("The document index fails its checksum.")
        self.dtype = np.dtype(f"<u{id_bytes}")

    def documents(
        self, doc_ids: Collection[int | None] | None = None
    ) -> Iterator[StoredDocument]:
        """Yield documents in `doc_ids` (default: all). `start` is the token offset in the file."""
        id_bytes = self.dtype.itemsize
        frame_starts = [size // id_bytes for size in (0, *accumulate(self._sizes))]
        entries = (
            entry for entry in self._places() if doc_ids is None or entry[1] in doc_ids
        )
        for frame, frame_entries in groupby(entries, key=lambda entry: entry[0]):
            content = self._frame_content(frame)
            for _, doc_id, start, n_tokens in frame_entries:
                offset = (start - frame_starts[frame]) * id_bytes
                yield StoredDocument(
                    doc_id, start, content[offset : offset + n_tokens * id_bytes]
                )

    def _places(self) -> Iterator[tuple[int, int | None, int, int]]:
        start = 0
        for has_id, doc_id, frame, n_tokens in iter_unpack(_INDEX_ENTRY, self._index):
            yield frame, doc_id if has_id else None, start, n_tokens
            start += n_tokens

    def _frame_content(self, frame: int) -> bytes:
        try:
            content = zstandard.decompress(self._stored_frame(frame))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"Frame {frame} cannot be decompressed.") from error
        if _checksum(content) != self._checksums[frame]:
            raise CorruptTokenFile(f"Frame {frame} fails its checksum.")
        return content

    def _stored_frame(self, frame: int) -> bytes:
        return self._read(
            self._offsets[frame], self._offsets[frame + 1] - self._offsets[frame]
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("The file is cut off.")
        self._file.seek(offset)
        return self._file.read(length)
