"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compressed token ids with random access.

A segment stores the token ids of a batch of documents. Each id is replaced by its frequency rank, which is split
into bytes. Level 0 stores the least significant byte of every token, level 1 the second byte of those that need
one, and so on. Each level has a bitmap of continuation bits. The number of set bits before a token is its position
in the next level, and a rank directory allows that number to be computed by reading only a few bytes.

Layout, all little-endian::

    header       "DAC1", then uint32: document count, distinct id count, and the length of each of four levels
    doc_ids      int64 per document
    has_id       uint8 per document, 0 where its id is null
    starts       uint32 per document, followed by the total token count
    symbols      uint32 per distinct id, most frequent first
    each level   chunks: uint8 per token; and if the next level is not empty,
                 bitmap: one bit per token, LSB first; directory: uint32 count of set bits before each multiple of 512
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from feedpulse.llm.arrays import lengths_to_offsets

_MAGIC = b"DAC1"
_LEVELS = 4
_HEADER = struct.Struct(f"<4sII{_LEVELS}I")
_DIRECTORY_BITS = 512


def encode_segment(
    doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize a segment in which document ``i`` contains ``token_ids[offsets[i]:offsets[i + 1]]``."""
    counts = np.bincount(token_ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[symbols] = np.arange(len(symbols))
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        offsets.astype("<u4"),
        symbols.astype("<u4"),
    ]
    remaining, sizes = ranks[token_ids], []
    for _ in range(_LEVELS):
        sizes.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        remaining = remaining[has_next_byte] >> 8
        if len(remaining):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            rank_directory = lengths_to_offsets(np.bitwise_count(bitmap))[
                :: _DIRECTORY_BITS // 8
            ]
            sections += [
                bitmap,
                rank_directory[: len(has_next_byte) // _DIRECTORY_BITS + 1].astype(
                    "<u4"
                ),
            ]
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(doc_ids), len(symbols), *sizes),
            *map(np.ndarray.tobytes, sections),
        ]
    )


class Segment:
    """Reads the segment at ``offset`` in an open file, fetching only the bytes needed for each lookup."""

    def __init__(self, file: pa.NativeFile, offset: int = 0) -> None:
        magic, self.documents, num_symbols, *sizes = _HEADER.unpack(
            file.read_at(_HEADER.size, offset)
        )
        if magic != _MAGIC:
            raise ValueError(f"no token segment starts at byte {offset}")
        self._file = file
        self._sizes = [size for size in sizes if size]
        self.tokens = sizes[0]
        layout = [
            ("doc_ids", "<i8", self.documents),
            ("has_id", "?", self.documents),
            ("starts", "<u4", self.documents + 1),
            ("symbols", "<u4", num_symbols),
        ]
        for level, size in enumerate(self._sizes):
            layout.append((f"chunks{level}", "u1", size))
            if level + 1 < len(self._sizes):
                layout.append((f"bitmap{level}", "u1", -(-size // 8)))
                layout.append((f"directory{level}", "<u4", size // _DIRECTORY_BITS + 1))
        self._sections = {}
        position = offset + _HEADER.size
        for name, dtype, length in layout:
            self._sections[name] = position, np.dtype(dtype)
            position += length * np.dtype(dtype).itemsize

    def doc_ids(self) -> pa.Array:
        return pa.array(
            self._read("doc_ids", 0, self.documents),
            mask=~self._read("has_id", 0, self.documents),
        )

    def starts(self) -> np.ndarray:
        """Return the offset of each document's first token, followed by the total token count."""
        return self._read("starts", 0, self.documents + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start:stop`` without decoding any other tokens."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(
                f"{start}:{stop} is outside a segment of {self.tokens} tokens"
            )
        if start == stop:
            return np.zeros(0, "<u4")
        ranks = self._values(0, start, stop)
        min_rank = int(ranks.min())
        return self._read("symbols", min_rank, int(ranks.max()) + 1)[ranks - min_rank]

    def _values(self, level: int, start: int, stop: int) -> np.ndarray:
        values = self._read(f"chunks{level}", start, stop).astype(np.uint32)
        if level + 1 == len(self._sizes):
            return values
        entry, bit_offset = divmod(start, _DIRECTORY_BITS)
        bitmap = self._read(
            f"bitmap{level}", entry * _DIRECTORY_BITS // 8, -(-stop // 8)
        )
        bits = np.unpackbits(bitmap, bitorder="little").view(bool)
        continuation_indices = np.flatnonzero(
            bits[bit_offset : bit_offset + len(values)]
        )
        if len(continuation_indices):
            rank = int(self._read(f"directory{level}", entry, entry + 1)[0]) + int(
                bits[:bit_offset].sum()
            )
            values[continuation_indices] |= (
                self._values(level + 1, rank, rank + len(continuation_indices)) << 8
            )
        return values

    def _read(self, section: str, start: int, stop: int) -> np.ndarray:
        base, dtype = self._sections[section]
        return np.frombuffer(
            self._file.read_at(
                (stop - start) * dtype.itemsize, base + start * dtype.itemsize
            ),
            dtype,
        )
