"""SentencePiece encoding and decoding as Spark columns, with the same results as the sentencepiece library."""

from __future__ import annotations

from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.arrays import lengths_to_offsets, pack, row_sums, unpack
from feedpulse.llm.backtracking import Segmenter
from feedpulse.llm.piece_model import SPACE_MARKER, PieceType, Piece, PieceModel
from feedpulse.llm.words import WordEncoder, TokenizedTexts, framed
from feedpulse.llm.workers import apply_sliced, sanitize_text

# Marks split points in a text. This byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"

# Python's "surrogateescape" turns each undecodable byte into one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class PieceTokenizer:
    """Tokenizer for a SentencePiece BPE model. The model file is only needed on the driver.

    Encoding and decoding run per row without a shuffle, so duplicate rows and other columns do not affect results.
    """

    def __init__(self, spark: SparkSession, model_file: str | Path) -> None:
        self.model = PieceModel.load(model_file)
        # Workers cache broadcast values across tasks, so the automaton and the encoded-word cache are reused.
        self._encoder = spark.sparkContext.broadcast(PieceEncoder(self.model))
        self._decoder = spark.sparkContext.broadcast(PieceDecoder(self.model))

    def encode(
        self, text: Column | str, *, begin: bool = False, end: bool = False
    ) -> Column:
        """Encode the full text as token ids, optionally adding the BOS and EOS ids. Null is treated as empty."""
        bos_id = self.model.begin_id if begin else None
        eos_id = self.model.end_id if end else None
        if (begin and bos_id is None) or (end and eos_id is None):
            raise ValueError("the model has no such begin or end id")
        encoder = self._encoder
        return apply_sliced(
            lambda texts: framed(encoder.value(texts), bos_id, eos_id),
            sanitize_text(text),
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text. Control ids, null ids and null lists decode to an empty string.

        Each invalid UTF-8 byte becomes U+FFFD, and out-of-vocabulary ids decode as the unknown piece.
        """
        decoder = self._decoder
        ids_col = F.col(ids) if isinstance(ids, str) else ids
        return apply_sliced(
            lambda id_lists: decoder.value(id_lists),
            ids_col.cast("array<int>"),
            "string",
        )


class PieceEncoder:
    """Encodes batches of texts. No piece spans two words, so each distinct word is segmented once."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_space = model.adds_space
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        self._byte_ids = {
            piece.byte: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._cuts_at_lines = not any(
            "\n" in piece for piece in self._ids if len(piece) > 1
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._word_encoder(self._words(texts))

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        """Replace spaces with the model's space marker and split before each run of markers."""
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        space = SPACE_MARKER.encode()
        marked = pc.replace_substring(
            texts.cast(pa.binary()), b" ", _SPLIT_MARKER + space
        )
        marked = pc.replace_substring(marked, space + _SPLIT_MARKER, space)
        if self._cuts_at_lines:
            marked = pc.replace_substring(
                marked, b"\n", _SPLIT_MARKER + b"\n" + _SPLIT_MARKER
            )
        return TokenizedTexts(pc.split_pattern(marked, _SPLIT_MARKER))

    @cached_property
    def _word_encoder(self) -> WordEncoder:
        # Avoid a reference cycle through self, so the word cache is freed as soon as a worker releases the encoder.
        segmenter = Segmenter(self._scores)
        piece_ids = self._ids
        byte_ids = self._byte_ids

        def encode_word(word: str) -> list[int]:
            ids = []
            for piece in segmenter(word):
                if piece in piece_ids:
                    ids.append(piece_ids[piece])
                else:
                    ids.extend(byte_ids[byte] for byte in piece.encode())
            return ids

        return WordEncoder(lambda words: map(encode_word, words))


class PieceDecoder:
    """Decodes batches of token id lists by looking up the bytes of each piece."""

    def __init__(self, model: PieceModel) -> None:
        def get_surface_bytes(piece: Piece, is_first: bool) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes([piece.byte])
            if piece.kind != PieceType.NORMAL:
                return model.unknown_surface if piece.kind == PieceType.UNKNOWN else b""
            text = (
                piece.text.removeprefix(SPACE_MARKER)
                if is_first and model.adds_space
                else piece.text
            )
            return text.replace(SPACE_MARKER, " ").encode()

        # The second half of each table is for a text's first piece and omits the leading space added by encoding.
        self._size = len(model.pieces)
        self._surfaces = [
            get_surface_bytes(piece, is_first)
            for is_first in (False, True)
            for piece in model.pieces
        ]
        self._table = pa.array(self._surfaces, pa.binary())
        self._is_partial = np.array(
            2
            * [
                piece.kind == PieceType.BYTE and piece.byte >= 0x80
                for piece in model.pieces
            ]
        )
        self._is_visible = np.array(
            [piece.kind != PieceType.CONTROL for piece in model.pieces]
        )
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = self._usable_ids(id_lists)
        visible_indices = np.flatnonzero(self._is_visible[ids])
        visible_offsets = np.searchsorted(visible_indices, offsets)
        ids[
            visible_indices[visible_offsets[:-1][np.diff(visible_offsets) > 0]]
        ] += self._size
        data, byte_offsets = unpack(self._table.take(ids), np.uint8)
        texts = pack(data, byte_offsets[offsets])
        # Only texts containing partial-character byte pieces can be invalid UTF-8.
        needs_validation = row_sums(self._is_partial[ids], offsets) > 0
        sanitized = [
            self._decode_by_runs(ids[offsets[row] : offsets[row + 1]])
            for row in np.flatnonzero(needs_validation)
        ]
        return pc.replace_with_mask(
            texts, needs_validation, pa.array(sanitized, pa.binary())
        ).cast(pa.string())

    def _usable_ids(self, id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        flat = id_lists.flatten()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if flat.null_count:
            flat, offsets = (
                flat.drop_null(),
                lengths_to_offsets(flat.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        ids = flat.to_numpy()
        return np.where((ids >= 0) & (ids < self._size), ids, self._unknown), offsets

    def _decode_by_runs(self, ids: np.ndarray) -> bytes:
        """Decode each run of byte pieces separately. Even a control id between two bytes ends the run."""
        runs = (
            b"".join(self._surfaces[i] for i in run)
            for _, run in groupby(ids.tolist(), self._is_partial.item)
        )
        return (
            "".join(run.decode(errors="surrogateescape") for run in runs)
            .translate(_INVALID_BYTE_REPLACEMENTS)
            .encode()
        )
