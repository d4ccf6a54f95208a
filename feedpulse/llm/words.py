"""Dictionary-encode the words in a slice of texts so that each distinct word is processed only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedpulse.llm.arrays import to_list_array, distinct, lengths_to_offsets, row_sums

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """Dictionary-encoded non-empty tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    def __init__(self, token_lists: pa.ListArray) -> None:
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = codes[is_non_empty].astype(np.int64)
        self.counts = row_sums(
            is_non_empty,
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy()),
        )
        self.offsets = lengths_to_offsets(self.counts)

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace: space and the control characters from tab through carriage return."""
        return cls(pc.ascii_split_whitespace(texts))

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum over each text's words, given one numeric or boolean value per vocabulary entry."""
        return row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )

    def concatenate(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate lists in word order for each text, given one list per vocabulary entry."""
        by_word = vocab_lists.take(self.codes)
        return to_list_array(by_word.values, by_word.offsets.to_numpy()[self.offsets])

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word code) pairs as two arrays."""
        pairs = distinct(self.owners << 32 | self.codes)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes. The result is indexed by window start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[shift : shift + num_windows]
    return windows


class WordEncoder:
    """Convert words to token ids with ``encode``, caching the results for about ``capacity`` short words."""

    LONGEST_KEPT = 48

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 500_000,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, words: TokenizedTexts) -> pa.ListArray:
        """Return the token ids for each text."""
        vocabulary = (
            words.vocabulary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        packed = self._packed_ids(vocabulary)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return words.concatenate(
            to_list_array(
                np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
            )
        )

    def _packed_ids(self, vocabulary: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        packed = list(map(self._known.get, vocabulary))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode([vocabulary[index] for index in cache_misses]),
            strict=True,
        ):
            packed[index] = array("i", ids).tobytes()
            if len(vocabulary[index]) <= self.LONGEST_KEPT:
                self._known[vocabulary[index]] = packed[index]
        return packed


def framed(ids: pa.ListArray, start_id: int | None, end_id: int | None) -> pa.ListArray:
    """Prepend ``start_id`` and append ``end_id`` to each list of token ids, skipping either if it is None."""
    values = ids.flatten().to_numpy()
    lengths = pc.list_value_length(ids).to_numpy()
    if start_id is not None:
        values = np.insert(values, lengths_to_offsets(lengths)[:-1], start_id)
        lengths = lengths + 1
    if end_id is not None:
        values = np.insert(values, lengths_to_offsets(lengths)[1:], end_id)
        lengths = lengths + 1
    return to_list_array(values, lengths_to_offsets(lengths))
