"""Document-level text statistics used by both the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from feedpulse.llm.arrays import lookup_sorted, find_duplicates, row_sums, unpack
from feedpulse.llm.words import TokenizedTexts, window_hashes
from feedpulse.llm.workers import apply_sliced, sanitize_text

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "markup and operator characters, those of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of REPEAT_WIDTH words that occurs more than once, first occurrence included",
    "n_lines": "lines with a word",
    "n_stutters": "words equal to the one before",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words with capitals and no small letters",
    "n_short_words": "words with a letter and at most three code points, mostly function words",
    "n_sentences": "words that end in a full stop, question mark or exclamation mark",
}
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of the :data:`STATISTICS`. All fields are 0 for null or empty text."""
    return apply_sliced(
        _compute_statistics_struct,
        sanitize_text(text),
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the :data:`STATISTICS` for each text in a slice."""
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary)
    has_letter = pc.match_substring_regex(vocabulary, r"\pL")
    vocab_bytes, offsets = unpack(vocabulary, np.uint8)
    symbol_counts = row_sums(
        np.isin(np.arange(256), list(SYMBOLS))[vocab_bytes], offsets
    )
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(pa.array(symbol_counts)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_stutters": row_sums(repeats_previous, words.offsets),
        "n_letter_words": words.total(has_letter),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_short_words": words.total(pc.and_(has_letter, pc.less_equal(lengths, 3))),
        "n_sentences": words.total(
            pc.not_equal(pc.ascii_rtrim(vocabulary, ".?!"), vocabulary)
        ),
    }


def _compute_statistics_struct(texts: pa.Array) -> pa.StructArray:
    counts = count_statistics(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = TokenizedTexts(pc.split_pattern(texts, "\n"))
    has_word = pc.invert(pc.ascii_is_space(lines.vocabulary))
    text_indices, codes = lines.distinct_pairs()
    is_non_blank = has_word.to_numpy(zero_copy_only=False)[codes]
    return lines.total(has_word), np.bincount(
        text_indices[is_non_blank], minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # N-grams are only compared within this slice, so random values can serve as the word and text hashes.
    random_hashes = np.random.default_rng(0).bit_generator.random_raw
    ngram_hashes = window_hashes(
        random_hashes(len(words.vocabulary))[words.codes], REPEAT_WIDTH
    )
    starts = np.flatnonzero(
        words.owners[: len(ngram_hashes)] == words.owners[REPEAT_WIDTH - 1 :]
    )
    ngram_hashes = (
        ngram_hashes[starts] + random_hashes(len(words.counts))[words.owners[starts]]
    )
    starts = starts[lookup_sorted(find_duplicates(ngram_hashes), ngram_hashes)[0]]
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WIDTH):
        in_repeated_ngram[starts + shift] = True
    return row_sums(in_repeated_ngram, words.offsets)
