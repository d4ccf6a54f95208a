"""Exact byte-pair encoding (BPE) segmentation by backtracking, without applying merges to the whole text.

A token sequence is the BPE encoding if and only if every adjacent pair, re-encoded on its own, yields the same
pair. Only one sequence has that property, so a left-to-right search can try the longest tokens first and
backtrack when none is valid. A position that has failed once never needs to be revisited.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 2**18


class Segmenter:
    """Splits words into BPE tokens, equivalent to merging by descending ``scores`` with ties broken leftmost first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        # The automaton reports matches by end position, so match in reverse to get them by start position.
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_prefix(token) for token in scores if len(token) > 1
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, scores)
        )

    def __call__(self, word: str) -> list[str]:
        """Tokenize a word. Each out-of-vocabulary character becomes its own token."""
        longest_matches = self._longest_matches(word)
        is_valid_pair = self._compatible
        prefixes = self._shorter
        failed_bitset = bytearray(len(word) // 8 + 1)
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while token:
            end = position + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_valid_pair(
                tokens[-1], token
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
            elif token in prefixes:
                token = prefixes[token]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
        return tokens[1:]

    def _longest_matches(self, word: str) -> list[str]:
        """Return the longest token starting at each position, followed by an empty-string sentinel."""
        matches = [*word, ""]
        last_index = len(word) - 1
        prev_end = -1
        for end, token in self._automaton.iter(word[::-1]):
            # The automaton reports the longest match at each position first.
            if end != prev_end:
                matches[last_index - end], prev_end = token, end
        return matches

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), token[0])


def _is_valid_token_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    """Check whether BPE re-encodes ``left + right`` as the same pair. ``left`` is empty at the start of a word."""
    parts = list(left + right)
    get_score = scores.get
    no_merge = -math.inf
    merge_scores = [
        get_score(first + second, no_merge) for first, second in pairwise(parts)
    ]
    while merge_scores and (best_score := max(merge_scores)) != no_merge:
        index = merge_scores.index(best_score)
        parts[index] += parts.pop(index + 1)
        del merge_scores[index]
        if index:
            merge_scores[index - 1] = get_score(
                parts[index - 1] + parts[index], no_merge
            )
        if index < len(merge_scores):
            merge_scores[index] = get_score(parts[index] + parts[index + 1], no_merge)
    return parts == ([left, right] if left else [right])
