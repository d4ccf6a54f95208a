"""Exact Jaccard similarity search over a bounded collection of sets, using set relations to skip work.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set
similarity join" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from feedpulse.llm.arrays import distinct, lookup_sorted, find_run_starts, spans
from feedpulse.llm.shingles import SimilarityConfig

# Up to this many candidates are verified individually. With more, near-duplicates of the probe are likely to follow.
_SMALL_CANDIDATE_THRESHOLD = 12


class RankedSet(NamedTuple):
    """An ordered set of ``size`` shingles. Those unique to it come first and are not stored; ``tokens`` is the rest."""

    size: int
    tokens: np.ndarray

    def prefix(self, config: SimilarityConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix tokens and their positions. The prefix contains the first token shared with any match."""
        prefix_length = len(self.tokens) - config.least_overlap(self.size) + 1
        return self.tokens[:prefix_length], self.size - len(self.tokens) + np.arange(
            prefix_length
        )


class SkipIndex:
    """Inverted index with index-level skipping: posting lists are split into blocks by set size, sorted by position.

    Within a block, once an entry's position is too late to reach the required overlap, the rest can be skipped.
    """

    def __init__(self, sets: Sequence[RankedSet], config: SimilarityConfig) -> None:
        tokens, positions = zip(*(ranked_set.prefix(config) for ranked_set in sets))
        set_ids = np.repeat(np.arange(len(sets)), [len(prefix) for prefix in tokens])
        tokens, positions = np.concatenate(tokens), np.concatenate(positions)
        sizes = np.array([ranked_set.size for ranked_set in sets])[set_ids]
        order = np.lexsort((positions, sizes, tokens))
        tokens, sizes = tokens[order], sizes[order]
        self._likeness = config
        self._members = set_ids[order]
        self._block_starts = distinct(
            np.concatenate([find_run_starts(tokens), find_run_starts(sizes)])
        )
        self._block_tokens, self._block_sizes = (
            tokens[self._block_starts],
            sizes[self._block_starts],
        )
        blocks = np.repeat(
            np.arange(len(self._block_starts)),
            np.diff(self._block_starts, append=len(tokens)),
        )
        self._entries = (blocks << 32) + positions[order]

    def candidates(self, probe: RankedSet) -> np.ndarray:
        """Return the indices of the sets that pass the prefix, length and position filters."""
        tokens, positions = probe.prefix(self._likeness)
        starts = np.searchsorted(self._block_tokens, tokens)
        ends = np.searchsorted(self._block_tokens, tokens, "right")
        blocks = spans(starts, ends)
        min_overlap = self._likeness.needed_overlap(
            probe.size, self._block_sizes[blocks]
        )
        can_match = probe.size - np.repeat(positions, ends - starts) >= min_overlap
        blocks = blocks[can_match]
        min_overlap = min_overlap[can_match]
        skip_from = np.searchsorted(
            self._entries,
            (blocks << 32) + self._block_sizes[blocks] - min_overlap,
            "right",
        )
        return distinct(self._members[spans(self._block_starts[blocks], skip_from)])


class TokenPostings:
    """Posting lists from tokens to sets. For a token that occurs in most sets, the complement is stored instead."""

    def __init__(self, sets: Sequence[RankedSet]) -> None:
        all_tokens = np.sort(np.concatenate([ranked_set.tokens for ranked_set in sets]))
        starts = find_run_starts(all_tokens)
        self._usual = all_tokens[
            starts[2 * np.diff(starts, append=len(all_tokens)) > len(sets)]
        ]
        deltas = [
            np.setxor1d(ranked_set.tokens, self._usual, assume_unique=True)
            for ranked_set in sets
        ]
        tokens = np.concatenate(deltas)
        order = np.argsort(tokens)
        self._count = len(sets)
        self._tokens = tokens[order]
        self._members = np.repeat(
            np.arange(len(sets)), [len(delta) for delta in deltas]
        )[order]
        self._signs = np.where(lookup_sorted(self._usual, self._tokens)[0], -1.0, 1.0)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        entries = spans(
            np.searchsorted(self._tokens, tokens),
            np.searchsorted(self._tokens, tokens, "right"),
        )
        adjustments = np.bincount(
            self._members[entries], self._signs[entries], self._count
        ).astype(np.int64)
        return np.count_nonzero(lookup_sorted(self._usual, tokens)[0]) + adjustments


class SetMatcher:
    """Matches probes sequentially, reusing the cached overlaps of an earlier, highly similar probe when possible."""

    def __init__(self, sets: Sequence[RankedSet], config: SimilarityConfig) -> None:
        self._sets, self._likeness = sets, config
        self._sizes = np.array([ranked_set.size for ranked_set in sets])
        self._index = SkipIndex(sets, config)
        self._answered_tokens = np.zeros(0, np.int64)
        self._answered_overlaps = np.zeros(len(sets), np.int64)

    def matches(self, probe: RankedSet) -> np.ndarray:
        """Return the indices of the sets that match ``probe``. Self-matches may or may not be included."""
        added = probe.tokens[~lookup_sorted(self._answered_tokens, probe.tokens)[0]]
        removed = self._answered_tokens[
            ~lookup_sorted(probe.tokens, self._answered_tokens)[0]
        ]
        if 2 * (len(added) + len(removed)) < len(probe.tokens):
            # Answer-level skipping: read posting lists only for the few tokens that differ from the cached probe.
            overlaps = (
                self._answered_overlaps
                + self._holders.overlaps(added)
                - self._holders.overlaps(removed)
            )
        elif (
            len(candidates := self._index.candidates(probe))
            <= _SMALL_CANDIDATE_THRESHOLD
        ):
            candidate_overlaps = [
                np.count_nonzero(
                    lookup_sorted(self._sets[set_id].tokens, probe.tokens)[0]
                )
                for set_id in candidates
            ]
            return candidates[
                candidate_overlaps
                >= self._likeness.needed_overlap(probe.size, self._sizes[candidates])
            ]
        else:
            overlaps = self._holders.overlaps(probe.tokens)
        self._answered_tokens, self._answered_overlaps = probe.tokens, overlaps
        return np.flatnonzero(
            overlaps >= self._likeness.needed_overlap(probe.size, self._sizes)
        )

    @cached_property
    def _holders(self) -> TokenPostings:
        return TokenPostings(self._sets)
