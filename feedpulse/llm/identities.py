"""Counterfactual sentence generation by identity term substitution."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

# English identity terms. Terms in the same group are grammatically interchangeable.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "jew",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

# Every term is also replaced with a neutral baseline; otherwise all identities could score as equally toxic.
NEUTRAL_TERM = "people"


class IdentitySwaps:
    """Generates counterfactuals for sentences that contain a term from ``groups``. Terms must be lowercase."""

    def __init__(
        self,
        groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
        neutral: str = NEUTRAL_TERM,
    ) -> None:
        regexes = ["|".join(map(re.escape, terms)) for terms in groups]
        self._any_term = "|".join(regexes)
        self._swaps = [
            (re.compile(rf"\b(?:{regex})\b"), (*terms, neutral))
            for regex, terms in zip(regexes, groups)
        ]

    def __call__(self, texts: pa.Array) -> Iterator[tuple[str, list[str]]]:
        """Yield each matching sentence, lowercased, with one counterfactual per term in each matched group."""
        lowercased = pc.utf8_lower(texts)
        for text in lowercased.filter(
            pc.match_substring_regex(lowercased, self._any_term)
        ).to_pylist():
            for sentence in re.split(r"(?<=[.!?])\s|\n", text):
                splits = (
                    (pattern.split(sentence), terms) for pattern, terms in self._swaps
                )
                variants = [
                    term.join(parts)
                    for parts, terms in splits
                    if len(parts) > 1
                    for term in terms
                ]
                if counterfactuals := [
                    variant for variant in variants if variant != sentence
                ]:
                    yield sentence, counterfactuals
