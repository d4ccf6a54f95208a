"""Detect and redact credentials in text.

The three base kinds are detected by pattern alone. Other candidates are decoded and reported only if the bytes
parse as the expected format, which avoids false positives on images, checksums, certificates and public keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.key_formats import (
    decode_base64,
    is_basic_auth,
    is_signed_token,
    private_key_length,
    has_key_prefix,
)
from feedpulse.llm.workers import apply_sliced, sanitize_text

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token", "basic_login")

# The base kinds: a value assigned to a credential-like name, a cloud access key id, and a long hex string.
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"

# Candidates for decoding. In base64, a DER sequence (first byte 0x30) starts with "M" and the OpenSSH magic bytes
# start with "b3Bl". A key may span multiple lines, including lines separated by JSON-escaped line breaks.
_LINE_BREAK = r"(?:[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+)"
_KEY_START = r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-I]|b3Bl)[\w+/-]{38}"
_BASE64_LINE = re.compile(rf"([\w+/-]+)(=*){_LINE_BREAK}?", re.ASCII)
_HEX_KEY = r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){23,}+"
_SIGNED_TOKEN = r"(?<![\w-])(?=(e[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{40,}+))"
_BASIC_AUTH = r"(?i:basic) +([A-Za-z0-9+/]{8,}={0,2})"
_ARMOR_BEFORE = re.compile(rf"-----BEGIN [A-Z ]*PRIVATE KEY-----{_LINE_BREAK}*\Z")
_ARMOR_AFTER = re.compile(
    rf"={{0,2}}(?:{_LINE_BREAK}*-----END [A-Z ]*PRIVATE KEY-----)?"
)
_ARMOR_CHARS = 120

# Five times the base64 length of a 16,384-bit RSA key, the largest in use.
_MAX_KEY_CHARS = 2**16

# Matches every text that has a finding. Arrow evaluates it in one linear pass in native code.
_PREFILTER_PATTERN = "|".join([_ASSIGNMENT, _ACCESS_KEY, _BASIC_AUTH, r"[\w+/-]{32}"])

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


class Span(NamedTuple):
    """The location of a secret, as 0-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that :func:`scan_text` finds in its full text.

    Null and empty texts have no spans. Duplicate rows are each reported, and other columns are ignored.
    """
    spans = apply_sliced(
        _scan_slice,
        sanitize_text("text"),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each secret in ``text``, or each group of overlapping secrets, with ``mask``.

    For assignments, both the name and the value are redacted. Null text stays null, and other columns are unchanged.
    """
    redacted = apply_sliced(
        partial(_redact_slice, mask=mask), sanitize_text("text"), "string"
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def scan_text(text: str) -> list[Span]:
    """Return the secret spans in a text, sorted by start and then :data:`KINDS` order. Different kinds may overlap."""
    spans = [
        *_find_base_spans(text),
        *_find_base64_keys(text),
        *_find_hex_keys(text),
        *_tokens(text),
    ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_base_spans(text: str) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT, text, re.ASCII):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from (Span(kind, *match.span()) for match in re.finditer(pattern, text))


def _find_base64_keys(text: str) -> Iterator[Span]:
    """Yield the spans of base64-encoded private keys, including the PEM header and footer if present."""
    end = 0
    for candidate in re.finditer(_KEY_START, text, re.ASCII):
        start = candidate.start()
        if (
            start >= end
            and has_key_prefix(decode_base64(candidate[0]))
            and (key_end := _find_key_end(text, start))
        ):
            pem_header = _ARMOR_BEFORE.search(
                text, max(end, start - _ARMOR_CHARS), start
            )
            end = _ARMOR_AFTER.match(text, key_end).end()
            yield Span("private_key", pem_header.start() if pem_header else start, end)


def _find_key_end(text: str, start: int) -> int | None:
    """Return the end offset of the base64 key at ``start``, using its length fields to exclude trailing text."""
    lines, position = [], start
    while line := _BASE64_LINE.match(text, position, start + _MAX_KEY_CHARS):
        lines.append(line)
        position = line.end()
        if line[2]:
            break
    key_length = private_key_length(decode_base64("".join(line[1] for line in lines)))
    remaining_chars = -(-4 * key_length // 3)
    for line in lines if key_length else ():
        if remaining_chars <= len(line[1]):
            return line.start() + remaining_chars
        remaining_chars -= len(line[1])
    return None


def _find_hex_keys(text: str) -> Iterator[Span]:
    for match in re.finditer(_HEX_KEY, text):
        if key_length := private_key_length(bytes.fromhex(match[0])):
            yield Span("private_key", match.start(), match.start() + 2 * key_length)


def _tokens(text: str) -> Iterator[Span]:
    for match in re.finditer(_SIGNED_TOKEN, text, re.ASCII):
        if is_signed_token(match[1], match[2]):
            yield Span("signed_token", match.start(), match.end(2))
    for match in re.finditer(_BASIC_AUTH, text, re.ASCII):
        if is_basic_auth(match[1]):
            yield Span("basic_login", *match.span(1))


def _iter_findings(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_index].as_py()
        if spans := scan_text(text):
            yield row_index, text, spans


def _scan_slice(texts: pa.Array) -> pa.Array:
    spans_by_row = {row_index: spans for row_index, _, spans in _iter_findings(texts)}
    return pa.array(
        [spans_by_row.get(row_index, []) for row_index in range(len(texts))],
        pa.list_(_SPAN),
    )


def _redact_slice(texts: pa.Array, mask: str) -> pa.Array:
    """Redact a batch of texts, returning null for those without secrets to avoid sending them back to the JVM."""
    redacted: list[str | None] = [None] * len(texts)
    for row_index, text, spans in _iter_findings(texts):
        segments, prev_end = [], 0
        for span in spans:
            if span.start >= prev_end:
                segments.append(text[prev_end : span.start])
            prev_end = max(prev_end, span.end)
        redacted[row_index] = mask.join([*segments, text[prev_end:]])
    return pa.array(redacted, pa.string())
