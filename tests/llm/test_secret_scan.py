"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm import queries
from feedpulse.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from feedpulse.llm.tables import read_documents
from tests.llm.corpora import documents, edge_case_documents

random_bytes = random.Random(10).randbytes


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def der_encode(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(2).lstrip(b"\0")
    length_field = (
        [len(content)]
        if len(content) < 128
        else [128 + len(length_bytes), *length_bytes]
    )
    return bytes([tag, *length_field]) + content


def length_prefixed_fields(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def base64_encode(data):
    return base64.b64encode(data).decode()


def pem_encode(label, data, line_break="\n"):
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(base64_encode(data), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM_IDENTIFIER = der_encode(0x30, der_encode(6, bytes.fromhex("2b6570")))
RSA_KEY = der_encode(
    0x30, der_encode(2, b"\0"), *(der_encode(2, random_bytes(128)) for _ in range(8))
)
PKCS8_KEY = der_encode(
    0x30,
    der_encode(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    der_encode(4, der_encode(4, random_bytes(32))),
)
EC_KEY = der_encode(
    0x30,
    der_encode(2, b"\1"),
    der_encode(4, random_bytes(32)),
    der_encode(0xA0, der_encode(6, random_bytes(8))),
)
ENCRYPTED_PKCS8_KEY = der_encode(
    0x30,
    der_encode(0x30, der_encode(6, bytes.fromhex("2a864886f70d01050d"))),
    der_encode(4, random_bytes(200)),
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0"
    + length_prefixed_fields(b"none", b"none", b"")
    + (1).to_bytes(4)
)
OPENSSH_HEADER += length_prefixed_fields(
    length_prefixed_fields(b"ssh-ed25519", random_bytes(32)),
    b"samesame" + random_bytes(128),
)

SECRETS = [
    ("private_key", pem_encode("RSA PRIVATE KEY", RSA_KEY)),
    ("private_key", pem_encode("RSA PRIVATE KEY", RSA_KEY, "\\n")),
    ("private_key", pem_encode("EC PRIVATE KEY", EC_KEY, "\r\n    ")),
    ("private_key", pem_encode("OPENSSH PRIVATE KEY", OPENSSH_HEADER)),
    ("private_key", base64_encode(PKCS8_KEY)),
    ("private_key", base64_encode(ENCRYPTED_PKCS8_KEY)),
    ("private_key", EC_KEY.hex().upper()),
    ("signed_token", make_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", make_jwt({"alg": "RS256"}, 256)),
]
NON_SECRETS = [
    pem_encode(
        "PUBLIC KEY",
        der_encode(0x30, ALGORITHM_IDENTIFIER, der_encode(3, random_bytes(300))),
    ),
    pem_encode(
        "RSA PUBLIC KEY",
        der_encode(0x30, der_encode(2, random_bytes(256)), der_encode(2, b"\1\0\1")),
    ),
    pem_encode("RSA PRIVATE KEY", RSA_KEY[:-40]),
    pem_encode("RSA PRIVATE KEY", RSA_KEY[:9] + b"\x7f" + RSA_KEY[10:]),
    pem_encode("OPENSSH PRIVATE KEY", OPENSSH_HEADER.replace(b"samesame", b"not same")),
    base64_encode(b"\x89PNG" + random_bytes(300)),
    "30" + random_bytes(40).hex().upper(),
    make_jwt({"alg": "HS256"}, 40),
    make_jwt({"alg": "none"}, 32),
    make_jwt({"alg": ["HS256"]}, 32),
    "a basic understanding of basic algebraic geometry",
]
FRAGMENTS = [
    "password",
    "TOKEN",
    "to\u212aen",
    "api_Key",
    *'=:" \t\U0001f600',
    "AKIA",
    "A1B2C3",
    "0af9" * 4,
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_implementation(text):
    assert [span for span in scan_text(text) if span.kind in BASE_KINDS] == base_spans(
        text
    )


def test_detects_structured_secrets_without_false_positives(spark):
    texts = [
        f"\U0001f511 {text}\nnext line"
        for text in [*(secret for _, secret in SECRETS), *NON_SECRETS]
    ]
    texts.append(f"Authorization: Basic {base64_encode(b'nobody:opens-nothing')}")
    expected = [[(kind, 2, 2 + len(secret))] for kind, secret in SECRETS] + [[]] * len(
        NON_SECRETS
    )
    actual = [
        row.spans for row in sorted(find_secrets(documents(spark, texts)).collect())
    ]
    assert actual == [*expected, [("basic_login", 21, len(texts[-1]))]]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    overlapping_secrets = f'é token = "{"ab12" * 10}" and AKIA{"Z" * 16}.'
    texts = [
        overlapping_secrets,
        *(f"<{secret}>" for _, secret in SECRETS),
        "clean",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    expected = [
        'é [SECRET]" and [SECRET].',
        *["<[SECRET]>"] * len(SECRETS),
        "clean",
        None,
    ]
    assert [row.text for row in sorted(redacted_df.collect())] == expected
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


@pytest.mark.parametrize(
    "unit",
    [
        "eyJ",
        "ey" + "a" * 40 + ".",
        "30",
        "token ",
        " ",
        "MA" + "b" * 62 + "\n",
        "basic ",
    ],
)
def test_adversarial_input_does_not_cause_quadratic_runtime(unit):
    start = time.process_time()
    scan_text(unit * (400_000 // len(unit)))
    assert time.process_time() - start < 5


def test_query_reports_base_spans_on_sample_data(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    rows = queries.secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = base_spans(texts[row.doc_id] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]


def test_edge_case_rows_and_empty_input_pass_through_unchanged(spark):
    for docs in (edge_case_documents(spark), documents(spark, [])):
        assert redact_secrets(docs).collect() == docs.collect()
        assert [row.spans for row in find_secrets(docs).collect()] == [
            []
        ] * docs.count()
