"""Structural validation of decoded private keys and signed tokens."""

from __future__ import annotations

import base64
import json
import re

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16

# A SEQUENCE tag and length, followed by a version number or an algorithm identifier.
_DER_KEY_HEAD = re.compile(
    rb"\x30(?:[\0-\x7f]|\x81.|\x82..)(?:\x02\x01[\0\x01]|\x30\x81?.\x06)", re.DOTALL
)

# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\x00"

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{padding}{bits}": range(128, 1025)
    for padding in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. A trailing character that completes no byte is ignored."""
    unpadded = text.rstrip("=")
    return base64.urlsafe_b64decode(
        (unpadded[:-1] if len(unpadded) % 4 == 1 else unpadded) + "=="
    )


def has_key_prefix(prefix: bytes) -> bool:
    """Check for an OpenSSH or DER key header. This cheap prefilter avoids fully decoding nearly all non-key blobs."""
    return prefix.startswith(_OPENSSH_MAGIC) or _DER_KEY_HEAD.match(prefix) is not None


def private_key_length(data: bytes) -> int:
    """Return the length of the private key at the start of ``data``, or 0. Certificates and public keys return 0."""
    try:
        return (
            _openssh_length(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _der_length(data)
        )
    except ValueError:
        return 0


def is_signed_token(header: str, signature: str) -> bool:
    """Check that the header is a JSON object with a known ``alg`` and that the signature length is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())


def is_basic_auth(encoded: str) -> bool:
    """Check whether the value is a base64-encoded ``user:password``, as used in HTTP Basic authentication."""
    return (
        len(encoded) % 4 == 0
        and re.fullmatch(rb"[\w.@+-]+:[!-~]{4,}", decode_base64(encoded)) is not None
    )


def _der_length(data: bytes) -> int:
    """Return the length of a leading PKCS #1, DSA, PKCS #8 (plain or encrypted) or SEC 1 private key, or 0."""
    tag, content, end = _read_der_element(data, 0)
    fields = _parse_der_children(content) if tag == _SEQUENCE else []
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            end if _parse_algorithm_oid(values[0]).startswith(_PASSWORD_SCHEMES) else 0
        )
    if tags[:1] != [_INTEGER] or values[0] not in (b"\x00", b"\x01"):
        return 0
    is_rsa_or_dsa = tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6
    is_pkcs8 = tags[1:3] == [_SEQUENCE, _OCTETS] and bool(
        _parse_algorithm_oid(values[1])
    )
    is_sec1 = tags[1:2] == [_OCTETS] and values[0] == b"\x01" and len(values[1]) >= 20
    return end if is_rsa_or_dsa or is_pkcs8 or is_sec1 else 0


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    return next(
        (value for tag, value in _parse_der_children(identifier)[:1] if tag == _OID),
        b"",
    )


def _parse_der_children(content: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse the children of a constructed DER element. At every level, they must span the parent's content exactly."""
    if depth > _MAX_NESTING_DEPTH:
        raise ValueError("nested more deeply than any key")
    children, offset = [], 0
    while offset < len(content):
        tag, value, offset = _read_der_element(content, offset)
        if tag & _CONSTRUCTED:
            _parse_der_children(value, depth + 1)
        children.append((tag, value))
    return children


def _read_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    (tag, length), offset = _read_bytes(data, offset, 2)
    if length & 0x80:
        length_bytes, offset = _read_bytes(data, offset, length & 0x7F)
        length = int.from_bytes(length_bytes)
        if length < 0x80:
            raise ValueError("a length that DER does not allow")
    return tag, *_read_bytes(data, offset, length)


def _openssh_length(data: bytes) -> int:
    """Parse the length-prefixed fields of an OpenSSH key container and return its length, or 0 if it is invalid."""
    cipher, offset = _read_openssh_field(data, len(_OPENSSH_MAGIC))
    for _ in ("key derivation", "its options"):
        _, offset = _read_openssh_field(data, offset)
    key_count_bytes, offset = _read_bytes(data, offset, 4)
    for _ in range(int.from_bytes(key_count_bytes)):
        public_key, offset = _read_openssh_field(data, offset)
        _read_openssh_field(public_key, 0)
    private_section, offset = _read_openssh_field(data, offset)
    # An unencrypted private section starts with two identical check integers.
    is_valid = (
        len(private_section) >= 16
        and len(private_section) % 8 == 0
        and (cipher != b"none" or private_section[:4] == private_section[4:8])
    )
    return offset if is_valid and any(key_count_bytes) else 0


def _read_openssh_field(data: bytes, offset: int) -> tuple[bytes, int]:
    length_bytes, offset = _read_bytes(data, offset, 4)
    return _read_bytes(data, offset, int.from_bytes(length_bytes))


def _read_bytes(data: bytes, offset: int, length: int) -> tuple[bytes, int]:
    if offset + length > len(data):
        raise ValueError("cut short")
    return data[offset : offset + length], offset + length
