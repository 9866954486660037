"""Validate candidate private keys and signed tokens by parsing their decoded bytes.

Supported formats are RFC 8017 (RSA), RFC 5915 (elliptic curves), RFC 5958 (PKCS #8), RFC 7292 (PKCS #12),
RFC 9580 (OpenPGP), OpenSSH's PROTOCOL.key, and RFC 7515 to 7518 (JSON web tokens and keys). Public keys and
certificates are not treated as secrets.
"""

import base64
import json
import re
from contextlib import suppress

_SEQUENCE, _CONSTRUCTED = 0x30, 0x20
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Recursion limit for the parser. No key format nests deeper than this.
_MAX_NESTING_DEPTH = 12

# The patterns match a DER structure string: (...) is a sequence, [...] a tagged field, 0 and 1 those integers,
# i any other integer, k an octet string containing a key bag, s any other octet string, p the object identifier
# (OID) of a password-based cipher, and o any other OID.
_KEY_STRUCTURE_PATTERNS = {
    "rsa_key": r"\([01][01i]{8}(\(.*\))?\)",
    "dsa_key": r"\(0i{5}\)",
    "ec_key": r"\(1s(\[.*\])?\)",
    "pkcs8_key": r"\([01]\(o.*\)s(\[.*\])?\??\)",
    "encrypted_key": r"\(\(p.*\)s\)",
    "key_store": r"\(i\(o\[k\]\)(\(.*\))?\)",
}
# PKCS #5 and PKCS #12 OIDs start with 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
# OIDs of unencrypted and encrypted key bags in a PKCS #12 store: 1.2.840.113549.1.12.10.1.1 and 2.
_KEY_BAG = re.compile(
    re.escape(bytes.fromhex("060b2a864886f70d010c0a01")) + rb"[\x01\x02]"
)

# OpenPGP packet types: secret key and subkey; then signature, trust, user id, public subkey and user attribute.
_PGP_SECRET_PACKETS = {5, 7}
_PGP_KEY_PACKETS = _PGP_SECRET_PACKETS | {2, 12, 13, 14, 17}
# Public fields of a version 4 key by algorithm (RSA, Elgamal, DSA, ECDH, ECDSA, EdDSA): n is a multiprecision
# integer prefixed with its bit length, and b is a length-prefixed byte string.
_PGP_PUBLIC_FIELDS = {
    1: "nn",
    2: "nn",
    3: "nn",
    16: "nnn",
    17: "nnnn",
    18: "bnb",
    19: "bn",
    22: "bn",
}
# S2K usage values for the private fields: unencrypted, or one of three passphrase-protected modes.
_PGP_PROTECTIONS = {0, 253, 254, 255}

# Maps each JWK key type to its secret member and the member that gives an upper bound on the secret's length.
_JWK_MEMBERS = {
    "RSA": ("d", "n"),
    "EC": ("d", "x"),
    "OKP": ("d", "x"),
    "oct": ("k", "k"),
}
_MIN_SECRET_BYTES = 16
# The shortest DER key is a 32-byte elliptic curve key wrapped in PKCS #8.
_MIN_KEY_BYTES = 48


class _MalformedKeyError(ValueError):
    """Raised when a length is out of bounds or a field value is invalid for its format."""


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of `data`, or None if there is none."""
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return "openssh_key", _openssh_length(data)
        if data and _pgp_packet_type(data[0]) in _PGP_SECRET_PACKETS:
            return "openpgp_key", _openpgp_length(data)
        if data[:1] == bytes([_SEQUENCE]):
            structure, length = _parse_der_structure(data, depth=0)
            return next(
                (
                    (kind, length)
                    for kind, pattern in _KEY_STRUCTURE_PATTERNS.items()
                    if re.fullmatch(pattern, structure)
                ),
                None,
            )
    except _MalformedKeyError:
        pass
    return None


def jwt_length(candidate: str) -> int | None:
    """Return the length of the signed or encrypted JWT at the start of dot-separated base64url text, or None."""
    parts = candidate.split(".")
    try:
        header = json.loads(base64.urlsafe_b64decode(parts[0] + "=="))
    except (ValueError, RecursionError):
        return None
    if (
        not isinstance(header, dict)
        or not isinstance(header.get("alg"), str)
        or header["alg"].lower() == "none"
    ):
        return None
    count = 5 if "enc" in header else 3
    is_complete = (
        len(parts) >= count
        and parts[count - 1]
        and all(len(part) % 4 != 1 for part in parts[:count])
    )
    return len(".".join(parts[:count])) if is_complete else None


def is_private_jwk(candidate: str) -> bool:
    """Return whether `candidate` is a JWK of a known type whose secret member decodes to a valid length."""
    try:
        key = json.loads(candidate)
        secret, bound = (
            _decode_base64url(key[member]) for member in _JWK_MEMBERS[key["kty"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return _MIN_SECRET_BYTES <= len(secret) <= len(bound)


def is_cipher_text(data: memoryview, iv: memoryview) -> bool:
    """Return whether `data` is long enough for a key and aligned to the block size, taken from an 8- or 16-byte IV."""
    return (
        len(iv) in (8, 16) and len(data) >= _MIN_KEY_BYTES and len(data) % len(iv) == 0
    )


def _decode_base64url(encoded: str) -> bytes:
    return base64.b64decode(
        encoded + "=" * (-len(encoded) % 4), altchars="-_", validate=True
    )


def _parse_der_structure(data: memoryview, depth: int) -> tuple[str, int]:
    """Return the structure string and length of the first DER value. Its children must fill its content exactly."""
    tag, size = _read_field(data, 0, 2)
    start = 2
    if size == 0x80 or depth > _MAX_NESTING_DEPTH:
        raise _MalformedKeyError
    if size > 0x80:
        start, size = start + size - 0x80, int.from_bytes(
            _read_field(data, start, size - 0x80)
        )
    content = _read_field(data, start, size)
    if not tag & _CONSTRUCTED:
        return _classify_der_primitive(tag, content), start + size

    children = []
    while content:
        structure, length = _parse_der_structure(content, depth + 1)
        children.append(structure)
        content = content[length:]
    return ("({})" if tag == _SEQUENCE else "[{}]").format(
        "".join(children)
    ), start + size


def _classify_der_primitive(tag: int, content: memoryview) -> str:
    if tag == 0x02 and content:
        return str(content[0]) if len(content) == 1 and content[0] < 2 else "i"
    if tag == 0x06:
        return "p" if bytes(content[:8]) in _PBE_OID_PREFIXES else "o"
    if tag == 0x04 and content:
        return "k" if _KEY_BAG.search(content) else "s"
    return "?"


def _openssh_length(data: memoryview) -> int:
    """Return an OpenSSH key's length: magic bytes, three strings, key count, public keys and one private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + len(
                _read_field(
                    data, offset + 4, int.from_bytes(_read_field(data, offset, 4))
                )
            )
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return skip_strings(offset + 4, int.from_bytes(_read_field(data, offset, 4)) + 1)


def _openpgp_length(data: memoryview) -> int:
    """Return the length of a secret key packet plus any complete subkey, user id and signature packets after it."""
    key, end = _read_pgp_packet(data, 0)
    version, *_, algorithm = _read_field(key, 0, 6)
    if version != 4 or algorithm not in _PGP_PUBLIC_FIELDS:
        raise _MalformedKeyError
    offset = 6
    for field in _PGP_PUBLIC_FIELDS[algorithm]:
        offset += (
            1 + _read_field(key, offset, 1)[0]
            if field == "b"
            else 2 + (int.from_bytes(_read_field(key, offset, 2)) + 7) // 8
        )
    if _read_field(key, offset, 2)[0] not in _PGP_PROTECTIONS:
        raise _MalformedKeyError
    with suppress(_MalformedKeyError):
        while _pgp_packet_type(_read_field(data, end, 1)[0]) in _PGP_KEY_PACKETS:
            _, end = _read_pgp_packet(data, end)
    return end


def _pgp_packet_type(header: int) -> int | None:
    if header < 0x80:
        return None
    return header & 0x3F if header & 0x40 else header >> 2 & 0x0F


def _read_pgp_packet(data: memoryview, offset: int) -> tuple[memoryview, int]:
    """Return a packet's body and end offset.

    The width of the length field comes from the header byte (old format) or the first length byte (new format).
    """
    header, length_byte = _read_field(data, offset, 2)
    if not header & 0x40:
        width = 1 << (header & 3)
        size = int.from_bytes(_read_field(data, offset + 1, width))
    elif length_byte < 192:
        width, size = 1, length_byte
    elif length_byte < 224:
        width = 2
        size = int.from_bytes(_read_field(data, offset + 1, 2)) - (192 << 8) + 192
    elif length_byte == 255:
        width = 5
        size = int.from_bytes(_read_field(data, offset + 2, 4))
    else:
        raise _MalformedKeyError
    return _read_field(data, offset + 1 + width, size), offset + 1 + width + size


def _read_field(data: memoryview, start: int, size: int) -> memoryview:
    if start + size > len(data):
        raise _MalformedKeyError
    return data[start : start + size]
