"""Structural validation of decoded private keys and signed tokens, to rule out false positives."""

import base64
import json

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED_BIT = 0x20

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the private key type of ``data``, or None for anything else, including public keys."""
    try:
        return (
            _detect_openssh_key_type(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the signature length matches the header's algorithm and the payload decodes."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    valid_lengths = _SIGNATURE_BYTES.get(algorithm, [])
    return len(decode_base64(signature)) in valid_lengths and bool(
        decode_base64(payload)
    )


def _detect_der_key_type(data: bytes) -> str | None:
    if data[:1] != bytes([_SEQUENCE]):
        return None
    _validate_der_nesting(data)
    [(_, body)] = _parse_der_elements(data)
    tags, values = zip(*_parse_der_elements(body))
    if tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_private_key"
    if values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == (_INTEGER,) * 9:
        modulus, _, _, prime = map(int.from_bytes, values[1:5])
        return (
            "rsa_private_key" if 1 < prime < modulus and modulus % prime == 0 else None
        )
    if tags == (_INTEGER,) * 6:
        return "dsa_private_key"
    if tags[:2] == (_INTEGER, _OCTETS) and 20 <= len(values[1]) <= 72:
        return "ec_private_key"
    if (
        tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS)
        and _parse_algorithm_oid(values[1])
        and values[2]
    ):
        _validate_der_nesting(values[2])
        return "pkcs8_private_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, value), *_ = _parse_der_elements(identifier)
    return value if tag == _OID else b""


def _validate_der_nesting(data: bytes) -> None:
    """Raise ValueError unless the elements at every depth fill their parent exactly."""
    stack = [memoryview(data)]
    while stack:
        stack += [
            value
            for tag, value in _parse_der_elements(stack.pop())
            if tag & _CONSTRUCTED_BIT
        ]


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    elements, pos = [], 0
    while pos < len(data):
        tag, length = data[pos : pos + 2]
        pos += 2
        if length >= 0x80:
            length_octets = length - 0x80
            length = int.from_bytes(data[pos : pos + length_octets])
            pos = pos + length_octets
            if length < 0x80:
                raise ValueError("a length is not in its shortest form")
        if pos + length > len(data):
            raise ValueError("an element overruns its parent")
        elements.append((tag, data[pos : pos + length]))
        pos += length
    return elements


def _detect_openssh_key_type(data: bytes) -> str | None:
    def skip_strings(pos: int, count: int) -> int:
        for _ in range(count):
            pos += 4 + int.from_bytes(data[pos : pos + 4])
            if pos > len(data):
                raise ValueError("a string overruns the key")
        return pos

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private section.
    pos = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[pos : pos + 4])
    auth_tag_length = len(data) - skip_strings(pos + 4, num_keys + 1)
    return "openssh_private_key" if num_keys and auth_tag_length in (0, 16) else None
