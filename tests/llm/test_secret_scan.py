"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import jobs
from skyledger.llm.key_formats import detect_private_key_type
from skyledger.llm.secret_scan import find_secrets
from tests.llm import corpus
from tests.support import assert_same_rows

SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
REFERENCE_PATTERNS = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def plain_findings(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def encode_der(tag, *parts):
    body = b"".join(parts)
    length_bytes = len(body).to_bytes((len(body).bit_length() + 7) // 8 or 1)
    return (
        bytes([tag, *([0x80 + len(length_bytes)] if len(body) > 127 else [])])
        + length_bytes
        + body
    )


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encode_pem(label, data):
    lines = textwrap.wrap(base64.b64encode(data).decode(), 64)
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def make_jwt(header, signature_length):
    parts = [
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        b"\xfb" * signature_length,
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = {
    "rsa_private_key": encode_der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11)),
    "dsa_private_key": encode_der(0x30, integers(0, P, Q, 2, 3, 5)),
    "ec_private_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, b"\x99" * 32),
        encode_der(0xA0, encode_der(6, b"\x2a")),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        integers(0),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, b"\x99" * 32)),
    ),
    "encrypted_private_key": encode_der(
        0x30, PBES2_ALGORITHM_ID, encode_der(4, b"\x99" * 48)
    ),
    "openssh_private_key": OPENSSH_HEADER
    + encode_ssh_strings(b"public" * 9, b"private" * 9),
}
PUBLIC_KEY = encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, b"\x99" * 33))


def scan(spark, texts):
    rows = (
        find_secrets(corpus.make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [row.findings for row in rows]


def test_job_matches_reference_patterns(spark, data_dirs):
    expected = []
    for doc_id, text in corpus.read_input_rows(
        data_dirs["medium"], "documents", "doc_id", "text"
    ):
        findings = plain_findings(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(kind == finding_kind for finding_kind, *_ in findings)
            for kind, *_ in REFERENCE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
        )
    assert_same_rows(jobs.scan_for_secrets(spark, data_dirs["medium"]), expected)
    assert any(row[1] for row in expected)


def test_pattern_boundary_cases(spark):
    texts = [
        "😀é PassWord : 'hunter2'",
        "token=12345",
        "secret: token: abcdefgh",
        "ſecret=abcdefg",
    ]
    texts += [
        "apikey=" + "a" * 24,
        "f" * 23 + "F",
        "AKIA" + "X" * 15,
        "token=AKIAAKIA" + "7" * 24,
    ]
    actual = [[finding[:3] for finding in findings] for findings in scan(spark, texts)]
    assert actual == list(map(plain_findings, texts))
    assert actual[0] == [("assign", 3, 22)] and actual[4] == [
        ("assign", 0, 31),
        ("hex", 7, 31),
    ]


def test_keys_are_confirmed_in_every_encoding(spark):
    cases = [("signed_token", make_jwt({"alg": "HS256"}, 32))]
    cases += [
        (
            "signed_token",
            base64.b64encode(make_jwt({"alg": "RS256"}, 256).encode()).decode(),
        )
    ]
    encryption_header = (
        "KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "AB" * 16 + "\n\n"
    )
    legacy_pem = encode_pem("RSA PRIVATE KEY", b"\x99" * 64).replace(
        "KEY-----\n", encryption_header
    )
    cases += [("encrypted_private_key", legacy_pem)]
    for kind, key in KEYS.items():
        pem = encode_pem("PRIVATE KEY", key)
        encoded_keys = [pem, json.dumps(pem)[1:-1], key.hex(), key.hex().upper()]
        encoded_keys += [
            base64.b64encode(data).decode() for data in (key, pem.encode())
        ]
        cases += [(kind, secret) for secret in encoded_keys]
    for (kind, secret), findings in zip(
        cases, scan(spark, [f"é {s} end" for _, s in cases])
    ):
        assert (kind, 2, 2 + len(secret), True) in map(tuple, findings)


def test_malformed_secrets_and_public_keys_are_not_confirmed(spark):
    texts = [
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"alg": ["x"]}, 32),
    ]
    texts += [
        encode_pem("PUBLIC KEY", PUBLIC_KEY),
        encode_pem("PRIVATE KEY", b"your key goes here" * 5),
    ]
    texts += [
        encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)).hex(),
        "eyJ" * 50_000,
    ]
    for key in KEYS.values():
        texts += [
            encode_pem("PRIVATE KEY", key[:-1]),
            encode_pem("PRIVATE KEY", key[:9] + b"\0" + key[9:]),
        ]
    assert not any(
        finding.confirmed for findings in scan(spark, texts) for finding in findings
    )


@pytest.mark.parametrize("kind", KEYS)
@given(place=st.integers(0, 80), noise=st.binary(max_size=6))
def test_corrupted_keys_do_not_raise(kind, place, noise):
    key = KEYS[kind]
    assert detect_private_key_type(key[:place] + noise + key[place + len(noise) :]) in (
        None,
        *KEYS,
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        find_secrets(odd_docs), [(row[0], []) for row in corpus.edge_case_rows()]
    )
    assert find_secrets(no_docs).isEmpty()
