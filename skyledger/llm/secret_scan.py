"""Secret scanning by pattern matching and by structural validation of encoded keys.

Password assignments, access key ids and long hex strings are reported on a regex match alone. A
base64 or hex candidate, PEM block or dot-separated token is reported only if it decodes and parses
as a private key or signed token. The scan runs in a single pass with no shuffle.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.batches import Columns, map_batches
from skyledger.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_type,
)

MIN_ASSIGNED_LENGTH = 6

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, confirmed: boolean>>"
)


class _Detector(NamedTuple):
    # Prefilter regex that matches every text ``pattern`` does. Arrow is much faster than ``re``.
    hint: str
    # Full regex, whose ``secret`` group is the span to report.
    pattern: str
    kind_of: Callable[[re.Match], str | None]

    def find(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if kind := self.kind_of(match):
                yield kind, *match.span("secret")


def find_secrets(docs_df: DataFrame) -> DataFrame:
    """Scan each document's full text, returning ``doc_id`` and ``findings`` for each input row.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``confirmed`` flag set if decoding validated it. The unconfirmed kinds are ``assign`` (a
    password, secret, token or API key, from its name to the end of its value), ``access`` and
    ``hex``. The confirmed kinds are ``signed_token`` and ``..._private_key``, including those
    nested in further base64 or hex encoding. Findings are sorted by start, then in the order listed
    above. Findings of different kinds may overlap.

    Null or empty text has no findings. Null and duplicate ids pass through. Other columns are
    ignored, and empty input returns an empty result.
    """
    return map_batches(
        docs_df.select("doc_id", "text"),
        _scan,
        f"doc_id long, findings {_FINDINGS_SCHEMA}",
    )


def _scan(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].fill_null("")
    findings = [[] for _ in range(batch.num_rows)]
    for confirmed, detectors in (
        (False, _PATTERN_DETECTORS),
        (True, _STRUCTURAL_DETECTORS),
    ):
        for detector in detectors:
            for row in np.flatnonzero(pc.match_substring_regex(texts, detector.hint)):
                findings[row] += [
                    (*span, confirmed) for span in detector.find(texts[row].as_py())
                ]
    sorted_findings = [
        sorted(spans, key=lambda finding: finding[1]) for spans in findings
    ]
    return {"doc_id": batch["doc_id"], "findings": sorted_findings}


def _classify_decoded(data: bytes) -> str | None:
    """Classify decoded bytes as a private key, or recursively scan them for a nested secret.

    The recursion terminates because each decoded layer is shorter than the last.
    """
    if kind := detect_private_key_type(data):
        return kind
    text = data.decode("latin-1")
    return next(
        (
            kind
            for detector in _STRUCTURAL_DETECTORS
            for kind, _, _ in detector.find(text)
        ),
        None,
    )


def _classify_pem(match: re.Match) -> str | None:
    # Line breaks are escaped when the block is embedded in JSON or source code.
    data = decode_base64(re.sub(r"\\+[rn]|[\s\\]", "", match["body"]))
    if match["cipher"]:
        return (
            "encrypted_private_key" if len(data) >= 48 and len(data) % 8 == 0 else None
        )
    return detect_private_key_type(data)


def _classify_hex(match: re.Match) -> str | None:
    return None if len(match[0]) % 2 else _classify_decoded(bytes.fromhex(match[0]))


_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"

_PATTERN_DETECTORS = [
    _Detector(
        _SECRET_NAME_PATTERN,
        rf"""(?P<secret>{_SECRET_NAME_PATTERN}["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+))""",
        lambda match: "assign" if len(match["value"]) >= MIN_ASSIGNED_LENGTH else None,
    ),
    _Detector("AKIA", "(?P<secret>AKIA[A-Z0-9]{16,})", lambda _: "access"),
    _Detector("[0-9a-f]{24}", "(?P<secret>[0-9a-f]{24,})", lambda _: "hex"),
]

_STRUCTURAL_DETECTORS = [
    _Detector(
        r"(eyJ|eyA|ewo)[\w-]+\.",
        r"(?<![\w-])(?P<secret>(?:eyJ|eyA|ewo)[\w-]+\.[\w-]+\.[\w-]+)",
        lambda match: "signed_token" if is_signed_token(*match[0].split(".")) else None,
    ),
    _Detector(
        "PRIVATE KEY-----",
        r"(?P<secret>-----BEGIN (?P<label>[A-Z ]{0,20}PRIVATE KEY)-----"
        r"(?P<cipher>\s+Proc-Type: 4,ENCRYPTED\s+DEK-Info: [\w-]+,[0-9A-F]{16,32}\s)?"
        r"(?P<body>[A-Za-z0-9+/=\s\\]+)-----END (?P=label)-----)",
        _classify_pem,
    ),
    _Detector(
        r"[\w+/-]{48}",
        r"(?P<secret>[\w+/-]{48,}={0,2})",
        lambda match: _classify_decoded(decode_base64(match[0])),
    ),
    _Detector("[0-9A-Fa-f]{72}", "(?P<secret>[0-9A-Fa-f]{72,})", _classify_hex),
]
