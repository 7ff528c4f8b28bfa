"""Secrets in texts: patterns, and keys and tokens confirmed by their structure.

Patterns alone find what a text names as a secret.  Keys and signed tokens often
stand without a name, and look like any other base64 or hex.  So candidates are
decoded and read as what they would have to be: private keys by their nested
lengths, signed tokens by their header.  Only those that hold together are reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds found by pattern alone, in reporting order.
PATTERN_KINDS = ["assign", "access", "hex"]
# Kinds confirmed by decoding.
CONFIRMED_KINDS = ["key", "signed"]
_ORDER = {kind: k for k, kind in enumerate(PATTERN_KINDS + CONFIRMED_KINDS)}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# A DER sequence of at least 48 bytes starts with one of these in base64 and in hex.
# A line of base64 may be followed by more lines, whose breaks may be escaped.
_BASE64_KEY = re.compile(r"(?=(M[A-P][A-Za-z0-9+/]{30,}(?:(?:\r?\n|\\r\\n|\\n)[A-Za-z0-9+/]+)*={0,2}))")
_HEX_KEY = re.compile(r"(?=(30(?:[2-7][0-9a-fA-F]|8[1-3])[0-9a-fA-F]{92,}))")
# "openssh-key-v1" and a zero byte; "-----BEGIN ".
_OPENSSH_KEY = re.compile(r"b3BlbnNzaC1rZXktdjEA[A-Za-z0-9+/]+(?:(?:\r?\n|\\r\\n|\\n)[A-Za-z0-9+/]+)*={0,2}")
_WRAPPED = re.compile(r"LS0tLS1CRUdJTi[A-Za-z0-9+/]+={0,2}")
# Three parts, the first of them base64 of a text that starts with "{".
_SIGNED = re.compile(r"e[w-z][A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*", re.ASCII)
_BREAKS = re.compile(r"\r?\n|\\r\\n|\\n")

_SEQUENCE, _INTEGER, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x04, 0x06


class Span(NamedTuple):
    """A finding: its kind, its place in code points, and what was recognised."""

    kind: str
    start: int
    end: int
    detail: str


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, body = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 3 or body + width > end:
            return None
        size, body = int.from_bytes(data[body:body + width], "big"), body + width
        if size < 0x80 or size < 1 << 8 * (width - 1):  # not the shortest form
            return None
    return (tag, body, body + size) if body + size <= end else None


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """All elements that fill a span exactly, or None if their lengths do not add up."""
    found = []
    while at < end:
        element = _element(data, at, end)
        if element is None:
            return None
        found.append(element)
        at = element[2]
    return found


def private_key(data: bytes) -> tuple[str, int] | None:
    """What kind of private key the bytes start with, and its size in bytes; None if they do not.

    Three encodings are known: a version, an algorithm and the key in an octet
    string; an RSA key's version and eight numbers; an elliptic-curve key's
    version and octet string.  All lengths must nest exactly.
    """
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE:
        return None
    parts = _elements(data, outer[1], outer[2])
    if not parts or parts[0][0] != _INTEGER or len(parts) < 2:
        return None
    version, tags = int.from_bytes(data[parts[0][1]:parts[0][2]], "big"), [p[0] for p in parts]
    if version <= 1 and tags[1:3] == [_SEQUENCE, _OCTETS]:
        algorithm = _elements(data, *parts[1][1:])
        if algorithm and algorithm[0][0] == _OBJECT_ID:
            return "private key", outer[2]
    if version <= 1 and len(tags) >= 9 and set(tags[:9]) == {_INTEGER} and parts[1][2] - parts[1][1] >= 32:
        return "RSA private key", outer[2]
    if version == 1 and tags[1] == _OCTETS and parts[1][2] - parts[1][1] >= 16:
        return "elliptic-curve private key", outer[2]
    return None


def openssh_key(data: bytes) -> int | None:
    """Size in bytes of the OpenSSH private key that the bytes start with."""
    at = len(b"openssh-key-v1\0")

    def field() -> bytes | None:
        nonlocal at
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return None
        at += 4 + size
        return data[at - size:at]

    if any(field() is None for _ in range(3)):  # cipher, key derivation and its options
        return None
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    if not 1 <= keys <= 16:
        return None
    for _ in range(keys):
        public = field()
        if public is None or int.from_bytes(public[:4], "big") + 4 > len(public):
            return None
    return at if field() else None


def _decode(text: str) -> bytes:
    """Bytes of base64 in either alphabet, without its incomplete last group."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    text = text[:len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _base64_end(candidate: str, size: int) -> int:
    """Where the base64 of the first ``size`` bytes ends in a candidate that may have line breaks."""
    left, at = -(-size * 4 // 3), 0
    for gap in _BREAKS.finditer(candidate):
        if gap.start() - at >= left:
            break
        left, at = left - (gap.start() - at), gap.end()
    end = at + left
    while (size % 3) and end < len(candidate) and candidate[end] == "=":
        end += 1
    return end


def _signed_token(candidate: str) -> str | None:
    """The algorithm of a signed token, if its header is one."""
    header, _, signature = candidate.split(".")
    try:
        fields = json.loads(_decode(header))
    except (ValueError, RecursionError):
        return None
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or (not signature and algorithm.lower() != "none"):
        return None
    return algorithm[:20]


def confirmed(text: str) -> list[Span]:
    """Keys and signed tokens whose decoded structure holds, without overlaps within a kind."""
    found = []
    for m in _BASE64_KEY.finditer(text):
        key = private_key(_decode(_BREAKS.sub("", m.group(1))))
        if key:
            found.append(Span("key", m.start(), m.start() + _base64_end(m.group(1), key[1]), key[0]))
    for m in _HEX_KEY.finditer(text):
        digits = m.group(1)
        key = private_key(binascii.unhexlify(digits[:len(digits) // 2 * 2]))
        if key:
            found.append(Span("key", m.start(), m.start() + 2 * key[1], key[0]))
    for m in _OPENSSH_KEY.finditer(text):
        size = openssh_key(_decode(_BREAKS.sub("", m.group())))
        if size:
            found.append(Span("key", m.start(), m.start() + _base64_end(m.group(), size), "OpenSSH private key"))
    for m in _WRAPPED.finditer(text):  # a key file that was encoded once more
        inner = confirmed(_decode(m.group()).decode("latin-1"))
        if inner:
            found.append(Span("key", m.start(), m.end(), inner[0].detail))
    for m in _SIGNED.finditer(text):
        algorithm = _signed_token(m.group())
        if algorithm:
            found.append(Span("signed", m.start(), m.end(), algorithm))
    kept: list[Span] = []
    for span in sorted(found, key=lambda s: (s.kind, s.start, -s.end)):
        if not kept or kept[-1].kind != span.kind or kept[-1].end <= span.start:
            kept.append(span)
    return kept


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a whole text, by start and then by kind; none in a null text."""
    if not text:
        return []
    found = [Span("assign", *m.span(), m.group(1).lower()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    found += [Span("access", *m.span(), "access key id") for m in _ACCESS.finditer(text)]
    found += [Span("hex", *m.span(), "hex digits") for m in _HEX.finditer(text)]
    return sorted(found + confirmed(text), key=lambda s: (s.start, _ORDER[s.kind], s.end))


SPANS = "array<struct<kind:string,start:bigint,end:bigint,detail:string>>"


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``, its id and the ``secrets`` of its whole text, in order.

    Every row is a document of its own, repeated ones and those with a null id
    included; null and empty texts have an empty list, and an empty table has no
    rows.  Other columns are not read, whatever their names.  Texts are read one
    by one, so a very long one needs memory for itself only.
    """
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[s._asdict() for s in find_secrets(t)] for t in texts], dtype=object)

    return docs.select(F.col(doc_id).alias("doc_id"), spans(F.col(text)).alias("secrets"))
