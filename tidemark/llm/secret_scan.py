"""Find secrets in texts, and confirm encoded ones by their inner structure.

Three patterns find assignments of passwords and tokens, cloud access ids and long hex
strings. On top of these, runs of base64 or hex are decoded and reported only if they
parse as what they seem to be:

* ``der``: an ASN.1 key, a sequence whose nested lengths fill the bytes exactly and
  that holds a large integer or an octet or bit string;
* ``ssh``: length-prefixed fields that begin with the name of a public-key method, or a
  private key file of that kind;
* ``signed``: three dot-separated parts, the first a JSON header that names an algorithm,
  the second a JSON object.

The lines of a key may be indented, and their ends may be escaped, as inside JSON.

Null and empty texts have no findings. Whole texts are searched.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "der", "ssh", "signed")
_NAMES = r"(password|passwd|secret|token|api_?key)"
_ASSIGN = re.compile(_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAME_PARTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_DOTTED = re.compile(r"[A-Za-z0-9_.-]+")
_LINE_END = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
_NEW_LINE = re.compile(_LINE_END)
_ENCODED = re.compile(rf"[A-Za-z0-9+/]{{43,}}(?:{_LINE_END}[A-Za-z0-9+/]+)*={{0,2}}")
#: The URL-safe alphabet; five dashes are the frame of a key and end it.
_SAFE = r"(?:[A-Za-z0-9_]|-(?!----))"
_ENCODED_SAFE = re.compile(rf"{_SAFE}{{43,}}(?:{_LINE_END}{_SAFE}+)*={{0,2}}")
_LONG_SAFE = re.compile(r"[A-Za-z0-9_-]{43,}")
_ENCODED_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
_SSH_METHODS = (b"ssh-", b"ecdsa-", b"sk-")
_SSH_FILE = b"openssh-key-v1\0"


def _decode64(text: str) -> bytes:
    text = _NEW_LINE.sub("", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element, or None unless the lengths fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at:at + n], "big")
            at += n
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def _outer_element(run: str) -> str:
    """The beginning of ``run`` that its outermost DER length covers; all of it if it has none."""
    head = _decode64(run[:8])
    if head[:1] != b"\x30":
        return run
    n = head[1] & 0x7F if head[1] & 0x80 else 0
    size = 2 + n + (int.from_bytes(head[2:2 + n], "big") if n else head[1])
    letters, at = -(-size * 4 // 3), 0
    for end in _NEW_LINE.finditer(run):
        if end.start() - at >= letters:
            break
        letters -= end.start() - at
        at = end.end()
    return run[:at + letters]


def is_der_key(data: bytes) -> bool:
    outer = _fields(data) if data[:1] == b"\x30" else None
    inner = _fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    return all(_fields(x) is not None for tag, x in inner if tag == 0x30) and any(
        tag in (2, 3, 4) and len(x) >= 16 for tag, x in inner)


def is_ssh_key(data: bytes) -> bool:
    if data.startswith(_SSH_FILE):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4
        if at + size > len(data):
            return False
        fields.append(data[at:at + size])
        at += size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(_SSH_METHODS)


def is_signed_token(text: str) -> bool:
    try:
        header, claims = (json.loads(_decode64(x)) for x in text.split(".")[:2])
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _three_parts(text: str) -> list[tuple[int, int]]:
    """Where three parts joined by dots begin with "eyJ", an encoded brace and quote.

    Each run of such characters is read once, so the time grows with the text however often "eyJ" stands in it.
    """
    found = []
    for m in _DOTTED.finditer(text) if "eyJ" in text else ():
        parts, at, k = m[0].split("."), m.start(), 0
        while k + 2 < len(parts):
            first = parts[k].find("eyJ")
            if 0 <= first < len(parts[k]) - 3 and parts[k + 1]:
                end = at + sum(map(len, parts[k:k + 3])) + 2
                found.append((at + first, end))
                at, k = end + 1, k + 3
            else:
                at, k = at + len(parts[k]) + 1, k + 1
    return found


def _encoded_keys(text: str) -> list[tuple[int, int, int]]:
    """Findings among the runs of base64, in either alphabet."""
    runs = list(_ENCODED_SAFE.finditer(text)) if _LONG_SAFE.search(text) else []
    found = []
    for m in [m for m in runs if "-" in m[0] or "_" in m[0]] + list(_ENCODED.finditer(text)):
        # The letter of an escaped line end is no part of the key.
        start = m.start() + (m[0][0] in "nrt" and text[m.start() - 1:m.start()] == "\\")
        whole = text[start:m.end()]
        if any(a <= start and m.end() <= b for a, _, b in found):
            continue
        # A key may be followed by words or lines that only look like more of it.
        for run in dict.fromkeys((whole, _outer_element(whole), _NEW_LINE.split(whole, maxsplit=1)[0])):
            data = _decode64(run)
            kinds = [k for k, test in ((3, is_der_key), (4, is_ssh_key)) if data and test(data)]
            if kinds:
                found.append((start, kinds[0], start + len(run)))
                break
    return found


def findings(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every finding in order; code points, end exclusive."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(x in lower for x in _NAME_PARTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _ENCODED_HEX.finditer(text):
        data = bytes.fromhex(m[0])
        found += [(m.start(), k, m.end()) for k, test in ((3, is_der_key), (4, is_ssh_key)) if test(data)]
    found += _encoded_keys(text)
    if "eyJ" in text:
        found += [(a, 5, b) for a, b in _three_parts(text) if is_signed_token(text[a:b])]
    return sorted(found)


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for each text, in order of start and then of ``KINDS``."""
    kinds = KINDS

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": kinds[k], "start": a, "end": b} for a, k, b in findings(t)])

    return scan(text)
