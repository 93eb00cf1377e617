"""Secrets in texts: patterns, and candidates confirmed by their structure.

Names followed by a value, cloud access keys and long hexadecimal numbers are
found by pattern.  Other secrets look like any long run of base64 or hexadecimal
digits, so such runs are decoded and reported only if they turn out to be a
private key, all of whose nested lengths must add up, or a signed token with a
readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (kind, pattern, group that is measured, its least length)
PATTERNS = [
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = ["assign", "access", "hex", "key", "signed"]

TOKEN = re.compile(r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]*", re.ASCII)
# Encoded keys are long; their lines may be broken, also by written-out line breaks, and indented.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}(?:(?:\r?\n|\\n)[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
LINE_BREAK = re.compile(r"(?:\r?\n|\\n)[ \t]*")
KEY_EDGE = re.compile(r"(?:\r?\n|\\n)[ \t]*|-{5,}")  # an encoded key starts and ends at a line's end or at the dashes around it
BASE64_URL = str.maketrans("-_", "+/")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
SSH_NAME = b"openssh-key-v1\0"
SSH_START = base64.b64encode(SSH_NAME)[:20].decode()
# Key files are often encoded once more as a whole, with the lines around the key and with certificates beside it.
KEY_FILE = re.compile(rb"(?:\s*-----BEGIN [A-Z0-9 ]+-----[^-]+-----END [A-Z0-9 ]+-----)+")
KEY_FILE_START = base64.b64encode(b"-----BEGIN ")[:14].decode()


def decode_base64(text: str) -> bytes | None:
    text = LINE_BREAK.sub("", text).rstrip("=").translate(BASE64_URL)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of encoded values that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is an RSA, a DSA, an elliptic-curve or a wrapped private key."""
    outer = der_items(data)
    if not outer or [tag for tag, _ in outer] != [SEQUENCE]:
        return False
    parts = der_items(outer[0][1])
    tags = [tag for tag, _ in parts or []]
    if tags == [INTEGER] * 9:  # version, modulus, exponents, primes and what speeds up their use
        return True
    if tags == [INTEGER] * 6 and parts[0][1] == b"\0":  # DSA: version, three parameters, public and private number
        return True
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] or tags == [SEQUENCE, OCTETS]:  # wrapped, in clear or encrypted
        algorithm = der_items(parts[tags.index(SEQUENCE)][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return tags[:2] == [INTEGER, OCTETS] and parts[0][1] == b"\x01" and len(parts[1][1]) in (28, 32, 48, 66)


def der_size(data: bytes) -> int:
    """Bytes that the encoded sequence at the start of ``data`` says it takes; 0 if there is none."""
    if len(data) < 6 or data[0] != SEQUENCE:
        return 0
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + width + (int.from_bytes(data[2:2 + width], "big") if width else data[1]) if width <= 4 else 0


def ssh_size(data: bytes) -> int:
    """Bytes of the private key file of an SSH client at the start of ``data``; 0 if there is none.

    Such a file holds names, then keys, each with its length.
    """
    if not data.startswith(SSH_NAME):
        return 0
    at = len(SSH_NAME)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    count, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    for _ in range(count + 1):  # public keys, then all private ones together
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if at <= len(data) else 0


def key_file_size(data: bytes, start: int) -> range:
    """Bytes that a key file with a private key takes from ``start`` on, with up to two line breaks at its end."""
    file = KEY_FILE.match(data, start)
    if file and any(True for run in BASE64.finditer(file[0].decode("latin-1")) for _ in find_encoded_keys(run[0])):
        return range(len(file[0]), len(file[0]) + 5)
    return range(0)


def find_encoded_keys(run: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the private keys in a run of base64 lines.

    The run may go on after a key, because words and dashes look like base64
    too.  So the key's own lengths say where it ends, and that must be an edge.
    """
    digits, starts, ends, at, size = [], {}, {}, 0, 0
    for start, end in [*(m.span() for m in KEY_EDGE.finditer(run)), (len(run), len(run))]:
        line = run[at:start].rstrip("=")
        starts[size] = at
        digits.append(line)
        size += len(line)
        ends.setdefault(size, start)
        at = end
    digits, upto, decoded = "".join(digits), 0, {}
    for place, start in starts.items():
        if place < upto:
            continue
        if digits.startswith(KEY_FILE_START, place):
            if place % 4 not in decoded:  # once for all files that start at such a place
                decoded[place % 4] = place, decode_base64(digits[place:len(digits) - ((len(digits) - place) % 4 == 1)]) or b""
            first, data = decoded[place % 4]
            for n in key_file_size(data, (place - first) // 4 * 3):
                if (end := place + -(-4 * n // 3)) in ends:
                    yield start, ends[end]
                    upto = end
                    break
            continue
        if digits.startswith("M", place):  # how every sequence starts
            n = der_size(decode_base64(digits[place:place + 8]) or b"")
        elif digits.startswith(SSH_START, place):
            n = ssh_size(decode_base64(digits[place:len(digits) - ((len(digits) - place) % 4 == 1)]) or b"")
        else:
            continue
        end = place + -(-4 * n // 3)
        if n and end in ends and (is_der_key(data := decode_base64(digits[place:end]) or b"") or ssh_size(data) == n):
            yield start, ends[end]
            upto = end


def is_signed_token(text: str) -> bool:
    """Whether header and claims are objects and the header names an algorithm."""
    try:
        header, claims = (json.loads(decode_base64(part) or b"") for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start, then in the order of KINDS."""
    spans = [(kind, *m.span()) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text)
             if m.end(group) - m.start(group) >= least]
    spans += [("signed", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    for m in BASE64.finditer(text):
        spans += [("key", m.start() + start, m.start() + end) for start, end in find_encoded_keys(m[0])]
    for m in HEX.finditer(text):
        data = bytes.fromhex(m[0])
        if is_der_key(data) or ssh_size(data) == len(data):
            spans.append(("key", *m.span()))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, spans) per document, with an array of (kind, start, end).

    NULL and empty texts have no spans.  Repeated rows are scanned each on its
    own.  An empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text.as_py())]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind_of_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind_of_id}, spans array<struct<kind: string, start: int, end: int>>")
