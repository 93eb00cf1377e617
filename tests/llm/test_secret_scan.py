"""Secret scan against a step-by-step search.  All credentials here are made up for the tests."""

import base64
import hashlib
import json
import re

import pytest

from snaplake.llm import jobs, secret_scan

ASSIGN = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def expected_spans(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_patterns_in_a_table(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()
    want = []
    for d in docs:
        spans = expected_spans(d.text or "")
        kinds = [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        want.append((d.doc_id, *kinds, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    rows = jobs.find_secrets(spark, f"{data_root}/{name}").collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)


def der(tag, *parts):
    content = b"".join(parts)
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([0x82, size >> 8, size & 255])
    return bytes([tag]) + head + content


NUMBER = der(2, bytes(range(1, 60)))
RSA = der(0x30, der(2, b"\0"), *[NUMBER] * 8)
WRAPPED = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86"), b"\x05\0"), der(4, RSA))
DSA = der(0x30, der(2, b"\0"), *[NUMBER] * 5)
CURVE = der(0x30, der(2, b"\x01"), der(4, bytes(32)))
field = lambda data: len(data).to_bytes(4, "big") + data
SSH = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(bytes(51)) + field(bytes(80))
part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


@pytest.mark.parametrize("data", [RSA, DSA, WRAPPED, CURVE, SSH])
def test_encoded_keys_are_confirmed(data):
    text = base64.b64encode(data).decode()
    lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
    for written in (text, lines, data.hex().upper()):
        assert ("key", 2, 2 + len(written)) in secret_scan.find_secrets(f"é {written} end")
    cut = base64.b64encode(data[:-1]).decode()
    assert not [s for s in secret_scan.find_secrets(cut) if s[0] == "key"]


ED25519 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(range(32)))))
P256 = der(0x30, der(2, b"\0"), der(0x30, der(6, bytes(7)), der(6, bytes(8))), der(4, bytes(108)))
SSH_UNPADDED = SSH[:-84] + field(bytes(80 + -len(SSH) % 3))


@pytest.mark.parametrize("data", [ED25519, P256, SSH_UNPADDED, RSA, DSA, WRAPPED, CURVE, SSH])
@pytest.mark.parametrize("before, after", [
    ("-----BEGIN PRIVATE KEY-----\n", "\n-----END PRIVATE KEY-----\n"), ("Key:\n", "\nKeep it safe."), ("", "\r\nword"),
    ("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"), ("-" * 64 + "\n", "\n" + "-" * 64)])
def test_keys_end_where_their_lengths_say(data, before, after):
    text = base64.b64encode(data).decode()
    for width in (64, 76, len(text)):
        lines = "\n".join(text[i:i + width] for i in range(0, len(text), width))
        keys = [s[1:] for s in secret_scan.find_secrets(before + lines + after) if s[0] == "key"]
        assert keys == [(len(before), len(before + lines))]


def key_file(data, name="PRIVATE KEY", indent=""):
    text = base64.b64encode(data).decode()
    lines = [f"-----BEGIN {name}-----", *(text[i:i + 64] for i in range(0, len(text), 64)), f"-----END {name}-----"]
    return "".join(f"{indent}{line}\n" for line in lines)


def found_keys(text):
    return [text[start:end] for kind, start, end in secret_scan.find_secrets(text) if kind == "key"]


NO_KEY = der(0x30, der(2, b"\0"), *[NUMBER] * 4)  # one number too few


@pytest.mark.parametrize("data", [ED25519, P256, SSH_UNPADDED, RSA, DSA, WRAPPED, SSH])
@pytest.mark.parametrize("indent", ["  ", "\t", " " * 8])
def test_indented_keys(data, indent):
    keys = found_keys(f"tls:\n  key: |\n{key_file(data, indent=indent)}  name: x\n")
    assert [re.sub(r"\s", "", key).rstrip("=") for key in keys] == [base64.b64encode(data).decode().rstrip("=")]
    assert found_keys(f"key: |\n{key_file(NO_KEY, indent=indent)}") == []


@pytest.mark.parametrize("data", [ED25519, P256, SSH_UNPADDED, RSA, DSA, WRAPPED, SSH])
@pytest.mark.parametrize("end", ["", "\n", "\n\n"])
def test_key_files_encoded_as_a_whole(data, end):
    certificate = key_file(bytes(300), "CERTIFICATE")
    for file in (key_file(data), certificate + key_file(data), key_file(data) + certificate):
        text = base64.b64encode((file.rstrip("\n") + end).encode()).decode()
        wrapped = "\n  ".join(text[i:i + 76] for i in range(0, len(text), 76))
        for written in (text, wrapped):
            assert [key.rstrip("=") for key in found_keys(f"data:\n  tls.key: {written}\nkind\n")] == [written.rstrip("=")]
    for file in (certificate, key_file(NO_KEY), key_file(data)[:-30]):
        assert found_keys(f"tls.key: {base64.b64encode(file.encode()).decode()}\nkind") == []


def test_signed_tokens_need_a_header():
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    assert ("signed", 3, 3 + len(token)) in secret_scan.find_secrets(f"is {token}")
    for header, claims in (({"typ": "x"}, {}), ({"alg": "none"}, [1])):
        assert secret_scan.find_secrets(f"{part(header)}.{part(claims)}.c2ln") == []
    assert secret_scan.find_secrets("eyJabc.def.ghi") == []


def test_secrets_of_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 1), (1, "", 1), (2, "x" * 300_000 + " token=" + "a" * 12, 1), (3, "ſecret=aaaaaaaaaaaa", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = secret_scan.scan_secrets(docs).collect()
    assert [len(r.spans) for r in got] == [0, 0, 0, 1, 0] and got[3].spans[0].start == 300_001
    assert secret_scan.scan_secrets(docs.where("false")).collect() == []
