"""Secret scans. All keys, tokens and passwords here are made up for the tests and open nothing."""

import base64
import hashlib
import json
import re

import pytest

from blotter.llm import secrets


def element(tag: int, *parts: bytes) -> bytes:
    data = b"".join(parts)
    size = len(data).to_bytes(max(1, -(-len(data).bit_length() // 8)))
    return bytes([tag]) + (size if len(data) < 0x80 else bytes([0x80 | len(size)]) + size) + data


def number(size: int) -> bytes:
    return element(0x02, b"\x01" * size)


def counted(*strings: bytes) -> bytes:
    return b"".join(len(x).to_bytes(4) + x for x in strings)


RSA = element(0x30, element(0x02, b"\x00"), *(number(n) for n in (128, 3, 128, 64, 64, 64, 64, 64)))
ENVELOPE = element(0x30, element(0x02, b"\x00"), element(0x30, element(0x06, b"\x2b\x65\x70")), element(0x04, element(0x04, b"k" * 32)))
CURVE = element(0x30, element(0x02, b"\x01"), element(0x04, b"k" * 32), element(0xA0, element(0x06, b"\x2a\x86\x48")))
OPENSSH = b"openssh-key-v1\0" + counted(b"none", b"none", b"") + (1).to_bytes(4) + counted(b"public" * 8, b"private" * 20)
PUBLIC = element(0x30, element(0x30, element(0x06, b"\x2b\x65\x70")), element(0x03, b"\x00" + b"p" * 64))


def lines(data: bytes, end: str = "\n") -> str:
    text = base64.b64encode(data).decode()
    return end.join(text[k: k + 64] for k in range(0, len(text), 64))


def token(header: object, claims: object) -> str:
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    return f"{part(header)}.{part(claims)}.c2lnbmF0dXJl"


@pytest.mark.parametrize("key", [lines(RSA), lines(RSA, "\r\n"), lines(ENVELOPE), lines(CURVE), lines(OPENSSH), RSA.hex(), CURVE.hex().upper(),
                                 lines(f"-----BEGIN PRIVATE KEY-----\n{lines(ENVELOPE)}\n-----END PRIVATE KEY-----\n".encode(), ""), lines(RSA, "\\n")])
def test_private_keys_are_found_whole(key):
    found = [(start, end) for start, kind, end in secrets.find_in(f"é key: {key} end") if kind == 3]
    assert found == [(7, 7 + len(key))]


@pytest.mark.parametrize("data", [RSA[:-1], RSA[:40] + b"\xff" + RSA[41:][:-3], PUBLIC, OPENSSH[:-1], ENVELOPE.replace(b"\x06\x03", b"\x06\x04"), b"0" * 90])
def test_broken_and_public_keys_are_not_reported(data):
    for text in (lines(data), data.hex()):
        assert not [x for x in secrets.find_in(f"key: {text} end") if x[1] == 3]


def test_signed_tokens():
    good = token({"alg": "HS256"}, {"sub": "1"})
    texts = {good: 1, f"x{good}": 0, token({"typ": "JWT"}, {"sub": "1"}): 0, token({"alg": "none"}, ["list"]): 0, "eyes.eyelid.x": 0, good.replace(".", ".A", 1): 0}
    for text, expected in texts.items():
        assert len([x for x in secrets.find_in(text) if x[1] == 4]) == expected


def plain_matches(text: str) -> list[tuple]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), len(m[2]) >= 6) for m in re.finditer(assign, text, re.ASCII | re.IGNORECASE)]
    found += [(m.start(), 1, m.end(), len(m[0]) >= 20) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    found += [(m.start(), 2, m.end(), len(m[0]) >= 24) for m in re.finditer("[0-9a-f]+", text)]
    return sorted(x[:3] for x in found if x[3])


def test_documents(spark, tmp_path):
    texts = [None, "", "pass word: abc", "PassWord = 'hunter22' toKen:12345 api_key=\"abcdef\" APIKEY : x.y-z_/+=", "é" * 9 + "AKIA" + "A1" * 8 + " AKIA" + "A" * 15,
             "0123456789abcdef01234567g" + "a" * 23, "secret=" + "0a" * 20 + "G", f"token: {token({'alg': 'RS256'}, {})}", lines(RSA), "ſecret=1234567 toKen=1234567",
             "word " * 50_000 + "passwd:" + "z" * 100_000]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[3], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(f"{tmp_path}/documents.parquet")
    found = secrets.document_secrets(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, _ in rows:
        plain, every = plain_matches(text or ""), secrets.find_in(text or "")
        listed = lambda spans: ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert set(plain) <= set(every)
        count = [sum(x[1] == kind for x in plain) for kind in range(3)]
        expected.append((doc_id, *count, hashlib.sha256(listed(plain).encode()).hexdigest(), listed(every)))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
