"""Secret scans.  All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import re

from spendlens.llm.secrets import confirmed_spans, find_secrets, is_der_key, is_ssh_key, pattern_spans


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


RSA = der(0x30, b"".join(der(2, bytes([i + 1]) * 40) for i in range(9)))
PUBLIC = der(0x30, der(0x30, der(6, b"*\x86H") + der(5, b"")) + der(3, b"\0" * 70))
SSH = b"".join(len(f).to_bytes(4) + f for f in (b"ssh-ed25519", bytes(range(32))))
HEADER = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")


def slow_spans(text: str) -> list:
    """The patterns as stated: match greedily, then drop matches that are too short."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(*m.span(), "assign") for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_patterns():
    texts = [
        "", "token=token:abcdef", "Password : 'hunter22' é API_KEY=short apikey = \"abcdef\"", "AKIA" * 4 + "AKI AKIA" + "Z9" * 8,
        "secret=" + "0af9" * 7 + "g", "ſecret=abcdefgh", "deadbeef" * 3 + " " + "deadbee" * 3, "token: a secret=abcdefg",
    ]
    for text in texts:
        assert pattern_spans(text) == slow_spans(text)


def test_only_structures_that_parse_are_confirmed():
    assert is_der_key(RSA) and is_der_key(PUBLIC) and is_ssh_key(SSH)
    assert not is_der_key(RSA[:-1]) and not is_der_key(RSA + b"\0") and not is_ssh_key(SSH[:-1])
    wrapped = "\n".join(re.findall(".{1,64}", base64.b64encode(RSA).decode()))
    for kind, secret in (("der_key", wrapped), ("der_key", PUBLIC.hex()), ("ssh_key", base64.b64encode(SSH).decode()), ("jwt", f"{HEADER}.e30.abc")):
        assert confirmed_spans(f"é {secret} end") == [(2, 2 + len(secret), kind)]
    noise = base64.b64encode(hashlib.sha512(b"x").digest() * 2).decode()
    assert confirmed_spans(f"{noise} eyJhbGciO.e30.abc eyJub25lIjoxfQ.e30.abc") == []


def wrapped(data: bytes, width: int = 64) -> str:
    return "\n".join(re.findall(f".{{1,{width}}}", base64.b64encode(data).decode()))


def test_unpadded_keys_before_more_text():
    """Keys whose length is a multiple of 3 have no '=' that ends them."""
    for size in (69, 70, 71, 400, 401, 402):
        key = wrapped(der(0x30, der(0x30, der(6, b"*\x86H") + der(5, b"")) + der(3, b"\1" * size)))
        for after in ("\n-----END PUBLIC KEY-----", "\nmore text", "\r\nmore", "\n" + "x" * 50, ""):
            assert confirmed_spans(f"-----BEGIN PUBLIC KEY-----\n{key}{after}") == [(27, 27 + len(key), "der_key")]
    private = b"openssh-key-v1\0" + b"".join(len(f).to_bytes(4) + f for f in (b"none", b"none", b"")) + b"\0\0\0\1"
    private = wrapped(private + len(SSH).to_bytes(4) + SSH + (136).to_bytes(4) + b"\2" * 136, 70)
    assert confirmed_spans(private + "\nmore text") == [(0, len(private), "ssh_key")]


def test_keys_in_json_and_yaml():
    for data in (RSA, PUBLIC, PUBLIC[:-1] + b"\xff"):
        lines = wrapped(data).split("\n")
        for line_end in ("\\n", "\\r\\n", "\n    ", "\r\n\t"):
            key = line_end.join(lines)
            text = f'{{"key": "-----BEGIN KEY-----{line_end}{key}{line_end}-----END KEY-----{line_end}"}}'
            assert [(text[a:b], kind) for a, b, kind in confirmed_spans(text)] == [(key, "der_key")]


def test_encrypted_private_keys():
    scheme, digest = bytes.fromhex("2a864886f70d01050d"), bytes.fromhex("608648016503040201")
    made = [der(0x30, der(0x30, der(6, name) + der(5, b"")) + der(4, b"\3" * 64)) for name in (scheme, digest)]
    assert is_der_key(made[0]) and not is_der_key(made[1])  # the second is a signed digest


def test_keys_on_consecutive_lines():
    key = base64.b64encode(SSH).decode()
    assert len(SSH) % 3 == 0
    named = f"ssh-ed25519 {key}\n" * 3
    assert confirmed_spans(named) == [(at + 12, at + 12 + len(key), "ssh_key") for at in range(0, len(named), len(key) + 13)]
    bare = f"{'a' * 44}\n{key}\n{key}\n{PUBLIC.hex()}\n{SSH.hex()}\nend"
    assert [(bare[a:b], kind) for a, b, kind in confirmed_spans(bare)] == [(key, "ssh_key")] * 2 + [(PUBLIC.hex(), "der_key"), (SSH.hex(), "ssh_key")]
    assert confirmed_spans(f"{key}\na b") == [(0, len(key), "ssh_key")]


def test_rows(spark):
    rows = [(1, None), (2, "token=abcdef AKIA" + "Q" * 16), (None, "secret: " + "ab12" * 6), (2, ""), (4, "x " * 300000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    found = {(r["doc_id"], r["spans"]): r for r in find_secrets(docs).collect()}
    assert set(found) == {(1, ""), (2, "assign:0:12,access:13:33"), (None, "assign:0:32,hex:8:32"), (2, ""), (4, "")}
    row = found[None, "assign:0:32,hex:8:32"]
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
    assert find_secrets(docs.limit(0)).count() == 0
