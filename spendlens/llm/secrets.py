"""Secrets in texts: pattern matches, plus encoded keys and tokens confirmed by their structure.

Patterns alone find credentials by their surroundings.  Longer runs of base64 or
hexadecimal text are also decoded, and reported only when the bytes parse as what they
claim to be: a signed token with a JSON header that names its algorithm, a DER key whose
nested lengths fill it exactly, or an SSH key whose length-prefixed fields do.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.shared import read_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: The end of a line, also written out as in JSON strings, and the next one's indentation, as in YAML.
BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*")
#: Base64 that may be wrapped over lines, and hexadecimal in either case.  Other text may follow on the next line.
ENCODED = re.compile(rf"[A-Za-z0-9+/_-]{{40,}}(?:{BREAK.pattern}(?!-----)[A-Za-z0-9+/_-]+)*={{0,2}}")
#: Characters of a key's first line, at least, and those that show what it is.
LEAST_LINE, HEAD = 40, 48
HEX_TEXT = re.compile(r"(?:[0-9a-f]{2}|[0-9A-F]{2}){24,}")

#: Kinds in the order in which spans with equal starts are listed.
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("jwt", "der_key", "ssh_key")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

#: First bytes of an OpenSSH private key, and the names that start public ones.
SSH_PRIVATE = b"openssh-key-v1\0"
SSH_NAMES = (b"ssh-", b"ecdsa-sha2-", b"sk-")
#: Object ids of password-based encryption (PKCS #5 and #12) start so.
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
_INTEGER, _BITS, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30

Span = tuple[int, int, str]


def decoded(text: str) -> bytes | None:
    """The bytes behind hexadecimal or (URL-safe) base64 text, or None."""
    text = "".join(text.split())
    if HEX_TEXT.fullmatch(text):
        return bytes.fromhex(text)
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER item, or None unless their lengths fill ``data`` exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            width = size & 127
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """True for RSA, EC and PKCS #8 private keys, encrypted ones too, and for public keys with an algorithm."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    fields = der_items(outer[0][1])
    if not fields or len(fields) < 2:
        return False
    tags = [tag for tag, _ in fields]
    algorithm = next((der_items(content) for tag, content in fields[:2] if tag == _SEQUENCE), None)
    named = bool(algorithm) and algorithm[0][0] == _OBJECT_ID
    rsa = len(tags) >= 9 and set(tags[:9]) == {_INTEGER}
    curve = tags[:2] == [_INTEGER, _OCTETS] and fields[0][1] == b"\1"
    encrypted = tags == [_SEQUENCE, _OCTETS] and named and algorithm[0][1].startswith(PASSWORD_BASED)
    return rsa or curve or encrypted or named and (tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] or tags == [_SEQUENCE, _BITS])


def is_ssh_key(data: bytes) -> bool:
    """True when length-prefixed fields fill the key, or the header and first fields of a private one parse."""
    private = data.startswith(SSH_PRIVATE)
    at, fields = len(SSH_PRIVATE) if private else 0, []
    while at + 4 <= len(data) and not (private and len(fields) == 3):
        size = int.from_bytes(data[at : at + 4])
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    if private:
        return len(fields) == 3 and fields[0].isascii()
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(SSH_NAMES)


def ssh_sizes(data: bytes) -> list[int]:
    """Sizes at which an SSH key that starts ``data`` may end: after each field of a public one, or the last of a private one."""
    private = data.startswith(SSH_PRIVATE)
    at, fields, ends, wanted = len(SSH_PRIVATE) if private else 0, [], [], None
    while at + 4 <= len(data) and len(fields) != wanted:
        size = int.from_bytes(data[at : at + 4])
        if private and len(fields) == 3 and wanted is None:  # the number of public keys, before them and the private part
            wanted, at = 3 + size + 1, at + 4
            continue
        at += 4 + size
        if at > len(data):
            break
        fields.append(data[at - size : at])
        ends.append(at)
    if not private:
        return ends
    # Some ciphers add a tag of 16 bytes.
    return [ends[-1] + 16 * fields[0].endswith((b"gcm@openssh.com", b"poly1305@openssh.com"))] if len(fields) == wanted else [len(data)]


def encoded_keys(run: str) -> Iterator[Span]:
    """Keys in lines of encoded text.  Each starts and ends with a line; the longest run of lines that parses wins."""
    breaks = [m.span() for m in BREAK.finditer(run)]
    lines = list(zip([0, *(end for _, end in breaks)], [*(start for start, _ in breaks), len(run)], strict=True))
    text = "".join(run[start:end] for start, end in lines).rstrip("=")
    ends = [min(end, len(text)) for end in accumulate(end - start for start, end in lines)]
    starts = [0, *ends[:-1]]
    heads = [decoded(text[at : at + min(HEAD, (len(text) - at) // 4 * 4)]) or b"" if end - at >= LEAST_LINE else b"" for at, end in zip(starts, ends, strict=True)]
    ssh = [i for i, head in enumerate(heads) if head.startswith(SSH_PRIVATE) or head[4:].startswith(SSH_NAMES)]
    line = 0
    while line < len(lines):
        head, first, found = heads[line], starts[line], None
        hexadecimal = HEX_TEXT.fullmatch(text, first, first + HEAD)

        def size(end: int) -> int:
            return (end - first) // 2 if hexadecimal else (end - first) * 3 // 4

        if head[:1] == bytes([_SEQUENCE]):
            width = head[1] & 127 if head[1] > 127 else 0
            whole = 2 + width + (int.from_bytes(head[2 : 2 + width]) if width else head[1])
            last = bisect_left(ends, whole, line, key=size)
            if last < len(lines) and size(ends[last]) == whole and is_der_key(decoded(text[first : ends[last]]) or b""):
                found = last, "der_key"
        elif line in ssh[(place := bisect_left(ssh, line)) : place + 1]:
            # Another key's first line ends this one.
            stop = ssh[place + 1] if place + 1 < len(ssh) else len(lines)
            end = min(ends[stop - 1], HEX_TEXT.match(text, first).end()) if hexadecimal else ends[stop - 1] - ((ends[stop - 1] - first) % 4 == 1)
            data = decoded(text[first:end]) or b""
            sizes = ssh_sizes(data)
            if data.startswith(SSH_PRIVATE):
                fits = [min(bisect_left(ends, sizes[0], line, stop, key=size), stop - 1)]
            else:
                fits = [bisect_left(ends, n, line, stop, key=size) for n in reversed(sizes)]
                fits = [i for i in fits if i < stop and size(ends[i]) in sizes]
            found = next(((i, "ssh_key") for i in fits if is_ssh_key(data[: size(ends[i])])), None)
        if found:
            last, kind = found
            yield lines[line][0], lines[last][1], kind
            line = last
        line += 1


def is_token_header(text: str) -> bool:
    """True for base64 of a JSON object that names its signing algorithm."""
    try:
        header = json.loads(decoded(text) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def pattern_spans(text: str) -> list[Span]:
    found = [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]


def confirmed_spans(text: str) -> list[Span]:
    found = [(*m.span(), "jwt") for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])] if "eyJ" in text else []
    for match in ENCODED.finditer(text):
        # The letter of a written-out line end belongs to no key.
        at = match.start() + text.startswith("\\n", max(match.start() - 1, 0))
        found += [(at + start, at + end, kind) for start, end, kind in encoded_keys(text[at : match.end()])]
    return found


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
        for text in batch["text"]:
            text = text.as_py() or ""
            base = pattern_spans(text)
            for kind in PATTERN_KINDS:
                columns[f"n_{kind}"].append(sum(s[2] == kind for s in base))
            columns["base_sha256"].append(hashlib.sha256(listed(base).encode()).hexdigest())
            columns["spans"].append(listed(base + confirmed_spans(text)))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        arrays = [pa.array(values, kind) for values, kind in zip(columns.values(), kinds, strict=True)]
        yield pa.record_batch([batch["doc_id"], *arrays], ["doc_id", *columns])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per input row with the spans of its secrets, in code points, end exclusive.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty and has no spans; null ids and repeated rows stay.  Returns counts of
    the pattern kinds, the SHA-256 of their span list, and ``spans`` with all kinds.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return find_secrets(read_table(spark, root, "documents"))
