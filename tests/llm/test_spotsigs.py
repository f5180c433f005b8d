"""SpotSigs fingerprints against a plain Python version."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.spotsigs import ANCHORS, alike_sets, compare_with_edits, signatures


def slow_signatures(text: str) -> set:
    words, found = re.findall(r"[^\W_]+", text.lower()), set()
    for i, word in enumerate(words):
        chain = []
        for after in words[i + 1 : i + 4]:
            if after in ANCHORS:
                break
            chain.append(after)
        if word in ANCHORS and chain:
            found.add((word, *chain))
    return found if len(found) >= 4 else set(words)


def slow_likeness(a: str, b: str) -> float:
    a, b = slow_signatures(a), slow_signatures(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_texts(count: int) -> list[str]:
    rng = np.random.default_rng(2)
    words = ["the", "of", "is", "la", "und", *(f"w{i}" for i in range(60))]
    return [" ".join(rng.choice(words, rng.integers(0, 90))).capitalize() + ". É_x, of the end!" * (i % 2) for i in range(count)]


def test_edits_match_plain_python(spark):
    texts = ["", "one", "The cat", None, *made_texts(40), "the same of it", "the same of it"]
    docs = spark.createDataFrame([(7 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, near_next string")
    found = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    plain = [t or "" for t in texts]
    assert len(found) == len(texts)
    for i, text in enumerate(plain):
        after, row, cut = plain[(i + 1) % len(plain)], found[7 * i], len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row["near_edited"] - slow_likeness(text, edited)) < 1e-9
        assert abs(row["near_next"] - slow_likeness(text, after)) < 1e-9
    assert found[7 * len(texts) - 7]["fingerprint"] == found[7 * len(texts) - 14]["fingerprint"]
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_alike_sets_match_brute_force(spark):
    texts = made_texts(25)
    texts += [t + " of more" for t in texts] + [t.replace("w7", "w8") for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "set_id long, text string")
    sets = docs.select("set_id", signatures(F.col("text")).alias("signatures"))
    known = {r["set_id"]: set(r["signatures"]) for r in sets.collect()}
    expected = {(a, b) for a, b in combinations(known, 2) if known[a] and len(known[a] & known[b]) >= 0.8 * len(known[a] | known[b])}
    assert len(expected) > 20
    assert {(r["a"], r["b"]) for r in alike_sets(sets).collect()} == expected
