"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import numpy as np
import xxhash

from spendlens.llm.simhash import segment_codes, simhash_groups, text_fingerprint


def slow_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_bitwise_majority():
    for text in ("", "One", "one two", "a b c d e f g", "the Émile the émile the x " * 9, "x " * 70000):
        assert text_fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_words_one_bit_apart_share_the_nearest_codeword():
    words = np.random.default_rng(5).integers(0, 1 << 23, 3000)
    for bit in range(23):
        near, other = segment_codes(words)[:, :1], segment_codes(words ^ (1 << bit))
        assert (near == other).any(axis=1).all()


def test_groups_match_brute_force(spark):
    # Made-up texts: long ones with a word or two changed lie a few bits apart.
    rng = np.random.default_rng(1)
    base = [[f"w{n}" for n in rng.integers(0, 500, 400)] for _ in range(12)]
    texts = [None, "", "  \n", "one"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(6):
            edited = list(words)
            edited[rng.integers(400)] = "changed"
            texts.append(" ".join(edited))
    texts.append(texts[-1])
    rows = [(7 * i % 101, t, "x") for i, t in enumerate(texts)]
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, p in enumerate(prints):
            for j, q in enumerate(prints):
                if (p ^ q).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in group}
    assert len(least) < len(rows) - 20
    expected = sorted((r[0], least[g]) for r, g in zip(rows, group, strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = simhash_groups(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == expected


def test_empty_table_and_null_ids(spark):
    kind = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], kind)).count() == 0
    found = simhash_groups(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "other words")], kind))
    assert sorted(map(str, (r["component_id"] for r in found.collect()))) == ["3", "3", "3", "None"]
