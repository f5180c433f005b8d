"""Removal of repeated passages on made-up texts."""

from __future__ import annotations

import numpy as np

from spendlens.llm.substrings import remove_repeats, sentence_ends, sentence_runs


def sentences(rng, count: int) -> list[str]:
    return [" ".join(f"w{n}" for n in rng.integers(0, 5000, rng.integers(3, 14))) + "." for _ in range(count)]


def test_sentences_cover_the_text():
    for text in ("", "One", "A b. C d? e\n\nfoo.bar x. ", "\n\n a", "3.14 is pi... yes.\tNo\n", " . "):
        ends = sentence_ends(text)
        assert ends == sorted(set(ends)) and (not text or ends[-1] == len(text))
    assert sentence_ends("A b. C d? e\n\nfoo.bar x. ") == [5, 10, 13, 24]


def test_runs_cover_any_long_passage():
    rng = np.random.default_rng(4)
    for _ in range(50):
        passage = sentences(rng, 8)
        runs = [{h: (i, j) for h, i, j in sentence_runs(" ".join(sentences(rng, 3) + passage + sentences(rng, 3)))} for _ in range(2)]
        covered = {s for h in runs[0].keys() & runs[1].keys() for s in range(*runs[0][h])}
        assert covered == set(range(3, 11))


def test_passages_stay_in_one_place(spark):
    rng = np.random.default_rng(8)
    passage = " ".join(sentences(rng, 9))
    own = [" ".join(sentences(rng, 6)) for _ in range(8)]
    short = "Thanks for reading."
    rows = [
        (5, f"{own[0]}\n{passage} {short}"),
        (9, f"{passage.upper()}\n{own[1]} {short}"),
        (7, f"{own[2]} {passage}\n{own[3]}\n{passage}"),
        (3, own[4]),
        (4, own[4]),
        (20, None),
        (21, ""),
        (None, own[4]),
        (30, f"{own[5]}\n{own[5]}"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, run string")
    found = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert len(found) == len(rows)
    assert found[5] == rows[0][1] and found[3] == found[None] == own[4] and found[4] == ""
    assert found[9] == f"{own[1]} {short}" and found[7] == f"{own[2]} {own[3]}\n"
    assert found[20] is None and found[21] == "" and found[30] == f"{own[5]}\n"
    assert remove_repeats(docs.limit(0)).count() == 0


def test_texts_without_blanks(spark):
    # Made-up sentences of random ideographs.
    rng = np.random.default_rng(2)
    first, second, third = ("".join(map(chr, rng.integers(0x4E00, 0x9000, 30))) + end for end in "。！？")
    shared = first + second + third
    rows = [(1, f"{shared}甲乙。"), (2, f"丙丁！{shared}"), (3, shared), (4, "甲乙。丙丁！")]
    found = {r["doc_id"]: r["text"] for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "丙丁！", 3: "", 4: rows[3][1]}
