"""Toxicity scores on held-out, made-up texts, plain and disguised."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from spendlens.llm.toxicity import Restorer, letter_counts, score_toxicity, word_features

PLAIN = "the quiet river runs past green fields while people walk along and talk about good weather".split()
INSULTS = ["idiot", "moron", "stupid", "scum"]
DISGUISED = {"1d10t": "idiot", "m0r0n": "moron", "s.t.u.p.i.d": "stupid", "stuuuupid": "stupid", "$cum": "scum", "stuupid": "stupid", "morron": "moron"}


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = rng.choices(PLAIN, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    hidden = [*DISGUISED, "i d i o t", "a m o r o n", "p a s t i d i o t"]
    rows += [(1000 + i, f"the river {word} runs past", 1) for i, word in enumerate(hidden)]
    rows += [(2000, None, None), (2001, "", None), (None, "green fields", None), (2002, "fields " * 200000, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"), rows


def test_held_out_and_disguised(tables):
    docs, labels, rows = tables
    found = score_toxicity(docs, labels, (F.col("doc_id") < 1000) & (F.col("doc_id") % 3 != 0)).collect()
    assert len(found) == len(rows)
    expected = {i: y or 0 for i, _, y in rows}
    wrong = [r for r in found if r["predicted"] != (expected[r["doc_id"]] if r["doc_id"] is not None else 0)]
    assert not wrong
    assert all(0 <= r["score"] <= 1 for r in found)


def test_restored_spelling(tables):
    restore = Restorer(letter_counts(tables[0]))
    assert {word: restore(word) for word in DISGUISED} == DISGUISED


def test_spaced_words_are_told_apart(tables):
    restore = Restorer(letter_counts(tables[0]))
    assert restore("p a s t m o r o n").split() == ["past", "moron"]


def test_one_very_long_word_takes_seconds(tables):
    restore = Restorer(letter_counts(tables[0]))
    start = time.monotonic()
    for word in ("a" + "-" * 1_000_000, "a1" * 100_000, "x" * 1_000_000, " ".join("x" * 100_000)):
        word_features(word, restore)
    assert time.monotonic() - start < 60


def test_no_labels_and_no_rows(tables):
    docs, labels, _ = tables
    assert {r["predicted"] for r in score_toxicity(docs.limit(5), labels.limit(0)).collect()} == {0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
