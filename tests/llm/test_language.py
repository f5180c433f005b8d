"""The byte network: its gradients, and its accuracy on made-up held-out texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm import language
from spendlens.llm.language import WINDOW, Network, identify_languages, windows

WORDS = {"en": "the and this thing with other water".split(), "de": "der und nicht schön auch über wasser".split(), "fr": "le et être avec où déjà eau".split()}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = Network.fresh(3, hidden=3, kind=np.float64)
    rows, labels = rng.integers(0, 6, (4, 9)).astype(np.uint8), np.array([0, 2, 1, 1])
    _, gradient = network.gradients(rows, labels)
    for name, weights in network.weights.items():
        for at in [tuple(rng.integers(0, n) for n in weights.shape) if name[0] != "x" else (3, i) for i in range(5)]:
            old, losses = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = old + step
                losses.append(network.gradients(rows, labels)[0])
            weights[at] = old
            assert abs((losses[0] - losses[1]) / 2e-5 - gradient[name][at]) < 1e-6


def test_windows_hold_the_whole_text():
    for text in ("", "Ab", "é" * 200):
        assert windows(text).tobytes().rstrip(b"\0").decode() == text.lower() and windows(text).shape[1] == WINDOW


def test_held_out_accuracy_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS[lang], rng.integers(2, 40))), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    odd = [(1000, None, "en"), (1001, "", "de"), (1002, "12 + 3!", "fr"), (1004, "½ ² ①", "fr"), (None, "the other thing", None), (1003, "und nicht " * 60000, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd], "doc_id long, text string, lang string, score string")
    found = {r["doc_id"]: r for r in identify_languages(docs, F.col("doc_id") % 4 != 1).collect()}
    assert len(found) == len(rows) + len(odd)
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows if i % 4 == 1]) > 0.95
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1004, None, 1003)] == ["und", "und", "und", "und", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0


def test_learns_from_distinct_texts_of_every_language(spark, monkeypatch):
    """Many copies of few texts neither drop a language nor fill the sample."""
    rows = [(" ".join(WORDS[lang][i : i + 4]), lang) for lang in WORDS for i in range(3)] * 700
    learnt = []
    monkeypatch.setattr(language, "train", lambda texts, labels, languages: learnt.extend(zip(texts, labels, strict=True)) or Network.fresh(languages))
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    identify_languages(docs)
    assert sorted(learnt) == sorted((text, sorted(WORDS).index(lang)) for text, lang in set(rows))
