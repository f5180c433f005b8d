"""Mixing to target weights against a step-by-step calculation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm.mixing import mix, source_budgets

KIND = "doc_id long, text string, lang string, source string, mix_leaf string"


def slow_share(budget, children):
    """``children``: name to (weight, capacity).  Deal by weight, fill, deal what is left again."""
    given = dict.fromkeys(children, 0.0)
    while budget > 1e-9 and (still := [c for c in children if given[c] < children[c][1] - 1e-9]):
        total, left = sum(children[c][0] for c in still), budget
        for c in still:
            part = min(left * children[c][0] / total, children[c][1] - given[c])
            given[c] += part
            budget -= part
    return given


@pytest.mark.parametrize("budget", [10, 100, 333, 900, None])
def test_budgets_share_shortages_among_siblings_first(spark, budget):
    sizes = {("a", "en", "x"): 100, ("a", "en", "y"): 5, ("a", "en", "z"): 40, ("a", "fr", "x"): 3, ("b", "en", "x"): 50, ("b", "de", "q"): 9}
    weights = {"domain": {"a": 3.0, "b": 1.0}, "lang": {"en": 2.0, "fr": 1.0, "de": 1.0}}
    rows = spark.createDataFrame([(*k, n) for k, n in sizes.items()], "domain string, lang string, source string, tokens long")
    found = {(r["domain"], r["lang"], r["source"]): r["given"] for r in source_budgets(rows, budget, 2, weights).collect()}
    expected = {}

    def capacity(*key):
        return 2.0 * sum(n for k, n in sizes.items() if k[: len(key)] == key)

    for d, mine in slow_share(budget or sum(sizes.values()), {d: (weights["domain"][d], capacity(d)) for d in "ab"}).items():
        langs = {k[1] for k in sizes if k[0] == d}
        for lang, own in slow_share(mine, {x: (weights["lang"][x], capacity(d, x)) for x in langs}).items():
            leaves = {k[2]: (1.0, capacity(*k)) for k in sizes if k[:2] == (d, lang)}
            expected |= {(d, lang, s): n for s, n in slow_share(own, leaves).items()}
    assert found == pytest.approx(expected)


def test_each_source_fills_its_budget(spark):
    rows = [(i, "w " * (i % 7) + "end", "en" if i % 3 else "fr", "hot" if i % 2 else f"s{i % 5}", "clash") for i in range(1500)]
    docs = spark.createDataFrame(rows, KIND)
    mixed = mix(docs, 9000, weights={"lang": {"en": 1.0, "fr": 2.0}}).collect()
    by_lang = Counter()
    for r in mixed:
        by_lang[r["lang"]] += r["mix_tokens"]
    assert abs(by_lang["fr"] - 6000) < 60 and abs(by_lang["en"] - 3000) < 60
    copies = Counter(r["doc_id"] for r in mixed)
    for source in {r["source"] for r in mixed}:
        own = [copies[r[0]] for r in rows if r[3] == source and r[2] == "fr"]
        assert not own or max(own) - min(own) <= 1
    assert all(r["mix_leaf"] == "clash" for r in mixed)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "", "en", None, None), (None, "a b", "en", "s", None), (3, "a b", None, "s", None), (3, "a b", None, "s", None)]
    docs = spark.createDataFrame(rows, KIND)
    found = Counter(r["doc_id"] for r in mix(docs).collect())
    assert found[1] == found[2] == 1 and found[3] in (2, 4, 6, 8) and found[None] >= 1
    assert mix(docs.limit(0)).count() == 0
    assert mix(docs.filter(F.col("doc_id") < 3)).count() == 2


def test_a_weight_of_zero_leaves_a_value_out(spark):
    docs = spark.createDataFrame([(i, "a b c", ("en", "fr", "de")[i % 3], "s", None) for i in range(90)], KIND)
    found = Counter(r["lang"] for r in mix(docs, 120, weights={"lang": {"en": 2, "fr": 0}}).collect())
    assert set(found) == {"en", "de"} and abs(sum(found.values()) - 40) <= 2
    sizes = spark.createDataFrame([("a", lang, "x", 9) for lang in ("en", "fr")], "domain string, lang string, source string, tokens long")
    assert [(r["lang"], r["given"]) for r in source_budgets(sizes, None, 1, {"lang": {"fr": 0}}).collect()] == [("en", 9.0)]
