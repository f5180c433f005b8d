"""Manifests against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from spendlens.llm.manifest import append_all, dataset_manifest, folded_root

KIND = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of the tree, from the nodes to the root."""
    found = [nodes]
    while len(found[-1]) > 1:
        last = found[-1]
        found.append([digest("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return found


def siblings(tree, at):
    return [level[(at >> n) ^ 1] for n, level in enumerate(tree[:-1]) if (at >> n) ^ 1 < len(level)]


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 13])
def test_appending_gives_the_tree_of_pairs(count):
    nodes = [digest(str(n)) for n in range(count)]
    tree = levels(nodes)
    root, witnesses = append_all(nodes, None)
    assert root == tree[-1][0]
    for at, witness in enumerate(witnesses):
        assert [s["before"] + s["after"] for s in witness if s["before"] + s["after"]] == siblings(tree, at)


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_matches_brute_force(spark, height):
    # Blocks of 2, 4 and 4096 leaves; languages of 1 to 21 documents, one of them null.
    rows = [(i * 37 % 1009, f"s{i % 3}", ["é", "de", None, "", "z"][min(i % 9, 4)], i or None, "ß𝒳" * i or None, "x") for i in range(40)]
    expected = {}
    groups = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {g: levels([leaf(r) for r in sorted(rows) if r[2] == g]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    for at_top, g in enumerate(groups):
        for at, row in enumerate(r for r in sorted(rows) if r[2] == g):
            proof = "".join(siblings(trees[g], at) + siblings(top, at_top))
            expected[row[0]] = (leaf(row), trees[g][-1][0], top[-1][0], proof, True)
    found = dataset_manifest(spark.createDataFrame(rows, KIND).repartition(7), height=height)
    found = found.select("*", (folded_root(F.col("leaf"), F.col("witness")) == F.col("root")).alias("same")).collect()
    given = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["witness"]), r["same"]) for r in found}
    assert len(found) == len(rows) and given == expected


def test_empty_table_null_and_repeated_rows(spark):
    assert dataset_manifest(spark.createDataFrame([], KIND)).count() == 0
    rows = [(None,) * 6] * 2 + [(1, "s", None, 1, "a", "x")] * 3
    found = dataset_manifest(spark.createDataFrame(rows, KIND)).collect()
    root = levels([leaf(r) for r in rows])[-1][0]
    assert len(found) == 5 and {r["root"] for r in found} == {root} == {r["subroot"] for r in found}


def test_changed_document_does_not_lead_to_the_root(spark):
    rows = [(i, "s", "en", i, f"text {i}", "x") for i in range(9)]
    found = dataset_manifest(spark.createDataFrame(rows, KIND), keep={"other": F.sha2(F.col("text"), 256)}, height=2)
    assert found.filter(folded_root(F.col("other"), F.col("witness")) == F.col("root")).count() == 0
