"""Fill-in-the-middle texts against slices of the text, and ranks against counting."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.fill_in_middle import UNITS, WaveletMatrix, byte_classes, restored_text, with_middles_last

KIND = "doc_id long, text string, form string"
# Made-up texts, some of which hold the marks or parts of them.
TEXTS = [None, "", "a", "ß", "𝒳𝒴 é\n", "two words", "a<", "<<P", "S><M", "ends <M>", "<P>", " \t\n ", "é  ", "one\ntwo\n\nthree"]
TEXTS += ["long text 𝒳 " * 9000, "x" * 100000, "\n" * 500]


def expected(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return (doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
    return (doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_ranks_equal_counts():
    values = np.random.default_rng(3).integers(0, 5, 700).astype(np.uint8)
    for size in (1, 63, 64, 65, 128, 700):
        matrix = WaveletMatrix(values[:size])
        for end in {0, 1, size // 2, size - 1, size}:
            assert [matrix.rank(v, end) for v in range(5)] == [int((values[:end] == v).sum()) for v in range(5)]


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"\S+"), ("line", r"[^\n]*\n|[^\n]+$")])
def test_units_begin_where_the_text_says(unit, pattern):
    for text in filter(None, TEXTS[:14]):
        text = text.replace(" ", "_")
        matrix = WaveletMatrix(byte_classes(np.frombuffer(text.encode(), np.uint8), unit))
        begins = [len(text[: m.start()].encode()) for m in re.finditer(pattern, text)]
        assert matrix.units(UNITS[unit], matrix.size) == len(begins)
        assert [matrix.unit_start(UNITS[unit], n) for n in range(len(begins) + 1)] == [*begins, matrix.size]


def test_texts_match_slices_and_can_be_restored(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 12)]
    made = with_middles_last(spark.createDataFrame(rows, KIND).repartition(4))
    found = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(*expected(i, t), t or "") for i, t, _ in rows]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_words_and_lines_stay_whole(spark):
    rows = [(i, " some words\nand  lines \n\nhere", "x") for i in range(60)]
    for unit, edge in (("word", r"\s$"), ("line", r"\n$")):
        for r in with_middles_last(spark.createDataFrame(rows, KIND), unit, plain_percent=0, spm_percent=0).collect():
            prefix, rest = r["output"][3:].split("<S>")
            suffix, middle = rest.split("<M>")
            assert prefix + middle + suffix == rows[0][1]
            assert all(re.search(edge, part) for part, rest in ((prefix, middle + suffix), (prefix + middle, suffix)) if part and rest)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert with_middles_last(spark.createDataFrame([], KIND)).count() == 0
    found = with_middles_last(spark.createDataFrame([(None, "some text", "x")] * 2 + [(4, None, None)] * 2, KIND)).collect()
    assert len(found) == 4 and len({tuple(r) for r in found}) == 2
