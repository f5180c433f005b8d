"""Exact copies against a dictionary of lower-cased texts, and chunks against their text."""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from spendlens.llm.exact_copies import chunk_name, exact_copies, text_chunks

KIND = "doc_id long, text string, keep_id string"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Made-up texts: copies in other case, near copies, one unbroken word, scripts without full stops.
LONG = " ".join(f"Sentence {n} says {n * n}." for n in range(3000))
TEXTS = [None, "", " ", "One.", "one.", "ONE.", "One", "É.", "é.", LONG, LONG.upper(), LONG + " ", LONG[:-1] + "!", "x" * 70000]
TEXTS += ["X" * 70000, "x" * 69999, "同一句话。" * 900, "同一句话。" * 900, "ab.\n" * 9000, "ab.\n" * 9000, "..", ".", "\n", "𝒳. a"]


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault((row[1] or "").translate(LOWER), []).append(row[0])
    found = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, max(ids), len(ids), i == max(ids), digest) for i in ids]
    return sorted(found)


def test_groups_match_brute_force(spark):
    rows = [(5 * i % 97, t, "x") for i, t in enumerate(TEXTS + ["one."] * 30)]
    docs = spark.createDataFrame(rows, KIND).repartition(5)
    assert sorted(map(tuple, exact_copies(docs).collect())) == expected(rows)


def test_names_that_clash_are_replaced(spark):
    # With the first salt every chunk has the same name.
    rows = [(i, t, "x") for i, t in enumerate(["a.", "b.", "A.", "c" * 300, None])]
    name = lambda chunk, salt: chunk_name(chunk, salt) if salt else F.lit(b"same")
    found = exact_copies(spark.createDataFrame(rows, KIND), name)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_chunks_join_to_the_text_and_survive_an_insertion(spark):
    moved = LONG[:5000] + " Inserted words." + LONG[5000:]
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, moved]], "text string").select("text", text_chunks(F.col("text"))).collect()
    for text, chunks in rows:
        assert "".join(chunks) == (text or "").translate(LOWER) and "" not in chunks
    chunks = dict(map(tuple, rows))
    assert len(set(chunks[LONG])) > 50
    # The chunk with the insertion, and those at the ends of the longest stretches, which shift.
    assert len(set(chunks[moved]) - set(chunks[LONG])) < 10


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert exact_copies(spark.createDataFrame([], KIND)).count() == 0
    rows = [(None, "a", "x"), (3, "a", "x"), (3, "a", "x"), (None, "b", "x"), (None, "b", "x")]
    found = exact_copies(spark.createDataFrame(rows, KIND)).collect()
    assert sorted((str(r["keep_id"]), r["group_size"], r["kept"]) for r in found) == [
        ("3", 3, False), ("3", 3, False), ("3", 3, True), ("None", 2, False), ("None", 2, True),
    ]
