"""Repeated passages removed from texts, found by hashing runs of consecutive sentences.

Every run of sentences that is long enough to be no coincidence is hashed: from each
sentence forwards, and from each sentence backwards, as many sentences as it takes.  So
any two copies of a passage share runs that together cover it, wherever they stand.  A
run that occurs in several texts stays in the one with the smallest id only, and a run
that a text repeats stays at its first place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table, saved, stored

#: A sentence with the white space after it: up to a line's end, to a full stop or the like
#: before a blank, or to an ideographic one.
SENTENCE = re.compile(r"[^\n.?!。！？]*(?:[.?!](?!\s)[^\n.?!。！？]*)*(?:[.?!]+(?=\s)|[。！？]+|\n|$)\s*")
#: Characters of scripts that put no blanks between words; two of them count as a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
#: A run has at least two sentences and this many words, or is one sentence of ``LONE_WORDS``.
RUN_WORDS, LONE_WORDS = 20, 40


def sentence_ends(text: str) -> list[int]:
    """Where each sentence ends, including the white space after it."""
    return [m.end() for m in SENTENCE.finditer(text) if m.end() > m.start()]


def word_count(sentence: str) -> int:
    spaced = len(sentence.split())
    return spaced if sentence.isascii() else spaced + len(UNSPACED.findall(sentence)) // 2


def sentence_runs(text: str) -> list[tuple[int, int, int]]:
    """Hash, first sentence and sentence after the last of each run in order of place."""
    ends = sentence_ends(text)
    sentences = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    before = list(accumulate(map(word_count, sentences), initial=0))
    joined = [" ".join(sentence.split()).lower() for sentence in sentences]
    runs, last = set(), len(sentences)

    def enough(i: int, j: int) -> bool:
        return before[j] - before[i] >= (RUN_WORDS if j - i > 1 else LONE_WORDS)

    j = 0
    for i in range(last):
        j = max(j, i + 1)
        while j < last and not enough(i, j):
            j += 1
        if enough(i, j):
            runs.add((i, j))
    i = last
    for j in range(last, 0, -1):
        i = min(i, j - 1)
        while i > 0 and not enough(i, j):
            i -= 1
        if enough(i, j):
            runs.add((i, j))
    return [(xxhash.xxh3_64_intdigest("\n".join(joined[i:j])), i, j) for i, j in sorted(runs)]


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = [(row, *run) for row, text in enumerate(part["text"]) for run in sentence_runs(text.as_py() or "")]
            run, row, first, after = np.array([(h, row, i, j) for row, h, i, j in found], np.uint64).reshape(-1, 4).astype(np.int64).T
            yield pa.record_batch(
                [pa.array(run), part["doc_id"].take(pa.array(row)), pa.array(first << 32 | after)],
                ["run", "doc_id", "span"],
            )


def _without(text: str, spans: list[int]) -> str:
    """``text`` without the sentences that the spans cover."""
    ends, drop = [0, *sentence_ends(text)], set()
    for span in spans:
        drop.update(range(span >> 32, span & 0xFFFFFFFF))
    return "".join(text[ends[i] : ends[i + 1]] for i in range(len(ends) - 1) if i not in drop)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and ``removed_chars``, for every input row.

    Sentences are compared without regard to case and white space.  Null texts stay null.
    Rows without an id stay as they are and repeat nothing.  Rows with equal ids are
    taken as copies of one document: each keeps what the others keep.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.filter("doc_id is not null").mapInArrow(_run_batches, f"run long, doc_id {kind}, span long")
    # Counted before they are shuffled; few runs repeat, so little is left for what follows.
    places = runs.groupBy("run").agg(F.count("*").alias("uses"), F.min("doc_id").alias("keeper"))
    repeated = saved(runs.join(stored(places.filter("uses > 1").select("run", "keeper")), "run"))
    elsewhere = repeated.filter("doc_id <> keeper").select("doc_id", "span")
    # Within the keeper, a run stays at its first place.
    own = repeated.filter("doc_id = keeper")
    first = own.groupBy("run", "doc_id").agg(F.min("span").alias("first"))
    again = own.join(first, ["run", "doc_id"]).filter("span <> first").select("doc_id", "span")
    spans = elsewhere.unionByName(again).groupBy("doc_id").agg(F.collect_set("span").alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)
            texts = pa.array([_without(text, spans) if text and spans else text for text, spans in rows], pa.string())
            yield pa.record_batch([batch["doc_id"], texts, batch["text"]], ["doc_id", "text", "before"])

    cleaned = docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    cleaned = cleaned.mapInArrow(run, f"doc_id {kind}, text string, before string")
    return cleaned.select("doc_id", "text", (F.length("before") - F.length("text")).alias("removed_chars"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without passages that an earlier document or place already has."""
    return remove_repeats(read_table(spark, root, "documents"))
