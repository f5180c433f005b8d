"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``s t u p i d`` or ``mooooron``.  A noisy-channel
model undoes that: each character of a suspicious word may stand for several letters or
for none, and the Viterbi path through this lattice under a character language model,
counted over the whole corpus, is the likeliest original.  A linear model over word
beginnings then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table

#: Letters that each look-alike may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}
#: Cost, in nats, of reading a look-alike as a letter, and of dropping a separator or a repeated letter.
LOOK_ALIKE_COST, DROP_COST = 0.5, 0.3

EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»„“”‘’…–—"
LETTERS, DISGUISE = re.compile(r"[^\W\d_]"), re.compile(r"[\d@$!|+€(£._*-]")
#: A look-alike beside a letter, or a letter twice in a row.
SUSPICIOUS = re.compile(r"[\d@$!|+€(£][^\W\d_]|[^\W\d_][\d@$€£]|([^\W\d_])\1")
#: Single characters with a separator between each two: ``s t u p i d``.
SPACED = re.compile(r"(?<![^\s])(?:[^\s][ ._*-]){3,}[^\s](?![^\s])")

#: Letters of the language model: a to z, then any other byte; 0 is a word's edge.
SYMBOLS = 28
#: Labelled rows of each class, at most, that the classifier learns from.
LABELLED_ROWS = 10_000
#: Log-likelihood ratio from which a word beginning counts as a sign of toxicity.
EVIDENCE = 12
THRESHOLD = 0.3
#: Words, and counts of their beginnings, that a task holds at once.
KNOWN_WORDS, HELD_COUNTS = 400_000, 400_000


def _symbol_table() -> np.ndarray:
    table = np.full(256, SYMBOLS - 1, np.int64)
    table[list(b" \t\n\r\v\f")] = 0
    for letter in range(26):
        table[[97 + letter, 65 + letter]] = letter + 1
    return table


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all runs of three symbols over every text; the table's size is fixed by the alphabet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = _symbol_table(), np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = table[np.frombuffer(f" {text.as_py() or ''} ".encode("utf-8", "surrogatepass"), np.uint8)]
                if len(codes) > 2:
                    total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["symbols", "n"])

    rows = docs.select("text").mapInArrow(run, "symbols long, n long").groupBy("symbols").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS**3)
    for row in rows:
        counts[row["symbols"]] = row["n"]
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Viterbi decoding of disguised words under a character trigram model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 0.5  # back off to pairs where triples are rare
        backed = pairs / pairs.sum(axis=1, keepdims=True)
        self.cost = -np.log((counts + 5 * backed[None]) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32)

    @staticmethod
    def code(letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else SYMBOLS - 1

    def __call__(self, word: str) -> str:
        """The likeliest plain spelling of a lower-case word; a blank in it ends a word or means nothing."""
        # State: the last two symbols.  Value: cost, and the last letter linked to those before it.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for at, char in enumerate(word):
            options = [(letter, LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")]
            if char.isalpha() or char == " ":
                options.append((char, 0.0))
            droppable = not char.isalpha() and char not in LOOK_ALIKES or char in "!|+(" or at and word[at - 1] == char
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, letters) in paths.items():
                steps = [((b, self.code(x)), cost + extra + float(self.cost[a, b, self.code(x)]), (letters, x)) for x, extra in options]
                if droppable or not options:
                    steps.append(((a, b), cost + (DROP_COST if char != " " else 0.0), letters))
                for state, total, spelled in steps:
                    if state not in after or total < after[state][0]:
                        after[state] = (total, spelled)
            paths = after
        _, letters = min(((cost + float(self.cost[a, b, 0]), letters) for (a, b), (cost, letters) in paths.items()), key=lambda p: p[0])
        spelled = []
        while letters:
            letters, letter = letters
            spelled.append(letter)
        return "".join(reversed(spelled))


def is_suspicious(word: str) -> bool:
    """Whether a word may be disguised: one pass over it, however long it is."""
    if SUSPICIOUS.search(word):
        return True
    letter = LETTERS.search(word)
    mark = letter and DISGUISE.search(word, letter.end())
    return bool(mark and LETTERS.search(word, mark.end()))


def word_features(word: str, restore: Callable[[str], str]) -> tuple[str, ...]:
    """Beginnings of a lower-case word, or spaced run, and of what it disguises."""
    core = "" if " " in word else word.strip(EDGES)
    found = {core[:4], core[:5], core + "."} if core else set()
    if " " in word or is_suspicious(word):
        for plain in restore(word.strip("\"'.,;:?«»„“”‘’…")).split():
            found |= {plain[:4], plain[:5], plain + "."} if len(plain) > 2 else set()
    return tuple(found)


class TextFeatures(dict):
    """What each distinct word stands for, worked out at first sight."""

    def __init__(self, of_word: Callable[[str], tuple]):
        self.of_word = of_word

    def __missing__(self, word: str) -> tuple:
        found = self[word] = self.of_word(word)
        return found

    def of(self, text: str) -> set:
        if len(self) > KNOWN_WORDS:
            self.clear()
        text = text.lower()
        words = set(text.split())
        words.update(re.sub(r"(.)[ ._*-]", r"\1 ", m[0]) for m in SPACED.finditer(text))
        return set().union(*map(self.__getitem__, words))


def _counted_features(restore: Restorer) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, counts = TextFeatures(lambda word: word_features(word, restore)), (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            found = list(counts[0].keys() | counts[1].keys())
            clean, toxic = (pa.array([c[f] for f in found], pa.int64()) for c in counts)
            for held in counts:
                held.clear()
            return pa.record_batch([pa.array(found, pa.string()), clean, toxic], ["feature", "clean", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic.as_py()].update(texts.of(text.as_py() or ""))
                if len(counts[0]) + len(counts[1]) > HELD_COUNTS:
                    yield counted()
        yield counted()

    return run


def _weighed_features(restore: Restorer, number: dict[str, int]) -> TextFeatures:
    return TextFeatures(lambda word: tuple(number[f] for f in word_features(word, restore) if f in number))


def fit(texts: DataFrame, restore: Restorer, share: float, features: int) -> tuple[dict[str, float], float]:
    """Weight of each word beginning, and the constant, from rows of ``text`` and ``toxic`` (0 or 1).

    ``share`` is the share of toxic rows among all labelled ones.  The ``features`` word
    beginnings that tell the classes apart best get weights by logistic regression.
    """
    rows = texts.mapInArrow(_counted_features(restore), "feature string, clean long, toxic long").groupBy("feature")
    rows = rows.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic > 1")
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return {}, math.log((share + 1e-4) / (1 - share + 1e-4))
    # Evidence against chance: the log-likelihood ratio of "toxic texts use it more" to "both use it alike".
    ratio = sum(
        seen * F.log(F.greatest(seen, F.lit(1e-9)) / (used * total / (totals[0] + totals[1])))
        for used, pairs in (
            (F.col("toxic") + F.col("clean"), ((F.col("toxic"), totals[1]), (F.col("clean"), totals[0]))),
            (totals[0] + totals[1] - F.col("toxic") - F.col("clean") + 1e-9, ((totals[1] - F.col("toxic"), totals[1]), (totals[0] - F.col("clean"), totals[0]))),
        )
        for seen, total in pairs
    )
    rows = rows.withColumn("evidence", ratio).filter(F.col("toxic") / totals[1] > F.col("clean") / totals[0])
    chosen = [r["feature"] for r in rows.filter(F.col("evidence") > EVIDENCE).orderBy(F.desc("evidence"), "feature").limit(features).collect()]
    number = {feature: i for i, feature in enumerate(chosen)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = _weighed_features(restore, number)
        for batch in batches:
            found = [list(known_words.of(t.as_py() or "")) for t in batch["text"]]
            yield pa.record_batch([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    sample = texts.mapInArrow(run, "toxic int, features array<int>").collect()
    label = np.array([r["toxic"] for r in sample], float)
    row = np.repeat(np.arange(len(sample)), [len(r["features"]) for r in sample])
    column = np.array([f for r in sample for f in r["features"]], np.int64)
    # Rows weigh as their class does among all labelled rows.
    weight = np.where(label == 1, share / totals[1], (1 - share) / totals[0])
    w, constant = np.zeros(len(chosen)), 0.0
    moment, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, 401):  # Adam on the weighted log loss
        z = np.bincount(row, w[column], len(sample)) + constant
        error = weight * (1 / (1 + np.exp(-z)) - label)
        gradient = np.append(np.bincount(column, error[row], len(chosen)) + 1e-4 * w, error.sum())
        moment, speed = 0.9 * moment + 0.1 * gradient, 0.99 * speed + 0.01 * gradient**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        w, constant = w - change[:-1], constant - change[-1]
    return dict(zip(chosen, w.tolist(), strict=True)), float(constant)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    keep: Sequence[str] = ("doc_id",),
    features: int = 4_000,
) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) for every input row.

    ``labels`` has ``doc_id`` and ``toxic``; rows where ``learn_from``, a condition on
    ``doc_id``, fails are never learnt from, nor are null labels.  The classifier sees at
    most ``LABELLED_ROWS`` rows of each class, picked by a hash of their id, and weighs at
    most ``features`` word beginnings; the language model counts all texts.  A null text counts as empty.  Null ids and repeated rows
    stay; other columns are ignored.  Without labels every text scores near 0.
    """
    every, docs = docs.select(F.struct(*keep).alias("kept"), "text"), docs.select("doc_id", "text")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    known = known.filter(learn_from) if learn_from is not None else known
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    order = F.xxhash64(F.col("doc_id"))
    picked = [known.filter(F.col("toxic") == y).orderBy(order, "doc_id").limit(LABELLED_ROWS) for y in (0, 1)]
    # At most 2 * LABELLED_ROWS narrow rows, so every executor can hold them.
    sample = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])
    texts = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    restore = Restorer(letter_counts(docs))
    weights, constant = fit(texts, restore, share, features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(weights)
        known_words, value = _weighed_features(restore, {n: i for i, n in enumerate(names)}), list(weights.values())
        for batch in batches:
            z = np.array([constant + sum(value[f] for f in known_words.of(t.as_py() or "")) for t in batch["text"]])
            score = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            predicted = pa.array((score >= THRESHOLD).astype(np.int32))
            yield pa.record_batch([batch["kept"], pa.array(score), predicted], ["kept", "score", "predicted"])

    scored = every.mapInArrow(run, f"kept {every.schema['kept'].dataType.simpleString()}, score double, predicted int")
    return scored.select("kept.*", "score", "predicted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``, learnt from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
