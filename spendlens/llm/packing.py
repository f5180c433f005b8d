"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only the lengths decide which pieces share a sequence, and there are at most as many
lengths as a sequence has tokens.  So Spark tokenizes and counts, the driver plans
over the histogram of lengths, whose size does not grow with the corpus, and Spark
looks up each piece's place in the plan.

The plan is made by bin completion: take the longest remaining piece, and fill the room
beside it.  A first plan takes the filling with the least waste each time and repeats it
while its lengths last.  If that needs more sequences than the tokens alone would, a
branch-and-bound search tries to better it: it follows several fillings for each longest
piece, often or rarely repeated, leaves out those that a longer piece in place of a
shorter one would dominate, and prunes where the waste so far rules out a shorter plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table, saved

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Fillings tried for one bin before the best so far is taken.
SEARCH_STEPS = 2000
#: Fillings followed for each longest piece, and steps of the whole search for a shorter plan.
BRANCHES, PLAN_STEPS = 6, 2_000_000
#: Words whose ids a Python worker remembers; beyond that it starts afresh.
KNOWN_WORDS = 1_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Token ids (little-endian 32-bit) of pieces of text between blanks, encoded at first sight.

    The tokenizer drops white space and never joins text across it, so a text's ids are
    those of its pieces in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".,?" and word[-2:-1].isalpha():  # the tokenizer splits punctuation from letters
            return self[word[:-1]] + self[word[-1]]
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self[""] = b""
        lower = text.lower() if text.isascii() else text
        if not any(token in lower for token in self.special):  # in lower case a plain word could become one
            text = lower
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table for all tasks that a Python worker runs."""
    return WordIds(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, each numbered among the task's pieces of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        seen, task = [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = words.of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            row, *rest = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.record_batch([batch["doc_id"].take(pa.array(row)), *map(pa.array, rest)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def best_filling(room: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """Lengths, longest first, that leave the least of ``room``; ``lengths`` is ascending, ``counts`` says how many of each."""
    best: list[int] = []
    left, used = room, {}
    while at := bisect_right(lengths, left):  # best fit: the longest that fits, again and again
        while at and used.get(lengths[at - 1], 0) >= counts[lengths[at - 1]]:
            at -= 1
        if not at:
            break
        best.append(lengths[at - 1])
        used[lengths[at - 1]] = used.get(lengths[at - 1], 0) + 1
        left -= lengths[at - 1]
    if not left:
        return best
    total_below = np.concatenate([[0], np.cumsum([n * counts[n] for n in lengths])])
    least, steps = left, 0
    stack = [(room, bisect_right(lengths, room), ())]
    while stack and least and steps < SEARCH_STEPS:
        left, at, chosen = stack.pop()
        steps += 1
        if left < least:
            least, best = left, list(chosen)
        # The next piece is no longer than the last, so all that could still be added is what lies below.
        if at and left - total_below[at] < least:
            length = lengths[at - 1]
            stack.append((left, at - 1, chosen))
            if chosen.count(length) < counts[length]:
                after = left - length
                stack.append((after, min(at, bisect_right(lengths, after)), (*chosen, length)))
    return best


def undominated_fillings(room: int, lengths: list[int], counts: dict[int, int]) -> tuple[list[list[int]], int]:
    """Fillings in which no longer piece could take a shorter one's place, least waste first, and the steps taken."""
    found, steps = [], 0
    total_below = [0, *accumulate(n * counts[n] for n in lengths)]
    stack = [(room, bisect_right(lengths, room), ())]
    while stack and steps < SEARCH_STEPS // 10:
        left, at, chosen = stack.pop()
        steps += 1
        if not at:
            # For each piece, and for none: the longest left over that would fit in its place.
            for length in {0, *chosen}:
                other = bisect_right(lengths, length + left) - 1
                while other >= 0 and lengths[other] > length and chosen.count(lengths[other]) >= counts[lengths[other]]:
                    other -= 1
                if other >= 0 and lengths[other] > length:
                    break
            else:
                found.append((left, len(chosen), list(chosen)))
            continue
        length = lengths[at - 1]
        spare = chosen.count(length) < counts[length]
        # Without this piece, the shorter ones must leave too little room for it.
        if not spare or left - total_below[at - 1] < length:
            stack.append((left, at - 1, chosen))
        if spare:
            after = left - length
            stack.append((after, min(at, bisect_right(lengths, after)), (*chosen, length)))
    return [filling for _, _, filling in sorted(found)[:BRANCHES]], steps


Plan = list[tuple[list[int], int]]


def repeats(filling: list[int], counts: dict[int, int]) -> int:
    return min(counts[n] // filling.count(n) for n in set(filling))


def without(counts: dict[int, int], filling: list[int], times: int) -> dict[int, int]:
    rest = dict(counts)
    for length in filling:
        rest[length] -= times
        if not rest[length]:
            del rest[length]
    return rest


def first_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Fillings and how often each repeats, always the one with the least waste."""
    counts, lengths, plan = dict(counts), sorted(counts), []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        filling = [longest, *best_filling(capacity - longest, lengths if counts[longest] else lengths[:-1], counts)]
        counts[longest] += 1
        times = repeats(filling, counts)
        for length in filling:
            counts[length] -= times
        plan.append((filling, times))
        lengths = [n for n in lengths if counts[n]]
    return plan


def shortest_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The first plan, or the shortest that the search finds within its steps.

    The search goes by discrepancies: first plans that leave the most promising branch
    once, then twice, and so on.
    """
    total = sum(n * k for n, k in counts.items())
    best = first_plan(counts, capacity)
    least, bound = sum(times for _, times in best), -(-total // capacity)
    steps, allowed, cut = 0, 0, True
    while cut and least > bound and steps < PLAN_STEPS:
        allowed, cut = allowed + 1, False
        stack, seen = [(counts, 0, total, (), allowed)], {}
        while stack and least > bound and steps < PLAN_STEPS:
            left, used, tokens, chosen, spare = stack.pop()
            steps += len(left)
            # Even without further waste, the rest needs this many.
            if used - (-tokens // capacity) >= least:
                continue
            if not left:
                least, best = used, []
                while chosen:
                    chosen, *step = chosen
                    best.append(tuple(step))
                best.reverse()
                continue
            state = frozenset(left.items())
            if state in seen and seen[state][0] <= used and seen[state][1] >= spare:
                continue
            seen[state] = (used, spare)
            lengths = sorted(left)
            longest = lengths[-1]
            others = without(left, [longest], 1)
            fillings, taken = undominated_fillings(capacity - longest, lengths if longest in others else lengths[:-1], others)
            steps += taken
            fillings = [[longest, *f] for f in fillings] or [[longest, *best_filling(capacity - longest, sorted(others), others)]]
            options = [(filling, repeats(filling, left)) for filling in fillings]
            # Halves of the repeats make up any number of them.
            options += [(f, times >> k) for k in range(1, max(t for _, t in options).bit_length()) for f, times in options if times >> k]
            cut |= not spare and len(options) > 1
            for filling, times in options if spare else options[:1]:
                after = without(left, filling, times)
                worse = filling is not options[0][0] or times != options[0][1]
                stack.append((after, used + times, tokens - times * sum(filling), (chosen, filling, times), spare - worse))
    return best


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for all pieces: length, first piece, pieces in all, pieces a sequence, first sequence, offset.

    Pieces of a length are numbered from 0.  A slot takes a run of them and deals it
    out over consecutive sequences.
    """
    given, slots, sequence = dict.fromkeys(histogram, 0), [], 0
    for filling, repeat in shortest_plan(histogram, capacity):
        offset = 0
        for length in dict.fromkeys(filling):
            k = filling.count(length)
            slots.append((length, given[length], repeat * k, k, sequence, offset))
            given[length] += repeat * k
            offset += length * k
        sequence += repeat
    return slots


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of each document with its sequence and place there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every row is
    packed, repeated rows and null ids too; a null or empty text is its end token
    alone.  Texts over ``capacity`` tokens are cut into full pieces and a rest.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer, capacity, end_id))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = saved(by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(plan_sequences(histogram, capacity)), np.int64).reshape(-1, 6)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        # Slots are sorted by length and first piece: the last one not beyond the piece holds it.
        order = slots[:, 0] << 48 | slots[:, 1]
        slot = slots[np.searchsorted(order, length.to_numpy() << 48 | nth.to_numpy(), side="right") - 1]
        sequence, copy = np.divmod(nth.to_numpy() - slot[:, 1], slot[:, 3])
        return pd.DataFrame({"sequence_id": slot[:, 4] + sequence, "offset": slot[:, 5] + copy * slot[:, 0]})

    placed = pieces.join(by_task.drop("n"), ["length", "task"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"), default_tokenizer())
