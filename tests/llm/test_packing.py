"""Packing: every token has its own place, and few sequences are used."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm.packing import best_filling, default_tokenizer, pack, plan_sequences

TEXTS = [None, "", "Hello, World! it's 12 o'clock", "ÉTÉ Straße\tNBSP x <|endoftext|> y", "word " * 700, "H̱ a\nb  c", "same", "same", "no <|ENDOFTEXT|> here"]


def test_pieces_round_trip(spark):
    tokenizer, capacity = Tokenizer.from_file(default_tokenizer()), 64
    docs = spark.createDataFrame(
        [(i, t, 5) for i, t in enumerate(TEXTS)] + [(None, "no id", 5), (3, "repeated id", 5)], "doc_id long, text string, length int"
    )
    rows = pack(docs, default_tokenizer(), capacity).collect()
    for i, text in enumerate(TEXTS):
        if i == 3:
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"]) for r in own] == [
            (k, at, min(capacity, len(ids) - at)) for k, at in enumerate(range(0, len(ids), capacity))
        ]
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[at : at + capacity].tobytes()) for at in range(0, len(ids), capacity)]
    assert sum(r["doc_id"] is None for r in rows) == 1
    assert sum(r["doc_id"] == 3 for r in rows) == 2
    check_gapless([(r["sequence_id"], r["offset"], r["length"]) for r in rows], capacity)


def check_gapless(places, capacity):
    end = {}
    for sequence, offset, length in sorted(places):
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= capacity
    return len(end)


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_close_to_the_lower_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(4096, rng.lognormal(6, 1.2, 5000).astype(int) + 1)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    places, used = [], dict.fromkeys(histogram, 0)
    for length, first, count, each, sequence, offset in plan_sequences(histogram, 4096):
        assert first == used[length]
        used[length] += count
        places += [(sequence + i // each, offset + i % each * length, length) for i in range(count)]
    assert used == histogram
    assert check_gapless(places, 4096) <= -(-lengths.sum() // 4096) + 1


def test_frequent_lengths_share_sequences_well():
    """1408 + 1408 + 640 + 640 and 1536 + 1536 + 960; the least waste first would take 1536 + 4 * 640."""
    histogram = {640: 2000, 960: 1000, 1408: 2000, 1536: 2000}
    slots = plan_sequences(histogram, 4096)
    places = [(sequence + i // each, offset + i % each * length, length) for length, _, count, each, sequence, offset in slots for i in range(count)]
    assert len(places) == sum(histogram.values()) and check_gapless(places, 4096) == 2000


def test_filling_leaves_least_room():
    assert sorted(best_filling(10, [3, 5, 6, 7], {3: 1, 5: 2, 6: 1, 7: 1})) in ([3, 7], [5, 5])
    assert best_filling(10, [4, 6, 9], {4: 1, 6: 1, 9: 1}) == [6, 4]  # best fit alone would take 9
    assert best_filling(2, [3], {3: 4}) == []


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
