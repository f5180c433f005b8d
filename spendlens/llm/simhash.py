"""Near-duplicate groups by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  When two
fingerprints differ in at most three bits, at least two segments differ in at most
one bit each.  The perfect binary Golay code (23 bits, 12 of them data) turns such a
segment into codewords: a word and any word one bit away share the codeword nearest
to the second, because it lies at most four bits from the first.  Each fingerprint
is filed under its nearest codewords, one per pair of segments, and looked up under
all codewords within four bits (one or six per segment).  Joining the two sides on
these 24-bit keys therefore misses no pair; the bit distance is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import connected_components, read_table, saved

HASH_SEED = 42
#: Start and width of each fingerprint segment, from the lowest bit.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101
#: The keys find every pair up to this distance.
LARGEST_DISTANCE = 3
_SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(shingle_words, len(words))
    count = len(words) - size + 1 if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        part = words[start : min(start + _SHINGLES_AT_ONCE, count) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


@lru_cache(maxsize=1)
def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the bit errors of weight four or less (padded with -1)."""
    remainder = np.zeros(4096, np.int64)
    for data in range(4096):
        value = data << 11
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GENERATOR << (bit - 11)
        remainder[data] = value
    errors = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            left = remainder[error >> 11] ^ (error & 2047)
            errors[left, used[left]] = error
            used[left] += 1
    return remainder, errors


def segment_codes(words: np.ndarray) -> np.ndarray:
    """Data bits of the codewords within four bits of each 23-bit word, the nearest first, padded with -1."""
    remainder, errors = _code_tables()
    near = errors[remainder[words >> 11] ^ (words & 2047)]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def code_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the fingerprints: key, position of its fingerprint, and whether it is a filing key."""
    unsigned = prints.astype(np.int64).view(np.uint64)
    codes = [segment_codes((unsigned >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64)) for at, bits in SEGMENTS]
    keys, rows, filed = [], [], []
    for pair, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for i in range(6):
            for j in range(6):
                row = np.flatnonzero((codes[a][:, i] >= 0) & (codes[b][:, j] >= 0))
                key = pair << 24 | codes[a][row, i] << 12 | codes[b][row, j]
                for kind in (False, True) if i == j == 0 else (False,):
                    keys.append(key)
                    rows.append(row)
                    filed.append(np.full(len(row), kind))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(filed)


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            prints = batch["fingerprint"].slice(start, 2000).to_numpy(zero_copy_only=False)
            keys, rows, filed = code_keys(prints)
            yield pa.record_batch([pa.array(keys), pa.array(prints[rows]), pa.array(filed)], ["key", "fingerprint", "filed"])


def near_fingerprints(prints: DataFrame, max_distance: int = LARGEST_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of the given distinct fingerprints that differ in at most ``max_distance`` bits."""
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {LARGEST_DISTANCE}")
    keys = prints.select("fingerprint").mapInArrow(_key_batches, "key long, fingerprint long, filed boolean")
    asked = keys.filter("not filed").select("key", F.col("fingerprint").alias("a"))
    filed = keys.filter("filed").select("key", F.col("fingerprint").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return asked.join(filed, "key").filter(close).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = LARGEST_DISTANCE) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` and its group's smallest id as ``component_id``.

    Two rows belong together when a chain of fingerprints, each at most
    ``max_distance`` bits from the next, joins them.  Texts are lower-cased (A-Z)
    and split at white space.  A null text counts as empty, and texts without words
    share fingerprint 0.  Repeated rows stay.  A null id is kept and never names a
    group unless all ids of the group are null.  Other columns are ignored.
    """
    found = saved(fingerprints(docs, shingle_words))
    # Equal fingerprints become one node, so copies of a text never meet pair by pair.
    nodes = saved(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(near_fingerprints(nodes, max_distance))
    members = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = members.join(named, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints as 16 hexadecimal digits."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
