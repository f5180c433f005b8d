"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random Gaussian direction and cuts the line into
equal slots.  A table files each vector under the slots of several functions.  A
neighbour that just misses the query's bucket lies in one next to it, and how likely
each such bucket holds it follows from the normal distribution.  A query visits buckets
in that order until the chance of having met a neighbour is high enough.  What the tables
turn up is merged and ranked by exact inner products.  Queries whose neighbours turn out to
be farther away than expected search once more, as far as their own distance asks for.  The
few that still found too little are compared with every vector, block by block.

For unit vectors the largest inner product is the smallest distance.  Others get one
more component, which makes all lengths equal without changing inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table, saved

TABLES, FUNCTIONS = 3, 4
#: Slot width, as a share of the vectors' length.
WIDTH = 0.9
#: Chance, for each table, of meeting a neighbour at the expected distance.
CHANCE = 0.62
#: Vectors from which the expected distance of a neighbour is estimated.
SAMPLE = 4_000
#: Vectors, and queries, that are compared at once; fuller buckets are split.
BLOCK = 8_192
NEIGHBOURS = 20


@dataclass(frozen=True)
class Hashes:
    """Random directions and shifts of all tables, the slot width, and the buckets beside a query's."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    longest: float
    distance: float

    @classmethod
    def fit(cls, sample: np.ndarray, total: int, longest: float, k: int, seed: int = 3) -> Hashes:
        """Expect neighbours as far as the sample's vectors have theirs; ``total`` only guards tiny tables."""
        rng = np.random.default_rng(seed)
        lifted = lift(sample, longest)
        asked = sample[: min(len(sample), 200)]
        away = np.sort(np.maximum(0, 2 * longest**2 - 2 * longest * unit(asked) @ sample.T), axis=1)
        # The sample's nth neighbour stands for the table's kth.
        nth = max(1, min(away.shape[1] - 1, math.ceil(k * len(sample) / max(total, 1))))
        distance = float(np.sqrt(np.quantile(away[:, nth], 0.75)))
        return cls(rng.normal(size=(lifted.shape[1], TABLES * FUNCTIONS)), rng.random(TABLES * FUNCTIONS), WIDTH * longest, longest, distance)

    def places(self, lifted: np.ndarray) -> np.ndarray:
        return (lifted @ self.directions / self.width + self.shifts).reshape(len(lifted), TABLES, FUNCTIONS)

    def probes(self, place: np.ndarray, distance: float) -> np.ndarray:
        """For one query and table, the buckets to visit for neighbours at a distance, most promising first."""
        slots = np.floor(place)
        steps = np.arange(-3, 4)
        edge = (slots[:, None] + steps - place[:, None]) * self.width / max(distance, 1e-9)
        normal = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))))
        chance = normal(edge + self.width / max(distance, 1e-9)) - normal(edge)
        joint = chance[0]
        for other in chance[1:]:
            joint = np.multiply.outer(joint, other)
        order = np.argsort(-joint, axis=None, kind="stable")
        last = np.searchsorted(np.cumsum(joint.ravel()[order]), CHANCE) + 1
        return slots.astype(np.int64) + _OFFSETS[order[:last]]


_OFFSETS = np.array(list(product(range(-3, 4), repeat=FUNCTIONS)))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component, so that every vector is as long as the longest."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def bucket_key(table: int, slots: np.ndarray) -> np.ndarray:
    """One number for a table and its slots (within 2^13 of zero each)."""
    key = np.full(len(slots), table, np.int64)
    for column in slots.T:
        key = key << 14 | (column & 0x3FFF)
    return key


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _filed(hashes: Hashes, asking: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A query is written once for each bucket it visits, so few go into one batch.
            step = 32 if asking else 1000
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                vectors = np.array(part["vector"].to_pylist(), np.float64)
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                # A query's length doesn't change who is nearest.
                lifted = lift(unit(vectors) * hashes.longest if asking else vectors, hashes.longest)
                places, keys, rows = hashes.places(lifted), [], []
                for table in range(TABLES):
                    if asking:
                        for row, (place, distance) in enumerate(zip(places[:, table], part["distance"].to_pylist(), strict=True)):
                            keys.append(bucket_key(table, hashes.probes(place, distance)))
                            rows.append(np.full(len(keys[-1]), row))
                    else:
                        keys.append(bucket_key(table, np.floor(places[:, table]).astype(np.int64)))
                        rows.append(np.arange(len(vectors)))
                keys, rows = np.concatenate(keys), pa.array(np.concatenate(rows))
                yield pa.record_batch([pa.array(keys), part["vec_id"].take(rows), packed.take(rows)], ["bucket", "vec_id", "vector"])

    return run


def _compare(k: int):
    def run(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(filed):
            ids, vectors = filed["vec_id"].to_numpy(), _matrix(filed["vector"])
            order = np.argsort(ids, kind="stable")  # so that ties go to smaller ids
            ids, vectors = ids[order], vectors[order]
            queries, query_ids = _matrix(asked["vector"]), asked["vec_id"].to_numpy()
            for start in range(0, len(queries), 256):
                own = query_ids[start : start + 256]
                scores = queries[start : start + 256] @ vectors.T
                scores[own[:, None] == ids] = -np.inf
                # Equal vectors may differ in the last bits here; rounding makes them ties again, kept by smaller id.
                near = np.round(scores / max(np.abs(scores[np.isfinite(scores)]).max(initial=0), 1e-300), 12)
                floor = np.partition(near, -k, axis=1)[:, -k:].min(axis=1, keepdims=True) if len(ids) > k else np.full((len(own), 1), -np.inf)
                above, level = near > floor, near == floor
                kept = above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))
                row, at = np.nonzero(kept & np.isfinite(scores))
                exact = np.einsum("ij,ij->i", queries[start + row], vectors[at])
                found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[at], "score": exact}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, other than itself.

    Both tables have a distinct long ``vec_id`` and ``embedding``, an array of numbers of
    one length; other columns are ignored.  Rows with a null id, and vectors that are null, zero or
    have null or non-finite components, take no part.  Returns query_id, rank (from 1), vec_id
    and score, ties to the smaller id.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter("vec_id is not null")
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return table.filter(~bad & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])

    everything, asked = saved(usable(vectors)), usable(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    total, longest = everything.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = everything.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()
    hashes = Hashes.fit(np.array([r["vector"] for r in sample]), total, longest, k)
    kind = "bucket long, vec_id long, vector binary"
    filed = saved(everything.mapInArrow(_filed(hashes, False), kind))
    asked = saved(asked.withColumn("distance", F.lit(hashes.distance)))

    # A bucket with very many vectors or queries is compared in blocks.
    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    def search(asked: DataFrame) -> DataFrame:
        asked = saved(asked.mapInArrow(_filed(hashes, True), kind))
        sizes = saved(blocks(filed, "filed_blocks").join(blocks(asked, "asked_blocks"), "bucket"))
        own = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
        there = filed.join(sizes, "bucket").withColumn("f", own % F.col("filed_blocks")).withColumn("q", F.explode(F.expr("sequence(0, asked_blocks - 1)")))
        asked = asked.join(sizes, "bucket").withColumn("q", own % F.col("asked_blocks")).withColumn("f", F.explode(F.expr("sequence(0, filed_blocks - 1)")))
        keys = ["bucket", F.col("f").cast("long"), F.col("q").cast("long")]
        there, asked = (t.select(*keys, "vec_id", "vector").groupBy("bucket", "f", "q") for t in (there, asked))
        return asked.cogroup(there).applyInPandas(_compare(k), "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return merged.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    first = saved(ranked(search(asked)))
    last = first.filter(F.col("rank") == min(k, total - 1)).select(F.col("query_id").alias("vec_id"), "score")
    # Who found too few looks as far as unrelated vectors are.
    away = F.sqrt(F.greatest(F.lit(0.0), 2 * longest**2 - 2 * longest * F.col("score") / length))
    again = asked.join(last, "vec_id", "left").withColumn("distance", F.when(F.col("score").isNull(), math.sqrt(2) * longest).otherwise(away))
    again = again.filter(F.col("distance") > hashes.distance * (1 + 1e-6)).select(*asked.columns)
    second = saved(ranked(first.select("query_id", "vec_id", "score").unionByName(search(again))))

    full = second.groupBy("query_id").count().filter(F.col("count") >= min(k, total)).select(F.col("query_id").alias("vec_id"))
    lost = saved(asked.join(full, "vec_id", "left_anti"))
    if lost.isEmpty():
        return second
    # One of the tables holds every vector once.
    once = F.shiftright("bucket", 14 * FUNCTIONS) == 0
    parts = {"f": math.ceil(total / BLOCK), "q": math.ceil(lost.count() / BLOCK)}
    sides = {"q": lost.mapInArrow(_filed(hashes, False), kind).filter(once), "f": filed.filter(once)}
    grouped = []
    for own, other in (("q", "f"), ("f", "q")):
        side = sides[own].withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts[own])))
        side = side.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts[other] - 1).cast("long"))))
        grouped.append(side.select("f", "q", "vec_id", "vector").groupBy("f", "q"))
    compared = grouped[0].cogroup(grouped[1]).applyInPandas(_compare(k), "query_id long, vec_id long, score double")
    found = second.join(lost.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    return found.unionByName(ranked(compared))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth id."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
