"""Helpers that the corpus operators share: lineage cuts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import ensure_work_root, run_folder


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later reads come from those files, so a lost executor costs no recomputation
    and every reader sees the same rows.
    """
    context = df.sparkSession.sparkContext
    root = ensure_work_root(df.sparkSession)
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, for joins.

    Unlike ``saved``, it forgets how the rows were partitioned, so adaptive execution can
    split a join's hot keys, and its size is known, so a small table can be broadcast.
    """
    path = run_folder(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of comparable, non-null node ids, in either
    direction, repeats allowed.  Returns ``node``, ``root`` for every node that
    occurs in a link.  Alternates two steps until nothing changes: each node hands
    its larger neighbours, then its smaller ones, to its least neighbour.  The
    links stay distributed, and minima are combined before they are shuffled, so a
    node with very many neighbours is no hot spot.
    """
    a, b = links.columns
    edges = saved(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(least, "u")
        edges = saved(
            joined.select("u", F.col("m").alias("v"))
            .unionByName(joined.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
