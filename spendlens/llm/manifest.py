"""Merkle manifest of a dataset: one digest for all rows, and a witness for each of them.

Every document becomes a leaf.  The leaves of a language, ascending by id, form a tree of
node pairs, and the languages' roots form another one.  A witness lists what stands before and
after a node in each parent on its way to the root; with it a single document can be
checked against the root without reading any other.

Leaves are appended in order.  Complete subtrees stay open until their right-hand sibling is
complete; then both are joined, and the witness of each of their leaves grows by the
other's digest.  Aligned blocks of leaves do this in parallel.  Their roots are
appended the same way, block by block, so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.llm.shared import saved, stored

#: Height of the subtree that one task builds: 4096 leaves.
BLOCK_HEIGHT = 12
WITNESS = "array<struct<before: string, after: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_leaf(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length; ``changed`` gives other values for some."""
    parts = []
    for field in FIELDS:
        value = changed.get(field, F.col(field)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def append_all(nodes: list[str], height: int | None) -> tuple[str, list[list[dict]]]:
    """Root and witnesses of nodes appended one by one, as a tree of ``height`` or as low as possible."""
    open_trees: list[tuple[int, str, list[list[dict]]]] = []

    def close_pairs() -> None:
        while len(open_trees) > 1 and open_trees[-2][0] == open_trees[-1][0]:
            (level, left, lefts), (_, right, rights) = open_trees[-2:]
            for witness in lefts:
                witness.append({"before": "", "after": right})
            for witness in rights:
                witness.append({"before": left, "after": ""})
            open_trees[-2:] = [(level + 1, digest(left + right), lefts + rights)]

    for node in nodes:
        open_trees.append((0, node, [[]]))
        close_pairs()
    # What stays open has no sibling up to the level of the tree before it.
    while len(open_trees) > 1 or (height is not None and open_trees[0][0] < height):
        level, root, witnesses = open_trees.pop()
        for witness in witnesses:
            witness.append({"before": "", "after": ""})
        open_trees.append((level + 1, digest(root), witnesses))
        close_pairs()
    return open_trees[0][1], open_trees[0][2]


def _with_block_tree(block: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("position")
    several = block["size"][0].as_py() > 1 << height
    root, witnesses = append_all(block["node"].to_pylist(), height if several else None)
    steps = pa.array(witnesses, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    return block.append_column("witness", steps).append_column("root", pa.array([root] * len(block), pa.string()))


def tree_witnesses(nodes: DataFrame, height: int = BLOCK_HEIGHT) -> DataFrame:
    """``nodes`` with the ``witness`` of every node and the ``root`` of its tree.

    ``nodes`` has non-null ``tree``, ``position`` (0, 1, ... in each tree), ``size`` (the tree's
    number of nodes) and ``node`` (its digest); other columns stay.
    """

    def run(rows: pa.Table) -> pa.Table:
        return _with_block_tree(rows, height)

    block = F.shiftright("position", height).alias("block")
    schema = StructType.fromDDL(f"witness {WITNESS}, root string")
    blocks = stored(
        nodes.groupBy("tree", block).applyInArrow(run, StructType([*nodes.schema.fields, *schema.fields]))
    )
    if blocks.filter(F.col("size") > 1 << height).isEmpty():
        return blocks
    # The first node of each block hands the block's root on as a node of the next tree.
    firsts = blocks.filter(F.col("position") % (1 << height) == 0).select(
        "tree",
        block.alias("position"),
        F.shiftright(F.col("size") + (1 << height) - 1, height).alias("size"),
        F.col("root").alias("node"),
    )
    above = tree_witnesses(firsts, height).select(
        "tree", F.col("position").alias("block"), F.col("witness").alias("above"), F.col("root").alias("top")
    )
    joined = blocks.withColumn("block", block).join(above, ["tree", "block"])
    return joined.select(*nodes.columns, F.concat("witness", "above").alias("witness"), F.col("top").alias("root"))


def with_positions(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` by ``order``, and the tree's ``size``."""
    numbered = saved(
        rows.repartitionByRange(tree, *order)
        .sortWithinPartitions(tree, *order)
        .withColumn("number", F.monotonically_increasing_id())
    )
    # A task's rows of one tree are consecutive, so counts per task give every row's place.
    part = F.shiftright("number", 33).alias("part")
    spans = numbered.groupBy(tree, part).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = stored(
        spans.select(
            tree,
            "part",
            (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(whole).alias("size"),
        )
    )
    placed = numbered.withColumn("part", part).join(spans, [tree, "part"])
    return placed.withColumn("position", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def dataset_manifest(docs: DataFrame, keep: dict[str, Column] | None = None, height: int = BLOCK_HEIGHT) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot`` (its language's root), ``root`` and ``witness``.

    ``docs`` has the columns doc_id, source, lang, n_chars and text; any may be null, and
    others are ignored.  A null language has its own tree, before all others.  Rows with one
    id are ordered by their leaves, so equal rows are equal leaves side by side.  An empty
    table gives no rows.  ``keep`` names further columns to compute from each document.
    """
    keep = keep or {}
    leaves = stored(
        docs.select(
            F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
            "doc_id",
            document_leaf().alias("node"),
            F.monotonically_increasing_id().alias("row"),
            *(value.alias(name) for name, value in keep.items()),
        )
    )
    leaves = tree_witnesses(with_positions(leaves, "tree", "doc_id", "node", "row"), height)
    languages = leaves.filter("position = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("node"))
    languages = tree_witnesses(with_positions(languages, "tree", "lang"), height)
    above = languages.select(F.col("lang").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top"))
    return leaves.join(stored(above), "tree").select(
        "doc_id",
        F.col("node").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("witness", "above").alias("witness"),
        *keep,
    )
