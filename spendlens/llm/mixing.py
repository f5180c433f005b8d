"""Mixing sources to target weights: how much of each domain, language and source to train on.

A token budget flows down the tree of domains, their languages and their sources.  At
each node it is shared out in proportion to the children's weights.  A child that cannot
fill its share, even when read ``max_epochs`` times, gives the rest to its siblings;
only when a whole branch is short does the shortage reach the branch's own siblings.
Each source then contributes whole epochs and, for what is left, the first documents of
one more epoch in an order seeded by epoch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table, saved, stored

LEVELS = ("domain", "lang", "source")
#: Documents with table rows train layout; all others are prose.
DOMAIN = "CASE WHEN contains(text, ' | ') THEN 'tables' ELSE 'prose' END"
DOMAIN_WEIGHTS = {"prose": 0.9, "tables": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
MAX_EPOCHS = 4
#: Parts of an epoch; only the part where a source's budget ends is put in order.
PARTS = 4096


def share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``given``: each child's part of its parent's ``budget``, at most its ``capacity``.

    Children are filled in order of capacity over weight.  One is full when the budget
    left, dealt by weight to it and all after it, covers its capacity.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "child")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy(*parent).orderBy(F.desc(F.col("capacity") / F.col("weight")), F.desc("child")).rowsBetween(Window.unboundedPreceding, 0)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    # The first child that is not full sets the tokens per weight for all later ones; theirs come out lower.
    full = F.col("capacity") <= F.col("level") * F.col("weight")
    common = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy(*parent))
    dealt = children.withColumn("level", level).withColumn("common", common)
    return dealt.withColumn("given", F.when(full, F.col("capacity")).otherwise(F.col("common") * F.col("weight"))).drop("level", "common")


def _weight(column: str, weights: Mapping[str, float] | None) -> Column:
    """The weight of a value; values without one have the least weight above 0, and all weigh 1 without any."""
    if not weights:
        return F.lit(1.0)
    pairs = F.create_map(*(F.lit(x) for value, weight in weights.items() for x in (value, float(weight))))
    return F.coalesce(F.try_element_at(pairs, F.col(column)), F.lit(float(min((w for w in weights.values() if w > 0), default=1))))


def source_budgets(sizes: DataFrame, budget: float | None, max_epochs: int, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Token budget of every source from its ``tokens``; ``budget`` defaults to all tokens there are.

    A weight of 0 leaves a value out: its sources get no budget, and their tokens don't count.
    """
    for level, given in weights.items():
        if given and min(given.values()) <= 0:
            sizes = sizes.filter(_weight(level, given) > 0)
    capacity = sizes.select(*LEVELS, (F.col("tokens") * float(max_epochs)).alias("capacity"), "tokens")
    total = F.sum("tokens") if budget is None else F.lit(float(budget))
    # One row: the root of the tree.
    given = capacity.agg(F.least(total.cast("double"), F.coalesce(F.sum("capacity"), F.lit(0.0))).alias("given")).withColumn("root", F.lit(0))
    for depth, level in enumerate(LEVELS):
        above = ["root", *LEVELS[:depth]]
        children = capacity.withColumn("root", F.lit(0)).groupBy(*above, level).agg(F.sum("capacity").alias("capacity"))
        children = children.filter("capacity > 0").withColumn("weight", _weight(level, weights.get(level))).withColumn("child", F.col(level))
        children = children.join(given.withColumnRenamed("given", "budget"), above)
        given = share_out(children, above).select(*above, level, "given")
    return given.drop("root")


def mix(
    docs: DataFrame,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    domain: str = DOMAIN,
    seed: int = 7,
) -> DataFrame:
    """The rows of ``docs`` to train on, once per epoch they take part in.

    Adds ``mix_epoch`` (from 0) and ``mix_tokens`` to the columns of ``docs``, which needs
    ``doc_id``, ``text``, ``lang`` and ``source``; ``domain`` is an SQL expression.  Tokens are words between blanks.  Null
    languages and sources are sources of their own.  Null and empty texts have no tokens
    and join the first epoch, so they cost nothing.  Rows with equal ids keep together.
    Texts of a value that weighs 0 are left out, unless they have no tokens.
    A source's last epoch ends before the document that would exceed its budget, except
    that a source with any budget keeps its first document.
    """
    weights = {"domain": DOMAIN_WEIGHTS, "lang": LANGUAGE_WEIGHTS} if weights is None else weights
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")
    leaf = [F.coalesce(F.expr(domain), F.lit("")), F.coalesce(F.col("lang"), F.lit("")), F.coalesce(F.col("source"), F.lit(""))]
    leaf = F.struct(*(c.alias(name) for c, name in zip(leaf, LEVELS, strict=True)))
    narrow = saved(docs.select(leaf.alias("leaf"), F.col("doc_id").alias("id"), tokens.alias("tokens")).select("leaf.*", "id", "tokens"))
    sizes = narrow.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    plan = source_budgets(sizes, budget, max_epochs, weights).join(sizes, list(LEVELS))
    epochs = F.floor(F.col("given") / F.col("tokens") + 1e-9)
    plan = saved(plan.withColumn("epochs", epochs).withColumn("rest", F.col("given") - F.col("epochs") * F.col("tokens")))

    def place(column: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("epochs"), F.col(column))

    # Sum tokens by part of the order first, so that no task ever orders a whole source.
    part = F.shiftrightunsigned(place("id"), 52)
    placed = narrow.join(plan.select(*LEVELS, "epochs", "rest"), list(LEVELS)).withColumn("part", part)
    parts = placed.groupBy(*LEVELS, "rest", "part").agg(F.sum("tokens").alias("n"))
    parts = parts.withColumn("upto", F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("part")))
    last = parts.filter("upto > rest").groupBy(*LEVELS).agg(F.min_by(F.struct("part", (F.col("upto") - F.col("n")).alias("before")), "part").alias("last"))
    last = saved(last.select(*LEVELS, "last.part", "last.before"))
    order = F.struct(place("id").alias("place"), F.col("id"))
    inside = placed.join(last, [*LEVELS, "part"]).withColumn("order", order)
    # Rows with equal ids stand at one place and are summed together.
    inside = inside.groupBy(*LEVELS, "rest", "before", "epochs", "order").agg(F.sum("tokens").alias("tokens"))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("order"))
    inside = inside.withColumn("upto", upto)
    cut = inside.filter((F.col("upto") > F.col("rest")) & ~((F.col("upto") == F.col("tokens")) & (F.col("epochs") == 0)))
    cut = cut.groupBy(*LEVELS).agg(F.min("order.place").alias("cut"))
    final = plan.select(*LEVELS, "epochs").join(last.select(*LEVELS, "part"), list(LEVELS), "left").join(cut, list(LEVELS), "left")
    final = final.select(F.struct(*LEVELS).alias("mix_leaf"), F.struct("epochs", "part", "cut").alias("mix_plan"))
    # One row per source.  As a table its size is known, so texts need no shuffle while it is small.
    final = stored(final)

    # The row stays in a struct of its own, so its columns can't clash with those added here.
    every = docs.select(F.struct("*").alias("doc"), leaf.alias("mix_leaf"), tokens.alias("mix_tokens")).join(final, "mix_leaf", "left")
    mine = F.xxhash64(F.lit(seed), F.col("mix_plan.epochs"), F.col("doc.doc_id"))
    own_part = F.shiftrightunsigned(mine, 52)
    more = (
        F.when(F.col("mix_plan").isNull(), False)
        .when(F.col("mix_plan.part").isNull(), F.lit(False))
        .when(own_part != F.col("mix_plan.part"), own_part < F.col("mix_plan.part"))
        .otherwise(F.col("mix_plan.cut").isNull() | (mine < F.col("mix_plan.cut")))
    )
    copies = F.when(F.col("mix_tokens") == 0, F.lit(1)).otherwise(F.coalesce(F.col("mix_plan.epochs"), F.lit(0)) + more.cast("long"))
    every = every.withColumn("mix_copies", copies.cast("int")).filter("mix_copies > 0")
    every = every.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("mix_copies") - 1)))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("mix_epoch", "mix_tokens")]
    return every.select(*kept, "mix_epoch", "mix_tokens")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to train on, and how often, to meet the target weights."""
    mixed = mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", F.expr(DOMAIN).alias("domain"), "lang", "source", F.col("mix_epoch").alias("epoch"), F.col("mix_tokens").alias("tokens"))
