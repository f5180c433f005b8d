"""Document fingerprints by SpotSigs: word chains that follow common words.

Common words sit between the words that carry a text's content, and rarely in menus or
boilerplate.  Each common word anchors one signature: itself and the next content words
up to the next anchor.  Two texts are alike when their sets of signatures overlap.
Sets whose sizes differ too much cannot be alike, so sets are partitioned by size, and a
pair is compared only if its sizes allow the wanted likeness.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table, saved

#: Very common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine im ist mit nicht sich und von zu "
    "au aux avec ce dans des du en est et il la le les ne pas pour que qui sur un une "
    "al como con del el es las lo los no para por se su y"
).split()
#: Content words in a signature, at most.
CHAIN = 3
SIMILARITY = 0.8


def signatures(text: Column) -> Column:
    """The text's distinct signatures as sorted 32-bit hashes.

    Words are runs of letters and digits, without regard to case.  A text with fewer
    than four anchored signatures, such as a list or a language without known anchors,
    is described by its distinct words instead.  An empty text has no signature.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(" "))
    # Mark the last anchor of each run of anchors; what follows a mark is content.
    marked = F.regexp_replace(words, rf"(?: ({'|'.join(ANCHORS)})(?= ))++", "\u0001$1")
    # What stands before the first anchor follows none.
    chains = F.filter(F.split(marked, "\u0001"), lambda c, i: (i > 0) & F.contains(F.rtrim(c), F.lit(" ")))
    anchored = F.array_distinct(F.transform(chains, lambda c: F.substring_index(F.rtrim(c), " ", CHAIN + 1)))
    single = F.array_distinct(F.filter(F.split(words, " "), lambda w: w != ""))
    chosen = F.when(F.size(anchored) >= 4, anchored).otherwise(single)
    return F.array_sort(F.array_distinct(F.transform(chosen, lambda s: F.hash(s))))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without a comparison where the sizes rule out ``least``.

    Two empty sets are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when((small == 0) | (small < least * large), 0.0).otherwise(common / (small + large - common))


def written(found: Column) -> Column:
    """A signature set as text: its size, then each hash as eight hexadecimal digits."""
    digits = F.transform(found, lambda h: F.right(F.concat(F.lit("0000000"), F.lower(F.hex(h.cast("long")))), F.lit(8)))
    return F.concat(F.size(found).cast("string"), F.lit(":"), F.array_join(digits, ""))


def alike_sets(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``signatures`` sets, by ``set_id``, at least ``similarity`` alike, and their ``likeness``.

    Hashes are ranked from rare to common.  Alike sets share one of their rarest hashes,
    so only those few are joined, and only between neighbouring size partitions.
    """
    each = sets.select("set_id", F.size("signatures").alias("n"), F.explode("signatures").alias("h"))
    rank = each.join(each.groupBy("h").agg(F.count("*").alias("uses")), "h")
    rank = rank.withColumn("at", F.row_number().over(Window.partitionBy("set_id").orderBy("uses", "h")))
    rare = rank.filter(F.col("at") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1)
    # Sizes within one partition differ by less than the similarity allows, so partners lie at most one apart.
    partition = F.floor(F.log(F.col("n").cast("double")) / -math.log(similarity) + 1e-9)
    rare = rare.withColumn("sizes", partition)
    left = rare.select("h", F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.explode(F.array(*(F.col("sizes") + d for d in (-1, 0, 1)))).alias("sizes"))
    right = rare.select("h", F.col("set_id").alias("b"), F.col("n").alias("n_b"), "sizes")
    fits = (F.col("a") < F.col("b")) & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
    pairs = left.join(right, ["h", "sizes"]).filter(fits).select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("signatures").alias(f"of_{side}")), side)
    pairs = pairs.withColumn("likeness", likeness(F.col("of_a"), F.col("of_b"), similarity))
    return pairs.filter(F.col("likeness") >= similarity - 1e-9).select("a", "b", "likeness")


def following_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next larger one; the smallest follows the largest.

    Ids are range-partitioned, so each task orders its own range, and only one row per
    range is ordered as a whole.
    """
    ids = docs.select("doc_id").filter("doc_id is not null").distinct()
    ranges = saved(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    firsts = ranges.groupBy("range").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("first")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(order), F.min("first").over(whole)).alias("beyond"))
    inside = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranges.withColumn("inside", inside).join(firsts, "range").select("doc_id", F.coalesce("inside", "beyond").alias("next_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise an edited text, and tell it from an unrelated one.

    The edit replaces the last quarter of a text by the beginning of the next document's.
    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty.  Rows without an
    id are left out, as they have no place in the order; of rows with equal ids the
    longest text counts, then the greatest.  Returns one row per id with both fingerprints
    and the likeness of the first to the edited text's and to the next document's.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text").cast("long")
    # Each text is read for signatures before it is shuffled, and both joins below share that shuffle.
    own = docs.select("doc_id", F.struct(size.alias("n_chars"), "text", signatures(F.col("text")).alias("found")).alias("own"))
    own = own.groupBy("doc_id").agg(F.max("own").alias("own"))
    sizes = saved(docs.select("doc_id", size.alias("n_chars")).groupBy("doc_id").agg(F.floor(F.max("n_chars") / 4).cast("int").alias("replaced")))
    pairs = following_ids(sizes).join(sizes, "doc_id").withColumnRenamed("doc_id", "id")
    nexts = pairs.join(own, pairs["next_id"] == own["doc_id"]).select(
        "id", "replaced", F.substring("own.text", F.lit(1), F.col("replaced")).alias("added"), F.col("own.found").alias("next_found")
    )
    both = own.join(nexts, own["doc_id"] == nexts["id"]).select("doc_id", "own.*", "replaced", "added", "next_found")
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.col("replaced")).cast("int"))
    both = both.withColumn("edited", F.concat(kept, F.col("added")))
    both = both.withColumn("edited_found", signatures(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("found")).alias("fingerprint"),
        written(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return compare_with_edits(read_table(spark, root, "documents"))
