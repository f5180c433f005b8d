"""Exact copies of texts, found by comparing recipes of content-defined chunks.

A text is cut into segments that end at a full stop or line feed, and a segment whose
hash falls into a sixteenth of all values ends a chunk.  So the chunks of a passage are
the same wherever it stands.  Each chunk is named by a digest.  Every distinct chunk
moves once, to prove that no two chunks share a name; from then on a text is its recipe,
the ordered names of its chunks, and equal recipes mean equal texts.  A long document
therefore never moves as a whole.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table, stored

SEGMENT = r"[^.\n]{0,255}+[.\n]|[^.\n]{1,256}+"
#: One segment in this many ends a chunk.
SEGMENTS_PER_CHUNK = 16
#: A chunk also ends after each such stretch, so that a text repeating one sentence is cut too.
LONGEST_STRETCH = 1024


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, although ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; ``lower`` does it faster where there are no other letters."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def text_chunks(text: Column) -> Column:
    """The chunks of a text in order; joined, they give the text with A-Z in lower case."""

    def from_segments(segments: Column) -> Column:
        count = F.size(segments)
        ends_chunk = F.transform(
            segments,
            lambda s, i: F.when(
                (F.pmod(F.xxhash64(s), F.lit(SEGMENTS_PER_CHUNK)) == 0)
                | ((i + 1) % LONGEST_STRETCH == 0)
                | (i + 1 == count),
                i + 1,
            ),
        )
        return _bound(
            F.array_compact(ends_chunk),
            lambda ends: F.transform(
                ends,
                lambda end, i: _bound(
                    F.when(i == 0, 0).otherwise(F.get(ends, i - 1)),
                    lambda start: F.array_join(F.slice(segments, start + 1, end - start), ""),
                ),
            ),
        )

    segments = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SEGMENT), F.lit(0))
    return _bound(F.transform(segments, lower_ascii), from_segments)


def chunk_name(chunk: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def names_clash(texts: DataFrame, salt: int, name=chunk_name) -> bool:
    """Whether two different ones of all ``chunks`` have one name."""
    distinct = texts.select(F.explode("chunks").alias("chunk")).select(name(F.col("chunk"), salt).alias("name"), "chunk").distinct()
    return not distinct.groupBy("name").count().filter("count > 1").isEmpty()


def exact_copies(docs: DataFrame, name=chunk_name) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as
    empty.  Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the lower-cased text.  Exactly one row of a group is
    kept, also when rows repeat or share an id.  A null id stays only if its group has no
    other.  Other columns are ignored.  ``name`` gives a chunk's name for a salt; the
    salt changes until all names are proved distinct.
    """
    texts = docs.select("doc_id", text_chunks(F.col("text")).alias("chunks"))
    salt = 0
    while names_clash(texts, salt, name):
        salt += 1
    recipes = stored(
        texts.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.transform("chunks", lambda c: name(c, salt)).alias("recipe"),
            F.sha2(F.array_join("chunks", ""), 256).alias("text_sha256"),
        )
    )
    # Stored, so that adaptive execution can split the join at a text with very many copies.
    groups = stored(
        recipes.groupBy("recipe").agg(
            F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")
        )
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table."""
    return exact_copies(read_table(spark, root, "documents"))
