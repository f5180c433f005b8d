"""From raw documents to packed training sequences.

``run(spark, root)`` reads ``documents`` and ``labels`` below ``root`` and applies the
stages in order.  Each stage's result is written as Parquet to the cluster's shared
folder and read again by the next, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.mixing import mix
from spendlens.llm.packing import default_tokenizer, pack
from spendlens.llm.personal_data import replace_personal_data
from spendlens.llm.shared import read_table
from spendlens.llm.simhash import simhash_groups
from spendlens.llm.toxicity import score_toxicity
from spendlens.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted to the labels, does not reject."""
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), read_table(spark, root, "labels"), keep=["doc"])
    return scored.filter("predicted = 0").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows with equal ids one stays; rows without an id stay.
    """
    first = simhash_groups(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))


def replace_personal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of domains, languages and sources ask for them."""
    return mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all ``documents`` below ``root``."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
