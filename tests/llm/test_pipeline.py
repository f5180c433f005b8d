"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    kind, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    folder = corpus_pipeline.run_folder(spark, "stages")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == kind and left <= ids and len(left) > len(ids) / 3
        ids = left
    packed = corpus_pipeline.pack_sequences(spark, docs, small_root)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == ids
