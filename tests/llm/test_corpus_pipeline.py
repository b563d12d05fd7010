"""Stages of the corpus pipeline on rows whose ids are null or repeat."""

from __future__ import annotations

import corpus_pipeline
from tickline.llm.tables import staged


def test_rows_are_rejected_one_by_one(spark, tmp_path):
    """Texts, ids and benchmark items are made up."""
    item, other, clean, fine, copied = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    spark.createDataFrame([(1, item), (2, other)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, item), (None, clean), (7, other), (7, fine), (8, copied), (8, copied), (None, copied), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.one_of_near_copies, corpus_pipeline.free_of_benchmarks):
        docs = staged(stage(spark, docs, str(tmp_path)))
    assert sorted((row.text, row.doc_id) for row in docs.collect()) == [(clean, None), (fine, 7), (copied, None)]
