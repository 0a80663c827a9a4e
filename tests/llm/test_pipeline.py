"""The corpus pipeline on the small and the odd tables."""

import os

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_its_columns(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
    first, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, path))
        assert docs.columns == first, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > counts[0] // 3
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert tokens.where("exact and n_tokens > 0").count() == counts[4]


def test_empty_table(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
