"""The whole pipeline on a sample, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0
    placed = corpus_pipeline.run(spark, folder)
    assert placed.columns == [*columns, "shard", "slot"] and placed.count() == counts[-1]
    assert placed.select("shard", "slot").distinct().count() == counts[-1]


def test_empty_table_stays_empty(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert docs.count() == 0
