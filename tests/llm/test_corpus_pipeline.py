"""The pipeline's stages, each on what the one before it kept."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_hand_on_documents(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    columns, everything = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns
        kept.append({r[0] for r in docs.select("doc_id").collect()})
    toxic, exact, near, mixed = kept
    assert everything > toxic > exact >= near == mixed
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    # Every document is packed as often as mixing repeats it.
    assert pieces.where("start = 0").count() == docs.count()
    assert pieces.agg(F.max("length")).first()[0] <= 1024
