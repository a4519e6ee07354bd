"""Corpus operators and pipeline stages on empty tables and on tables whose extra columns bear the operators' own names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopfloor.llm import embedding_dedup, exact_dedup, packing, pii, simhash

CLASHING = ["digest", "bucket", "bitmap", "may_repeat", "row", "words", "posteriors", "rate", "copies", "fingerprint", "component", "node",
            "part", "before", "tokens", "score", "label", "domain", "embedding", "kept", "spans", "_found", "turn"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Texts made up for the test.
TEXTS = ["the press stopped before noon and the crew waited for parts to arrive", "the press stopped before noon  and the crew waited for parts to arrive",
         None, "", "un texte plus court", "word " * 3000]


def rows(spark, count):
    docs = spark.createDataFrame([(k, t, None, "s", None) for k, t in enumerate(TEXTS[:count])], SCHEMA)
    return docs.withColumns({c: F.lit("x") for c in CLASHING})


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_clashing_columns(spark, data_root, stage):
    data_dir = os.path.join(data_root, "sf0.001")
    for count in (0, len(TEXTS)):
        docs = rows(spark, count)
        got = stage[1](spark, docs, data_dir)
        assert got.columns == docs.columns
        found = got.collect()
        assert bool(found) == bool(count)
        assert all(r[c] == "x" for r in found for c in CLASHING)


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_copies, simhash.simhash_components, pii.personal_data, lambda docs: packing.pack(docs, os.environ["TOKENIZER_DIR"]),
], ids=["exact copies", "near copies", "personal data", "packing"])
def test_operators_on_odd_tables(spark, operator):
    assert operator(rows(spark, 0)).count() == 0
    found = operator(rows(spark, len(TEXTS)))
    assert {r["doc_id"] for r in found.select("doc_id").collect()} == set(range(len(TEXTS)))


def test_vectors_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, node string")
    assert embedding_dedup.near_vectors(empty).count() == 0
