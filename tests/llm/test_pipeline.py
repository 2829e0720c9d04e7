"""The corpus pipeline keeps documents' columns and drops junk, copies and near copies."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus import frame, texts
from pyspark.sql import functions as F

from nutriseg.sources.tables import read_table


def test_stages(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.staged(stage(spark, docs, tables_dir), "stage")
        assert kept.schema == docs.schema and 0.8 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert docs.select("text").distinct().count() == docs.count()
    packed = corpus_pipeline.packed_sequences(spark, docs, tables_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_repeated_and_null_ids(spark):
    prose = [t for t in texts() if t and len(t) > 200][-12:]
    near = prose[0] + " end"
    loaded = [(1, prose[0]), (1, prose[0]), (1, prose[1]), (None, prose[1]), (None, prose[2]), (None, prose[2]), (2, near), (0, prose[3]), (5, prose[3])]
    docs = frame(spark, loaded)
    same = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    distinct = corpus_pipeline.distinct_texts(spark, docs, "")
    assert same(distinct) == sorted([(1, prose[0]), (1, prose[1]), (None, prose[2]), (2, near), (0, prose[3])], key=str)
    want = sorted([(1, prose[0]), (1, prose[1]), (None, prose[2]), (0, prose[3])], key=str)
    assert same(corpus_pipeline.dissimilar_texts(spark, docs, "")) == want
    assert same(corpus_pipeline.dissimilar_texts(spark, distinct, "")) == want


def test_clean_documents_without_an_id_stay(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, tables_dir, "documents")
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    for stage in (corpus_pipeline.known_language, corpus_pipeline.good_quality):
        assert stage(spark, unnamed, tables_dir).filter("doc_id is null").count() > 0.35 * docs.count()
