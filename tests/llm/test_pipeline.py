"""The corpus pipeline from documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_hand_on_whole_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        if name != "mixing":
            assert 0.5 * left < docs.count() < left
            left = docs.count()
    packed = corpus_pipeline.run(spark, tables)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {
        r[0] for r in docs.select("doc_id").distinct().collect()}
