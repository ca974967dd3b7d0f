"""The document pipeline from table to tokens."""

import os

import corpus_pipeline


def test_every_stage_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == before.columns and docs.count() > 0.7 * before.count(), name
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_near_duplicates_without_or_with_repeated_ids(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(4)]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (5, texts[3]), (9, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[0], 7), (texts[1], None), (texts[2], None), (texts[3], 5)]
