"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns, name
        path_rows = docs.count()
        assert 0 < path_rows <= 3 * rows, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    tokens = corpus_pipeline.tokenize(spark, docs, odd)
    assert tokens.count() == path_rows and tokens.where("n_tokens = 0").count() == 0


def test_near_duplicates_with_missing_and_shared_ids(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[4]), (8, texts[4]),
            (None, texts[4]), (None, texts[5]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    want = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[5])]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "Some text.", None), (2, "Noch ein Text.", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


def test_no_documents(spark, tmp_path, small):
    spark.read.parquet(f"{small}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
