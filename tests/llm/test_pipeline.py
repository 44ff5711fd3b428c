import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == before.columns
        left = docs.count()
        assert left >= 0.8 * before.count(), name
        before = docs
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_made_up_odd_rows_pass_all_stages(spark, data_dir):
    rows = [(None, None, "en", None, None), (1, "", None, "s", 0), (2, None, "en", "s", 0), (3, "a b", "en", "s", 3), (3, "a b", "en", "s", 3)]
    folder = f"{data_dir}/sf0.001"
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{folder}/documents.parquet").schema)
    for empty in (False, True):
        left = docs.limit(0) if empty else docs
        for _, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, folder)
        assert (left.count() == 0) == empty
