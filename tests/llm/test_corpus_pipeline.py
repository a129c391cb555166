"""The stages of the corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_drops_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        assert docs.dtypes == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == before
