from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_fit_together(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    rows, counts = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, tiny)
        assert rows.dtypes == docs.dtypes, name
        counts.append(rows.count())
    assert docs.count() > counts[0] > counts[1] == counts[2] > 0
    assert rows.where("n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()


def test_stages_take_empty_tables(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny).count() == 0
