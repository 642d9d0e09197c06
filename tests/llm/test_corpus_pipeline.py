"""The stages hand over whole documents, and each decision takes effect."""

from pyspark.sql import functions as F

import corpus_pipeline as cp


def test_sample_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    result = cp.run(spark, sf001)
    after = {r.doc_id: r for r in result.collect()}
    assert set(after) < before and len(after) > 0.6 * len(before)
    assert all(r.n_tokens == len(r.token_ids) for r in after.values())


def test_stages_keep_columns_and_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in cp.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
        assert out.dtypes == docs.dtypes, name
        assert out.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_stages_keep_columns_with_any_name(spark, sf001):
    names = ["found", "_found", "removed", "key", "text_hash", "parts", "copy_id", "copy_hash", "component_id", "n"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(40)
    docs = docs.withColumns({name: F.col("doc_id") for name in names}).cache()
    for name, stage in cp.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        assert out.where(" or ".join(f"{n} <> doc_id" for n in names)).isEmpty(), name
