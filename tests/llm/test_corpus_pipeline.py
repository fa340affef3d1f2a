import os

import corpus_pipeline


def test_stages_over_odd_rows(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    odd = docs.limit(8).selectExpr(
        "if(doc_id % 2 = 0, null, doc_id) doc_id", "if(doc_id % 3 = 0, null, '') text", "cast(null as string) lang",
        "cast(null as string) source", "cast(null as bigint) n_chars").select(
        *[f"{c}" for c in docs.columns])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.unionByName(odd), sf_small)
        assert kept.columns == docs.columns and kept.count() > 0
        assert stage(spark, docs.limit(0), sf_small).count() == 0


def test_pipeline(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    given = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    assert 0 < result.select("doc_id").distinct().count() < given.count()
    assert result.filter("text is null or epoch < 1").count() == 0
