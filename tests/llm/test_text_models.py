"""Language and quality models, judged on documents that they don't learn from."""

import os

from pyspark.sql import functions as F

from sessionflow.llm.language_id import predict_languages
from sessionflow.llm.quality import keep_good, score_quality

from .helpers import odd_documents


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_held_out_languages(spark, sf_mid):
    docs = read(spark, sf_mid, "documents")
    found = predict_languages(docs).filter("held_out").join(docs.filter("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_held_out_quality(spark, sf_mid):
    docs, labels = read(spark, sf_mid, "documents"), read(spark, sf_mid, "labels")
    found = score_quality(docs, labels).filter("held_out").join(labels, "doc_id").collect()
    bad, good = ([r.score for r in found if r.quality == q] for q in (0, 1))
    assert sum(b < g for b in bad for g in good) > 0.97 * len(bad) * len(good)
    assert sum(r.predicted == r.quality for r in found) > 0.95 * len(found)


def test_fully_rated_documents_are_ranked_too(spark, sf_mid):
    labels = read(spark, sf_mid, "labels")
    docs = read(spark, sf_mid, "documents").join(labels, "doc_id", "left_semi")
    found = score_quality(docs, labels).join(labels, "doc_id").collect()
    bad, good = ([r.score for r in found if r.quality == q] for q in (0, 1))
    assert sum(b < g for b in bad for g in good) > 0.9 * len(bad) * len(good) > 0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = {r.doc_id: r for r in predict_languages(docs).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[4].lang_pred in ("en", "fr", "es")
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert predict_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()
    labels = spark.createDataFrame([(4, 1, 0), (6, None, None), (9, 0, 1)], "doc_id bigint, quality int, toxic int")
    assert score_quality(docs, labels).count() == docs.count() == score_quality(docs, labels.limit(0)).count()
    assert keep_good(docs, labels.limit(0)).columns == docs.columns
    assert predict_languages(docs.limit(0)).count() == 0 == score_quality(docs.limit(0), labels).count()


def test_rows_that_share_an_id_are_judged_apart(spark, sf_mid):
    docs, labels = read(spark, sf_mid, "documents"), read(spark, sf_mid, "labels")
    ids = {q: docs.join(labels.filter(F.col("quality") == q), "doc_id").agg(F.min("doc_id")).first()[0] for q in (0, 1)}
    bad = docs.filter(F.col("doc_id") == ids[0]).withColumn("doc_id", F.lit(ids[1]).cast("bigint"))
    kept = keep_good(docs.unionByName(bad.select(*docs.columns)), labels).filter(F.col("doc_id") == ids[1]).collect()
    assert [r.text for r in kept] == [docs.filter(F.col("doc_id") == ids[1]).first().text]
