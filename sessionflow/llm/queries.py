"""The corpus operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame.

The folder holds `documents`, `benchmark`, `embeddings`, `labels` and `conversations` as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    collocations,
    decontamination,
    language_id,
    line_templates,
    minhash,
    mixing,
    quality,
    simhash,
    vector_search,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside any benchmark phrase, and a digest of the items found."""
    found = decontamination.find_leaks(table(spark, folder, "documents").select("doc_id", "text"),
                                       table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort("leaks.items"), ",")
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hex and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources by weight takes."""
    plan = mixing.mix_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "epochs", "part")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose vec_id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predict_languages(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct 4-word shingles, the smallest doc_id it reaches by links, and whether it is that one."""
    found = minhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 2000 phrases of 2 to 5 words that keep together most, of those with 100 occurrences or more."""
    return collocations.collocations(table(spark, folder, "documents"))
