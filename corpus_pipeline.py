"""Prepare a training corpus from the table `documents` in five stages.

Bad texts go first, then boilerplate lines, near-duplicates and benchmark passages; what is left is mixed by source.
Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import work_dir
from sessionflow.llm import decontamination, line_templates, mixing, quality, simhash
from sessionflow.llm.queries import table


def with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date after a change of the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality model rejects."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across documents, and leave out documents of which nothing else remains."""
    found = line_templates.drop_recurring_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    return with_length(found.filter(~F.coalesce(emptied, F.lit(False))).select(*docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out every passage that a benchmark item shares."""
    return with_length(decontamination.remove_leaks(docs, table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source up to its share, repeating small ones; `epoch` counts a document's repeats."""
    return with_length(mixing.mixed_documents(docs))


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole table; each result is written to the shared working folder and read again."""
    docs = table(spark, folder, "documents")
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage_{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
