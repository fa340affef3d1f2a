"""Access to the landed Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "click_events", "click_messages", "return_changes", "order_returns",
    "stored_sessions", "stored_orders", "legacy_sessions", "legacy_orders",
)

def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table as a stream of its files, oldest first."""
    # a stream reads folders; the pattern also finds a table that is a single file
    return spark.readStream.schema(read_table(spark, folder, name).schema).parquet(table_path(folder, name) + "*")
