"""Connected components of a link table, by repeated joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.config import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it can reach: columns `id` and `component`.

    `links` has two columns `a` and `b` of one orderable type; repeated links and self-links are harmless, and a link
    with a null end is no link. Each round points every id at its smallest known neighbour, first upwards and then
    downwards, until all links are stars around the smallest id; that takes a logarithmic number of rounds in
    practice. Each round is written to the checkpoint folder, so lost executors cost one round at most.
    """
    pairs = _oriented(links.select("a", "b")).transform(checkpointed)
    seen = None
    while (state := _digest(pairs)) != seen:
        seen = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        upward = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upward = _oriented(upward)
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = _oriented(downward.unionByName(lowest.withColumnRenamed("low", "b"))).transform(checkpointed)
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _oriented(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _digest(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    return tuple(row.first())
