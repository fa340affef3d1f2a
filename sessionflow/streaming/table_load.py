"""Running load of the two output topics into day-partitioned tables, however their messages are batched or repeated.

Every micro-batch first adds the messages that were never seen to a table of all messages, then rebuilds the days it
touches from there. A message is known by its ``ingest_offset``. A micro-batch that broke off at any point can simply
run again: messages that were already added are recognised, and its days are rebuilt in any case.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions.time import utc_date
from sessionflow.operators.compaction import compact_attributed_orders, compact_session_deltas
from sessionflow.plans.jobs import ORDERS_ATTRIBUTED, SESSIONS, SESSIONS_RAW
from sessionflow.sources import sinks

ORDERS_RAW = "orders_raw"
LOADS = {SESSIONS: (SESSIONS_RAW, compact_session_deltas), ORDERS_ATTRIBUTED: (ORDERS_RAW, compact_attributed_orders)}
AMOUNT = "decimal(18,4)"
TABLE_COLUMNS = {
    "event_date": "date", "sessionId": "string", "orderId": "string", "productId": "string", "userId": "string",
    "marketingChannel": "string", "campaign": "string", "timestamp": "timestamp", "returnTimestamp": "timestamp",
    "pageViewCount": "bigint", "durationMillis": "bigint", "total": AMOUNT, "shipping": AMOUNT, "weight": "bigint",
    "productName": "string", "productPrice": AMOUNT, "productQuantity": "bigint"}
ORDERS_ONLY = ("orderId", "productId", "returnTimestamp", "total", "shipping", "weight", "productName", "productPrice",
               "productQuantity")


def on_days(days: list[date | None]) -> Column:
    """Rows of the given days; None stands for rows without a time."""
    some = F.col("event_date").isin([d for d in days if d is not None])
    return some | F.col("event_date").isNull() if None in days else some


def merge_messages(batch: DataFrame, out_dir: str, table: str) -> None:
    """Merge one micro-batch of messages into the table `sessions` or `orders_attributed` below ``out_dir``."""
    raw_name, compact = LOADS[table]
    raw_path = os.path.join(out_dir, raw_name)
    given = batch.withColumn("event_date", utc_date(F.col("timestamp"))).dropDuplicates(["ingest_offset"]).persist()
    try:
        days = [r.event_date for r in given.select("event_date").distinct().collect()]
        if not days:
            return
        given.limit(0).write.mode("append").partitionBy("event_date").parquet(raw_path)
        messages = batch.sparkSession.read.schema(given.schema)
        # the few repeated messages are found first, so that a day's messages are never shuffled for this
        known = messages.parquet(raw_path).filter(on_days(days)).join(
            given.select("ingest_offset"), "ingest_offset", "left_semi").select("ingest_offset")
        (given.join(known, "ingest_offset", "left_anti").select(*given.columns)
         .repartitionByRange("event_date", "timestamp").sortWithinPartitions("event_date", "timestamp")
         .write.mode("append").partitionBy("event_date").parquet(raw_path))
        rebuilt = compact(messages.parquet(raw_path).filter(on_days(days)))
        sinks.write_daily_table(rebuilt, os.path.join(out_dir, table), sort_by="sessionId")
    finally:
        given.unpersist()


def start_table_loads(sessions: DataFrame, orders: DataFrame, out_dir: str,
                      every: str | None = None) -> list[StreamingQuery]:
    """Start loading both streams of messages; they resume from their checkpoints below ``out_dir``.

    Without ``every`` (such as '10 minutes') the queries load what there is and end. As each micro-batch rewrites the
    days that it touches, a busy topic is better loaded in few large ones.
    """
    started = []
    for table, stream in ((SESSIONS, sessions), (ORDERS_ATTRIBUTED, orders)):
        def merge(batch: DataFrame, _: int, table: str = table) -> None:
            merge_messages(batch, out_dir, table)
        writer = stream.writeStream.foreachBatch(merge).option(
            "checkpointLocation", os.path.join(out_dir, "_checkpoints", table))
        started.append((writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start())
    return started


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of both tables, with the name of their table; columns that a table lacks are null."""
    def rows(table: str, lacks: tuple[str, ...]) -> DataFrame:
        schema = ", ".join(f"{c} {kind}" for c, kind in TABLE_COLUMNS.items() if c not in lacks)
        found = spark.read.schema(schema).parquet(os.path.join(out_dir, table))
        return found.select(F.lit(table).alias("table_name"), *[
            (F.lit(None).cast(kind) if c in lacks else F.col(c)).alias(c) for c, kind in TABLE_COLUMNS.items()])
    return rows(SESSIONS, ORDERS_ONLY).unionByName(rows(ORDERS_ATTRIBUTED, ()))
