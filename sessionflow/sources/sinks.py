"""Output topics and day-partitioned tables.

Messages are written as ``key, value`` pairs: to Kafka when servers are given,
otherwise to a Parquet folder with the same two columns. A folder write replaces
its target, and stream writes go through ``write_batch`` keyed by batch id, so a
rerun or a retried micro-batch never adds duplicates.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.schemas import ORDER_LINE_MESSAGE, SESSION_MESSAGE

JSON_OPTIONS = {"ignoreNullFields": "false"}


def session_messages(deltas: DataFrame) -> DataFrame:
    """Session deltas as messages keyed by session id; every field present, nulls as JSON null."""
    value = F.to_json(F.struct(
        F.col("session_id").alias("sessionId"), F.col("user_id").alias("userId"),
        F.col("marketing_channel").alias("marketingChannel"), F.col("campaign").alias("campaign"),
        F.col("ts_ms").alias("timestamp"), F.col("page_view_count").alias("pageViewCount"),
        F.col("duration_millis").alias("durationMillis")), JSON_OPTIONS)
    return deltas.select(F.col("session_id").alias("key"), value.alias("value"))


def order_line_messages(lines: DataFrame) -> DataFrame:
    """Order lines as messages keyed by order id, with the sixteen wire fields."""
    value = F.to_json(F.struct(
        F.col("order_id").alias("orderId"), F.col("session_id").alias("sessionId"),
        F.col("user_id").alias("userId"), F.col("marketing_channel").alias("marketingChannel"),
        F.col("campaign").alias("campaign"), F.col("ts_ms").alias("timestamp"),
        F.col("return_ts_ms").alias("returnTimestamp"), F.col("page_view_count").alias("pageViewCount"),
        F.col("duration_millis").alias("durationMillis"), F.col("total").alias("total"),
        F.col("shipping").alias("shipping"), F.col("weight").alias("weight"),
        F.col("product_id").alias("productId"), F.col("product_name").alias("productName"),
        F.col("product_price").alias("productPrice"), F.col("product_quantity").alias("productQuantity")),
        JSON_OPTIONS)
    return lines.select(F.col("order_id").alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, *, path: str | None = None, bootstrap_servers: str | None = None,
                   topic: str | None = None) -> None:
    """Write ``key, value`` messages to a topic, or replace the contents of a folder."""
    if bootstrap_servers:
        (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return
    messages.write.mode("overwrite").parquet(path)


def write_batch(messages: DataFrame, folder: str, batch_id: int) -> None:
    """One micro-batch into its own sub-folder; a retried batch replaces what it wrote before."""
    messages.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("key", "value")


def field_count(value: Column) -> Column:
    return F.size(F.json_object_keys(value)).cast("int")


def decode_session_messages(messages: DataFrame) -> DataFrame:
    """Session messages back into typed fields, with the number of fields each carried."""
    parsed = F.from_json("value", SESSION_MESSAGE)
    return messages.select("key", *[parsed[f.name].alias(f.name) for f in SESSION_MESSAGE.fields],
                           field_count(F.col("value")).alias("field_count"))


def decode_order_line_messages(messages: DataFrame) -> DataFrame:
    parsed = F.from_json("value", ORDER_LINE_MESSAGE)
    return messages.select("key", *[parsed[f.name].alias(f.name) for f in ORDER_LINE_MESSAGE.fields])


def ingest_order_lines(messages: DataFrame) -> DataFrame:
    """Order-line messages as table rows: times as timestamps, a zero return time as null."""
    d = decode_order_line_messages(messages)
    out = []
    for f in ORDER_LINE_MESSAGE.fields:
        c = F.col(f.name)
        if f.name == "timestamp":
            c = F.timestamp_millis(c)
        elif f.name == "returnTimestamp":
            c = F.timestamp_millis(F.nullif(c, F.lit(0).cast("long")))
        out.append(c.alias(f.name))
    return d.select(*out)


def ingest_session_messages(messages: DataFrame) -> DataFrame:
    """Session messages as table rows, the timestamp from epoch milliseconds."""
    d = decode_session_messages(messages)
    return d.select(*[(F.timestamp_millis(F.col(f.name)) if f.name == "timestamp" else F.col(f.name)).alias(f.name)
                      for f in SESSION_MESSAGE.fields])


def write_daily_table(df: DataFrame, path: str, sort_by: str | None = None) -> None:
    """Write a table partitioned by ``event_date``, replacing only the days present in ``df``.

    With ``sort_by`` the rows are range-partitioned on (event_date, sort_by) so a
    busy day is spread over several tasks while every file stays in time order.
    """
    out = df
    if sort_by:
        out = out.repartitionByRange("event_date", sort_by).sortWithinPartitions("event_date", sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def clear_days(df: DataFrame, path: str, days: list[date]) -> None:
    """Leave the given days of a table that has the columns of ``df`` without rows."""
    nothing = df.sparkSession.createDataFrame([], df.drop("event_date").schema)
    for day in days:
        nothing.write.mode("overwrite").parquet(os.path.join(path, f"event_date={day}"))


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
