"""Live feed of the returns table from JSON change messages: a snapshot, then the log from where the snapshot was taken."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionflow.operators import returns as ret
from sessionflow.schemas import RETURN_IMAGE
from sessionflow.sources import sinks
from sessionflow.streaming import jobs

SNAPSHOT, LOG, UNREADABLE = "snapshot", "log", "unreadable"
CHANGE = T.StructType([
    T.StructField("before", RETURN_IMAGE), T.StructField("after", RETURN_IMAGE),
    T.StructField("source", T.StructType([T.StructField("file", T.StringType()), T.StructField("pos", T.LongType()),
                                          T.StructField("row", T.IntegerType())])),
    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())])


def decode_changes(messages: DataFrame) -> DataFrame:
    """The change envelope in each message's JSON ``value``, and ``readable``; other JSON fields are ignored.

    A message is unreadable if it isn't a JSON object of the envelope's shape or lacks its place in the log.
    """
    value = F.col("value").cast("string")
    bad = T.StructType([*CHANGE.fields, T.StructField("_bad", T.StringType())])
    parsed = messages.select(value.alias("value"), F.from_json(value, bad, {"columnNameOfCorruptRecord": "_bad"}).alias("c"))
    readable = F.col("c").isNotNull() & F.col("c._bad").isNull() & F.col("c.source.file").isNotNull() & F.col(
        "c.source.pos").isNotNull()
    return parsed.select(*[F.col(f"c.{f.name}") for f in CHANGE.fields], readable.alias("readable"), "value")


def log_place(file: Column, pos: Column, row: Column) -> Column:
    """A place in the log, to be compared with others; a change without a row number comes first at its position."""
    return F.struct(file.cast("string").alias("file"), pos.cast("long").alias("pos"),
                    F.coalesce(row.cast("int"), F.lit(-1)).alias("row"))


def start_returns_feed(spark: SparkSession, snapshot: DataFrame, handover: tuple[str, int, int | None],
                       messages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write the snapshot, then every later change of the message stream, below ``out_dir``.

    ``handover`` is the place in the log (file, position, row) of the last change that the snapshot holds: changes up to
    it are left out, so that none is lost or applied twice. Messages of one place count once, whenever they arrive. A
    restart takes the same snapshot and place, and goes on behind the last finished micro-batch.
    """
    jobs.keep_state_on_disk(spark)
    ret.snapshot_envelopes(snapshot).write.mode("overwrite").parquet(os.path.join(out_dir, SNAPSHOT))
    place = log_place(F.col("source.file"), F.col("source.pos"), F.col("source.row"))
    later = place > log_place(*[F.lit(v) for v in handover])
    decoded = decode_changes(messages).withColumn("place", F.when(F.col("readable"), place))
    # unreadable messages have no place; their own text stands for it
    decoded = decoded.filter(~F.col("readable") | later).withColumn(
        "text", F.when(~F.col("readable"), F.col("value"))).dropDuplicates(["place", "text"])

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(ret.log_envelopes(batch.filter("readable")), os.path.join(out_dir, LOG), batch_id)
        sinks.write_batch(batch.filter("not readable").select("value"), os.path.join(out_dir, UNREADABLE), batch_id)
    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "_checkpoints"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def returns_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """All envelopes written so far: those of the snapshot, then those of the log."""
    return spark.read.parquet(os.path.join(out_dir, SNAPSHOT)).unionByName(
        jobs.read_batches(spark, os.path.join(out_dir, LOG)))
