"""The running jobs: session and attribution on one visitor state, returns matching, table sync.

Each job is a Structured Streaming query with a checkpoint folder, so a stop
and restart resumes from the last committed micro-batch. Every sink writes one
folder per batch id and replaces it on retry, which makes the writes idempotent.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.config import JobSettings
from sessionflow.operators import attribution as attr
from sessionflow.operators import returns as ret
from sessionflow.operators.events import normalize_events, with_reject_reason
from sessionflow.sources import sinks
from sessionflow.sources.clickstream import decode_clickstream
from sessionflow.streaming import returns as sret
from sessionflow.streaming.sessionizer import order_rows, sessionize_stream, view_deltas

SESSION_TOPIC = "session_topic"
ORDER_TOPIC = "order_topic"
TAGGED = "visitor_output"
QUARANTINE = "quarantine"
JUDGED = "judged_returns"
UNMATCHED = "unmatched_returns"
RETURNED_LINES = "returned_order_lines"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Choose the RocksDB state store, without which the stateful processors can't start."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def delay_text(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def message_events(messages: DataFrame, settings: JobSettings) -> DataFrame:
    """Decoded, valid events with a watermark on their event time.

    Messages that break an event rule stop the job if ``settings.on_error`` is 'fail', and are left to the quarantine
    otherwise. Unreadable messages are always left to it.
    """
    decoded = decode_clickstream(messages).filter(F.col("decode_error").isNull()).drop("decode_error")
    events = normalize_events(decoded, on_error="fail" if settings.on_error == "fail" else "drop", dedupe=False)
    return events.withWatermark("event_time", delay_text(settings.watermark_delay_ms))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that fail decoding or the event rules, with the first reason."""
    decoded = decode_clickstream(messages)
    checked = with_reject_reason(decoded)
    reason = F.coalesce(F.col("decode_error"), F.col("reject_reason"))
    return checked.filter(reason.isNotNull()).select("kafka_partition", "kafka_offset", reason.alias("reason"))


def attributed_lines(orders_with_sessions: DataFrame, settings: JobSettings) -> DataFrame:
    """Order lines of a batch of orders with their session lists."""
    return attr.explode_order_lines(attr.last_touch_from_lists(orders_with_sessions, settings.seed))


@dataclass
class RunningJob:
    """Handles of the running session/attribution job and where it writes."""

    query: StreamingQuery
    quarantine: StreamingQuery | None
    out_dir: str

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def stop(self) -> None:
        self.query.stop()
        if self.quarantine is not None:
            self.quarantine.stop()

    def await_finish(self) -> None:
        self.query.awaitTermination()
        if self.quarantine is not None:
            self.quarantine.awaitTermination()


def start_visitor_job(spark: SparkSession, events: DataFrame, out_dir: str, settings: JobSettings,
                      ordered: bool = True, available_now: bool = True, rejects: DataFrame | None = None,
                      processing_time: str | None = None) -> RunningJob:
    """Sessionize and attribute an event stream; publish deltas and order lines per micro-batch.

    ``events`` are valid events with a watermark (``message_events`` builds them
    from raw messages); ``rejects`` (optional, usually the raw stream read
    again) feeds the quarantine query. The tagged visitor output, the session
    topic and the order-line topic are written under ``out_dir`` in one folder
    per batch id.
    """
    settings.validated()
    keep_state_on_disk(spark)
    tagged = sessionize_stream(events, settings, ordered)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_batch(batch, os.path.join(out_dir, TAGGED), batch_id)
            sinks.write_batch(sinks.session_messages(view_deltas(batch)), os.path.join(out_dir, SESSION_TOPIC),
                              batch_id)
            lines = attributed_lines(order_rows(batch), settings)
            sinks.write_batch(sinks.order_line_messages(lines), os.path.join(out_dir, ORDER_TOPIC), batch_id)
        finally:
            batch.unpersist()

    writer = (tagged.writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "visitor")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    query = writer.start()
    quarantine = None
    if rejects is not None:
        qwriter = (message_rejects(rejects).writeStream.format("parquet")
                   .option("path", os.path.join(out_dir, QUARANTINE))
                   .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "quarantine")))
        qwriter = qwriter.trigger(availableNow=True) if available_now else qwriter
        quarantine = qwriter.start()
    return RunningJob(query, quarantine, out_dir)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Everything a per-batch sink wrote, across batch folders."""
    return spark.read.option("basePath", folder).parquet(os.path.join(folder, "batch=*")).drop("batch")


def start_return_match_job(spark: SparkSession, attributed: DataFrame, changes: DataFrame, out_dir: str,
                           settings: JobSettings, available_now: bool = True) -> RunningJob:
    """Match a stream of attributed orders with the returns feed; publish the lines of returned orders again.

    Per micro-batch, ``out_dir`` gets every judged return, the returned order lines (when the orders carry their
    products) as a table and as messages of the order topic, and the returns that match nothing. A second query puts
    rejected changes into quarantine, or stops if ``settings.on_error`` is 'fail'.
    """
    keep_state_on_disk(spark)
    entries = sret.match_entries(attributed, ret.decode_order_returns(changes, distinct=False))
    judged = sret.match_returns_stream(entries, settings.order_retention_ms, delay_text(settings.watermark_delay_ms))
    schema = attributed.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_batch(batch, os.path.join(out_dir, JUDGED), batch_id)
            sinks.write_batch(batch.filter(~F.col("matched")).drop("matched", "order_json"),
                              os.path.join(out_dir, UNMATCHED), batch_id)
            if "products" in schema.names:
                lines = attr.explode_order_lines(sret.matched_orders(batch, schema), F.col("return_ts_ms"))
                sinks.write_batch(lines, os.path.join(out_dir, RETURNED_LINES), batch_id)
                sinks.write_batch(sinks.order_line_messages(lines), os.path.join(out_dir, ORDER_TOPIC), batch_id)
        finally:
            batch.unpersist()

    def check(batch: DataFrame, batch_id: int) -> None:
        rejected = ret.validate_return_changes(batch, on_error=settings.on_error).filter(~F.col("valid"))
        sinks.write_batch(rejected, os.path.join(out_dir, QUARANTINE), batch_id)

    started = []
    for name, stream, action in (("returns", judged, write), ("rejected_changes", changes, check)):
        writer = stream.writeStream.foreachBatch(action).option(
            "checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
        started.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return RunningJob(*started, out_dir)


def start_returns_table_sync(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, out_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Apply the change stream to the returns table after every micro-batch, one version per batch."""
    table_dir = os.path.join(out_dir, "order_returns")

    def write(batch: DataFrame, batch_id: int) -> None:
        sret.apply_changes_batch(spark, table_dir, batch, batch_id, snapshot)

    writer = (changes.writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "returns_sync")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_channel_traffic(spark: SparkSession, session_messages: DataFrame, out_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running page views per session channel from the session-delta topic, in update mode."""
    deltas = sinks.decode_session_messages(session_messages)
    totals = deltas.groupBy(F.col("marketingChannel").alias("marketing_channel")).agg(
        F.sum("pageViewCount").alias("page_views"))
    table = os.path.join(out_dir, "channel_traffic")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.withColumn("batch_id", F.lit(batch_id)), table, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "channel_traffic")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_channel_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running total per channel from the update-mode output."""
    updates = read_batches(spark, os.path.join(out_dir, "channel_traffic"))
    return (updates.groupBy("marketing_channel")
            .agg(F.max_by("page_views", "batch_id").alias("page_views"))
            .select("marketing_channel", F.col("page_views").cast("long")))
