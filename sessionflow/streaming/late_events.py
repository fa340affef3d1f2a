"""A side table of the events that arrive behind the stream's frontier, to size a watermark from real traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.config import DEFAULT_GAP_MS
from sessionflow.operators.analytics import late_event_audit
from sessionflow.operators.events import normalize_events
from sessionflow.sources.clickstream import decode_clickstream
from sessionflow.streaming.returns import finished_versions


def start_late_event_audit(spark: SparkSession, messages: DataFrame, out_dir: str, delay_ms: int = DEFAULT_GAP_MS,
                           available_now: bool = True) -> StreamingQuery:
    """Pass every valid event on, and list those more than ``delay_ms`` behind an earlier arrival.

    Micro-batches come in order of arrival. Each writes its events, its late events and the frontier it leaves as one
    version below ``out_dir``; the next one starts from that frontier, so the split into micro-batches doesn't matter,
    and a repeated micro-batch replaces its version.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            earlier = [v for v in finished_versions(spark, out_dir) if v < batch_id]
            frontier = spark.read.parquet(f"{out_dir}/version={earlier[-1]}/mark").first()[0] if earlier else None
            decoded = decode_clickstream(batch).filter(F.col("decode_error").isNull()).drop("decode_error")
            arrivals = batch.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                                    F.col("timestamp").alias("broker_ts"))
            events = normalize_events(decoded, on_error="drop", dedupe=False).join(
                arrivals, ["kafka_partition", "kafka_offset"])
            out = f"{out_dir}/version={batch_id}"
            events.write.mode("overwrite").parquet(f"{out}/events")
            events = spark.read.parquet(f"{out}/events")
            late_event_audit(events, delay_ms, frontier_ms=frontier).write.mode("overwrite").parquet(f"{out}/late")
            events.agg(F.greatest(F.max("ts_ms"), F.lit(frontier).cast("long"))).toDF("frontier_ms").write.mode(
                "overwrite").parquet(f"{out}/mark")
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/_checkpoints")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All late events found so far."""
    paths = [f"{out_dir}/version={v}/late" for v in finished_versions(spark, out_dir)]
    return spark.read.parquet(*paths).select(
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"), "user_id", "ts_ms",
        F.col("broker_ts").alias("arrived_at"), "lateness_ms")
