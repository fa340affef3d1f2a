"""Batch jobs that write tables: loads, backfills, upgrades and the returns table sync.

Every table is partitioned by ``event_date`` (the returns table by nothing) and
written with dynamic partition overwrite, so rerunning a job or a date range
replaces exactly the days it produced and leaves the others alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import DAY_MS, JobSettings
from sessionflow.functions.time import utc_date, utc_date_of_ms
from sessionflow.operators import compaction, evolution
from sessionflow.operators import returns as ret
from sessionflow.operators.attribution import AttributionModel, revenue_by_touch
from sessionflow.operators.events import quarantine_bad_events
from sessionflow.operators.sessions import session_deltas
from sessionflow.plans.pipeline import BatchPipeline
from sessionflow.sources.sinks import clear_days, read_daily_table, write_daily_table

SESSIONS_RAW = "sessions_raw"
SESSIONS = "sessions"
ORDERS_ATTRIBUTED = "orders_attributed"


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of UTC dates to rebuild."""

    start: date
    end: date

    def start_ms(self) -> int:
        return (self.start - date(1970, 1, 1)).days * DAY_MS

    def end_ms(self) -> int:
        return ((self.end - date(1970, 1, 1)).days + 1) * DAY_MS

    def days(self) -> list[date]:
        return [self.start + timedelta(n) for n in range((self.end - self.start).days + 1)]


def sessions_raw_rows(stored_sessions: DataFrame) -> DataFrame:
    """One row per loaded message, no campaign, with its UTC day."""
    return (stored_sessions.dropDuplicates(["ingest_offset"])
            .select("ingest_offset", "sessionId", "userId", "marketingChannel", "timestamp", "pageViewCount",
                    "durationMillis", utc_date(F.col("timestamp")).alias("event_date")))


def write_daily_tables(stored_sessions: DataFrame, stored_orders: DataFrame, out_dir: str,
                       order_key: tuple[str, ...] = compaction.DEFAULT_ORDER_KEY) -> dict[str, str]:
    """Write sessions_raw (time-sorted deltas), sessions and orders_attributed under ``out_dir``."""
    paths = {name: os.path.join(out_dir, name) for name in (SESSIONS_RAW, SESSIONS, ORDERS_ATTRIBUTED)}
    write_daily_table(sessions_raw_rows(stored_sessions), paths[SESSIONS_RAW], sort_by="timestamp")
    write_daily_table(compaction.compact_session_deltas(stored_sessions), paths[SESSIONS])
    write_daily_table(compaction.compact_attributed_orders(stored_orders, order_key), paths[ORDERS_ATTRIBUTED])
    return paths


def daily_tables_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows and page views stored per table and day."""
    parts = []
    for name in (SESSIONS_RAW, SESSIONS, ORDERS_ATTRIBUTED):
        t = read_daily_table(spark, paths[name])
        pv = F.sum("pageViewCount") if name != ORDERS_ATTRIBUTED else F.lit(None).cast("long")
        parts.append(t.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), pv.alias("page_views"))
                     .select(F.lit(name).alias("table_name"), "event_date", F.col("rows").cast("long"),
                             F.col("page_views").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_table_rows(deltas: DataFrame) -> DataFrame:
    """Deltas summed per session and UTC day of each delta."""
    keyed = deltas.withColumn("event_date", utc_date_of_ms(F.col("ts_ms")))
    agg = keyed.groupBy("session_id", "event_date").agg(
        F.min(F.struct("ts_ms", "user_id", "marketing_channel", "campaign")).alias("_first"),
        F.sum("page_view_count").alias("page_view_count"),
        F.sum("duration_millis").alias("duration_millis"))
    return agg.select("session_id", "event_date", F.col("_first.user_id").alias("user_id"),
                      F.col("_first.marketing_channel").alias("marketing_channel"),
                      F.col("_first.campaign").alias("campaign"),
                      F.timestamp_millis(F.col("_first.ts_ms")).alias("timestamp"),
                      F.col("page_view_count").cast("long"), F.col("duration_millis").cast("long"))


def session_backfill(spark: SparkSession, raw: DataFrame, out_dir: str, settings: JobSettings = JobSettings(),
                     dates: DateRange | None = None) -> dict[str, str]:
    """Rebuild sessions_raw and sessions for ``dates`` (all days by default) from archived events.

    A session may go on from any earlier day, so all events up to the end of the
    range are walked; only the days of the range are written. Invalid events go
    to a quarantine table.
    """
    pipe = BatchPipeline(spark, raw=raw, settings=settings, until_ms=None if dates is None else dates.end_ms())
    deltas = session_deltas(pipe.sessionized)
    if dates is not None:
        deltas = deltas.filter(utc_date_of_ms(F.col("ts_ms")).between(F.lit(dates.start), F.lit(dates.end)))
    paths = {SESSIONS_RAW: os.path.join(out_dir, SESSIONS_RAW), SESSIONS: os.path.join(out_dir, SESSIONS),
             "quarantine": os.path.join(out_dir, "quarantine_events")}
    raw_rows = deltas.select(
        "kafka_partition", "kafka_offset", F.col("session_id").alias("sessionId"),
        F.col("user_id").alias("userId"), F.col("marketing_channel").alias("marketingChannel"),
        F.timestamp_millis("ts_ms").alias("timestamp"), F.col("page_view_count").alias("pageViewCount"),
        F.col("duration_millis").alias("durationMillis"), utc_date_of_ms(F.col("ts_ms")).alias("event_date"))
    session_rows = session_table_rows(deltas)
    if dates is not None:  # a day may have lost all its rows
        clear_days(raw_rows, paths[SESSIONS_RAW], dates.days())
        clear_days(session_rows, paths[SESSIONS], dates.days())
    write_daily_table(raw_rows, paths[SESSIONS_RAW], sort_by="timestamp")
    write_daily_table(session_rows, paths[SESSIONS])
    quarantine_bad_events(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


ATTRIBUTED_TABLE_COLUMNS = [
    "order_id", "session_id", "line_no", "event_date", "user_id", "marketing_channel", "campaign", "timestamp",
    "return_timestamp", "page_view_count", "duration_millis", "total", "shipping", "weight", "product_id",
    "product_name", "product_price", "product_quantity",
]


def attributed_table_rows(changelog: DataFrame) -> DataFrame:
    """Latest line per (order, session, line, day): highest version, then highest offset."""
    keyed = changelog.withColumn("event_date", utc_date_of_ms(F.col("ts_ms")))
    rest = [c for c in changelog.columns if c not in ("order_id", "session_id", "line_no")]
    latest = keyed.groupBy("order_id", "session_id", "line_no", "event_date").agg(
        F.max(F.struct("version", "kafka_offset", *[c for c in rest if c not in ("version", "kafka_offset")]))
        .alias("_r"))
    return latest.select(
        "order_id", "session_id", "line_no", "event_date", F.col("_r.user_id").alias("user_id"),
        F.col("_r.marketing_channel").alias("marketing_channel"), F.col("_r.campaign").alias("campaign"),
        F.timestamp_millis(F.col("_r.ts_ms")).alias("timestamp"),
        F.timestamp_millis(F.nullif(F.col("_r.return_ts_ms"), F.lit(0).cast("long"))).alias("return_timestamp"),
        *[F.col("_r." + c).alias(c) for c in ("page_view_count", "duration_millis", "total", "shipping", "weight",
                                             "product_id", "product_name", "product_price", "product_quantity")])


def attribution_backfill(spark: SparkSession, raw: DataFrame, changes: DataFrame, out_dir: str,
                         settings: JobSettings = JobSettings(), dates: DateRange | None = None,
                         model: Callable[[], AttributionModel] | None = None) -> dict[str, str]:
    """Rebuild orders_attributed, returns applied, for ``dates`` (all days by default).

    The lines carry the weights of the caller's ``model``, or hashed ones.

    Sessions before the range, and later returns and repeats of an order, decide
    its lines, so all events are read; only the days of the range are written.
    """
    pipe = BatchPipeline(spark, raw=raw, changes=changes, settings=settings, model=model)
    rows = attributed_table_rows(pipe.changelog)
    if dates is not None:
        rows = rows.filter(F.col("event_date").between(F.lit(dates.start), F.lit(dates.end)))
    paths = {ORDERS_ATTRIBUTED: os.path.join(out_dir, ORDERS_ATTRIBUTED),
             "quarantine_events": os.path.join(out_dir, "quarantine_events"),
             "quarantine_changes": os.path.join(out_dir, "quarantine_return_changes"),
             "unmatched_returns": os.path.join(out_dir, "unmatched_returns")}
    if dates is not None:
        clear_days(rows, paths[ORDERS_ATTRIBUTED], dates.days())
    write_daily_table(rows, paths[ORDERS_ATTRIBUTED])
    quarantine_bad_events(raw).write.mode("overwrite").parquet(paths["quarantine_events"])
    (ret.validate_return_changes(changes, on_error="quarantine").filter(~F.col("valid"))
     .write.mode("overwrite").parquet(paths["quarantine_changes"]))
    pipe.unmatched.write.mode("overwrite").parquet(paths["unmatched_returns"])
    return paths


def multi_touch_revenue(spark: SparkSession, raw: DataFrame, changes: DataFrame, out_dir: str,
                        model: Callable[[], AttributionModel], settings: JobSettings = JobSettings()) -> dict[str, str]:
    """Write the order lines with the model's weights, and daily revenue split over all sessions of each order."""
    pipe = BatchPipeline(spark, raw=raw, changes=changes, settings=settings, model=model)
    paths = {ORDERS_ATTRIBUTED: os.path.join(out_dir, ORDERS_ATTRIBUTED), "revenue": os.path.join(out_dir, "revenue")}
    write_daily_table(attributed_table_rows(pipe.changelog), paths[ORDERS_ATTRIBUTED])
    write_daily_table(revenue_by_touch(pipe.weighted, pipe.matched), paths["revenue"])
    return paths


def returns_table_sync(snapshot: DataFrame, changes: DataFrame, out_dir: str) -> dict[str, str]:
    """Apply the whole change log to the snapshot and write the new snapshot, plus labelled rejects."""
    paths = {"order_returns": os.path.join(out_dir, "order_returns"),
             "rejected": os.path.join(out_dir, "rejected_return_changes")}
    ret.apply_return_changes(snapshot, changes).write.mode("overwrite").parquet(paths["order_returns"])
    (ret.validate_return_changes(changes, on_error="quarantine").filter(~F.col("valid"))
     .write.mode("overwrite").parquet(paths["rejected"]))
    return paths


def upgraded_orders(legacy_orders: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Older order tables upgraded, followed by the current rows with each loaded message once."""
    current = current_orders
    if "ingest_offset" in current.columns:
        current = current.dropDuplicates(["ingest_offset"]).drop("ingest_offset")
    return evolution.upgrade_orders_table(legacy_orders).unionByName(evolution.upgrade_orders_table(current))


def table_upgrade(legacy_orders: DataFrame, current_orders: DataFrame, legacy_sessions: DataFrame,
                  out_dir: str) -> dict[str, str]:
    """Write the merged current orders table and the upgraded sessions table."""
    paths = {"orders": os.path.join(out_dir, "orders_current"),
             "sessions": os.path.join(out_dir, "sessions_current")}
    upgraded_orders(legacy_orders, current_orders).write.mode("overwrite").parquet(paths["orders"])
    evolution.upgrade_sessions_table(legacy_sessions).write.mode("overwrite").parquet(paths["sessions"])
    return paths
