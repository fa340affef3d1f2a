"""Dashboard queries over the compacted session and order tables.

Every limited list has a total order, so a rerun returns the same rows. Time
ranges include both ends; when the tables are day-partitioned the range also
becomes an ``event_date`` predicate, so Spark prunes partitions it would not
derive from the timestamp filter alone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.time import utc_date

DEFAULT_LIMIT = 1000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ts_literal(value: datetime | int) -> Column:
    """A timestamp literal from an aware datetime or epoch microseconds, independent of the session zone."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError("report bounds must be time-zone aware")
        delta = value.astimezone(timezone.utc) - EPOCH
        micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
        return F.timestamp_micros(F.lit(micros))
    return F.timestamp_micros(F.lit(int(value)))


def in_range(df: DataFrame, start: datetime, end: datetime, column: str = "timestamp") -> DataFrame:
    """Rows with start <= column <= end, plus the matching day predicate when the table has event_date."""
    lo, hi = ts_literal(start), ts_literal(end)
    out = df.filter((F.col(column) >= lo) & (F.col(column) <= hi))
    if "event_date" in df.columns:
        out = out.filter(F.col("event_date").between(utc_date(lo), utc_date(hi)))
    return out


def on_days_of(df: DataFrame, start: datetime, end: datetime, column: str = "timestamp") -> DataFrame:
    """Rows of the whole UTC days that a range touches: a plain filter on the stored column, for the scan to use.

    Tables are compacted by day, so this may go before compaction without changing any day's rows.
    """
    first = start.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    last = end.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)
    return df.filter((F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(last)))


def report_orders(orders: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Attributed orders, oldest first (ties by order and session id)."""
    return (orders.orderBy("timestamp", "orderId", "sessionId").limit(limit)
            .select("orderId", "sessionId", "userId", "marketingChannel", "timestamp", "pageViewCount",
                    "durationMillis", "total", "shipping", "weight"))


def report_engaged_sessions(sessions: DataFrame, start: datetime, end: datetime,
                            limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Newest sessions in range with more than one page view."""
    return (in_range(sessions, start, end).filter(F.col("pageViewCount") > 1)
            .orderBy(F.col("timestamp").desc(), F.col("sessionId").asc()).limit(limit)
            .select("sessionId", "userId", "marketingChannel", "timestamp", "pageViewCount", "durationMillis"))


def report_channel_traffic(sessions: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Page views per exact channel text in range."""
    return (in_range(sessions, start, end).groupBy(F.col("marketingChannel").alias("Channel"))
            .agg(F.sum("pageViewCount").alias("Pageviews")))


def report_channel_share(sessions: DataFrame, start: datetime, end: datetime,
                         limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Each channel's last page-view value within the oldest-first limited series (not a sum)."""
    series = (in_range(sessions, start, end).orderBy("timestamp", "sessionId").limit(limit))
    last = F.max_by(F.struct(F.col("timestamp").alias("time"), F.col("pageViewCount").alias("pageViews")),
                    F.struct("timestamp", "sessionId"))
    return (series.groupBy("marketingChannel").agg(last.alias("_last"))
            .select("marketingChannel", "_last.time", "_last.pageViews"))


def report_channel_weight(orders: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Mean weight per exact channel text over orders in range."""
    return (in_range(orders, start, end).groupBy(F.col("marketingChannel").alias("channel"))
            .agg(F.avg(F.col("weight").cast("double")).alias("avg_weight")))


def report_weight_series(orders: DataFrame, start: datetime, end: datetime,
                         limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Oldest-first order times and last-session weights in range."""
    return (in_range(orders, start, end).orderBy("timestamp", "orderId", "sessionId").limit(limit)
            .select(F.col("timestamp").alias("time"), "weight"))


# The same results stated in SQL (DuckDB dialect). Bounds are the named report
# window used by the registered queries.
def _bounded(table_sql: str, start: str, end: str) -> str:
    return (f"({table_sql}) t WHERE \"timestamp\" >= TIMESTAMPTZ '{start}' "
            f"AND \"timestamp\" <= TIMESTAMPTZ '{end}'")


def reports_sql(start: str, end: str, limit: int = DEFAULT_LIMIT) -> dict[str, str]:
    """SQL of each report over the compacted tables, for the window [start, end]."""
    from sessionflow.operators.compaction import COMPACTED_SESSIONS_SQL, MERGE_KEY_ORDERS_SQL
    sessions = _bounded(COMPACTED_SESSIONS_SQL, start, end)
    orders = _bounded(MERGE_KEY_ORDERS_SQL, start, end)
    return {
        "report_orders": f"""
SELECT orderId, sessionId, userId, marketingChannel, "timestamp", pageViewCount, durationMillis, total, shipping,
    weight
FROM ({MERGE_KEY_ORDERS_SQL}) t ORDER BY "timestamp", orderId, sessionId LIMIT {limit}""",
        "report_engaged_sessions": f"""
SELECT sessionId, userId, marketingChannel, "timestamp", pageViewCount, durationMillis
FROM {sessions} AND pageViewCount > 1 ORDER BY "timestamp" DESC, sessionId LIMIT {limit}""",
        "report_channel_traffic": f"""
SELECT marketingChannel AS Channel, CAST(sum(pageViewCount) AS BIGINT) AS Pageviews
FROM {sessions} GROUP BY marketingChannel""",
        "report_channel_share": f"""
WITH series AS (SELECT * FROM {sessions} ORDER BY "timestamp", sessionId LIMIT {limit})
SELECT marketingChannel, arg_max("timestamp", struct_pack(t := "timestamp", s := sessionId)) AS time,
    arg_max(pageViewCount, struct_pack(t := "timestamp", s := sessionId)) AS pageViews
FROM series GROUP BY marketingChannel""",
        "report_channel_weight": f"""
SELECT marketingChannel AS channel, avg(CAST(weight AS DOUBLE)) AS avg_weight
FROM {orders} GROUP BY marketingChannel""",
        "report_weight_series": f"""
SELECT "timestamp" AS time, weight FROM {orders} ORDER BY "timestamp", orderId, sessionId LIMIT {limit}""",
    }
