"""Compaction of the loaded output tables, as the summing and replacing tables would merge them.

Both jobs take rows as loaded (one per message, with ``ingest_offset``
identifying the message; repeated loads are identical rows) and produce one row
per key and UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.time import utc_date

SESSION_TABLE_COLUMNS = ["sessionId", "event_date", "userId", "marketingChannel", "campaign", "timestamp",
                         "pageViewCount", "durationMillis"]
DEFAULT_ORDER_KEY = ("orderId", "sessionId", "productId")
# The order table's own merge key: the lines of one order share it, so they merge into one row.
MERGE_ORDER_KEY = ("orderId", "sessionId")
ORDER_TABLE_COLUMNS = ["orderId", "sessionId", "productId", "event_date", "userId", "marketingChannel",
                       "campaign", "timestamp", "returnTimestamp", "pageViewCount", "durationMillis", "total",
                       "shipping", "weight", "productName", "productPrice", "productQuantity", "ingest_offset"]


def compact_session_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas per session and UTC day; the earliest row (then lowest offset) names the session.

    Rows are shuffled once by (sessionId, event_date): copies of one message share
    that key, so they are dropped and summed inside the same partitions without a
    second exchange.
    """
    keyed = deltas.withColumn("event_date", utc_date(F.col("timestamp")))
    per_message = (keyed.repartition("sessionId", "event_date")
                   .groupBy("sessionId", "event_date", "ingest_offset")
                   .agg(F.first("userId").alias("userId"), F.first("marketingChannel").alias("marketingChannel"),
                        F.first("campaign").alias("campaign"), F.first("timestamp").alias("timestamp"),
                        F.first("pageViewCount").alias("pageViewCount"),
                        F.first("durationMillis").alias("durationMillis")))
    agg = per_message.groupBy("sessionId", "event_date").agg(
        F.min(F.struct("timestamp", "ingest_offset", "userId", "marketingChannel", "campaign")).alias("_first"),
        F.sum("pageViewCount").alias("pageViewCount"),
        F.sum("durationMillis").alias("durationMillis"))
    return agg.select("sessionId", "event_date", F.col("_first.userId").alias("userId"),
                      F.col("_first.marketingChannel").alias("marketingChannel"),
                      F.col("_first.campaign").alias("campaign"), F.col("_first.timestamp").alias("timestamp"),
                      "pageViewCount", "durationMillis")


def compact_attributed_orders(lines: DataFrame, key: tuple[str, ...] = DEFAULT_ORDER_KEY) -> DataFrame:
    """The row with the highest ``ingest_offset`` per key and UTC day; epoch-zero return times become null."""
    keyed = lines.withColumn("event_date", utc_date(F.col("timestamp")))
    rest = [c for c in ORDER_TABLE_COLUMNS if c not in key and c != "event_date" and c != "ingest_offset"]
    latest = keyed.groupBy(*key, "event_date").agg(
        F.max(F.struct("ingest_offset", *rest)).alias("_row"))
    cols = {c: F.col(c) for c in key}
    cols.update({c: F.col("_row." + c) for c in rest})
    cols["event_date"] = F.col("event_date")
    cols["ingest_offset"] = F.col("_row.ingest_offset")
    rts = cols["returnTimestamp"]
    cols["returnTimestamp"] = F.when(F.unix_micros(rts) != 0, rts)
    return latest.select(*[cols[c].alias(c) for c in ORDER_TABLE_COLUMNS])


# The same results stated in SQL (DuckDB dialect, tables as views by name).
COMPACTED_SESSIONS_SQL = """
WITH msgs AS (
    SELECT DISTINCT ingest_offset, sessionId, userId, marketingChannel, campaign, "timestamp", pageViewCount,
        durationMillis, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
    FROM stored_sessions
)
SELECT sessionId, event_date,
    arg_min(userId, struct_pack(t := "timestamp", o := ingest_offset)) AS userId,
    arg_min(marketingChannel, struct_pack(t := "timestamp", o := ingest_offset)) AS marketingChannel,
    arg_min(campaign, struct_pack(t := "timestamp", o := ingest_offset)) AS campaign,
    min("timestamp") AS "timestamp",
    CAST(sum(pageViewCount) AS BIGINT) AS pageViewCount, CAST(sum(durationMillis) AS BIGINT) AS durationMillis
FROM msgs GROUP BY sessionId, event_date
"""


def compacted_orders_sql(key: tuple[str, ...] = DEFAULT_ORDER_KEY) -> str:
    """SQL of ``compact_attributed_orders`` for a given line key."""
    keys = ", ".join(key)
    return f"""
WITH keyed AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
        row_number() OVER (PARTITION BY {keys}, CAST(timezone('UTC', "timestamp") AS DATE)
                           ORDER BY ingest_offset DESC) AS rn
    FROM stored_orders
)
SELECT orderId, sessionId, productId, event_date, userId, marketingChannel, campaign, "timestamp",
    CASE WHEN epoch_us(returnTimestamp) <> 0 THEN returnTimestamp END AS returnTimestamp,
    pageViewCount, durationMillis, total, shipping, weight, productName, productPrice, productQuantity, ingest_offset
FROM keyed WHERE rn = 1
"""


COMPACTED_ORDERS_SQL = compacted_orders_sql()
MERGE_KEY_ORDERS_SQL = compacted_orders_sql(MERGE_ORDER_KEY)
