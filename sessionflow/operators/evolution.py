"""Bring stored tables of any earlier schema version up to the current one.

Each step adds columns with their defaults or renames one, in version order;
a step whose change is already present does nothing, so upgrading a current
table changes nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.schemas import MONEY

SESSION_COLUMNS = ["sessionId", "userId", "marketingChannel", "campaign", "timestamp", "pageViewCount",
                   "durationMillis"]
ORDER_COLUMNS = ["orderId", "sessionId", "userId", "marketingChannel", "campaign", "timestamp", "pageViewCount",
                 "durationMillis", "total", "shipping", "weight", "productId", "productName", "productPrice",
                 "productQuantity", "returnTimestamp"]


def upgrade_sessions_table(df: DataFrame) -> DataFrame:
    """Version 2 adds ``campaign`` (default '') after the channel."""
    if "campaign" not in df.columns:
        df = df.withColumn("campaign", F.lit(""))
    return df.select(*SESSION_COLUMNS)


def upgrade_orders_table(df: DataFrame) -> DataFrame:
    """Versions 1 to 5: return time, campaign, product columns, then the return-time rename."""
    cols = set(df.columns)
    if "returnedTimestamp" not in cols and "returnTimestamp" not in cols:
        df = df.withColumn("returnedTimestamp", F.lit(None).cast("timestamp"))
    if "campaign" not in cols:
        df = df.withColumn("campaign", F.lit(""))
    defaults = {"productId": F.lit(""), "productName": F.lit(""),
                "productPrice": F.lit(Decimal("0")).cast(MONEY), "productQuantity": F.lit(0).cast("long")}
    for name, value in defaults.items():
        if name not in cols:
            df = df.withColumn(name, value)
    if "returnedTimestamp" in df.columns:
        df = df.withColumnRenamed("returnedTimestamp", "returnTimestamp")
    return df.select(*ORDER_COLUMNS)


# The same results stated in SQL (DuckDB dialect) for the exported tables.
UPGRADED_SESSIONS_SQL = """
SELECT sessionId, userId, marketingChannel, '' AS campaign, "timestamp", pageViewCount, durationMillis
FROM legacy_sessions
"""

UPGRADED_ORDERS_SQL = """
SELECT orderId, sessionId, userId, marketingChannel, '' AS campaign, "timestamp", pageViewCount, durationMillis,
    total, shipping, weight, '' AS productId, '' AS productName, CAST(0 AS DECIMAL(18, 4)) AS productPrice,
    CAST(0 AS BIGINT) AS productQuantity, returnedTimestamp AS returnTimestamp
FROM legacy_orders
"""
