"""Declared schemas of the tracker messages, change envelopes and output records.

Nothing is inferred: the JSON decoders and file sources use these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RAW_AMOUNT = T.DecimalType(38, 0)

RAW_PAGEVIEW = T.StructType([
    T.StructField(n, T.StringType()) for n in (
        "uid", "productId", "url", "channel", "channelGroup", "campaign",
        "referrer", "country", "userAgent", "ip", "impressionId")
])

RAW_PRODUCT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("variantNo", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", RAW_AMOUNT),
    T.StructField("currency", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("quantity", T.LongType()),
])

RAW_VOUCHER = T.StructType([
    T.StructField("voucher", T.StringType()),
    T.StructField("voucherDiscount", RAW_AMOUNT),
    T.StructField("voucherType", T.StringType()),
])

RAW_ORDER = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("orderId", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("total", RAW_AMOUNT),
    T.StructField("totalProductsNet", RAW_AMOUNT),
    T.StructField("shipping", RAW_AMOUNT),
    T.StructField("currency", T.StringType()),
    T.StructField("products", T.ArrayType(RAW_PRODUCT)),
    T.StructField("tax", RAW_AMOUNT),
    T.StructField("vouchers", T.ArrayType(RAW_VOUCHER)),
    T.StructField("paymentFee", RAW_AMOUNT),
    T.StructField("paymentMethod", T.StringType()),
])

RAW_EVENT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("frontendId", T.StringType()),
    T.StructField("trackedBy", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("pageview", RAW_PAGEVIEW),
    T.StructField("order", RAW_ORDER),
])

MESSAGE_KEY = T.StructType([
    T.StructField("frontendId", T.StringType()),
    T.StructField("visitorId", T.StringType()),
])

# Columns of a Kafka-shaped message, as the Kafka source and file replays provide them.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PRODUCT = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.LongType()),
])

RETURN_IMAGE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("return_timestamp", T.StringType()),
])

SESSION_ELEMENT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("session_start_ms", T.LongType()),
    T.StructField("page_view_count", T.LongType()),
    T.StructField("duration_millis", T.LongType()),
    T.StructField("marketing_channel", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("landing_page", T.StringType()),
])

WEIGHTED_SESSION = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("weight", T.LongType()),
])

# Wire shape of one session delta message.
SESSION_MESSAGE = T.StructType([
    T.StructField("sessionId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("marketingChannel", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("pageViewCount", T.LongType()),
    T.StructField("durationMillis", T.LongType()),
])

# Wire shape of one attributed order line message.
ORDER_LINE_MESSAGE = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("marketingChannel", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("returnTimestamp", T.LongType()),
    T.StructField("pageViewCount", T.LongType()),
    T.StructField("durationMillis", T.LongType()),
    T.StructField("total", MONEY),
    T.StructField("shipping", MONEY),
    T.StructField("weight", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("productPrice", MONEY),
    T.StructField("productQuantity", T.LongType()),
])
