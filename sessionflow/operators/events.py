"""Tracker rows to typed events: validation, classification, ids, times and amounts.

Input is the landed topic shape: ``kafka_partition``, ``kafka_offset``,
``broker_ts`` and the raw event fields (``key``, ``createdAt``, ``pageview``,
``order``, ...). ``sources.clickstream.decode_clickstream`` produces the same
shape from raw topic messages, so every operator here serves batch and stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.amounts import scale_amount
from sessionflow.functions.ids import pageview_id
from sessionflow.functions.time import parse_instant_ms

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

# Reasons for leaving an event out, in the order they are checked.
REJECT_REASONS = (
    "null_key", "bad_time", "both_payloads", "no_payload", "null_uid", "null_url",
    "null_amount", "null_products", "amount_overflow",
)

EVENT_COLUMNS = [
    "kafka_partition", "kafka_offset", "user_id", "ts_ms", "event_time", "is_order",
    "pageview_id", "marketing_channel", "campaign", "landing_page", "order_id",
    "total", "shipping", "products",
]


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset); rows sharing that pair are copies."""
    return raw.dropDuplicates(MESSAGE_KEY)


def classify_kind(raw: DataFrame) -> Column:
    """'pageView' when a page view is set (checked first), else 'order', else 'unknown'."""
    return (F.when(F.col("pageview").isNotNull(), F.lit("pageView"))
            .when(F.col("order").isNotNull(), F.lit("order"))
            .otherwise(F.lit("unknown")))


def classify_events(raw: DataFrame) -> DataFrame:
    """Label each message by the payload it carries; the envelope's ``type`` is ignored."""
    return raw.select(*MESSAGE_KEY, classify_kind(raw).alias("kind"))


def _normalized_products() -> Column:
    return F.transform(
        F.col("order.products"),
        lambda p: F.struct(
            p["productId"].alias("productId"),
            p["name"].alias("name"),
            scale_amount(p["price"]).alias("price"),
            p["quantity"].alias("quantity"),
        ),
    )


def reject_reason(ts_ms: Column | None = None) -> Column:
    """The first event rule a raw row breaks, or null for a valid row.

    ``ts_ms`` is the already parsed event time, when the caller has it.
    """
    if ts_ms is None:
        ts_ms = parse_instant_ms(F.col("createdAt"))
    pv, od = F.col("pageview"), F.col("order")
    products = F.col("order.products")
    products_complete = F.forall(products, lambda p: p["price"].isNotNull() & p["quantity"].isNotNull())
    amounts_fit = (
        scale_amount(F.col("order.total")).isNotNull()
        & scale_amount(F.col("order.shipping")).isNotNull()
        & F.forall(products, lambda p: scale_amount(p["price"]).isNotNull())
    )
    return (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(ts_ms.isNull(), F.lit("bad_time"))
        .when(pv.isNotNull() & od.isNotNull(), F.lit("both_payloads"))
        .when(pv.isNull() & od.isNull(), F.lit("no_payload"))
        .when(pv.isNotNull() & F.col("pageview.uid").isNull(), F.lit("null_uid"))
        .when(pv.isNotNull() & F.col("pageview.url").isNull(), F.lit("null_url"))
        .when(pv.isNotNull(), F.lit(None).cast("string"))
        .when(F.col("order.orderId").isNull() | F.col("order.total").isNull()
              | F.col("order.shipping").isNull(), F.lit("null_amount"))
        .when(products.isNull() | ~products_complete, F.lit("null_products"))
        .when(~amounts_fit, F.lit("amount_overflow"))
    )


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Adds ``_ts_ms`` (the parsed event time, computed once) and ``reject_reason``."""
    timed = raw.withColumn("_ts_ms", parse_instant_ms(F.col("createdAt")))
    return timed.withColumn("reject_reason", reject_reason(F.col("_ts_ms")))


def _to_events(checked: DataFrame) -> DataFrame:
    is_order = F.col("order").isNotNull()
    view = ~is_order
    ts_ms = F.col("_ts_ms")
    return checked.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("long").alias("kafka_offset"),
        F.col("key").alias("user_id"),
        ts_ms.alias("ts_ms"),
        F.timestamp_millis(ts_ms).alias("event_time"),
        is_order.alias("is_order"),
        F.when(view, pageview_id(F.col("pageview.uid"), F.col("pageview.url"), F.col("createdAt")))
        .alias("pageview_id"),
        F.when(view, F.col("pageview.channel")).alias("marketing_channel"),
        F.when(view, F.col("pageview.campaign")).alias("campaign"),
        F.when(view, F.col("pageview.url")).alias("landing_page"),
        F.when(is_order, F.col("order.orderId")).alias("order_id"),
        F.when(is_order, scale_amount(F.col("order.total"))).alias("total"),
        F.when(is_order, scale_amount(F.col("order.shipping"))).alias("shipping"),
        F.when(is_order, _normalized_products()).alias("products"),
    )


def normalize_events(raw: DataFrame, on_error: str = "fail", dedupe: bool = True) -> DataFrame:
    """Typed events: visitor, event time, and a page view or an order with scaled amounts.

    ``on_error``: 'fail' stops the job on the first invalid row; 'drop' and
    'quarantine' leave invalid rows out (``quarantine_bad_events`` lists them).
    ``dedupe`` removes copies of one message; the sessionizer drops adjacent
    copies inside its own shuffle, so pipelines pass ``dedupe=False`` and save one.
    """
    if on_error not in ("fail", "drop", "quarantine"):
        raise ValueError(f"on_error must be fail, drop or quarantine, got {on_error!r}")
    src = distinct_messages(raw) if dedupe else raw
    checked = with_reject_reason(src)
    if on_error == "fail":
        failure = F.when(
            F.col("reject_reason").isNotNull(),
            F.raise_error(F.concat(
                F.lit("invalid tracker event at partition "), F.col("kafka_partition").cast("string"),
                F.lit(" offset "), F.col("kafka_offset").cast("string"),
                F.lit(": "), F.col("reject_reason"))))
        checked = checked.filter(failure.isNull())
    else:
        checked = checked.filter(F.col("reject_reason").isNull())
    return _to_events(checked)


def quarantine_bad_events(raw: DataFrame) -> DataFrame:
    """Every distinct message the event rules reject, with the first rule it breaks."""
    return (with_reject_reason(distinct_messages(raw))
            .filter(F.col("reject_reason").isNotNull())
            .select(*MESSAGE_KEY, F.col("reject_reason").alias("reason")))


def assign_pageview_ids(raw: DataFrame) -> DataFrame:
    """Page view ids for every distinct message with a page view, uid, url and event-time text."""
    return (distinct_messages(raw)
            .filter(F.col("pageview").isNotNull() & F.col("pageview.uid").isNotNull()
                    & F.col("pageview.url").isNotNull() & F.col("createdAt").isNotNull())
            .select(*MESSAGE_KEY,
                    pageview_id(F.col("pageview.uid"), F.col("pageview.url"), F.col("createdAt"))
                    .alias("pageview_id")))


def derive_event_time(raw: DataFrame) -> DataFrame:
    """Event time of every distinct message, with a flag for text that is not a full instant."""
    ts_ms = parse_instant_ms(F.col("createdAt"))
    return (distinct_messages(raw)
            .select(*MESSAGE_KEY, ts_ms.alias("ts_ms"))
            .select(*MESSAGE_KEY, "ts_ms", F.timestamp_millis("ts_ms").alias("event_time"),
                    F.col("ts_ms").isNotNull().alias("valid")))


def scale_order_amounts(raw: DataFrame) -> DataFrame:
    """Order total and shipping as exact decimals, with a flag telling whether both fit."""
    total = scale_amount(F.col("order.total"))
    shipping = scale_amount(F.col("order.shipping"))
    return (distinct_messages(raw)
            .filter(F.col("order").isNotNull())
            .select(*MESSAGE_KEY, F.col("order.orderId").alias("order_id"),
                    total.alias("total"), shipping.alias("shipping"))
            .withColumn("fits", F.col("total").isNotNull() & F.col("shipping").isNotNull()))


def normalize_order_products(raw: DataFrame) -> DataFrame:
    """Each order's product list as (productId, name, price, quantity), in list order."""
    return (distinct_messages(raw)
            .filter(F.col("order").isNotNull() & F.col("order.products").isNotNull())
            .select(*MESSAGE_KEY, F.col("order.orderId").alias("order_id"),
                    _normalized_products().alias("products")))


def dedupe_redelivered_events(raw: DataFrame) -> DataFrame:
    """Events delivered more than once: copies of one message, or one payload at several offsets.

    Grouping is on the full payload (null equals null), so no hash collision can
    merge two different events.
    """
    identity = ["key", "createdAt", "pageview", "order"]
    per_event = raw.groupBy(*identity).agg(
        F.min(F.struct("kafka_offset", "kafka_partition")).alias("first"),
        F.count_distinct(F.struct("kafka_partition", "kafka_offset")).alias("messages"),
        F.count(F.lit(1)).alias("copies"),
    )
    return (per_event
            .filter((F.col("messages") > 1) | (F.col("copies") > 1))
            .select(F.col("first.kafka_partition").alias("kafka_partition"),
                    F.col("first.kafka_offset").alias("kafka_offset"),
                    F.col("messages").cast("long").alias("messages"),
                    F.col("copies").cast("long").alias("copies")))


def order_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("is_order"))


def view_events(events: DataFrame) -> DataFrame:
    return events.filter(~F.col("is_order"))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, tables as views by name)
# ---------------------------------------------------------------------------

# Distinct messages with their event time in epoch ms (null when not a full instant).
TIMED_MESSAGES_SQL = r"""
distinct_messages AS (
    SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, "key", createdAt, pageview, "order"
    FROM click_events
),
timed AS (
    SELECT *,
        regexp_matches(createdAt, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))$') AS shaped,
        try_strptime(substr(createdAt, 1, 19), '%Y-%m-%dT%H:%M:%S') AS base_ts,
        regexp_extract(createdAt, '\.(\d{1,9})', 1) AS frac,
        regexp_extract(createdAt, '([+-])(\d{2}):(\d{2})$', 1) AS off_sign,
        TRY_CAST(regexp_extract(createdAt, '([+-])(\d{2}):(\d{2})$', 2) AS INTEGER) AS off_h,
        TRY_CAST(regexp_extract(createdAt, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER) AS off_m
    FROM distinct_messages
),
messages AS (
    SELECT * EXCLUDE (shaped, base_ts, frac, off_sign, off_h, off_m),
        CASE WHEN shaped AND base_ts IS NOT NULL AND coalesce(off_h, 0) <= 18 AND coalesce(off_m, 0) <= 59 THEN
            epoch_ms(base_ts) + coalesce(TRY_CAST(substr(rpad(frac, 3, '0'), 1, 3) AS BIGINT), 0)
            - (CASE WHEN off_sign = '-' THEN -1 ELSE 1 END) * (coalesce(off_h, 0) * 60 + coalesce(off_m, 0)) * 60000
        END AS ts_ms
    FROM timed
),
checked AS (
    SELECT *,
        CASE
            WHEN "key" IS NULL THEN 'null_key'
            WHEN ts_ms IS NULL THEN 'bad_time'
            WHEN pageview IS NOT NULL AND "order" IS NOT NULL THEN 'both_payloads'
            WHEN pageview IS NULL AND "order" IS NULL THEN 'no_payload'
            WHEN pageview IS NOT NULL AND pageview.uid IS NULL THEN 'null_uid'
            WHEN pageview IS NOT NULL AND pageview.url IS NULL THEN 'null_url'
            WHEN pageview IS NOT NULL THEN NULL
            WHEN "order".orderId IS NULL OR "order".total IS NULL OR "order".shipping IS NULL THEN 'null_amount'
            WHEN "order".products IS NULL OR NOT coalesce(list_bool_and(list_transform("order".products,
                lambda p: p.price IS NOT NULL AND p.quantity IS NOT NULL)), true) THEN 'null_products'
            WHEN abs("order".total) >= 1000000000000000000 OR abs("order".shipping) >= 1000000000000000000
                OR NOT coalesce(list_bool_and(list_transform("order".products,
                lambda p: abs(p.price) < 1000000000000000000)), true) THEN 'amount_overflow'
        END AS reason
    FROM messages
),
md5s AS (
    SELECT *, md5(pageview.uid || '+' || pageview.url || '+' || createdAt) AS pv_md5 FROM checked
),
valid_events AS (
    SELECT kafka_partition, kafka_offset, "key" AS user_id, ts_ms, "order" IS NOT NULL AS is_order,
        CASE WHEN "order" IS NULL THEN substr(pv_md5, 1, 8) || '-' || substr(pv_md5, 9, 4) || '-3'
            || substr(pv_md5, 14, 3) || '-' || translate(substr(pv_md5, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')
            || substr(pv_md5, 18, 3) || '-' || substr(pv_md5, 21, 12) END AS pageview_id,
        CASE WHEN "order" IS NULL THEN pageview.channel END AS marketing_channel,
        CASE WHEN "order" IS NULL THEN pageview.campaign END AS campaign,
        CASE WHEN "order" IS NULL THEN pageview.url END AS landing_page,
        "order".orderId AS order_id
    FROM md5s WHERE reason IS NULL
)
"""

CLASSIFIED_EVENTS_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset,
    CASE WHEN pageview IS NOT NULL THEN 'pageView' WHEN "order" IS NOT NULL THEN 'order' ELSE 'unknown' END AS kind
FROM click_events
"""

PAGEVIEW_IDS_SQL = """
WITH m AS (
    SELECT DISTINCT kafka_partition, kafka_offset, md5(pageview.uid || '+' || pageview.url || '+' || createdAt) AS d
    FROM click_events
    WHERE pageview IS NOT NULL AND pageview.uid IS NOT NULL AND pageview.url IS NOT NULL AND createdAt IS NOT NULL
)
SELECT kafka_partition, kafka_offset,
    substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-3' || substr(d, 14, 3) || '-'
    || translate(substr(d, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(d, 18, 3) || '-'
    || substr(d, 21, 12) AS pageview_id
FROM m
"""

EVENT_TIMES_SQL = "WITH " + TIMED_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, ts_ms, timezone('UTC', epoch_ms(ts_ms)) AS event_time, ts_ms IS NOT NULL AS valid
FROM messages
"""

REJECTED_EVENTS_SQL = "WITH " + TIMED_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, reason FROM checked WHERE reason IS NOT NULL
"""

SCALED_AMOUNTS_SQL = """
WITH m AS (
    SELECT DISTINCT kafka_partition, kafka_offset, "order".orderId AS order_id,
        CASE WHEN abs("order".total) < 1000000000000000000
            THEN CAST(CAST("order".total AS DECIMAL(38, 4)) / 10000 AS DECIMAL(18, 4)) END AS total,
        CASE WHEN abs("order".shipping) < 1000000000000000000
            THEN CAST(CAST("order".shipping AS DECIMAL(38, 4)) / 10000 AS DECIMAL(18, 4)) END AS shipping
    FROM click_events WHERE "order" IS NOT NULL
)
SELECT *, total IS NOT NULL AND shipping IS NOT NULL AS fits FROM m
"""

REDELIVERED_EVENTS_SQL = """
SELECT CAST(arg_min(kafka_partition, struct_pack(o := kafka_offset, p := kafka_partition)) AS INTEGER) AS kafka_partition,
    min(kafka_offset) AS kafka_offset,
    CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS messages,
    CAST(count(*) AS BIGINT) AS copies
FROM click_events
GROUP BY "key", createdAt, pageview, "order"
HAVING count(DISTINCT (kafka_partition, kafka_offset)) > 1 OR count(*) > 1
"""

TOP_VISITORS_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
per_user AS (
    SELECT user_id, count(*) AS events, sum(CASE WHEN NOT is_order THEN 1 ELSE 0 END) AS page_views,
        sum(CASE WHEN is_order THEN 1 ELSE 0 END) AS orders
    FROM valid_events GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id,
    CAST(events AS BIGINT) AS events, CAST(page_views AS BIGINT) AS page_views, CAST(orders AS BIGINT) AS orders,
    events / (SELECT count(*) FROM valid_events) AS share
FROM per_user ORDER BY events DESC, user_id LIMIT 10
"""
