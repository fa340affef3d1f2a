"""Sessionization: split each visitor's events by inactivity, channel, purchase and midnight.

Design for scale
----------------
A visitor's events are walked in order ``(ts_ms, is_order, kafka_partition,
kafka_offset)``. A plain window partitioned by visitor would put the busiest
visitor (a monitoring account can send a tenth of all rows) into one task.
Instead the events are shuffled once by ``(user_id, day bucket)``, where the
bucket of an event is the UTC day ``(d * DAY, (d + 1) * DAY]`` it closes. Each
bucket is sessionized locally with window functions, and the buckets of one
visitor are stitched together through a small per-bucket summary (one row per
visitor and active day) with a prefix scan over days. Only that summary is
re-shuffled by visitor, so the heavy data moves once and the hot visitor is
spread over as many tasks as it has active days.

The midnight rule ("an event strictly after the first UTC midnight following
the session's first event opens a new session") is exact for any gap,
including gaps of a day or more, where a session that starts exactly at
midnight swallows the next day; the summary scan resolves those chains with a
parity count instead of a sequential fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import DAY_MS, DEFAULT_GAP_MS, checkpointed

WALK_ORDER = ["ts_ms", "is_order", "kafka_partition", "kafka_offset"]

# Why a session starts, in the order the reasons are checked.
START_REASONS = ("first", "after_order", "gap", "channel", "midnight")


@dataclass(frozen=True)
class SessionRules:
    """Which split rules apply. Inactivity always applies; without ``order_close`` orders are not input."""

    gap_ms: int = DEFAULT_GAP_MS
    channel: bool = True
    order_close: bool = True
    midnight: bool = True

    def __post_init__(self):
        if not isinstance(self.gap_ms, int) or self.gap_ms <= 0:
            raise ValueError(f"gap_ms must be a positive integer, got {self.gap_ms!r}")


ALL_RULES = SessionRules()


def _split_reason(rules: SessionRules, ts: Column, is_order: Column, channel: Column,
                  p_ts: Column, p_order: Column, p_channel: Column) -> Column:
    """The first rule that makes this event open a session, given the previous event (null: none)."""
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if rules.order_close:
        reason = reason.when(p_order, F.lit("after_order"))
    reason = reason.when(ts - p_ts > F.lit(rules.gap_ms), F.lit("gap"))
    if rules.channel:
        reason = reason.when(~is_order & ~channel.eqNullSafe(p_channel), F.lit("channel"))
    return reason


def _start_info(start_ms: Column, session_id: Column, epoch: Column, views_before: Column,
                channel: Column, campaign: Column, landing: Column, reason: Column) -> Column:
    return F.struct(
        start_ms.alias("start_ms"), session_id.alias("session_id"), epoch.alias("epoch"),
        views_before.alias("views_before"), channel.alias("channel"), campaign.alias("campaign"),
        landing.alias("landing"), reason.alias("reason"))


def sessionize(events: DataFrame, rules: SessionRules = ALL_RULES) -> DataFrame:
    """Assign every event to a session of its visitor.

    Adds ``session_seq`` (1, 2, ... per visitor in walk order), ``session_id``
    (the first page view's id, null for a session holding only an order),
    ``session_start_ms``, ``is_session_start``, ``start_reason``, ``epoch`` (the
    visitor's orders before the event), ``visitor_orders`` (all its orders),
    ``session_epoch`` (the epoch of the session's first event), the first view's ``session_channel``,
    ``session_campaign`` and ``session_landing_page``, and the snapshot metrics
    ``page_view_count`` (views of the session so far), ``duration_millis`` and
    ``duration_millis_delta``. Copies of one message (same partition and
    offset) are dropped. The events are parsed and shuffled here, once, and kept
    in the checkpoint folder.
    """
    ev = events
    if not rules.order_close:
        ev = ev.filter(~F.col("is_order"))
    ev = ev.withColumn("_chunk", F.floor((F.col("ts_ms") - F.lit(1)) / F.lit(DAY_MS)).cast("long"))

    w = Window.partitionBy("user_id", "_chunk").orderBy(*WALK_ORDER)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)

    # Copies of one message sort next to each other inside the bucket shuffle.
    copy_of_prev = ((F.lag("kafka_partition").over(w) == F.col("kafka_partition"))
                    & (F.lag("kafka_offset").over(w) == F.col("kafka_offset")))
    ev = ev.withColumn("_copy", F.coalesce(copy_of_prev, F.lit(False))).filter(~F.col("_copy")).drop("_copy")

    view = ~F.col("is_order")
    ev = ev.withColumns({
        "_rn": F.row_number().over(w),
        "_reason_local": F.when(F.row_number().over(w) > 1, _split_reason(
            rules, F.col("ts_ms"), F.col("is_order"), F.col("marketing_channel"),
            F.lag("ts_ms").over(w), F.lag("is_order").over(w), F.lag("marketing_channel").over(w))),
    })
    local_start = F.col("_reason_local").isNotNull()
    ev = ev.withColumns({
        "_local_start": local_start,
        "_cum_views": F.sum(view.cast("long")).over(w_run),
        "_orders_before": F.sum(F.col("is_order").cast("long")).over(w_run) - F.col("is_order").cast("long"),
        "_inner_cnt": F.sum(local_start.cast("long")).over(w_run),
        "_prev_view_ts": F.last(F.when(view, F.col("ts_ms")), ignorenulls=True).over(w_before),
    })
    local_info = _start_info(
        F.col("ts_ms"), F.when(view, F.col("pageview_id")), F.col("_orders_before"),
        F.col("_cum_views") - view.cast("long"),
        F.when(view, F.col("marketing_channel")), F.when(view, F.col("campaign")),
        F.when(view, F.col("landing_page")), F.col("_reason_local"))
    ev = ev.withColumn("_last_inner", F.last(F.when(F.col("_local_start"), local_info), ignorenulls=True)
                       .over(w_run))

    # The buckets are read twice from here on: for their summary, and to be joined with it.
    ev = checkpointed(ev)
    chunks = _stitch_chunks(ev, rules)

    joined = ev.join(chunks, ["user_id", "_chunk"], "inner")
    is_first = F.col("_rn") == 1
    inner = F.col("_last_inner")
    inner_global = _start_info(
        inner["start_ms"], inner["session_id"], inner["epoch"] + F.col("_order_offset"),
        inner["views_before"] + F.col("_view_offset"), inner["channel"], inner["campaign"],
        inner["landing"], inner["reason"])
    info = (F.when(F.col("_inner_cnt") > 0, inner_global)
            .when(F.col("_starts_first"), F.col("_first_info"))
            .otherwise(F.col("_carry_in")))
    is_start = F.when(is_first, F.col("_starts_first")).otherwise(F.col("_local_start"))
    reason = F.when(is_first, F.col("_first_info.reason")).otherwise(F.col("_reason_local"))
    prev_view = F.coalesce(F.col("_prev_view_ts"), F.col("_prev_view_in"))
    out = joined.withColumn("_info", info)
    out = out.withColumns({
        "is_session_start": is_start,
        "start_reason": F.when(is_start, reason),
        "session_seq": F.col("_seq_offset") + F.col("_starts_first").cast("long") + F.col("_inner_cnt"),
        "session_id": F.col("_info.session_id"),
        "session_start_ms": F.col("_info.start_ms"),
        "epoch": F.col("_order_offset") + F.col("_orders_before"),
        "visitor_orders": F.col("_visitor_orders"),
        "session_epoch": F.col("_info.epoch"),
        "session_channel": F.col("_info.channel"),
        "session_campaign": F.col("_info.campaign"),
        "session_landing_page": F.col("_info.landing"),
        "page_view_count": F.when(view, F.col("_view_offset") + F.col("_cum_views") - F.col("_info.views_before")),
        "duration_millis": F.when(view, F.col("ts_ms") - F.col("_info.start_ms")),
        "duration_millis_delta": F.when(view, F.when(is_start, F.lit(0).cast("long"))
                                        .otherwise(F.col("ts_ms") - prev_view)),
    })
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def _stitch_chunks(ev: DataFrame, rules: SessionRules) -> DataFrame:
    """Per (visitor, day bucket): offsets and the session carried in from earlier buckets."""
    view = ~F.col("is_order")
    summary = ev.groupBy("user_id", "_chunk").agg(
        F.min(F.struct(*WALK_ORDER, "marketing_channel", "pageview_id", "campaign", "landing_page"))
        .alias("_first"),
        F.max(F.struct(*WALK_ORDER, "marketing_channel")).alias("_last"),
        F.sum(F.col("_local_start").cast("long")).alias("_n_inner"),
        F.max(F.when(F.col("_local_start"), F.struct(*WALK_ORDER, "_last_inner"))).alias("_li"),
        F.sum(view.cast("long")).alias("_n_views"),
        F.sum(F.col("is_order").cast("long")).alias("_n_orders"),
        F.max(F.when(view, F.col("ts_ms"))).alias("_last_view_ts"),
    )
    wu = Window.partitionBy("user_id").orderBy("_chunk")
    wu_before = wu.rowsBetween(Window.unboundedPreceding, -1)
    first, prev_last = F.col("_first"), F.lag("_last").over(wu)
    s = summary.withColumns({"_prev_last": prev_last, "_prev_chunk": F.lag("_chunk").over(wu)})
    s = s.withColumn("_first_reason", F.when(F.col("_prev_last").isNull(), F.lit("first")).otherwise(
        _split_reason(rules, first["ts_ms"], first["is_order"], first["marketing_channel"],
                      F.col("_prev_last.ts_ms"), F.col("_prev_last.is_order"),
                      F.col("_prev_last.marketing_channel"))))
    s = s.withColumn("_first_seg", F.col("_first_reason").isNotNull())
    if rules.midnight:
        right_edge = (F.col("_chunk") + 1) * F.lit(DAY_MS)
        consecutive = F.coalesce(F.col("_prev_chunk") == F.col("_chunk") - 1, F.lit(False))
        has_inner = F.col("_n_inner") > 0
        # Does the session open at the end of this bucket reach into the next one?
        # Only a session that starts exactly at the bucket's closing midnight does.
        # Without inner starts that depends on whether the first row started one.
        s = s.withColumns({
            "_consecutive": consecutive,
            "_pass": ~has_inner & (first["ts_ms"] == right_edge),
            "_link_const": has_inner & (F.col("_li._last_inner.start_ms") == right_edge),
            "_rnum": F.row_number().over(wu),
        })
        s = s.withColumns({
            "_anchored": F.col("_first_seg") | ~F.col("_consecutive")
            | ~F.coalesce(F.lag("_pass").over(wu), F.lit(False)),
            "_anchor_val": F.col("_first_seg") | ~F.col("_consecutive")
            | ~F.coalesce(F.lag("_link_const").over(wu), F.lit(False)),
        })
        running = wu.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        s = s.withColumns({
            "_run_base": F.last(F.when(F.col("_anchored"), F.col("_rnum")), ignorenulls=True).over(running),
            "_run_val": F.last(F.when(F.col("_anchored"), F.col("_anchor_val")), ignorenulls=True).over(running),
        })
        s = s.withColumn("_starts_first", F.when((F.col("_rnum") - F.col("_run_base")) % 2 == 0,
                                                 F.col("_run_val")).otherwise(~F.col("_run_val")))
        s = s.withColumn("_first_reason", F.when(F.col("_first_seg"), F.col("_first_reason"))
                         .when(F.col("_starts_first"), F.lit("midnight")))
    else:
        s = s.withColumn("_starts_first", F.col("_first_seg"))
    s = s.withColumns({
        "_seq_offset": F.coalesce(F.sum(F.col("_starts_first").cast("long") + F.col("_n_inner")).over(wu_before),
                                  F.lit(0).cast("long")),
        "_order_offset": F.coalesce(F.sum("_n_orders").over(wu_before), F.lit(0).cast("long")),
        "_visitor_orders": F.sum("_n_orders").over(
            wu.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_view_offset": F.coalesce(F.sum("_n_views").over(wu_before), F.lit(0).cast("long")),
        "_prev_view_in": F.max("_last_view_ts").over(wu_before),
    })
    first_view = ~first["is_order"]
    first_info = _start_info(
        first["ts_ms"], F.when(first_view, first["pageview_id"]), F.col("_order_offset"),
        F.col("_view_offset"), F.when(first_view, first["marketing_channel"]),
        F.when(first_view, first["campaign"]), F.when(first_view, first["landing_page"]),
        F.col("_first_reason"))
    li = F.col("_li._last_inner")
    inner_info = _start_info(
        li["start_ms"], li["session_id"], li["epoch"] + F.col("_order_offset"),
        li["views_before"] + F.col("_view_offset"), li["channel"], li["campaign"], li["landing"],
        li["reason"])
    end_info = (F.when(F.col("_n_inner") > 0, inner_info)
                .when(F.col("_starts_first"), first_info))
    s = s.withColumns({"_first_info": first_info, "_end_info": end_info})
    s = s.withColumn("_carry_in", F.last("_end_info", ignorenulls=True).over(wu_before))
    return s.select("user_id", "_chunk", "_starts_first", "_first_info", "_carry_in", "_seq_offset",
                    "_order_offset", "_visitor_orders", "_view_offset", "_prev_view_in")


# ---------------------------------------------------------------------------
# Projections and aggregates over sessionized events
# ---------------------------------------------------------------------------

SESSIONIZED_COLUMNS = ["kafka_partition", "kafka_offset", "user_id", "ts_ms", "is_order",
                       "session_seq", "session_id", "session_start_ms"]


def session_snapshots(sessionized: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The session as of each page view: running count, duration, last step and window bounds."""
    return (sessionized.filter(~F.col("is_order"))
            .select("kafka_partition", "kafka_offset", "session_id", "user_id", "ts_ms",
                    F.col("ts_ms").alias("window_from"),
                    (F.col("ts_ms") + F.lit(gap_ms)).alias("window_to"),
                    "page_view_count", "duration_millis", "duration_millis_delta",
                    F.col("session_channel").alias("marketing_channel"),
                    F.col("session_campaign").alias("campaign"),
                    F.col("session_landing_page").alias("landing_page")))


def session_deltas(sessionized: DataFrame) -> DataFrame:
    """One additive row per page view: count 1 and the time since the session's previous view."""
    return (sessionized.filter(~F.col("is_order"))
            .select("kafka_partition", "kafka_offset", "session_id", "user_id",
                    F.col("session_channel").alias("marketing_channel"),
                    F.col("session_campaign").alias("campaign"),
                    "ts_ms", F.lit(1).cast("long").alias("page_view_count"),
                    F.col("duration_millis_delta").alias("duration_millis")))


def split_order_markers(sessionized_or_events: DataFrame) -> DataFrame:
    """The marker each order leaves while sessionizing, apart from real session output."""
    return (sessionized_or_events.filter(F.col("is_order"))
            .select("kafka_partition", "kafka_offset", F.col("order_id").alias("marker_id"), "user_id",
                    "ts_ms", F.col("ts_ms").alias("window_from"), F.col("ts_ms").alias("window_to"),
                    F.lit(0).cast("long").alias("page_view_count"),
                    F.lit(0).cast("long").alias("duration_millis")))


def session_summary(sessionized: DataFrame) -> DataFrame:
    """One row per session with a page view: views, first and last view time, first view's attributes.

    Partial aggregation runs map-side; a session crosses at most the midnight
    instant into a second day bucket, so the final merge is small.
    """
    view = ~F.col("is_order")
    agg = sessionized.groupBy("user_id", "session_seq").agg(
        F.sum(view.cast("long")).alias("page_view_count"),
        F.min(F.when(view, F.col("ts_ms"))).alias("session_start_ms"),
        F.max(F.when(view, F.col("ts_ms"))).alias("session_end_ms"),
        F.max("session_id").alias("session_id"),
        F.max("session_epoch").alias("session_epoch"),
        F.max("visitor_orders").alias("visitor_orders"),
        F.max(F.struct("session_channel", "session_campaign", "session_landing_page")).alias("_first"),
        F.max(F.col("is_order")).alias("closed_by_order"),
    )
    return (agg.filter(F.col("page_view_count") > 0)
            .select("user_id", "session_seq", "session_id", "session_start_ms", "session_end_ms",
                    "page_view_count",
                    (F.col("session_end_ms") - F.col("session_start_ms")).alias("duration_millis"),
                    F.col("_first.session_channel").alias("marketing_channel"),
                    F.col("_first.session_campaign").alias("campaign"),
                    F.col("_first.session_landing_page").alias("landing_page"),
                    "closed_by_order", "session_epoch", "visitor_orders"))


def session_cumulative_metrics(sessionized: DataFrame) -> DataFrame:
    """Session metrics with all running snapshots added together (n views give n(n+1)/2)."""
    views = sessionized.filter(~F.col("is_order"))
    return (views.groupBy("user_id", "session_id", "session_seq").agg(
        F.min("ts_ms").alias("ts_ms"),
        F.sum("page_view_count").alias("page_view_count"),
        F.sum("duration_millis").alias("duration_millis"),
        F.max(F.struct("session_channel", "session_campaign", "session_landing_page")).alias("_first"))
        .select("user_id", "session_id", "ts_ms", "page_view_count", "duration_millis",
                F.col("_first.session_channel").alias("marketing_channel"),
                F.col("_first.session_campaign").alias("campaign"),
                F.col("_first.session_landing_page").alias("landing_page")))


def split_reason_counts(sessionized: DataFrame) -> DataFrame:
    """How sessions start: first event, after an order, inactivity, channel change or midnight."""
    return (sessionized.filter(F.col("is_session_start"))
            .groupBy(F.col("start_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("sessions")))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), for gaps under a day: a
# session is (visitor, segment, day), where an event exactly at midnight that
# continues a segment still belongs to the day before.
# ---------------------------------------------------------------------------

def _sessions_sql(gap_ms: int) -> str:
    from sessionflow.operators.events import TIMED_MESSAGES_SQL
    return "WITH " + TIMED_MESSAGES_SQL + f""",
walked AS (
    SELECT *, lag(ts_ms) OVER u AS p_ts, lag(is_order) OVER u AS p_ord,
        lag(marketing_channel) OVER u AS p_ch, row_number() OVER u AS rn
    FROM valid_events
    WINDOW u AS (PARTITION BY user_id ORDER BY ts_ms, is_order, kafka_partition, kafka_offset)
),
segmented AS (
    SELECT *,
        CASE WHEN rn = 1 THEN 'first' WHEN p_ord THEN 'after_order' WHEN ts_ms - p_ts > {gap_ms} THEN 'gap'
             WHEN NOT is_order AND marketing_channel IS DISTINCT FROM p_ch THEN 'channel' END AS seg_reason
    FROM walked
),
numbered AS (
    SELECT *, sum(CASE WHEN seg_reason IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
        ORDER BY ts_ms, is_order, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS seg,
        floor(ts_ms / 86400000) - CASE WHEN ts_ms % 86400000 = 0 AND seg_reason IS NULL THEN 1 ELSE 0 END AS sday
    FROM segmented
),
sessioned AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY seg, sday) AS session_seq FROM numbered
),
sessionized AS (
    SELECT *,
        first_value(pageview_id) OVER s AS session_id,
        first_value(ts_ms) OVER s AS session_start_ms,
        row_number() OVER s AS pos_in_session,
        first_value(seg_reason) OVER s AS first_seg_reason
    FROM sessioned
    WINDOW s AS (PARTITION BY user_id, session_seq ORDER BY ts_ms, is_order, kafka_partition, kafka_offset)
)
"""


SESSIONIZED_EVENTS_SQL = _sessions_sql(1_800_000) + """
SELECT kafka_partition, kafka_offset, user_id, ts_ms, is_order, CAST(session_seq AS BIGINT) AS session_seq,
    session_id, session_start_ms
FROM sessionized
"""

SESSION_SUMMARY_SQL = _sessions_sql(1_800_000) + """
SELECT user_id, CAST(session_seq AS BIGINT) AS session_seq, max(session_id) AS session_id,
    min(CASE WHEN NOT is_order THEN ts_ms END) AS session_start_ms,
    max(CASE WHEN NOT is_order THEN ts_ms END) AS session_end_ms,
    CAST(sum(CASE WHEN NOT is_order THEN 1 ELSE 0 END) AS BIGINT) AS page_view_count,
    max(CASE WHEN NOT is_order THEN ts_ms END) - min(CASE WHEN NOT is_order THEN ts_ms END) AS duration_millis,
    arg_min_null(marketing_channel, CASE WHEN NOT is_order THEN pos_in_session END) AS marketing_channel,
    arg_min_null(campaign, CASE WHEN NOT is_order THEN pos_in_session END) AS campaign,
    arg_min_null(landing_page, CASE WHEN NOT is_order THEN pos_in_session END) AS landing_page,
    bool_or(is_order) AS closed_by_order
FROM sessionized
GROUP BY user_id, session_seq
HAVING sum(CASE WHEN NOT is_order THEN 1 ELSE 0 END) > 0
"""

SPLIT_REASONS_SQL = _sessions_sql(1_800_000) + """
SELECT coalesce(first_seg_reason, 'midnight') AS reason, CAST(count(*) AS BIGINT) AS sessions
FROM sessionized WHERE pos_in_session = 1
GROUP BY 1
"""
