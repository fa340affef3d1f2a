"""Traffic and attribution analytics over sessions and attributed orders.

All heavy work is aggregation with map-side partial results. Global orders
(the late-event frontier) are computed per time bucket and stitched through a
small per-bucket table, never in a single task. The Markov model aggregates
transition counts in Spark and only solves the tiny state matrix on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import utc_date_of_ms

NO_CHANNEL = "(none)"
# Prefix that tells the channels of a path from its start and ends.
CHANNEL = "channel:"


def channel_daily_summary(summary: DataFrame, attributed: DataFrame) -> DataFrame:
    """Sessions, page views, credited orders and revenue per UTC day and channel ('' for none)."""
    sessions = (summary.groupBy(utc_date_of_ms(F.col("session_start_ms")).alias("event_date"),
                                F.coalesce(F.col("marketing_channel"), F.lit("")).alias("channel"))
                .agg(F.count(F.lit(1)).alias("sessions"), F.sum("page_view_count").alias("page_views")))
    orders = (attributed.groupBy(utc_date_of_ms(F.col("ts_ms")).alias("event_date"),
                                 F.coalesce(F.col("marketing_channel"), F.lit("")).alias("channel"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")))
    zero = F.lit(0).cast("long")
    return (sessions.join(orders, ["event_date", "channel"], "full_outer")
            .select("event_date", "channel",
                    F.coalesce("sessions", zero).cast("long").alias("sessions"),
                    F.coalesce("page_views", zero).cast("long").alias("page_views"),
                    F.coalesce("orders", zero).cast("long").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue")))


def attributed_revenue_by_channel(attributed: DataFrame, matched: DataFrame) -> DataFrame:
    """Orders, revenue and returns per last-touch channel, with the return rate."""
    returned = matched.select("kafka_partition", "kafka_offset").distinct().withColumn("_ret", F.lit(True))
    flagged = attributed.join(returned, ["kafka_partition", "kafka_offset"], "left")
    is_ret = F.coalesce(F.col("_ret"), F.lit(False))
    agg = flagged.groupBy("marketing_channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"),
        F.sum(is_ret.cast("long")).alias("returned"),
        F.sum(F.when(is_ret, F.col("total"))).alias("returned_revenue"))
    return agg.select("marketing_channel", F.col("orders").cast("long"),
                      F.col("revenue").cast("decimal(28,4)"), F.col("returned").cast("long"),
                      F.coalesce(F.col("returned_revenue"), F.lit(0)).cast("decimal(28,4)").alias("returned_revenue"),
                      (F.col("returned") / F.col("orders")).cast("double").alias("return_rate"))


def campaign_conversion(summary: DataFrame) -> DataFrame:
    """Share of sessions per (channel, campaign) that an order closed."""
    agg = summary.groupBy("marketing_channel", "campaign").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("closed_by_order").cast("long")).alias("converted"))
    return agg.select("marketing_channel", "campaign", F.col("sessions").cast("long"),
                      F.col("converted").cast("long"),
                      (F.col("converted") / F.col("sessions")).cast("double").alias("conversion"))


def time_to_order(attributed: DataFrame) -> DataFrame:
    """For orders with sessions: first-touch channel, number of sessions, and time since the first one."""
    return (attributed.filter(F.col("n_sessions") > 0)
            .select("kafka_partition", "kafka_offset", "order_id", "first_channel",
                    F.col("n_sessions").alias("sessions"),
                    (F.col("ts_ms") - F.col("first_session_start_ms")).alias("ms_to_order")))


def top_landing_pages(summary: DataFrame, k: int = 20) -> DataFrame:
    """The k landing pages opening the most sessions (ties by page, code-point order)."""
    counts = summary.groupBy("landing_page").agg(F.count(F.lit(1)).alias("sessions"))
    top = counts.orderBy(F.col("sessions").desc(), F.col("landing_page").asc()).limit(k)
    w = Window.orderBy(F.col("sessions").desc(), F.col("landing_page").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "landing_page",
                      F.col("sessions").cast("long"))


def top_visitors_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The k visitors with the most valid events, with their share of all events."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum((~F.col("is_order")).cast("long")).alias("page_views"),
        F.sum(F.col("is_order").cast("long")).alias("orders"))
    total = events.select(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id",
                      F.col("events").cast("long"), F.col("page_views").cast("long"),
                      F.col("orders").cast("long"), (F.col("events") / total).cast("double").alias("share"))


def product_revenue_by_channel(lines: DataFrame) -> DataFrame:
    """Units and exact revenue per (last-touch channel, product); orders counts distinct order events."""
    priced = F.col("product_price").isNotNull() & F.col("product_quantity").isNotNull()
    agg = lines.groupBy("marketing_channel", "product_id").agg(
        F.sum(F.when(priced, F.col("product_quantity"))).alias("units"),
        F.sum(F.when(priced, F.col("product_price") * F.col("product_quantity"))).alias("revenue"),
        F.count_distinct(F.struct("kafka_partition", "kafka_offset")).alias("orders"))
    return agg.select("marketing_channel", "product_id", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                      F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
                      F.col("orders").cast("long"))


def distinct_visitor_sketches(summary: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketches of visitors per UTC day and channel."""
    return summary.groupBy(utc_date_of_ms(F.col("session_start_ms")).alias("event_date"),
                           "marketing_channel").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))


def approx_distinct_visitors(summary: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct visitors per day and channel; sketches merge with ``hll_union_agg``."""
    return (distinct_visitor_sketches(summary, lg_config_k)
            .select("event_date", "marketing_channel",
                    F.hll_sketch_estimate("sketch").cast("double").alias("visitors")))


def approx_duration_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of session duration per channel, rank error 1/accuracy."""
    q = F.percentile_approx("duration_millis", [0.5, 0.9, 0.99], accuracy)
    return (summary.groupBy("marketing_channel").agg(q.alias("_q"))
            .select("marketing_channel", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def late_event_audit(events: DataFrame, delay_ms: int = 0, bucket_ms: int = 60_000,
                     frontier_ms: int | None = None) -> DataFrame:
    """Events behind the event-time frontier of earlier arrivals by more than ``delay_ms``.

    Arrival order is (broker_ts, kafka_partition, kafka_offset). The running
    maximum of event time is computed per arrival bucket of ``bucket_ms`` and
    stitched across buckets through one row per bucket, so no task holds the
    whole stream. ``frontier_ms`` is the latest event time of arrivals before
    ``events``, if there were any.
    """
    order = ["broker_ts", "kafka_partition", "kafka_offset"]
    ev = events.withColumn("_bucket", F.floor(F.unix_micros("broker_ts") / F.lit(bucket_ms * 1000)).cast("long"))
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ev.withColumn("_prev_max", F.max("ts_ms").over(w))
    buckets = ev.groupBy("_bucket").agg(F.max("ts_ms").alias("_bucket_max"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    frontier = buckets.select("_bucket", F.max("_bucket_max").over(wb).alias("_frontier_in"))
    joined = local.join(frontier, "_bucket", "left")
    frontier_all = F.greatest(F.col("_prev_max"), F.col("_frontier_in"), F.lit(frontier_ms).cast("long"))
    lateness = frontier_all - F.col("ts_ms")
    return (joined.filter(lateness > F.lit(delay_ms))
            .select("kafka_partition", "kafka_offset", "user_id", "ts_ms", "broker_ts",
                    lateness.alias("lateness_ms")))


# ---------------------------------------------------------------------------
# Markov chain attribution
# ---------------------------------------------------------------------------

def channel_path_transitions(summary: DataFrame, order_epochs: DataFrame) -> DataFrame:
    """Transition counts (from_state, to_state, n) over visitor epochs of sessions.

    A path is one visitor epoch: its session channels in order, from 'start' to
    'conv' when an order ends the epoch, else 'null'. Neighbouring sessions meet
    through an equi-join on (visitor, session number), so a visitor with many
    sessions is spread over many tasks.
    """
    channel = F.coalesce(F.col("marketing_channel"), F.lit(NO_CHANNEL))
    s = summary.select("user_id", "session_seq", F.col("session_epoch").alias("epoch"),
                       F.concat(F.lit(CHANNEL), channel).alias("state"))
    prev = s.select("user_id", (F.col("session_seq") + 1).alias("session_seq"), "epoch",
                    F.col("state").alias("from_state"))
    steps = (s.join(prev, ["user_id", "session_seq", "epoch"], "left")
             .select(F.coalesce("from_state", F.lit("start")).alias("from_state"), F.col("state").alias("to_state")))
    ends = s.groupBy("user_id", "epoch").agg(F.max_by("state", "session_seq").alias("from_state"))
    converted = order_epochs.select("user_id", "epoch").distinct().withColumn("_conv", F.lit(True))
    exits = (ends.join(converted, ["user_id", "epoch"], "left")
             .select("from_state", F.when(F.col("_conv"), F.lit("conv")).otherwise(F.lit("null")).alias("to_state")))
    return steps.unionByName(exits).groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """Per channel state: the share of conversions lost if every path into it ended there.

    With N the inverse of I - Q, N[a, c] / N[c, c] is the chance to get from a to c at all. What is lost without c is
    that chance from the start, times the chance to convert from c, so one inverse answers for all channels.
    """
    states = sorted({s for pair in counts for s in pair} - {"start", "conv", "null"})
    index = {s: i for i, s in enumerate(["start", *states])}
    moves, converts = np.zeros((len(index),) * 2), np.zeros(len(index))
    total = np.zeros(len(index))
    for (source, target), n in counts.items():
        total[index[source]] += n
        if target == "conv":
            converts[index[source]] += n
        elif target in index:
            moves[index[source], index[target]] += n
    total = np.maximum(total, 1)
    visits = np.linalg.inv(np.eye(len(index)) - moves / total[:, None])
    chance = visits @ (converts / total)
    lost = visits[0] / np.diag(visits) * chance
    return {s: float(lost[i] / chance[0]) if chance[0] > 0 else 0.0 for s, i in index.items() if s != "start"}


def markov_channel_attribution(spark: SparkSession, transitions: DataFrame) -> DataFrame:
    """Removal effect of each channel in a first-order chain, and the orders it is credited with.

    The driver holds the transition counts between distinct channels, as a square matrix.
    """
    counts = {(r.from_state, r.to_state): int(r.n) for r in transitions.collect()}
    conversions = sum(n for (_, target), n in counts.items() if target == "conv")
    effects = removal_effects(counts)
    total = sum(effects.values())
    return spark.createDataFrame(
        [(s.removeprefix(CHANNEL), e, conversions * e / total if total > 0 else 0.0) for s, e in effects.items()],
        "channel string, removal_effect double, credited_orders double")


# ---------------------------------------------------------------------------
# Learned session weights
# ---------------------------------------------------------------------------

def learn_channel_weights(summary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per channel: the share of its sessions that some order took, scaled to a weight of 10 to 100."""
    taken = (pairs.filter(F.col("s_session_id").isNotNull())
             .select(F.col("user_id"), F.col("s_session_seq").alias("session_seq")).distinct()
             .withColumn("_taken", F.lit(1)))
    labelled = (summary.join(taken, ["user_id", "session_seq"], "left")
                .select(F.coalesce(F.col("marketing_channel"), F.lit(NO_CHANNEL)).alias("channel"),
                        F.coalesce(F.col("_taken"), F.lit(0)).alias("label")))
    rates = labelled.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"),
                                            F.avg("label").alias("conversion_rate"))
    top = rates.select(F.max("conversion_rate")).scalar()
    return rates.select(
        "channel", F.col("sessions").cast("long"), F.col("conversion_rate").cast("double"),
        F.when(top > 0, F.round(F.lit(10) + F.lit(90) * F.col("conversion_rate") / top))
        .otherwise(F.lit(10)).cast("long").alias("weight"))


def apply_learned_weights(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Each order's sessions, oldest first, weighted by the learned weight of their channel."""
    keyed = pairs.withColumn("_channel", F.coalesce(F.col("s_marketing_channel"), F.lit(NO_CHANNEL)))
    w = weights.select(F.col("channel").alias("_channel"), F.col("weight").alias("_w"))
    joined = keyed.join(w, "_channel", "left")
    element = F.struct(F.col("s_session_start_ms").alias("k1"), F.col("s_session_seq").alias("k2"),
                       F.struct(F.col("s_session_id").alias("session_id"),
                                F.coalesce(F.col("_w"), F.lit(10)).cast("long").alias("weight")).alias("e"))
    agg = joined.groupBy("user_id", "_epoch", "kafka_partition", "kafka_offset").agg(
        F.first("order_id").alias("order_id"),
        F.collect_list(F.when(F.col("s_session_id").isNotNull(), element)).alias("_s"))
    return agg.select("kafka_partition", "kafka_offset", "order_id",
                      F.transform(F.sort_array("_s"), lambda x: x["e"]).alias("sessions"))
