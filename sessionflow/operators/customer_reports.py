"""Reports that follow visitors: purchase funnel, weekly cohorts, attribution models compared, stored orders audited,
products bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.config import DAY_MS, stored
from sessionflow.operators.analytics import NO_CHANNEL
from sessionflow.operators.attribution import ORDER_KEY
from sessionflow.operators.sessions import WALK_ORDER

FUNNEL_PAGES = ("/cart", "/checkout")


def url_path(url: Column) -> Column:
    """The path of a URL: without scheme and host, up to the first '?' or '#'."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def purchase_funnel(sessionized: DataFrame, summary: DataFrame, pages: Sequence[str] = FUNNEL_PAGES) -> DataFrame:
    """Sessions per channel that reach each page in turn and then an order; step 0 counts every session.

    Only views of the funnel's pages are gathered per session, in walk order. Taking each page at its first view after
    the page before reaches as far as any other choice would.
    """
    number = F.array_position(F.array(*[F.lit(p) for p in pages]), url_path(F.col("landing_page"))).cast("int")
    seen = sessionized.filter(~F.col("is_order")).withColumn("page", number).filter(F.col("page") > 0).groupBy(
        "user_id", "session_seq").agg(F.sort_array(F.collect_list(F.struct(*WALK_ORDER, "page"))).alias("seen"))
    reached = F.aggregate("seen", F.lit(0), lambda done, view: F.when(
        view["page"] == done + 1, done + 1).otherwise(done))
    done = F.coalesce(reached, F.lit(0))
    sessions = summary.join(seen, ["user_id", "session_seq"], "left").select(
        "marketing_channel", F.when((done == len(pages)) & F.col("closed_by_order"), len(pages) + 1).otherwise(
            done).alias("done"))
    names = ["session", *pages, "order"]
    counts = sessions.groupBy("marketing_channel").agg(
        *[F.sum((F.col("done") >= i).cast("long")).alias(f"n{i}") for i in range(len(names))])
    steps = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(name).alias("step"), F.col(f"n{i}").alias("sessions"))
                      for i, name in enumerate(names)])
    return counts.select("marketing_channel", F.inline(steps))


def visitor_cohorts(events: DataFrame) -> DataFrame:
    """Per week of first visit and week since: returning visitors, orders and revenue. Weeks start on Monday, UTC."""
    week = F.floor((F.floor(F.col("ts_ms") / DAY_MS) + 3) / 7).cast("int")
    weekly = events.groupBy("user_id", week.alias("week")).agg(
        F.sum(F.col("is_order").cast("long")).alias("orders"), F.sum("total").alias("revenue"))
    first = weekly.groupBy("user_id").agg(F.min("week").alias("first"))
    return weekly.join(first, "user_id").groupBy("first", (F.col("week") - F.col("first")).alias("week_no")).agg(
        F.count("*").alias("visitors"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("revenue")).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("first") * 7 - 3).alias("cohort_week"), "week_no",
        "visitors", "orders", "revenue")


def compare_attribution_models(orders: DataFrame, weighted: DataFrame, learned: DataFrame,
                               markov: DataFrame) -> DataFrame:
    """Orders credited to each channel by four models, side by side.

    ``orders`` hold their session lists; ``weighted`` and ``learned`` hold the same lists with a weight per session.
    """
    weights = [df.select(*ORDER_KEY, F.col("sessions.weight").alias(name))
               for name, df in (("weighted", weighted), ("learned", learned))]
    lists = orders.filter(F.size("sessions") > 0).select(
        *ORDER_KEY, F.col("sessions.marketing_channel").alias("channel"))
    for df in weights:
        lists = lists.join(df, ORDER_KEY)
    def share(name):
        total = F.aggregate(name, F.lit(0.0), lambda s, w: s + w)
        return F.transform(name, lambda w: F.when(total > 0, w / total).otherwise(1 / F.size(name)))
    sessions = lists.select(F.size("channel").alias("n"), F.posexplode(F.arrays_zip(
        "channel", share("weighted").alias("weighted"), share("learned").alias("learned"))).alias("place", "s"))
    credit = sessions.groupBy(F.coalesce("s.channel", F.lit(NO_CHANNEL)).alias("channel")).agg(
        F.sum((F.col("place") == F.col("n") - 1).cast("long")).alias("last_touch_orders"),
        F.sum("s.weighted").alias("weighted_orders"), F.sum("s.learned").alias("learned_orders"))
    return markov.join(credit, "channel", "left").select(
        "channel", F.coalesce("last_touch_orders", F.lit(0)).alias("last_touch_orders"),
        F.coalesce("weighted_orders", F.lit(0.0)).alias("weighted_orders"),
        F.coalesce("learned_orders", F.lit(0.0)).alias("learned_orders"),
        F.col("credited_orders").alias("markov_orders"))


def audit_stored_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare each stored order's session metrics with the sessions table, both compacted."""
    table = sessions.groupBy("sessionId").agg(
        F.sum("pageViewCount").alias("table_page_views"), F.sum("durationMillis").alias("table_duration_millis"))
    found = orders.join(table, "sessionId", "left")
    same = (F.col("pageViewCount") == F.col("table_page_views")) & (
        F.col("durationMillis") == F.col("table_duration_millis"))
    status = (F.when(F.col("weight") == 0, "no_session").when(F.col("table_page_views").isNull(), "missing")
              .when(~same, "differs").otherwise("ok"))
    return found.select(
        F.col("orderId").alias("order_id"), F.col("sessionId").alias("session_id"), "event_date",
        F.col("pageViewCount").alias("order_page_views"), "table_page_views",
        F.col("durationMillis").alias("order_duration_millis"), "table_duration_millis", status.alias("status"))


def products_bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance (`lift`).

    A basket is the set of products over all events of one order id, so an order sent again counts once. The lift is the
    number of common baskets over the number to expect if products were bought independently.
    """
    product = F.explode("products.productId").alias("product")
    baskets = events.filter(F.col("is_order") & F.col("order_id").isNotNull()).select("order_id", product).filter(
        F.col("product").isNotNull()).distinct().transform(stored)
    n_baskets = baskets.select("order_id").distinct().count()
    orders = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    a, b = (baskets.select("order_id", F.col("product").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(
            f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * n_baskets / chance).alias("lift"))
