"""Visitor reports against small inputs worked out by hand; visitors, pages and orders are invented."""

from decimal import Decimal

from sessionflow.operators import customer_reports as reports

DAY = 86_400_000


def test_funnel_counts_pages_in_turn(spark):
    urls = {1: ["https://s.example/cart?x=1", "/checkout#top"], 2: ["/checkout", "/cart"], 3: ["/Cart"],
            4: ["/cart", "/cart", "/checkout"]}
    views = [(f"u{s}", 1, i, False, 0, i, url) for s, pages in urls.items() for i, url in enumerate(pages)]
    sessionized = spark.createDataFrame(views, "user_id string, session_seq bigint, ts_ms bigint, is_order boolean, "
                                        "kafka_partition int, kafka_offset bigint, landing_page string")
    summary = spark.createDataFrame([("u1", 1, "ads", True), ("u2", 1, "ads", True), ("u3", 1, None, False),
                                     ("u4", 1, "ads", False)],
                                    "user_id string, session_seq bigint, marketing_channel string, closed_by_order boolean")
    rows = {(r.marketing_channel, r.step): r.sessions for r in reports.purchase_funnel(sessionized, summary).collect()}
    assert rows == {("ads", "session"): 3, ("ads", "/cart"): 3, ("ads", "/checkout"): 2, ("ads", "order"): 1,
                    (None, "session"): 1, (None, "/cart"): 0, (None, "/checkout"): 0, (None, "order"): 0}


def test_cohorts_start_on_mondays(spark):
    monday = 4 * DAY  # 1970-01-05
    rows = [("a", monday - 1, False, None), ("a", monday, True, Decimal(5)), ("b", monday, False, None),
            ("b", monday + 7 * DAY, True, Decimal(2)), ("b", monday + 8 * DAY, True, Decimal(3))]
    events = spark.createDataFrame(rows, "user_id string, ts_ms bigint, is_order boolean, total decimal(18,4)")
    found = {(str(r.cohort_week), r.week_no): (r.visitors, r.orders, int(r.revenue))
             for r in reports.visitor_cohorts(events).collect()}
    assert found == {("1969-12-29", 0): (1, 0, 0), ("1969-12-29", 1): (1, 1, 5),
                     ("1970-01-05", 0): (1, 0, 0), ("1970-01-05", 1): (1, 2, 5)}


def test_models_share_out_every_order(spark):
    key = "kafka_partition int, kafka_offset bigint"
    orders = spark.createDataFrame([(0, 1, [("ads",), (None,)]), (0, 2, [("ads",)]), (0, 3, [])],
                                   f"{key}, sessions array<struct<marketing_channel string>>".replace(
                                       "marketing_channel string", "marketing_channel:string"))
    weights = spark.createDataFrame([(0, 1, [(30,), (10,)]), (0, 2, [(50,)]), (0, 3, [])],
                                    f"{key}, sessions array<struct<weight:bigint>>")
    markov = spark.createDataFrame([("ads", 1.5), ("(none)", 0.5), ("mail", 0.0)], "channel string, credited_orders double")
    rows = {r.channel: tuple(r)[1:] for r in reports.compare_attribution_models(orders, weights, weights, markov).collect()}
    assert rows == {"ads": (1, 1.75, 1.75, 1.5), "(none)": (1, 0.25, 0.25, 0.5), "mail": (0, 0.0, 0.0, 0.0)}


def test_audit_names_the_first_fault(spark):
    orders = spark.createDataFrame(
        [("o1", "s1", 3, 9, 20), ("o2", "s1", 2, 9, 20), ("o3", "s9", 1, 0, 20), ("o4", "s9", 0, 0, 0)],
        "orderId string, sessionId string, pageViewCount bigint, durationMillis bigint, weight bigint")
    orders = orders.selectExpr("*", "date'2025-03-01' event_date")
    sessions = spark.createDataFrame([("s1", 1, 4), ("s1", 2, 5)], "sessionId string, pageViewCount bigint, durationMillis bigint")
    found = {r.order_id: r.status for r in reports.audit_stored_orders(orders, sessions).collect()}
    assert found == {"o1": "ok", "o2": "differs", "o3": "missing", "o4": "no_session"}


def test_products_bought_together(spark):
    rows = [("o1", ["b", "a", "a", None]), ("o1", ["c"]), ("o1", ["a", "b"]), ("o2", ["a", "b"]), ("o3", ["a"]), ("o4", ["B"]),
            ("o5", [None]), ("o6", [])]
    events = spark.createDataFrame(
        [(True, order, [(p,) for p in products]) for order, products in rows] + [(False, None, None)],
        "is_order boolean, order_id string, products array<struct<productId:string>>")
    found = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, round(r.lift, 6))
             for r in reports.products_bought_together(events).collect()}
    assert found == {("a", "b"): (2, 3, 2, round(8 / 6, 6)), ("a", "c"): (1, 3, 1, round(4 / 3, 6)),
                     ("b", "c"): (1, 2, 1, 2.0)}
    assert reports.products_bought_together(events.limit(0)).count() == 0
