"""A whole visit from first view to order lines, and one case per session, attribution and returns boundary.

The visitors, orders and amounts are invented for these tests.
"""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.operators import attribution as attr
from sessionflow.operators import returns as ret
from sessionflow.operators.events import normalize_events
from sessionflow.operators.sessions import session_cumulative_metrics, session_deltas, session_summary, sessionize
from sessionflow.schemas import RAW_EVENT, RETURN_IMAGE

RAW = T.StructType([T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_partition", T.IntegerType()),
                    T.StructField("broker_ts", T.TimestampType())] + RAW_EVENT.fields)
CHANGE = T.StructType([
    T.StructField("before", RETURN_IMAGE), T.StructField("after", RETURN_IMAGE),
    T.StructField("source", T.StructType([T.StructField("file", T.StringType()), T.StructField("pos", T.LongType()),
                                          T.StructField("row", T.IntegerType())])),
    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())])
BROKER = datetime(2025, 1, 1, tzinfo=timezone.utc)


def view(offset, created, channel="A", campaign="c", key="v1", url="https://shop/"):
    pv = {"uid": key, "url": url, "channel": channel, "campaign": campaign}
    return {"kafka_offset": offset, "kafka_partition": 0, "broker_ts": BROKER, "key": key, "type": "pageview",
            "createdAt": created, "pageview": pv}


def order(offset, created, order_id, products=1, key="v1", total=1_000_000, shipping=200_000):
    items = [{"productId": f"p{i}", "name": f"product{i}", "price": Decimal(1_000_000), "quantity": 1}
             for i in range(1, products + 1)]
    od = {"uid": key, "orderId": order_id, "total": Decimal(total), "shipping": Decimal(shipping), "products": items}
    return {"kafka_offset": offset, "kafka_partition": 0, "broker_ts": BROKER, "key": key, "type": "pageview",
            "createdAt": created, "order": od}


def events(spark, rows):
    return normalize_events(spark.createDataFrame(rows, RAW), on_error="fail")


def sessions_of(spark, rows, gap_ms=1_800_000):
    s = sessionize(events(spark, rows), _rules(gap_ms))
    return sorted((r.kafka_offset, r.session_seq) for r in s.collect())


def _rules(gap_ms):
    from sessionflow.operators.sessions import SessionRules
    return SessionRules(gap_ms=gap_ms)


def test_a_visit_from_newsletter_to_order(spark):
    site = "https://lamps.example/desk"
    rows = [view(10, "2025-03-12T18:40:10Z", "newsletter", "spring", "ines", site),
            view(11, "2025-03-12T18:41:00Z", "newsletter", None, "ines", site + "/7"),
            view(12, "2025-03-12T18:52:30Z", "newsletter", None, "ines", site + "/9"),
            view(13, "2025-03-12T18:52:31Z", "newsletter", None, "ines", "https://lamps.example/cart"),
            order(14, "2025-03-12T18:58:00Z", "L-77", products=2, key="ines", total=459_900, shipping=39_900)]
    s = sessionize(events(spark, rows))
    deltas = sorted((r.kafka_offset, r.duration_millis, r.campaign) for r in session_deltas(s).collect())
    assert deltas == [(10, 0, "spring"), (11, 50_000, "spring"), (12, 690_000, "spring"), (13, 1_000, "spring")]
    assert len({r.session_id for r in session_deltas(s).collect()}) == 1
    pairs = attr.order_session_pairs(s, session_summary(s))
    lines = attr.explode_order_lines(attr.last_touch_attribution(pairs)).orderBy("line_no").collect()
    assert [(r.line_no, r.product_id) for r in lines] == [(1, "p1"), (2, "p2")]
    for r in lines:
        assert (r.marketing_channel, r.campaign, r.page_view_count, r.duration_millis) == (
            "newsletter", "spring", 4, 741_000)
        assert (r.total, r.shipping, r.return_ts_ms) == (Decimal("45.9900"), Decimal("3.9900"), 0)
    cumulative = session_cumulative_metrics(s).first()
    assert (cumulative.page_view_count, cumulative.duration_millis) == (10, 0 + 50_000 + 740_000 + 741_000)


@pytest.mark.parametrize("rows,expected", [
    ([view(0, "2025-03-01T10:00:00Z"), view(1, "2025-03-01T10:30:00Z")], [1, 1]),
    ([view(0, "2025-03-01T10:00:00Z"), view(1, "2025-03-01T10:30:00.001Z")], [1, 2]),
    ([view(0, "2025-03-01T10:00:00Z"), view(1, "2025-03-01T10:01:00Z", "B"), view(2, "2025-03-01T10:02:00Z")],
     [1, 2, 3]),
    ([view(0, "2025-03-01T10:00:00Z", None), view(1, "2025-03-01T10:01:00Z", None),
      view(2, "2025-03-01T10:02:00Z")], [1, 1, 2]),
    ([view(0, "2025-03-01T10:00:00Z", campaign="c1"), view(1, "2025-03-01T10:01:00Z", campaign="c2")], [1, 1]),
    ([view(0, "2025-03-01T10:00:00Z"), order(1, "2025-03-01T10:01:00Z", "o1"), view(2, "2025-03-01T10:02:00Z")],
     [1, 1, 2]),
    ([view(0, "2025-03-01T23:50:00Z"), view(1, "2025-03-02T00:00:00.000Z"), view(2, "2025-03-02T00:00:00.001Z")],
     [1, 1, 2]),
    ([view(0, "2025-03-02T00:00:00.000Z"), view(1, "2025-03-02T00:05:00Z")], [1, 1]),
    ([order(0, "2025-03-01T10:00:00Z", "o1"), view(1, "2025-03-01T10:00:00Z")], [1, 1]),
], ids=["exact-gap", "over-gap", "channel-back", "null-channels", "campaign-change", "order-closes",
        "exact-midnight", "starts-at-midnight", "same-millisecond"])
def test_session_boundaries(spark, rows, expected):
    assert [seq for _, seq in sessions_of(spark, rows)] == expected


def test_campaign_is_the_first_views(spark):
    rows = [view(0, "2025-03-01T10:00:00Z", campaign="c1"), view(1, "2025-03-01T10:01:00Z", campaign="c2")]
    summary = session_summary(sessionize(events(spark, rows))).collect()
    assert [(r.campaign, r.page_view_count) for r in summary] == [("c1", 2)]


def test_sessions_are_consumed_and_lookback_edge(spark):
    rows = [view(0, "2025-03-01T10:00:00Z"), order(1, "2025-03-01T10:01:00Z", "o1"),
            order(2, "2025-03-01T10:02:00Z", "o2")]
    s = sessionize(events(spark, rows))
    ows = {r.order_id: len(r.sessions) for r in attr.orders_with_sessions(
        attr.order_session_pairs(s, session_summary(s))).collect()}
    assert ows == {"o1": 1, "o2": 0}
    day = 86_400_000
    edge = [view(0, "2025-03-01T10:00:00Z"), order(1, "2025-03-31T10:00:00Z", "o1")]
    s = sessionize(events(spark, edge))
    taken = attr.orders_with_sessions(attr.order_session_pairs(s, session_summary(s), 30 * day)).collect()
    assert len(taken[0].sessions) == 1
    missed = attr.orders_with_sessions(attr.order_session_pairs(s, session_summary(s), 30 * day - 1)).collect()
    assert len(missed[0].sessions) == 0


def test_sessions_after_the_last_order_join_nothing(spark):
    rows = [view(0, "2025-03-01T10:00:00Z"), order(1, "2025-03-01T10:01:00Z", "o1"), view(2, "2025-03-05T10:00:00Z"),
            view(3, "2025-03-06T10:00:00Z", key="v2")]
    summary = session_summary(sessionize(events(spark, rows)))
    assert sorted((r.user_id, r.session_epoch, r.visitor_orders) for r in summary.collect()) == [
        ("v1", 0, 1), ("v1", 1, 1), ("v2", 0, 0)]


def test_order_without_session_gets_name_based_id(spark):
    s = sessionize(events(spark, [order(0, "2025-03-01T10:00:00Z", "o1", products=3),
                                  order(1, "2025-03-02T10:00:00Z", "o2", products=0)]))
    attributed = attr.last_touch_attribution(attr.order_session_pairs(s, session_summary(s)))
    lines = attr.explode_order_lines(attributed).collect()
    assert sorted(r.line_no for r in lines) == [1, 2, 3]
    assert {r.weight for r in lines} == {0} and {r.marketing_channel for r in lines} == {""}
    ids = {r.order_id: r.session_id for r in attributed.collect()}
    assert ids["o1"] != ids["o2"] and len(ids["o1"]) == 36


def test_weights_are_hashed_and_in_range(spark):
    s = sessionize(events(spark, [view(0, "2025-03-01T10:00:00Z"), view(1, "2025-03-01T11:00:00Z"),
                                  order(2, "2025-03-01T11:01:00Z", "o1")]))
    ows = attr.orders_with_sessions(attr.order_session_pairs(s, session_summary(s)))
    spark_weights = [x.weight for x in attr.weight_per_session(ows).collect()[0].sessions]
    model = attr.attribute_with_model(ows, attr.HashWeightModel).collect()[0].sessions
    assert spark_weights == [int(x.weight) for x in model]
    assert all(10 <= w <= 100 for w in spark_weights)
    per_order = {x.weight for x in attr.weight_per_order(ows).collect()[0].sessions}
    assert len(per_order) == 1


def change(pos, op, order_id, ts, before=None):
    after = None if op == "d" else {"order_id": order_id, "return_timestamp": ts}
    return {"before": before, "after": after, "source": {"file": "log.1", "pos": pos, "row": 0}, "op": op,
            "ts_ms": pos}


def test_returns_table_insert_update_delete(spark):
    empty = spark.createDataFrame([], "order_id string, return_timestamp timestamp")
    inserted = [change(1, "c", "L-77", "2025-03-20T07:15:00.000250Z")]
    updated = inserted + [change(2, "u", "L-77", "2025-03-21T00:00:00Z")]
    deleted = updated + [change(3, "d", None, None, {"order_id": "L-77", "return_timestamp": None})]
    for changes, expected in [(inserted, 1742454900000250), (updated, 1742515200000000), (deleted, None)]:
        out = ret.apply_return_changes(empty, spark.createDataFrame(changes, CHANGE))
        got = out.select(F.unix_micros("return_timestamp").alias("us")).collect()
        assert (got[0].us if got else None) == expected


def test_return_matching_rules(spark):
    rows = [view(0, "2025-03-01T10:00:00Z"), order(1, "2025-03-01T10:01:00Z", "o1")]
    s = sessionize(events(spark, rows))
    attributed = attr.last_touch_attribution(attr.order_session_pairs(s, session_summary(s)))
    changes = spark.createDataFrame([
        change(1, "c", "o1", "2025-03-01T09:00:00Z"),
        change(2, "c", "o1", "2025-03-03T10:00:00Z"),
        change(3, "c", "o1", "2025-03-04T10:00:00Z"),
        change(4, "c", "nope", "2025-03-04T10:00:00Z"),
        change(5, "u", "o1", "2025-03-04T10:00:00Z", {"order_id": "o1", "return_timestamp": None}),
    ], CHANGE)
    returns = ret.decode_order_returns(changes)
    matched = ret.match_order_returns(attributed, returns).collect()
    assert [r.return_ts_ms for r in matched] == [1740996000000]
    reasons = {r.source_pos: r.reason for r in ret.unmatched_returns(attributed, returns).collect()}
    assert reasons == {1: "early", 3: "repeated", 4: "unknown"}
    rejected = {r.source_pos: r.reason for r in ret.validate_return_changes(changes, on_error="quarantine").collect() if not r.valid}
    assert rejected == {5: "has_before"}
