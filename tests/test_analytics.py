"""Analytics against small inputs worked out by hand; visitors and channels are invented."""

import pytest

from sessionflow.operators import analytics

SUMMARY = ("user_id string, session_seq bigint, session_epoch bigint, marketing_channel string, "
           "session_start_ms bigint, page_view_count bigint, duration_millis bigint")


def test_markov_removal_effects(spark):
    # paths: ads > start > order; ads > nothing; start > order. The second channel is really called "start".
    summary = spark.createDataFrame([
        ("a", 1, 0, "ads", 0, 1, 0), ("a", 2, 0, "start", 1, 1, 0), ("b", 1, 0, "ads", 0, 1, 0),
        ("c", 1, 0, "start", 0, 1, 0)], SUMMARY)
    orders = spark.createDataFrame([("a", 0), ("c", 0)], "user_id string, epoch bigint")
    rows = {r.channel: r for r in analytics.markov_channel_attribution(
        spark, analytics.channel_path_transitions(summary, orders)).collect()}
    # conversion 2/3; without "start" none is left, without "ads" only the direct third
    assert rows["start"].removal_effect == pytest.approx(1) and rows["ads"].removal_effect == pytest.approx(0.5)
    assert rows["start"].credited_orders == pytest.approx(4 / 3)
    assert rows["ads"].credited_orders == pytest.approx(2 / 3)


def test_markov_without_orders_or_sessions(spark):
    summary = spark.createDataFrame([("a", 1, 0, None, 0, 1, 0)], SUMMARY)
    none = spark.createDataFrame([], "user_id string, epoch bigint")
    rows = analytics.markov_channel_attribution(spark, analytics.channel_path_transitions(summary, none)).collect()
    assert [(r.removal_effect, r.credited_orders) for r in rows] == [(0.0, 0.0)]
    empty = analytics.channel_path_transitions(summary.limit(0), none)
    assert analytics.markov_channel_attribution(spark, empty).count() == 0


def test_daily_summary_joins_traffic_and_orders(spark):
    day = 86_400_000
    summary = spark.createDataFrame([
        ("a", 1, 0, "ads", 5, 2, 0), ("b", 1, 0, "ads", day - 1, 3, 0), ("b", 2, 0, None, day, 1, 0)], SUMMARY)
    orders = spark.createDataFrame([("ads", day, 10), ("ads", day, 5), (None, day, 1)],
                                   "marketing_channel string, ts_ms bigint, total int")
    orders = orders.withColumn("total", orders.total.cast("decimal(18,4)"))
    rows = {(str(r.event_date), r[1]): tuple(r)[2:] for r in analytics.channel_daily_summary(summary, orders).collect()}
    assert {k: tuple(float(x or 0) for x in v) for k, v in rows.items()} == {
        ("1970-01-01", "ads"): (2, 5, 0, 0), ("1970-01-02", "ads"): (0, 0, 2, 15), ("1970-01-02", ""): (1, 1, 1, 1)}
