"""A caller's weights in order lines, stored tables and revenue, and the running job under such a model.

The visitors, orders and amounts are invented for these tests.
"""
from datetime import date, datetime, timezone

import pytest
from sessionflow.operators import attribution as attr
from sessionflow.operators.events import normalize_events
from sessionflow.plans import jobs

from .test_scenarios import CHANGE, RAW, order, view


def change(pos, order_id, time):
    return {"after": {"order_id": order_id, "return_timestamp": time}, "op": "c", "ts_ms": 0,
            "source": {"file": "log", "pos": pos, "row": 0}}


FIRST = [view(1, "2025-03-01T10:00:00Z", "search", "x"), view(2, "2025-03-08T10:00:00Z", "mail", None),
         view(3, "2025-03-08T10:10:00Z", "mail", None), order(4, "2025-03-08T10:20:00Z", "o1", products=2)]
SECOND = [order(5, "2025-03-09T10:00:00Z", "o2", key="v2", total=500_000), view(6, "2025-03-10T09:00:00Z", "ads", "y"),
          order(7, "2025-03-10T09:30:00Z", "o3", total=10_000)]
RETURNS = [change(1, "o1", "2025-03-12T08:00:00.000000Z"), change(2, "o9", "2025-03-12T08:00:00.000000Z")]


class Thirds(attr.HalfLifeModel):
    """The last session weighs 66.9, all others share the rest."""

    def weigh(self, order, sessions):
        return [33.1 / max(1, len(sessions) - 1)] * (len(sessions) - 1) + [66.9]


def test_lines_and_stored_tables_carry_the_weights(spark, tmp_path):
    raw, changes = spark.createDataFrame(FIRST + SECOND, RAW), spark.createDataFrame(RETURNS, CHANGE)
    paths = jobs.attribution_backfill(spark, raw, changes, str(tmp_path), model=Thirds)
    rows = spark.read.parquet(paths[jobs.ORDERS_ATTRIBUTED]).collect()
    assert sorted((r.order_id, r.line_no, r.weight, r.return_timestamp is not None) for r in rows) == [
        ("o1", 1, 66, True), ("o1", 2, 66, True), ("o2", 1, 0, False), ("o3", 1, 66, False)]


def test_revenue_is_split_over_all_sessions(spark, tmp_path):
    raw, changes = spark.createDataFrame(FIRST + SECOND, RAW), spark.createDataFrame(RETURNS, CHANGE)
    paths = jobs.multi_touch_revenue(spark, raw, changes, str(tmp_path), Thirds)
    found = {(r.event_date, r.marketing_channel, r.campaign): (r.orders, r.revenue, r.returned_revenue)
             for r in spark.read.parquet(paths["revenue"]).collect()}
    want = {(date(2025, 3, 8), "search", "x"): (0.331, 33.1, 33.1), (date(2025, 3, 8), "mail", ""): (0.669, 66.9, 66.9),
            (date(2025, 3, 9), "", ""): (1, 50, 0), (date(2025, 3, 10), "ads", "y"): (1, 1, 0)}
    assert set(found) == set(want)
    for key, values in want.items():
        assert found[key] == pytest.approx(values)


def test_seconds_end_at_59(spark):
    rows = [view(1, "2025-03-01T12:00:60Z"), view(2, "2025-03-01T12:00:59Z")]
    assert [r.kafka_offset for r in normalize_events(spark.createDataFrame(rows, RAW), on_error="drop").collect()] == [2]
