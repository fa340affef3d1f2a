"""Published messages, worked out by hand from invented rows, and the table rows that they are loaded as."""

import json
from decimal import Decimal

from sessionflow.sources import sinks


def test_session_messages_keep_null_fields(spark, tmp_path):
    deltas = spark.createDataFrame(
        [("s1", "v1", None, "spring", 1_741_000_000_123, 1, 250)],
        "session_id string, user_id string, marketing_channel string, campaign string, ts_ms bigint, page_view_count bigint, "
        "duration_millis bigint")
    path = str(tmp_path / "topic")
    for _ in range(2):
        sinks.write_messages(sinks.session_messages(deltas), path=path)
    message, = sinks.read_messages(spark, path).collect()
    assert message.key == "s1" and json.loads(message.value) == {
        "sessionId": "s1", "userId": "v1", "marketingChannel": None, "campaign": "spring", "timestamp": 1_741_000_000_123,
        "pageViewCount": 1, "durationMillis": 250}
    row, = sinks.ingest_session_messages(sinks.read_messages(spark, path)).selectExpr(
        "sessionId", "marketingChannel", "unix_millis(timestamp) ms", "durationMillis").collect()
    assert tuple(row) == ("s1", None, 1_741_000_000_123, 250)


def test_order_lines_without_a_return_have_no_return_time(spark):
    line = ("o1", "s1", "v1", "mail", None, 1000, 3, 40, Decimal("12.5"), Decimal("0.99"), 50, "p1", "cup", Decimal("6.25"), 2)
    lines = spark.createDataFrame(
        [line[:6] + (returned,) + line[6:] for returned in (0, 86_400_000)],
        "order_id string, session_id string, user_id string, marketing_channel string, campaign string, ts_ms bigint, "
        "return_ts_ms bigint, page_view_count bigint, duration_millis bigint, total decimal(18,4), shipping decimal(18,4), "
        "weight bigint, product_id string, product_name string, product_price decimal(18,4), product_quantity bigint")
    messages = sinks.order_line_messages(lines)
    first = json.loads(messages.first().value)
    assert messages.first().key == "o1" and len(first) == 16
    assert first["returnTimestamp"] == 0 and first["campaign"] is None and first["total"] == 12.5
    rows = sinks.ingest_order_lines(messages).selectExpr(
        "orderId", "unix_millis(timestamp) ms", "unix_millis(returnTimestamp) back", "total", "productQuantity").collect()
    assert {tuple(r) for r in rows} == {("o1", 1000, None, Decimal("12.5"), 2), ("o1", 1000, 86_400_000, Decimal("12.5"), 2)}
