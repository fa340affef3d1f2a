"""The live returns feed over invented change messages, with a stop between two runs."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import returns as ret
from sessionflow.streaming import returns_feed as feed


def message(pos, op, order_id, time="2025-03-01T10:00:00.000000Z", **more):
    image = {"order_id": order_id, "return_timestamp": time}
    return json.dumps({"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op,
                       "ts_ms": pos, "source": {"file": "log.1", "pos": pos, "row": 0}} | more)


@pytest.mark.parametrize("handover", [0, 2, 5])
def test_snapshot_and_log_meet_at_the_handover(spark, tmp_path, handover):
    first = [message(1, "c", "a"), message(2, "c", "b"), message(3, "d", "a"), "{broken", message(3, "d", "a")]
    second = [message(2, "c", "b"), message(4, "c", "a", "2025-03-02T10:00:00.000000Z", extra=1), message(5, "d", "b"), "{broken"]
    log = feed.decode_changes(spark.createDataFrame([(m,) for m in first + second], "value string")).filter("readable")
    table = spark.createDataFrame([("z", datetime(2025, 1, 1, tzinfo=timezone.utc))], "order_id string, return_timestamp timestamp")
    snapshot = ret.apply_return_changes(table, log.filter(F.col("source.pos") <= handover))
    messages, out = str(tmp_path / "messages"), str(tmp_path / "out")
    for part in (first, second):
        spark.createDataFrame([(m,) for m in part], "value string").coalesce(1).write.mode("append").parquet(messages)
        stream = spark.readStream.schema("value string").parquet(messages)
        feed.start_returns_feed(spark, snapshot, ("log.1", handover, 0), stream, out).awaitTermination()
    found = feed.returns_feed(spark, out).collect()
    assert sorted(r.source_pos for r in found if r.origin == "log") == list(range(handover + 1, 6))
    present = {r.after_order_id: r.after_return_timestamp for r in found if r.origin == "snapshot"}
    for r in sorted((r for r in found if r.origin == "log"), key=lambda r: r.source_pos):
        if r.op == "d":
            present.pop(r.before_order_id)
        else:
            present[r.after_order_id] = r.after_return_timestamp
    assert present == {"z": "2025-01-01T00:00:00.000000Z", "a": "2025-03-02T10:00:00.000000Z"}
    unreadable = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/unreadable")
    assert [r.value for r in unreadable.collect()] == ["{broken"]
