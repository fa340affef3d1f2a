"""The running table load over invented messages: any order, any batches, repeats, a stop and a failure."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from sessionflow.operators.compaction import compact_attributed_orders, compact_session_deltas
from sessionflow.sources import sinks
from sessionflow.streaming import table_load

SESSION = ("ingest_offset bigint, sessionId string, userId string, marketingChannel string, campaign string, "
           "timestamp timestamp, pageViewCount bigint, durationMillis bigint")
ORDER = ("ingest_offset bigint, orderId string, sessionId string, userId string, marketingChannel string, campaign string, "
         "timestamp timestamp, returnTimestamp timestamp, pageViewCount bigint, durationMillis bigint, total decimal(18,4), "
         "shipping decimal(18,4), weight bigint, productId string, productName string, productPrice decimal(18,4), "
         "productQuantity bigint")
START = datetime(2025, 3, 1, 20, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def messages():
    pick = random.Random(7)
    sessions, orders = [], []
    for offset in range(60):
        s = pick.randrange(6)
        at = START + timedelta(minutes=pick.randrange(600))
        sessions.append((offset, f"s{s}", f"u{s}", pick.choice(["mail", "ads"]), "c", at, 1, pick.randrange(900)))
        orders.append((offset, f"o{s}", f"s{s}", f"u{s}", "mail", "c", at, pick.choice([None, EPOCH, at]), 2, 10,
                       Decimal(offset), Decimal(1), 50, f"p{s % 2}", "name", Decimal(2), 1))
    return sessions, orders


def land(spark, folder, rows, schema, parts, seed):
    """Write the rows in a random order as some files, a fifth of them twice."""
    pick = random.Random(seed)
    rows = rows + pick.sample(rows, len(rows) // 5)
    pick.shuffle(rows)
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.mode("append").parquet(folder)


def load(spark, inputs, out):
    streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{inputs}/{name}")
               for name, schema in (("sessions", SESSION), ("orders", ORDER))]
    errors = []
    for query in table_load.start_table_loads(*streams, out):
        try:
            query.awaitTermination()
        except StreamingQueryException as e:
            errors.append(e)
    return errors


def check(spark, out, sessions, orders):
    found = table_load.loaded_rows(spark, out)
    wanted = {"sessions": compact_session_deltas(spark.createDataFrame(sessions, SESSION)),
              "orders_attributed": compact_attributed_orders(spark.createDataFrame(orders, ORDER)).drop("ingest_offset")}
    for name, want in wanted.items():
        rows = found.filter(found.table_name == name).select(*want.columns).collect()
        assert Counter(map(tuple, rows)) == Counter(map(tuple, want.collect()))


def test_any_batches_give_the_tables_of_one_load(spark, tmp_path, monkeypatch):
    sessions, orders = messages()
    inputs, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, f"{inputs}/sessions", sessions[:40], SESSION, 2, 1)
    land(spark, f"{inputs}/orders", orders[:40], ORDER, 2, 1)
    assert load(spark, inputs, out) == []
    check(spark, out, sessions[:40], orders[:40])

    # the rest arrives with old messages between, and the first attempt ends after the messages were added
    land(spark, f"{inputs}/sessions", sessions[20:], SESSION, 1, 2)
    land(spark, f"{inputs}/orders", orders[20:], ORDER, 1, 2)

    def broken(*_, **__):
        raise OSError("the disk is full")
    with monkeypatch.context() as m:
        m.setattr(sinks, "write_daily_table", broken)
        assert len(load(spark, inputs, out)) == 2
    assert load(spark, inputs, out) == []
    check(spark, out, sessions, orders)
    raw = spark.read.parquet(f"{out}/sessions_raw")
    assert sorted(r.ingest_offset for r in raw.collect()) == list(range(60))


def test_only_touched_days_are_rewritten(spark, tmp_path):
    sessions, _ = messages()
    out = str(tmp_path)
    frame = spark.createDataFrame(sessions, SESSION)
    table_load.merge_messages(frame, out, "sessions")
    files = lambda: {p.parent.name: p.name for p in (tmp_path / "sessions").glob("event_date=*/*.parquet")}
    before = files()
    table_load.merge_messages(frame.filter("timestamp < '2025-03-02'").limit(1), out, "sessions")
    after = files()
    assert before.keys() == after.keys() == {"event_date=2025-03-01", "event_date=2025-03-02"}
    assert [d for d in before if before[d] != after[d]] == ["event_date=2025-03-01"]
    table_load.merge_messages(frame.limit(0), out, "sessions")
    assert files() == after


@pytest.mark.parametrize("table,schema", [("sessions", SESSION), ("orders_attributed", ORDER)])
def test_messages_without_a_time(spark, tmp_path, table, schema):
    column = schema.split(", ").index("timestamp timestamp")
    row = messages()[table != "sessions"][0]
    frame = spark.createDataFrame([row[:column] + (None,) + row[column + 1:]], schema)
    for _ in range(2):
        table_load.merge_messages(frame, str(tmp_path), table)
    assert [r.event_date for r in spark.read.parquet(str(tmp_path / table)).collect()] == [None]
