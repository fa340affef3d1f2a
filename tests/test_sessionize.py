import random

import pytest
from pyspark.sql import types as T

from sessionflow.operators.sessions import SessionRules, sessionize
from tests.sequential_model import DAY, walk_sessions

EVENT_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("is_order", T.BooleanType()),
    T.StructField("pageview_id", T.StringType()),
    T.StructField("marketing_channel", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("order_id", T.StringType()),
])


def boundary_heavy_rows(seed, n_users=6, n_events=300, gap=1_800_000):
    rnd = random.Random(seed)
    base = 20_000 * DAY
    rows = []
    offset = 0
    for u in range(n_users):
        t = base + rnd.randrange(DAY)
        for _ in range(n_events // n_users):
            step = rnd.choice([0, 1, gap, gap + 1, gap - 1, 60_000, 3_600_000, DAY, DAY + 1,
                               DAY - 1, 7 * 3_600_000, 2 * DAY])
            t += step
            if rnd.random() < 0.15:
                t = (t // DAY + 1) * DAY  # land exactly on midnight
            is_order = rnd.random() < 0.12
            ch = None if is_order else rnd.choice(["a", "b", None, "a"])
            rows.append(dict(kafka_partition=u % 3, kafka_offset=offset, user_id=f"u{u}", ts_ms=t,
                             is_order=is_order, pageview_id=None if is_order else f"pv{offset}",
                             marketing_channel=ch, campaign=None if is_order else "c",
                             landing_page=None if is_order else "/", order_id=f"o{offset}" if is_order else None))
            offset += 1
            if rnd.random() < 0.05:  # an exact copy of the message
                rows.append(dict(rows[-1]))
    return rows


RULE_SETS = [
    SessionRules(gap_ms=1_800_000),
    SessionRules(gap_ms=1_800_000, channel=False, midnight=False, order_close=False),
    SessionRules(gap_ms=1_800_000, channel=True, midnight=False, order_close=False),
    SessionRules(gap_ms=1_800_000, channel=False, midnight=True, order_close=False),
    SessionRules(gap_ms=1_800_000, channel=False, midnight=False, order_close=True),
    SessionRules(gap_ms=6 * 3_600_000),
    SessionRules(gap_ms=DAY),
    SessionRules(gap_ms=30 * DAY),
]


@pytest.mark.parametrize("rules", RULE_SETS, ids=lambda r: f"gap{r.gap_ms}-{r.channel}{r.order_close}{r.midnight}")
@pytest.mark.parametrize("seed", [1, 2])
def test_sessionize_matches_sequential_walk(spark, rules, seed):
    rows = boundary_heavy_rows(seed, gap=min(rules.gap_ms, 1_800_000))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {(r.kafka_partition, r.kafka_offset): (r.session_seq, r.session_id, r.session_start_ms, r.start_reason)
           for r in sessionize(df, rules).collect()}
    want = walk_sessions(rows, rules.gap_ms, rules.channel, rules.order_close, rules.midnight)
    assert got == want
