"""A plain sequential walk of the session rules, used as the brute-force oracle in tests."""

from __future__ import annotations

from collections import defaultdict

DAY = 86_400_000


def walk_sessions(rows, gap, channel=True, order_close=True, midnight=True):
    """rows: dicts with user_id, ts_ms, is_order, kafka_partition, kafka_offset, marketing_channel,
    pageview_id. Returns {(partition, offset): (session_seq, session_id, session_start_ms, reason)}."""
    by_user = defaultdict(dict)
    for r in rows:
        if not order_close and r["is_order"]:
            continue
        by_user[r["user_id"]][(r["kafka_partition"], r["kafka_offset"])] = r
    out = {}
    for user, msgs in by_user.items():
        ordered = sorted(msgs.values(), key=lambda r: (r["ts_ms"], r["is_order"], r["kafka_partition"],
                                                       r["kafka_offset"]))
        prev = None
        seq = 0
        start = None
        sid = None
        for r in ordered:
            reason = None
            if prev is None:
                reason = "first"
            elif order_close and prev["is_order"]:
                reason = "after_order"
            elif r["ts_ms"] - prev["ts_ms"] > gap:
                reason = "gap"
            elif channel and not r["is_order"] and r["marketing_channel"] != prev["marketing_channel"]:
                reason = "channel"
            elif midnight and r["ts_ms"] > (start // DAY) * DAY + DAY:
                reason = "midnight"
            if reason is not None:
                seq += 1
                start = r["ts_ms"]
                sid = None if r["is_order"] else r["pageview_id"]
            out[(r["kafka_partition"], r["kafka_offset"])] = (seq, sid, start, reason)
            prev = r
    return out
