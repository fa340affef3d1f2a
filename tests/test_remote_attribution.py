"""The client of a scoring service, with a transport that answers in the test's own process and notes every call."""

import json
import time
import uuid
from collections import Counter

import pytest

from sessionflow.operators.attribution import attribute_remote
from sessionflow.schemas import SESSION_ELEMENT

URL = "http://scoring.invalid/weights"


def orders(spark, n):
    session = {f.name: None for f in SESSION_ELEMENT} | {"session_start_ms": 1, "page_view_count": 2, "duration_millis": 3}
    rows = [(0, i, f"o{i}", "v", 1000 + i, None, None, [session | {"session_id": f"s{i}"}] if i else None) for i in range(n)]
    kinds = SESSION_ELEMENT.simpleString()
    return spark.createDataFrame(rows, (
        "kafka_partition int, kafka_offset bigint, order_id string, user_id string, ts_ms bigint, total decimal(18,4), "
        f"shipping decimal(18,4), sessions array<{kinds}>")).coalesce(1)


def service(folder, wait=0.0, refused=None):
    """A transport that weighs each session by its number, and refuses one order while the file `refuse` exists."""
    folder.mkdir(exist_ok=True)

    def send(url, body, connect_timeout, read_timeout):
        begun = time.time()
        asked = json.loads(body)
        name = asked["order"]["id"]
        time.sleep(wait * (1 + int(name[1:]) % 3))
        (folder / f"call-{uuid.uuid4().hex}").write_text(json.dumps([name, begun, time.time()]))
        if name == refused and (folder / "refuse").exists():
            return 503, b"busy"
        weighed = [{"weight": float(s["id"][1:]), "session": s} for s in asked["sessions"]]
        return 200, json.dumps({"sessions": weighed}).encode()
    return send


def calls(folder):
    return [json.loads(p.read_text()) for p in folder.glob("call-*")]


def weights(scored):
    return {r.order_id: [(s.session_id, s.weight) for s in r.sessions] for r in scored.collect()}


def wanted(n):
    return {f"o{i}": [(f"s{i}", float(i))] if i else [] for i in range(n)}


def test_slow_replies_overlap_within_the_bound(spark, tmp_path):
    folder = tmp_path / "calls"
    assert weights(attribute_remote(orders(spark, 24), URL, service(folder, 0.05), in_flight=4)) == wanted(24)
    made = calls(folder)
    together = [sum(b <= begun < e for _, b, e in made) for _, begun, _ in made]
    assert len(made) == 24 and 1 < max(together) <= 4


def test_a_refusal_fails_the_job(spark, tmp_path):
    folder = tmp_path / "calls"
    send = service(folder, refused="o3")
    (folder / "refuse").touch()
    with pytest.raises(Exception, match="attribution service answered 503"):
        attribute_remote(orders(spark, 6), URL, send).collect()


def test_a_second_run_sends_only_what_has_no_reply(spark, tmp_path):
    folder, kept = tmp_path / "calls", str(tmp_path / "replies")
    send = service(folder, refused="o3")
    (folder / "refuse").touch()
    score = lambda n: attribute_remote(orders(spark, n), URL, send, in_flight=1, replies_path=kept, blocks=4)
    with pytest.raises(Exception, match="attribution service answered 503"):
        score(20)
    answered = spark.read.parquet(kept).count()
    (folder / "refuse").unlink()
    before = len(calls(folder))
    assert weights(score(20)) == wanted(20)
    assert len(calls(folder)) - before == 20 - answered
    before = len(calls(folder))
    assert weights(score(22)) == wanted(22)
    assert Counter(name for name, *_ in calls(folder))["o21"] == 1 and len(calls(folder)) - before == 2
