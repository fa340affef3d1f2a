"""What Spark plans for the sessionizer: one pruned scan, one shuffle of the events by visitor and day bucket."""

import pytest

from sessionflow.config import JobSettings
from sessionflow.operators import sessions
from sessionflow.plans import queries
from sessionflow.schemas import MESSAGE
from sessionflow.streaming import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ["sessionize", "order_changelog", "channel_daily_summary"])
def test_events_are_scanned_and_sessionized_once(spark, sf_small, monkeypatch, query):
    stored = []
    keep = sessions.checkpointed

    def watched(df):
        stored.append(plan_of(df))
        return keep(df)

    monkeypatch.setattr(sessions, "checkpointed", watched)
    result = getattr(queries, query)(spark, sf_small)
    assert len(stored) == 1
    scans = [line for line in stored[0].splitlines() if "FileScan" in line and "click_events" in line]
    assert len(scans) == 1 and "broker_ts" not in scans[0] and "trackedBy" not in scans[0]
    exchanges = [line for line in stored[0].splitlines() if "Exchange hashpartitioning(" in line]
    assert len(exchanges) == 1 and "user_id" in exchanges[0] and "_chunk" in exchanges[0]
    assert "click_events" not in plan_of(result)
    assert not any(word in stored[0] + plan_of(result) for word in ("Python", "Pandas", "Arrow"))


def test_each_message_is_parsed_once(spark):
    messages = spark.createDataFrame([(None, b"{}", "clicks", 0, 0, None, 0)], MESSAGE)
    for df in (jobs.message_events(messages, JobSettings(on_error="quarantine")), jobs.message_rejects(messages)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
