"""Each query with a SQL statement of its result must return the same rows as DuckDB does."""

import os

import pytest

from sessionflow.operators import compaction as comp
from sessionflow.operators import events as ev
from sessionflow.operators import evolution as evo
from sessionflow.operators import reports as rep
from sessionflow.operators import returns as ret
from sessionflow.operators import sessions as sess
from sessionflow.plans import queries as q
from tests.oracle_compare import compare, duck

CASES = {
    "classify_events": ev.CLASSIFIED_EVENTS_SQL,
    "assign_pageview_ids": ev.PAGEVIEW_IDS_SQL,
    "derive_event_time": ev.EVENT_TIMES_SQL,
    "quarantine_bad_events": ev.REJECTED_EVENTS_SQL,
    "scale_order_amounts": ev.SCALED_AMOUNTS_SQL,
    "dedupe_redelivered_events": ev.REDELIVERED_EVENTS_SQL,
    "top_visitors_by_events": ev.TOP_VISITORS_SQL,
    "sessionize": sess.SESSIONIZED_EVENTS_SQL,
    "session_summary": sess.SESSION_SUMMARY_SQL,
    "split_reason_counts": sess.SPLIT_REASONS_SQL,
    "compact_session_deltas": comp.COMPACTED_SESSIONS_SQL,
    "compact_attributed_orders": comp.COMPACTED_ORDERS_SQL,
    "upgrade_sessions_table": evo.UPGRADED_SESSIONS_SQL,
    "upgrade_orders_table": evo.UPGRADED_ORDERS_SQL,
    "validate_return_changes": ret.VALIDATED_CHANGES_SQL,
    "decode_order_returns": ret.DECODED_RETURNS_SQL,
    **rep.reports_sql(q.REPORT_START.isoformat(), q.REPORT_END.isoformat()),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root), folder_name)
    got, want = compare(getattr(q, name)(spark, folder), duck(folder), CASES[name])
    assert len(got) == len(want)
    assert got == want
