"""Nightly runs over invented visits: a late event, a return and a repeated run."""
from datetime import date, datetime, timezone

from sessionflow.plans import jobs
from .test_scenarios import RAW, view


def landed(day, row):
    return row | {"broker_ts": datetime(2025, 3, day, 12, tzinfo=timezone.utc)}


def test_a_rebuilt_range_loses_days_without_rows(spark, tmp_path):
    rows = [view(1, "2025-03-01T10:00:00Z"), view(2, "2025-03-02T10:00:00Z"), view(3, "2025-03-03T10:00:00Z")]
    out = str(tmp_path)
    jobs.session_backfill(spark, spark.createDataFrame(rows, RAW), out)
    left = spark.createDataFrame(rows[:1], RAW)
    paths = jobs.session_backfill(spark, left, out, dates=jobs.DateRange(date(2025, 3, 1), date(2025, 3, 2)))
    for name in (jobs.SESSIONS_RAW, jobs.SESSIONS):
        assert {r.event_date.day for r in spark.read.parquet(paths[name]).collect()} == {1, 3}
