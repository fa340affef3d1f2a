"""A backfill of some days gives the same rows as a full rebuild, and leaves other days alone."""

from datetime import date

import pytest

from sessionflow.config import DAY_MS, JobSettings, work_dir
from sessionflow.plans import jobs
from sessionflow.sources.tables import read_table

DATES = jobs.DateRange(date(2025, 3, 10), date(2025, 3, 12))


def rows(spark, path, inside=None):
    df = spark.read.parquet(path)
    if inside is not None:
        df = df.filter(df.event_date.between(DATES.start, DATES.end) == inside)
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("gap_ms", [1_800_000, 2 * DAY_MS])
def test_session_days(spark, sf_small, gap_ms):
    raw, settings = read_table(spark, sf_small, "click_events"), JobSettings(gap_ms=gap_ms)
    full = jobs.session_backfill(spark, raw, work_dir(spark, "full"), settings)[jobs.SESSIONS]
    part_dir = work_dir(spark, "part")
    part = jobs.session_backfill(spark, raw, part_dir, settings, DATES)[jobs.SESSIONS]
    assert rows(spark, part) == rows(spark, full, inside=True) != []
    other = jobs.DateRange(date(2025, 3, 20), date(2025, 3, 20))
    jobs.session_backfill(spark, raw, part_dir, settings, other)
    assert rows(spark, part, inside=True) == rows(spark, full, inside=True)


def test_order_days(spark, sf_small):
    raw, changes = (read_table(spark, sf_small, t) for t in ("click_events", "return_changes"))
    full = jobs.attribution_backfill(spark, raw, changes, work_dir(spark, "full"))[jobs.ORDERS_ATTRIBUTED]
    part = jobs.attribution_backfill(spark, raw, changes, work_dir(spark, "part"), dates=DATES)[jobs.ORDERS_ATTRIBUTED]
    assert rows(spark, part) == rows(spark, full, inside=True) != []
