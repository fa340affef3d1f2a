"""Topics that share the walk of the events, over invented visits."""

from sessionflow.plans import pipeline, queries

from .test_attribution_models import change
from .test_scenarios import CHANGE, RAW, order, view


def test_both_topics_come_from_one_walk(spark, tmp_path, monkeypatch):
    walks, walk = [], pipeline.sessionize
    monkeypatch.setattr(pipeline, "sessionize", lambda *args: walks.append(1) or walk(*args))
    rows = [view(1, "2025-03-01T10:00:00Z", "mail"), order(2, "2025-03-01T10:05:00Z", "o1", products=2)]
    spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/click_events.parquet")
    returns = [change(1, "o1", "2025-03-03T10:00:00.000000Z")]
    spark.createDataFrame(returns, CHANGE).write.parquet(f"{tmp_path}/return_changes.parquet")
    assert queries.ingest_output_topics(spark, str(tmp_path)).count() == 4
    assert len(walks) == 1
