"""The batch dataflow, built once per run: events, sessions, attribution and returns.

Each property is built when it is first used. The events in their day buckets,
the session summary and the attributed orders, which later stages share, are
computed once and kept in the checkpoint folder. Event copies are not removed up front: the sessionizer drops them
inside its own shuffle, which saves a full exchange of the event table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import JobSettings, checkpointed
from sessionflow.operators import attribution as attr
from sessionflow.operators import returns as ret
from sessionflow.operators.events import normalize_events
from sessionflow.operators.sessions import SessionRules, session_summary, sessionize
from sessionflow.sources.tables import read_table


@dataclass
class BatchPipeline:
    """All stages over one folder of landed tables (or over given raw DataFrames)."""

    spark: SparkSession
    folder: str | None = None
    settings: JobSettings = field(default_factory=JobSettings)
    raw: DataFrame | None = None
    changes: DataFrame | None = None
    on_error: str = "drop"
    until_ms: int | None = None
    model: Callable[[], attr.AttributionModel] | None = None

    @cached_property
    def raw_events(self) -> DataFrame:
        return self.raw if self.raw is not None else read_table(self.spark, self.folder, "click_events")

    @cached_property
    def return_changes(self) -> DataFrame:
        return self.changes if self.changes is not None else read_table(self.spark, self.folder, "return_changes")

    @cached_property
    def events(self) -> DataFrame:
        mode = "fail" if self.on_error == "fail" else "drop"
        events = normalize_events(self.raw_events, on_error=mode, dedupe=False)
        if self.until_ms is not None:
            events = events.filter(F.col("ts_ms") <= self.until_ms)
        return events

    @property
    def rules(self) -> SessionRules:
        return SessionRules(gap_ms=self.settings.gap_ms)

    @cached_property
    def sessionized(self) -> DataFrame:
        return sessionize(self.events, self.rules)

    @cached_property
    def summary(self) -> DataFrame:
        return checkpointed(session_summary(self.sessionized))

    @cached_property
    def pairs(self) -> DataFrame:
        return attr.order_session_pairs(self.sessionized, self.summary, self.settings.lookback_ms)

    @cached_property
    def orders_with_sessions(self) -> DataFrame:
        return attr.orders_with_sessions(self.pairs)

    @cached_property
    def weighted(self) -> DataFrame:
        """Orders with their sessions and the caller's weights, stored, so that the model sees each order once."""
        return checkpointed(attr.with_model_weights(self.orders_with_sessions, self.model))

    @cached_property
    def attributed(self) -> DataFrame:
        if self.model:
            return attr.last_touch_from_lists(self.weighted)
        return checkpointed(attr.last_touch_attribution(self.pairs, self.settings.seed))

    @cached_property
    def lines(self) -> DataFrame:
        return attr.explode_order_lines(self.attributed)

    @cached_property
    def returns(self) -> DataFrame:
        return ret.decode_order_returns(self.return_changes)

    @cached_property
    def matched(self) -> DataFrame:
        return ret.match_order_returns(self.attributed, self.returns, self.settings.order_retention_ms)

    @cached_property
    def unmatched(self) -> DataFrame:
        return ret.unmatched_returns(self.attributed, self.returns, self.settings.order_retention_ms)

    @cached_property
    def changelog(self) -> DataFrame:
        originals = self.lines.withColumn("version", F.lit(0))
        returned = attr.explode_order_lines(self.matched, F.col("return_ts_ms")).withColumn("version", F.lit(1))
        return originals.unionByName(returned)
