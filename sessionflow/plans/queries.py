"""Named queries over a folder of landed tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the tables,
run the operators with the default settings, and return flat columns. Queries
that write (sinks, loads, backfills) write into a fresh folder under the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import DAY_MS, JobSettings, work_dir
from sessionflow.operators import analytics, attribution, compaction, customer_reports, evolution, events, reports
from sessionflow.operators import returns as ret
from sessionflow.operators import sessions as sess
from sessionflow.plans import jobs
from sessionflow.plans.pipeline import BatchPipeline
from sessionflow.sources import sinks
from sessionflow.sources.tables import read_table, stream_table
from sessionflow.streaming import table_load

# The report window used by the named report queries: both ends included.
REPORT_START = datetime(2025, 3, 8, tzinfo=timezone.utc)
REPORT_END = datetime(2025, 3, 21, 23, 59, 59, 999000, tzinfo=timezone.utc)

# The week that the named range backfill rebuilds.
REBUILT_WEEK = jobs.DateRange(date(2025, 3, 10), date(2025, 3, 16))

# Gap used by the named long-gap sessionization.
LONG_GAP_MS = DAY_MS


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_events")


def _stored(table: DataFrame, name: str, rejected: Column | None = None) -> DataFrame:
    """Write a table to a folder of its own and read it back; rejected rows also go to a quarantine table."""
    path = work_dir(table.sparkSession, name)
    table.write.parquet(f"{path}/table")
    stored = table.sparkSession.read.parquet(f"{path}/table")
    if rejected is not None:
        stored.filter(rejected).write.parquet(f"{path}/quarantine")
    return stored


def _pipe(spark: SparkSession, folder: str, **settings) -> BatchPipeline:
    return BatchPipeline(spark, folder, JobSettings(**settings).validated())


# ----------------------------------------------------------------- events

def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.normalize_events(_raw(spark, folder), on_error="drop").select(*events.EVENT_COLUMNS)


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.classify_events(events.distinct_messages(_raw(spark, folder)))


def assign_pageview_ids(spark: SparkSession, folder: str) -> DataFrame:
    return events.assign_pageview_ids(_raw(spark, folder))


def derive_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return events.derive_event_time(_raw(spark, folder))


def scale_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return events.scale_order_amounts(_raw(spark, folder))


def normalize_order_products(spark: SparkSession, folder: str) -> DataFrame:
    return events.normalize_order_products(_raw(spark, folder))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected messages, as stored in a quarantine table."""
    return _stored(events.quarantine_bad_events(_raw(spark, folder)), "quarantine_events")


def dedupe_redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.dedupe_redelivered_events(_raw(spark, folder))


def top_visitors_by_events(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_visitors_by_events(events.normalize_events(_raw(spark, folder), on_error="drop"))


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    ev = events.normalize_events(raw, on_error="drop")
    with_broker = ev.join(events.distinct_messages(raw).select("kafka_partition", "kafka_offset", "broker_ts"),
                          ["kafka_partition", "kafka_offset"])
    return analytics.late_event_audit(with_broker)


# --------------------------------------------------------------- sessions

def _sessionized(spark: SparkSession, folder: str, rules: sess.SessionRules) -> DataFrame:
    return sess.sessionize(_pipe(spark, folder).events, rules)


_VIEW_ONLY_COLUMNS = ["kafka_partition", "kafka_offset", "user_id", "ts_ms", "session_seq", "session_id",
                      "session_start_ms"]


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).sessionized.select(*sess.SESSIONIZED_COLUMNS)


def sessionize_gap(spark: SparkSession, folder: str) -> DataFrame:
    rules = sess.SessionRules(channel=False, order_close=False, midnight=False)
    return _sessionized(spark, folder, rules).select(*_VIEW_ONLY_COLUMNS)


def sessionize_channel(spark: SparkSession, folder: str) -> DataFrame:
    rules = sess.SessionRules(channel=True, order_close=False, midnight=False)
    return _sessionized(spark, folder, rules).select(*_VIEW_ONLY_COLUMNS)


def sessionize_order_close(spark: SparkSession, folder: str) -> DataFrame:
    rules = sess.SessionRules(channel=False, order_close=True, midnight=False)
    return _sessionized(spark, folder, rules).select(*_VIEW_ONLY_COLUMNS)


def sessionize_midnight(spark: SparkSession, folder: str) -> DataFrame:
    rules = sess.SessionRules(channel=False, order_close=False, midnight=True)
    return _sessionized(spark, folder, rules).select(*_VIEW_ONLY_COLUMNS)


def sessionize_long_gap(spark: SparkSession, folder: str) -> DataFrame:
    rules = sess.SessionRules(gap_ms=LONG_GAP_MS)
    return _sessionized(spark, folder, rules).select(*sess.SESSIONIZED_COLUMNS)


def session_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return sess.session_snapshots(_pipe(spark, folder).sessionized)


def session_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return sess.session_deltas(_pipe(spark, folder).sessionized)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).summary.drop("session_epoch", "visitor_orders")


def session_cumulative_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sess.session_cumulative_metrics(_pipe(spark, folder).sessionized)


def split_order_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One marker per order message, however often the message was delivered."""
    markers = sess.split_order_markers(_pipe(spark, folder).events)
    return markers.dropDuplicates(["kafka_partition", "kafka_offset"])


def split_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sess.split_reason_counts(_pipe(spark, folder).sessionized)


def campaign_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.campaign_conversion(_pipe(spark, folder).summary)


def top_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_landing_pages(_pipe(spark, folder).summary)


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_visitors(_pipe(spark, folder).summary)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_duration_quantiles(_pipe(spark, folder).summary)


# ------------------------------------------------------------ attribution

def orders_with_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).orders_with_sessions.drop("products")


def weight_per_session(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.weight_per_session(_pipe(spark, folder).orders_with_sessions)


def weight_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.weight_per_order(_pipe(spark, folder).orders_with_sessions)


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).attributed.select(*attribution.LAST_TOUCH_COLUMNS)


def explode_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).lines.select(*attribution.LINE_COLUMNS)


def attribute_with_model(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.attribute_with_model(_pipe(spark, folder).orders_with_sessions,
                                            attribution.HashWeightModel)


def learned_session_weights(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    weights = analytics.learn_channel_weights(pipe.summary, pipe.pairs)
    return analytics.apply_learned_weights(pipe.pairs, weights)


def markov_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    order_epochs = pipe.sessionized.filter(F.col("is_order")).select("user_id", "epoch")
    return analytics.markov_channel_attribution(
        spark, analytics.channel_path_transitions(pipe.summary, order_epochs))


def time_to_order(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.time_to_order(_pipe(spark, folder).attributed)


def channel_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return analytics.channel_daily_summary(pipe.summary, pipe.attributed)


def product_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_revenue_by_channel(_pipe(spark, folder).lines)


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return customer_reports.purchase_funnel(pipe.sessionized, pipe.summary)


def visitor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.visitor_cohorts(events.normalize_events(_raw(spark, folder), on_error="drop"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.products_bought_together(events.normalize_events(_raw(spark, folder), on_error="drop"))


def attribution_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    orders = pipe.orders_with_sessions
    learned = analytics.apply_learned_weights(pipe.pairs, analytics.learn_channel_weights(pipe.summary, pipe.pairs))
    paths = analytics.channel_path_transitions(
        pipe.summary, pipe.sessionized.filter(F.col("is_order")).select("user_id", "epoch"))
    return customer_reports.compare_attribution_models(
        orders, attribution.weight_per_session(orders), learned, analytics.markov_channel_attribution(spark, paths))


# ---------------------------------------------------------------- returns

def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "return_changes")


def read_return_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ret.read_return_changes(read_table(spark, folder, "order_returns"), _changes(spark, folder))


def validate_return_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change with its verdict; the rejected ones are also stored in a quarantine table."""
    checked = ret.validate_return_changes(_changes(spark, folder), on_error="quarantine")
    return _stored(checked, "validated_changes", ~F.col("valid"))


def decode_order_returns(spark: SparkSession, folder: str) -> DataFrame:
    return ret.decode_order_returns(_changes(spark, folder))


def apply_return_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The returns table after all changes, written as a new snapshot."""
    return _stored(ret.apply_return_changes(
        read_table(spark, folder, "order_returns"), _changes(spark, folder)), "order_returns")


def match_order_returns(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["kafka_partition", "kafka_offset", "order_id", "session_id", "user_id", "marketing_channel",
            "campaign", "ts_ms", "page_view_count", "duration_millis", "total", "shipping", "weight",
            "return_ts_ms"]
    return _pipe(spark, folder).matched.select(*cols)


def unmatched_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _pipe(spark, folder).unmatched


def order_changelog(spark: SparkSession, folder: str) -> DataFrame:
    cols = attribution.LINE_COLUMNS[:3] + ["version"] + attribution.LINE_COLUMNS[3:]
    return _pipe(spark, folder).changelog.select(*cols)


def attributed_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)
    return analytics.attributed_revenue_by_channel(pipe.attributed, pipe.matched)


# ----------------------------------------------------------- stored tables

def _stored_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_sessions")


def _stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_orders")


def _reported_sessions(spark: SparkSession, folder: str) -> DataFrame:
    days = reports.on_days_of(_stored_sessions(spark, folder), REPORT_START, REPORT_END)
    return compaction.compact_session_deltas(days)


def _daily(table: DataFrame, name: str) -> DataFrame:
    """Write a table by day and read it back with its columns in order."""
    path = work_dir(table.sparkSession, name)
    sinks.write_daily_table(table, path)
    return sinks.read_daily_table(table.sparkSession, path).select(*table.columns)


def compact_session_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(compaction.compact_session_deltas(_stored_sessions(spark, folder)), "sessions")


def compact_attributed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(compaction.compact_attributed_orders(_stored_orders(spark, folder)), "orders_attributed")


def _reported_orders(spark: SparkSession, folder: str) -> DataFrame:
    days = reports.on_days_of(_stored_orders(spark, folder), REPORT_START, REPORT_END)
    return compaction.compact_attributed_orders(days, compaction.MERGE_ORDER_KEY)


def report_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_orders(
        compaction.compact_attributed_orders(_stored_orders(spark, folder), compaction.MERGE_ORDER_KEY))


def report_engaged_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_engaged_sessions(_reported_sessions(spark, folder), REPORT_START, REPORT_END)


def report_channel_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_channel_traffic(_reported_sessions(spark, folder), REPORT_START, REPORT_END)


def report_channel_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_channel_share(_reported_sessions(spark, folder), REPORT_START, REPORT_END)


def report_channel_weight(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_channel_weight(_reported_orders(spark, folder), REPORT_START, REPORT_END)


def report_weight_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_weight_series(_reported_orders(spark, folder), REPORT_START, REPORT_END)


def stored_orders_audit(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.audit_stored_orders(
        compaction.compact_attributed_orders(_stored_orders(spark, folder), compaction.MERGE_ORDER_KEY),
        compaction.compact_session_deltas(_stored_sessions(spark, folder)))


def upgrade_sessions_table(spark: SparkSession, folder: str) -> DataFrame:
    return evolution.upgrade_sessions_table(read_table(spark, folder, "legacy_sessions"))


def upgrade_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    return evolution.upgrade_orders_table(read_table(spark, folder, "legacy_orders"))


def table_upgrade_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "table_upgrade")
    paths = jobs.table_upgrade(read_table(spark, folder, "legacy_orders"), _stored_orders(spark, folder),
                               read_table(spark, folder, "legacy_sessions"), out)
    return spark.read.parquet(paths["orders"])


def write_daily_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "daily_tables")
    paths = jobs.write_daily_tables(_stored_sessions(spark, folder), _stored_orders(spark, folder), out)
    return spark.read.parquet(paths[jobs.SESSIONS_RAW]).select(
        "ingest_offset", "sessionId", "userId", "marketingChannel", "timestamp", "pageViewCount",
        "durationMillis", "event_date")


def daily_tables_load_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "daily_load")
    paths = jobs.write_daily_tables(_stored_sessions(spark, folder), _stored_orders(spark, folder), out)
    return jobs.daily_tables_report(spark, paths)


def session_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "session_backfill")
    paths = jobs.session_backfill(spark, _raw(spark, folder), out)
    return spark.read.parquet(paths[jobs.SESSIONS]).select(
        "session_id", "event_date", "user_id", "marketing_channel", "campaign", "timestamp", "page_view_count",
        "duration_millis")


def session_backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """The daily session table rebuilt for one week only."""
    out = work_dir(spark, "session_backfill_range")
    paths = jobs.session_backfill(spark, _raw(spark, folder), out, dates=REBUILT_WEEK)
    return spark.read.parquet(paths[jobs.SESSIONS]).select(
        "session_id", "event_date", "user_id", "marketing_channel", "campaign", "timestamp", "page_view_count",
        "duration_millis")


def attribution_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "attribution_backfill")
    paths = jobs.attribution_backfill(spark, _raw(spark, folder), _changes(spark, folder), out)
    return spark.read.parquet(paths[jobs.ORDERS_ATTRIBUTED]).select(*jobs.ATTRIBUTED_TABLE_COLUMNS)


def multi_touch_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per channel and campaign, each order split over its sessions; recent sessions count more."""
    out = work_dir(spark, "multi_touch_revenue")
    paths = jobs.multi_touch_revenue(spark, _raw(spark, folder), _changes(spark, folder), out, attribution.HalfLifeModel)
    return spark.read.parquet(paths["revenue"]).select(
        "event_date", "marketing_channel", "campaign", "orders", "revenue", "returned_revenue")


def returns_table_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "returns_sync")
    paths = jobs.returns_table_sync(read_table(spark, folder, "order_returns"), _changes(spark, folder), out)
    return spark.read.parquet(paths["order_returns"])


# ------------------------------------------------------------------ sinks

def publish_sessions(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "session_topic")
    sinks.write_messages(sinks.session_messages(session_deltas(spark, folder)), path=out)
    return sinks.decode_session_messages(sinks.read_messages(spark, out))


def _published_order_lines(pipe: BatchPipeline) -> str:
    out = work_dir(pipe.spark, "order_topic")
    sinks.write_messages(sinks.order_line_messages(pipe.changelog), path=out)
    return out


def publish_attributed_orders(spark: SparkSession, folder: str) -> DataFrame:
    out = _published_order_lines(_pipe(spark, folder))
    return sinks.decode_order_line_messages(sinks.read_messages(spark, out))


def ingest_output_topics(spark: SparkSession, folder: str) -> DataFrame:
    pipe = _pipe(spark, folder)  # both topics come from the same walk of the events
    order_topic = _published_order_lines(pipe)
    session_topic = work_dir(spark, "session_topic")
    sinks.write_messages(sinks.session_messages(sess.session_deltas(pipe.sessionized)), path=session_topic)
    tables = work_dir(spark, "ingested")
    sinks.ingest_session_messages(sinks.read_messages(spark, session_topic)).write.parquet(tables + "/sessions")
    return sinks.ingest_order_lines(sinks.read_messages(spark, order_topic))


def stream_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily session and order tables after their messages have arrived as streams."""
    out = work_dir(spark, "table_load")
    for query in table_load.start_table_loads(stream_table(spark, folder, "stored_sessions"),
                                              stream_table(spark, folder, "stored_orders"), out):
        query.awaitTermination()
    return table_load.loaded_rows(spark, out)
