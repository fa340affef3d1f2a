"""The returns branch: change envelopes of the returns table, the table itself, and order matching.

Envelopes carry ``before`` and ``after`` row images, ``op`` and the log position
``source.(file, pos, row)``; repeats of one position are one change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import DEFAULT_ORDER_RETENTION_MS
from sessionflow.functions.time import parse_instant_ms, parse_instant_timestamp, parse_instant_us

POSITION = ["source_file", "source_pos", "source_row"]


def with_position(changes: DataFrame) -> DataFrame:
    return changes.select(
        "*", F.col("source.file").alias("source_file"), F.col("source.pos").alias("source_pos"),
        F.col("source.row").alias("source_row"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One envelope per log position."""
    return with_position(changes).dropDuplicates(POSITION)


def format_instant_us(us: Column) -> Column:
    """Epoch microseconds as ISO text with six fraction digits and 'Z', whatever the session zone."""
    day_us = 86_400_000_000
    day = F.floor(us / F.lit(day_us)).cast("int")
    rem = us - day.cast("long") * F.lit(day_us)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(us.isNotNull(), F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(rem / 3_600_000_000)), F.lit(":"),
        two(F.pmod(F.floor(rem / 60_000_000), F.lit(60))), F.lit(":"),
        two(F.pmod(F.floor(rem / 1_000_000), F.lit(60))), F.lit("."),
        F.lpad(F.pmod(rem, F.lit(1_000_000)).cast("string"), 6, "0"), F.lit("Z")))


def snapshot_envelopes(snapshot: DataFrame) -> DataFrame:
    """The returns table as read-envelopes (op 'r'), the way a change capture snapshot emits it."""
    return snapshot.select(
        F.lit("snapshot").alias("origin"), F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before_order_id"),
        F.lit(None).cast("string").alias("before_return_timestamp"),
        F.col("order_id").alias("after_order_id"),
        format_instant_us(F.unix_micros("return_timestamp")).alias("after_return_timestamp"),
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("source_pos"),
        F.lit(None).cast("int").alias("source_row"))


def log_envelopes(changes: DataFrame) -> DataFrame:
    return changes.select(
        F.lit("log").alias("origin"), "op",
        F.col("before.order_id").alias("before_order_id"),
        F.col("before.return_timestamp").alias("before_return_timestamp"),
        F.col("after.order_id").alias("after_order_id"),
        F.col("after.return_timestamp").alias("after_return_timestamp"),
        F.col("source.file").alias("source_file"), F.col("source.pos").alias("source_pos"),
        F.col("source.row").alias("source_row"))


def read_return_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The table's snapshot as read envelopes, then the change log as given (repeats kept)."""
    return snapshot_envelopes(snapshot).unionByName(log_envelopes(changes))


def change_reject_reason() -> Column:
    """The first reason an envelope is not an insert-shaped return, or null."""
    return (F.when(F.col("before").isNotNull(), F.lit("has_before"))
            .when(F.col("after").isNull(), F.lit("no_after"))
            .when(F.col("after.order_id").isNull(), F.lit("no_order_id"))
            .when(parse_instant_ms(F.col("after.return_timestamp")).isNull(), F.lit("bad_time")))


def validate_return_changes(changes: DataFrame, on_error: str = "fail") -> DataFrame:
    """Label each distinct envelope valid or not, with the first reason it is rejected.

    By default the first rejected envelope stops the job. With
    ``on_error='quarantine'`` rejects stay in the result, for the caller to store.
    """
    checked = distinct_changes(changes).withColumn("reason", change_reject_reason())
    if on_error == "fail":
        checked = checked.filter(F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("rejected return change: "), F.col("reason")))).isNull())
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be fail or quarantine, got {on_error!r}")
    return checked.select(*POSITION, "op", F.col("after.order_id").alias("order_id"),
                          F.col("reason").isNull().alias("valid"), "reason")


def decode_order_returns(changes: DataFrame, distinct: bool = True) -> DataFrame:
    """Order id and return time (epoch ms) of every accepted return change.

    Changes delivered twice count once, unless the caller drops the copies itself (``distinct=False``).
    """
    return ((distinct_changes(changes) if distinct else with_position(changes))
            .filter(change_reject_reason().isNull())
            .select(*POSITION, F.col("after.order_id").alias("order_id"),
                    parse_instant_ms(F.col("after.return_timestamp")).alias("return_ts_ms")))


def apply_return_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The returns table after applying the change log in log order, one change per position.

    Inserts ('c', 'r') add a missing key; updates ('u') change a present key;
    deletes ('d') remove ``before.order_id``. The snapshot enters as inserts
    ahead of the log. Whether a change takes effect depends on the key's
    presence before it, a running value per key computed with window functions.
    """
    log = distinct_changes(changes).select(
        F.lit(1).alias("phase"), *POSITION, "op",
        F.when(F.col("op") == "d", F.col("before.order_id")).otherwise(F.col("after.order_id")).alias("order_id"),
        parse_instant_timestamp(F.col("after.return_timestamp")).alias("return_timestamp"))
    start = snapshot.select(
        F.lit(0).alias("phase"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("source_pos"), F.lit(None).cast("int").alias("source_row"),
        F.lit("c").alias("op"), "order_id", "return_timestamp")
    ops = start.unionByName(log).filter(F.col("order_id").isNotNull() & F.col("op").isin("c", "r", "u", "d"))
    order = ["phase", "source_file", "source_pos", "source_row"]
    w = Window.partitionBy("order_id").orderBy(*order)
    presence = F.when(F.col("op").isin("c", "r"), F.lit(True)).when(F.col("op") == "d", F.lit(False))
    stepped = (ops
               .withColumn("_presence", presence)
               .withColumn("_before", F.coalesce(F.last("_presence", ignorenulls=True)
                                                 .over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)))
               .withColumn("_sets_time", ((F.col("op") == "u") & F.col("_before"))
                           | (F.col("op").isin("c", "r") & ~F.col("_before"))))
    pos = F.struct(*order)
    final = stepped.groupBy("order_id").agg(
        F.max_by("_presence", F.when(F.col("_presence").isNotNull(), pos)).alias("_present"),
        F.max_by("return_timestamp", F.when(F.col("_sets_time"), pos)).alias("return_timestamp"))
    return final.filter(F.col("_present")).select("order_id", "return_timestamp")


# ---------------------------------------------------------------------------
# Matching returns to attributed orders
# ---------------------------------------------------------------------------

def _timeline(attributed: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns and the orders they name, in time order. Returns are few, so all other orders are left out first."""
    named = returns.select("order_id").distinct()
    orders = attributed.join(named, "order_id", "left_semi").select(*attributed.columns).select(
        "order_id", F.col("ts_ms").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(*attributed.columns).alias("_order"),
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("source_pos"),
        F.lit(None).cast("int").alias("source_row"),
        F.col("kafka_offset").alias("_off"), F.col("kafka_partition").alias("_part"))
    rets = returns.select(
        "order_id", F.col("return_ts_ms").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(orders.schema["_order"].dataType).alias("_order"),
        *POSITION, F.lit(None).cast("long").alias("_off"), F.lit(None).cast("int").alias("_part"))
    w = Window.partitionBy("order_id").orderBy("_t", "_kind", "_off", "_part", *POSITION)
    return (orders.unionByName(rets)
            .withColumn("_prev", F.lag(F.struct("_kind", "_t", "_order")).over(w))
            .withColumn("_orders_for_id", F.sum(1 - F.col("_kind")).over(Window.partitionBy("order_id"))))


def _judged_returns(attributed: DataFrame, returns: DataFrame, retention_ms: int) -> DataFrame:
    t = _timeline(attributed, returns).filter(F.col("_kind") == 1)
    reason = (F.when(F.col("_orders_for_id") == 0, F.lit("unknown"))
              .when(F.col("_prev").isNull(), F.lit("early"))
              .when(F.col("_prev._kind") == 1, F.lit("repeated"))
              .when(F.col("_t") - F.col("_prev._t") > F.lit(retention_ms), F.lit("expired")))
    return t.withColumn("reason", reason)


def match_order_returns(attributed: DataFrame, returns: DataFrame,
                        retention_ms: int = DEFAULT_ORDER_RETENTION_MS) -> DataFrame:
    """Each attributed order again, with ``return_ts_ms``, for every return that matches it.

    Per order id, orders and returns are put in time order (orders first on
    ties); a return matches when the entry just before it is an order at most
    ``retention_ms`` older. All columns of ``attributed`` are kept.
    """
    judged = _judged_returns(attributed, returns, retention_ms).filter(F.col("reason").isNull())
    return judged.select("_prev._order.*", F.col("_t").alias("return_ts_ms"))


def unmatched_returns(attributed: DataFrame, returns: DataFrame,
                      retention_ms: int = DEFAULT_ORDER_RETENTION_MS) -> DataFrame:
    """Returns that match no order, with why: unknown, early, repeated or expired."""
    judged = _judged_returns(attributed, returns, retention_ms).filter(F.col("reason").isNotNull())
    return judged.select(*POSITION, "order_id", F.col("_t").alias("return_ts_ms"), "reason")


__all__ = [
    "read_return_changes", "validate_return_changes", "decode_order_returns", "apply_return_changes",
    "match_order_returns", "unmatched_returns", "snapshot_envelopes", "log_envelopes", "parse_instant_us",
]


# The same results stated in SQL (DuckDB dialect, tables as views by name).
_CHANGE_CHECKS_SQL = r"""
WITH changes AS (
    SELECT DISTINCT ON (source.file, source.pos, source."row") *,
        source.file AS source_file, source.pos AS source_pos, source."row" AS source_row
    FROM return_changes
),
timed AS (
    SELECT *,
        CASE WHEN regexp_matches(after.return_timestamp,
                '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))$')
             AND try_strptime(substr(after.return_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN
            epoch_ms(try_strptime(substr(after.return_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S'))
            + coalesce(TRY_CAST(substr(rpad(regexp_extract(after.return_timestamp, '\.(\d{1,9})', 1), 3, '0'), 1, 3)
                                AS BIGINT), 0)
            - (CASE WHEN regexp_extract(after.return_timestamp, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
              * (coalesce(TRY_CAST(regexp_extract(after.return_timestamp, '([+-])(\d{2}):(\d{2})$', 2) AS INTEGER), 0) * 60
                 + coalesce(TRY_CAST(regexp_extract(after.return_timestamp, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER), 0))
              * 60000
        END AS return_ts_ms
    FROM changes
),
checked AS (
    SELECT *, CASE WHEN before IS NOT NULL THEN 'has_before' WHEN after IS NULL THEN 'no_after'
                   WHEN after.order_id IS NULL THEN 'no_order_id' WHEN return_ts_ms IS NULL THEN 'bad_time' END AS reason
    FROM timed
)
"""

VALIDATED_CHANGES_SQL = _CHANGE_CHECKS_SQL + """
SELECT source_file, source_pos, source_row, op, after.order_id AS order_id, reason IS NULL AS valid, reason
FROM checked
"""

DECODED_RETURNS_SQL = _CHANGE_CHECKS_SQL + """
SELECT source_file, source_pos, source_row, after.order_id AS order_id, return_ts_ms FROM checked WHERE reason IS NULL
"""
