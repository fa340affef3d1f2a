"""Attach sessions to orders, weight them, credit the last one and flatten into product lines.

Sessions are handed to orders by an equi-join on (visitor, epoch): a session's
epoch is the number of the visitor's orders before its first event, and the
order that ends an epoch takes that epoch's sessions. Each session meets at most
one order, so the join never multiplies rows and no visitor is collected whole.
The last-touch path aggregates the joined pairs with ``max_by`` (partial
aggregation map-side) and never builds the session list at all; only
``orders_with_sessions`` materialises the ordered list its callers ask for.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPConnection, HTTPSConnection
from typing import Callable, Iterable, Iterator, Protocol
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.config import DAY_MS, DEFAULT_LOOKBACK_MS, DEFAULT_SEED, stored
from sessionflow.functions.ids import name_uuid
from sessionflow.functions.weights import hashed_weight
from sessionflow.schemas import SESSION_ELEMENT

ORDER_KEY = ["kafka_partition", "kafka_offset"]
ORDER_COLUMNS = ["kafka_partition", "kafka_offset", "order_id", "user_id", "ts_ms", "total", "shipping"]


def _session_element(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + f.name).alias(f.name) for f in SESSION_ELEMENT.fields])


def order_session_pairs(sessionized: DataFrame, summary: DataFrame,
                        lookback_ms: int = DEFAULT_LOOKBACK_MS) -> DataFrame:
    """Every order with each session it takes (null session columns when it takes none).

    The order's own columns plus ``products`` and the session's summary columns
    prefixed ``s_``. Rows: one per (order, taken session), or one per order
    without sessions. Sessions after a visitor's last order are left out before
    the join: no order can take them, and they would all share one key.
    """
    orders = (sessionized.filter(F.col("is_order"))
              .select(*ORDER_COLUMNS, "products", F.col("epoch").alias("_epoch")))
    sessions = summary.filter(F.col("session_epoch") < F.col("visitor_orders")).select(
        F.col("user_id").alias("_s_user"), F.col("session_epoch").alias("_s_epoch"),
        *[F.col(f.name).alias("s_" + f.name) for f in SESSION_ELEMENT.fields],
        F.col("session_seq").alias("s_session_seq"))
    cond = ((orders["user_id"] == sessions["_s_user"]) & (orders["_epoch"] == sessions["_s_epoch"])
            & (sessions["s_session_start_ms"] >= orders["ts_ms"] - F.lit(lookback_ms)))
    return orders.join(sessions, cond, "left").drop("_s_user", "_s_epoch")


def orders_with_sessions(pairs: DataFrame) -> DataFrame:
    """One row per order with its sessions, oldest first (ties by session number)."""
    element = F.struct(F.col("s_session_start_ms").alias("k1"), F.col("s_session_seq").alias("k2"),
                       _session_element("s_").alias("e"))
    grouped = pairs.groupBy("user_id", "_epoch", *ORDER_KEY).agg(
        F.first("order_id").alias("order_id"), F.first("ts_ms").alias("ts_ms"),
        F.first("total").alias("total"), F.first("shipping").alias("shipping"),
        F.first("products").alias("products"),
        F.collect_list(F.when(F.col("s_session_id").isNotNull(), element)).alias("_sessions"))
    return grouped.select(
        *ORDER_KEY, "order_id", "user_id", "ts_ms", "total", "shipping",
        F.transform(F.sort_array("_sessions"), lambda x: x["e"]).alias("sessions"), "products")


def weight_per_session(orders: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Each session of an order gets its own weight, hashed from seed, order id and session id."""
    weighted = F.transform(
        F.coalesce(F.col("sessions"), F.array().cast(T.ArrayType(SESSION_ELEMENT))),
        lambda s: F.struct(s["session_id"].alias("session_id"),
                           hashed_weight(F.lit(seed), F.col("order_id"), s["session_id"]).alias("weight")))
    return orders.select(*ORDER_KEY, "order_id", weighted.alias("sessions"))


def weight_per_order(orders: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """One weight per order, hashed from seed and order id, given to all its sessions."""
    weight = hashed_weight(F.lit(seed), F.col("order_id"))
    weighted = F.transform(
        F.coalesce(F.col("sessions"), F.array().cast(T.ArrayType(SESSION_ELEMENT))),
        lambda s: F.struct(s["session_id"].alias("session_id"), weight.alias("weight")))
    return orders.select(*ORDER_KEY, "order_id", weighted.alias("sessions"))


LAST_TOUCH_COLUMNS = [
    "kafka_partition", "kafka_offset", "order_id", "session_id", "user_id", "marketing_channel",
    "campaign", "ts_ms", "page_view_count", "duration_millis", "total", "shipping", "weight",
]


def last_touch_attribution(pairs: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Credit each order to its last session: its id, channel, campaign, metrics and weight.

    Without a session the order gets a name-based id of its order id, empty
    channel and campaign and zero metrics and weight. ``products`` and
    ``n_sessions`` ride along for the line and report jobs.
    """
    last = F.max_by(F.struct(*[F.col("s_" + f.name).alias(f.name) for f in SESSION_ELEMENT.fields]),
                    F.struct("s_session_start_ms", "s_session_seq"))
    agg = pairs.groupBy("user_id", "_epoch", *ORDER_KEY).agg(
        F.first("order_id").alias("order_id"), F.first("ts_ms").alias("ts_ms"),
        F.first("total").alias("total"), F.first("shipping").alias("shipping"),
        F.first("products").alias("products"),
        F.count("s_session_id").alias("n_sessions"),
        F.min("s_session_start_ms").alias("first_session_start_ms"),
        F.min_by("s_marketing_channel", F.struct("s_session_start_ms", "s_session_seq"))
        .alias("first_channel"),
        last.alias("_last"))
    has = F.col("n_sessions") > 0
    zero = F.lit(0).cast("long")
    return agg.select(
        *ORDER_KEY, "order_id",
        F.when(has, F.col("_last.session_id")).otherwise(name_uuid(F.col("order_id"))).alias("session_id"),
        "user_id",
        F.when(has, F.coalesce(F.col("_last.marketing_channel"), F.lit(""))).otherwise(F.lit(""))
        .alias("marketing_channel"),
        F.when(has, F.coalesce(F.col("_last.campaign"), F.lit(""))).otherwise(F.lit("")).alias("campaign"),
        "ts_ms",
        F.when(has, F.col("_last.page_view_count")).otherwise(zero).alias("page_view_count"),
        F.when(has, F.col("_last.duration_millis")).otherwise(zero).alias("duration_millis"),
        "total", "shipping",
        F.when(has, hashed_weight(F.lit(seed), F.col("order_id"), F.col("_last.session_id")))
        .otherwise(zero).alias("weight"),
        "products", F.col("n_sessions").cast("long").alias("n_sessions"),
        "first_session_start_ms", "first_channel")


def last_touch_from_lists(orders: DataFrame, seed: str = DEFAULT_SEED, *extra: str) -> DataFrame:
    """Last-touch attribution of orders that already carry their session list.

    The weight is that of the last session in ``weights`` (see ``with_model_weights``), cut to a whole number; orders
    without that column get hashed weights. Further columns can be kept.
    """
    sessions = F.coalesce(F.col("sessions"), F.array().cast(T.ArrayType(SESSION_ELEMENT)))
    last = F.try_element_at(sessions, F.lit(-1))
    first = F.try_element_at(sessions, F.lit(1))
    has = F.size(sessions) > 0
    zero = F.lit(0).cast("long")
    weight = (F.try_element_at("weights", F.lit(-1)).cast("long") if "weights" in orders.columns
              else hashed_weight(F.lit(seed), F.col("order_id"), last["session_id"]))
    return orders.select(
        *ORDER_KEY, "order_id",
        F.when(has, last["session_id"]).otherwise(name_uuid(F.col("order_id"))).alias("session_id"),
        "user_id",
        F.when(has, F.coalesce(last["marketing_channel"], F.lit(""))).otherwise(F.lit("")).alias("marketing_channel"),
        F.when(has, F.coalesce(last["campaign"], F.lit(""))).otherwise(F.lit("")).alias("campaign"),
        "ts_ms",
        F.when(has, last["page_view_count"]).otherwise(zero).alias("page_view_count"),
        F.when(has, last["duration_millis"]).otherwise(zero).alias("duration_millis"),
        "total", "shipping",
        F.when(has, weight).otherwise(zero).alias("weight"),
        "products", F.size(sessions).cast("long").alias("n_sessions"),
        first["session_start_ms"].alias("first_session_start_ms"),
        first["marketing_channel"].alias("first_channel"), *extra)


LINE_COLUMNS = [
    "kafka_partition", "kafka_offset", "line_no", "order_id", "session_id", "user_id",
    "marketing_channel", "campaign", "ts_ms", "return_ts_ms", "page_view_count", "duration_millis",
    "total", "shipping", "weight", "product_id", "product_name", "product_price", "product_quantity",
]


def explode_order_lines(attributed: DataFrame, return_ts: Column | None = None) -> DataFrame:
    """One line per product of each attributed order, numbered from 1; no products, no lines."""
    rts = return_ts if return_ts is not None else F.lit(0).cast("long")
    exploded = attributed.select("*", F.posexplode("products").alias("_pos", "_p"))
    return exploded.select(
        *ORDER_KEY, (F.col("_pos") + 1).cast("int").alias("line_no"),
        "order_id", "session_id", "user_id", "marketing_channel", "campaign", "ts_ms",
        rts.alias("return_ts_ms"), "page_view_count", "duration_millis", "total", "shipping", "weight",
        F.col("_p.productId").alias("product_id"), F.col("_p.name").alias("product_name"),
        F.col("_p.price").alias("product_price"), F.col("_p.quantity").alias("product_quantity"))


# ---------------------------------------------------------------------------
# Pluggable models
# ---------------------------------------------------------------------------

class AttributionModel(Protocol):
    """A caller's model. ``open`` and ``close`` run once per task; ``weigh`` once per order."""

    def open(self) -> None: ...

    def weigh(self, order: dict, sessions: list[dict]) -> list[float]: ...

    def close(self) -> None: ...


# Orders turned into Python objects at a time: with their sessions these take many times the room of an Arrow batch.
ORDERS_AT_ONCE = 500

MODEL_OUTPUT = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sessions", T.ArrayType(T.StructType([
        T.StructField("session_id", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]))),
])


def attribute_with_model(orders: DataFrame, model_factory: Callable[[], AttributionModel]) -> DataFrame:
    """Apply a Python model to every order with its sessions, in Arrow batches.

    ``model_factory`` is pickled to the executors; each task builds one model,
    opens it, weighs all its orders and closes it, even when a batch fails.
    """
    weighted = with_model_weights(orders.select(*ORDER_KEY, "order_id", "user_id", "ts_ms", "sessions"), model_factory)
    credited = F.zip_with(F.coalesce("sessions", F.array().cast(T.ArrayType(SESSION_ELEMENT))), "weights", lambda s, w: F.struct(
        s["session_id"].alias("session_id"), w.alias("weight")))
    return weighted.select(*ORDER_KEY, "order_id", credited.cast(MODEL_OUTPUT["sessions"].dataType).alias("sessions"))


def weights_of(model: AttributionModel, order: dict, sessions: list[dict]) -> list[float]:
    """The model's weights of an order's sessions, one for each."""
    weights = [float(w) for w in model.weigh(order, sessions)] if sessions else []
    if len(weights) != len(sessions):
        raise ValueError(f"model returned {len(weights)} weights for {len(sessions)} sessions")
    return weights


def with_model_weights(orders: DataFrame, model_factory: Callable[[], AttributionModel]) -> DataFrame:
    """The orders with a column ``weights``: the model's weight of each session, in their order.

    Each task builds one model, opens it, weighs all its orders and closes it, even when a batch fails.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()
        model.open()
        try:
            for batch in (whole.slice(start, ORDERS_AT_ONCE) for whole in batches
                          for start in range(0, whole.num_rows, ORDERS_AT_ONCE)):
                given = batch.select(["order_id", "user_id", "ts_ms", "sessions"]).to_pylist()
                weights = [weights_of(model, order, order.pop("sessions") or []) for order in given]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.list_(pa.float64()))],
                                                 names=[*batch.schema.names, "weights"])
        finally:
            model.close()
    schema = T.StructType([*orders.schema.fields, T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return orders.mapInArrow(run, schema)


def revenue_by_touch(weighted: DataFrame, matched: DataFrame) -> DataFrame:
    """Orders and revenue per day, channel and campaign, each order split over its sessions in proportion to ``weights``.

    An order whose weights add up to nothing is split evenly, and one without sessions counts whole under an empty
    channel and campaign. ``matched`` has the order events that were returned.
    """
    total = F.aggregate("weights", F.lit(0.0), lambda a, w: a + w)
    nobody = F.array(F.struct(F.lit("").alias("channel"), F.lit("").alias("campaign"), F.lit(1.0).alias("share")))
    shares = F.zip_with("sessions", "weights", lambda s, w: F.struct(
        F.coalesce(s["marketing_channel"], F.lit("")).alias("channel"), F.coalesce(s["campaign"], F.lit("")).alias("campaign"),
        F.when(total > 0, w / total).otherwise(1 / F.size("sessions")).alias("share")))
    returned = matched.select(*ORDER_KEY, F.lit(True).alias("returned")).distinct()
    split = weighted.join(returned, ORDER_KEY, "left").select(
        F.date_from_unix_date(F.floor(F.col("ts_ms") / DAY_MS).cast("int")).alias("event_date"),
        F.col("total").cast("double").alias("total"), F.coalesce("returned", F.lit(False)).alias("returned"),
        F.inline(F.when(F.size("sessions") > 0, shares).otherwise(nobody)))
    revenue = F.col("total") * F.col("share")
    return split.groupBy("event_date", F.col("channel").alias("marketing_channel"), "campaign").agg(
        F.sum("share").alias("orders"), F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("returned"), revenue)), F.lit(0.0)).alias("returned_revenue"))


class HalfLifeModel:
    """A session counts 100 at the order and half as much for every ``half_life_ms`` before it."""

    def __init__(self, half_life_ms: int = 7 * DAY_MS):
        self.half_life_ms = half_life_ms

    def open(self) -> None:
        pass

    def weigh(self, order: dict, sessions: list[dict]) -> list[float]:
        return [100 * 2 ** (-(order["ts_ms"] - s["session_start_ms"]) / self.half_life_ms) for s in sessions]

    def close(self) -> None:
        pass


class EvenModel(HalfLifeModel):
    """The sessions of an order share a weight of 100, rounded down."""

    def weigh(self, order: dict, sessions: list[dict]) -> list[float]:
        return [100 // len(sessions)] * len(sessions)


class HashWeightModel:
    """Python twin of ``weight_per_session``: the same hashed weight for each session."""

    def __init__(self, seed: str = DEFAULT_SEED):
        self.seed = seed

    def open(self) -> None:
        import hashlib
        self._md5 = hashlib.md5

    def weigh(self, order: dict, sessions: list[dict]) -> list[float]:
        out = []
        for s in sessions:
            text = f"{self.seed}+{order['order_id']}+{s['session_id']}"
            n = int(self._md5(text.encode("utf-8")).hexdigest()[:8], 16)
            out.append(float(10 + n % 91))
        return out

    def close(self) -> None:
        self._md5 = None


# ---------------------------------------------------------------------------
# Remote scoring
# ---------------------------------------------------------------------------

Transport = Callable[[str, bytes, float, float], tuple[int, bytes]]


def http_transport(url: str, body: bytes, connect_timeout: float, read_timeout: float) -> tuple[int, bytes]:
    """POST ``body`` as JSON; return the status and the reply body."""
    parts = urlsplit(url)
    kind = HTTPSConnection if parts.scheme == "https" else HTTPConnection
    connection = kind(parts.netloc, timeout=connect_timeout)
    try:
        connection.connect()
        connection.sock.settimeout(read_timeout)
        connection.request("POST", parts._replace(scheme="", netloc="").geturl() or "/", body,
                           {"Content-Type": "application/json"})
        reply = connection.getresponse()
        return reply.status, reply.read()
    finally:
        connection.close()


def attribution_request(orders: DataFrame) -> DataFrame:
    """The request body of each order, in the scoring service's JSON shape."""
    def session(s: Column) -> Column:
        return F.struct(
            s["session_id"].alias("id"), s["session_start_ms"].alias("timestamp"),
            F.struct(F.col("user_id").alias("value")).alias("userId"),
            s["page_view_count"].alias("pageViewCount"), s["duration_millis"].alias("durationMillis"),
            F.struct(s["marketing_channel"].alias("name")).alias("marketingChannel"),
            s["campaign"].alias("campaign"), s["landing_page"].alias("landingPage"))

    body = F.to_json(F.struct(
        F.struct(F.col("user_id").alias("value")).alias("userId"),
        F.col("ts_ms").alias("timestamp"),
        F.struct(F.col("order_id").alias("id"), F.col("ts_ms").alias("timestamp"),
                 F.col("total").alias("total"), F.col("shipping").alias("shipping")).alias("order"),
        F.transform(F.coalesce(F.col("sessions"), F.array().cast(T.ArrayType(SESSION_ELEMENT))), session)
        .alias("sessions")), {"ignoreNullFields": "false"})
    return orders.select(*ORDER_KEY, "order_id", body.alias("request"))


RESPONSE_SCHEMA = T.StructType([
    T.StructField("sessions", T.ArrayType(T.StructType([
        T.StructField("weight", T.DoubleType()),
        T.StructField("session", T.StructType([T.StructField("id", T.StringType())])),
    ]))),
])


def request_replies(requests: DataFrame, url: str, transport: Transport | None = None, connect_timeout: float = 10.0,
                    read_timeout: float = 30.0, in_flight: int = 8) -> DataFrame:
    """Send each ``request`` and add the service's ``response``; any reply but 200 fails the task.

    A task waits for at most ``in_flight`` replies at a time, so the service sees that many for each running task.
    """
    send = transport or http_transport
    schema = T.StructType([*requests.schema.fields, T.StructField("response", T.StringType())])

    def ask(body: str) -> str:
        status, reply = send(url, body.encode("utf-8"), connect_timeout, read_timeout)
        if status != 200:
            raise RuntimeError(f"attribution service answered {status}")
        return reply.decode("utf-8")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = ThreadPoolExecutor(in_flight)
        try:
            for pdf in batches:
                yield pdf.assign(response=list(pool.map(ask, pdf["request"])))
        finally:
            # after a failure, requests that still wait are not sent
            pool.shutdown(cancel_futures=True)
    return requests.mapInPandas(run, schema)


def stored_replies(requests: DataFrame, replies_path: str, blocks: int, **service) -> DataFrame:
    """The replies to all requests, from a table that keeps them: only requests without a stored reply are sent.

    Requests go out in ``blocks`` parts, each stored when it is complete. A run that fails loses the replies of one part,
    and the next run goes on from there. An order whose sessions have changed makes another request.
    """
    keyed = requests.withColumn("digest", F.sha2("request", 256)).transform(stored)
    distinct = keyed.select("digest", "request").dropDuplicates(["digest"])
    kept = "digest string, response string"
    spark = requests.sparkSession
    spark.createDataFrame([], kept).write.mode("append").parquet(replies_path)
    for block in range(blocks):
        known = spark.read.schema(kept).parquet(replies_path).select("digest")
        missing = distinct.filter(F.crc32("digest") % blocks == block).join(known, "digest", "left_anti")
        request_replies(missing, **service).select("digest", "response").write.mode("append").parquet(replies_path)
    replies = spark.read.schema(kept).parquet(replies_path).dropDuplicates(["digest"])
    return keyed.join(replies, "digest").drop("digest")


def attribute_remote(orders: DataFrame, url: str, transport: Transport | None = None,
                     connect_timeout: float = 10.0, read_timeout: float = 30.0, in_flight: int = 8,
                     replies_path: str | None = None, blocks: int = 16) -> DataFrame:
    """Score each order by POSTing it to a service; any reply but 200 fails the job.

    Requests are built and replies decoded on the JVM side; Python only moves bytes. With ``replies_path`` the replies
    are kept in a table there, and no request is sent again that it answers (see ``stored_replies``). Without it, persist
    the result before reusing it, so that the service is not called twice.
    """
    requests = attribution_request(orders)
    service = {"url": url, "transport": transport, "connect_timeout": connect_timeout, "read_timeout": read_timeout,
               "in_flight": in_flight}
    scored = (stored_replies(requests, replies_path, blocks, **service) if replies_path
              else request_replies(requests, **service))
    parsed = F.from_json("response", RESPONSE_SCHEMA)
    return scored.select(
        *ORDER_KEY, "order_id",
        F.transform(F.coalesce(parsed["sessions"], F.array().cast(RESPONSE_SCHEMA["sessions"].dataType)),
                    lambda s: F.struct(s["session"]["id"].alias("session_id"),
                                       s["weight"].alias("weight"))).alias("sessions"))
