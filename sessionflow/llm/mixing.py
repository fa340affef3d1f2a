"""Mix sources to target weights: hash-random document order, distributed prefix sums, exact cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
RANGE_BITS = 12
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"
AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: `source`, `source_size` and its `target` in words.

    Sources in code-point order, null last, take the weights in turn, and share the total of all sizes in proportion.
    No target exceeds `max_epochs` times its source's size; what a source can't take is shared among the others by
    weight. With c the cap and w the weight, the targets are min(c, level * w) for one common level. Going through the
    sources by c / w, the level that the remaining sources would share rises until the first source that isn't capped,
    so the common level is the largest of these. The windows here see one row per source.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    cap = max_epochs * F.col("source_size")
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sources.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(every))
    return level.select("source", "source_size",
                        F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def place_key(seed: int) -> Column:
    """Hash-random place of a document in its source; the text is hashed too, as ids may be null or repeat."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_plan(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
             seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: its place, size, source_size, target, epochs, part and taken.

    Within a source, documents are ordered by `key`, a hash of their doc_id and text. The order is cut into 2^12 ranges
    of the hash; prefix sums over the ranges and inside each range place every document, so a large source is spread
    over as many tasks. The target is `epochs` whole passes over the source plus a last pass that is cut at the exact word:
    `part` is how many leading words the last pass takes of a document, and taken = epochs * size + part.

    Null texts have no words and take none; null sources form a source of their own; equal rows share their places in
    the order. Reruns agree. An empty table gives an empty plan.
    """
    sized = documents.select("doc_id", "source", n_words(F.col("text")).alias("size"), place_key(seed).alias(
        "key")).withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS)).transform(checkpointed)
    targets = source_targets(sized, weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words")).withColumn(
        "offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    ranges = ranges.join(targets, ranges.source.eqNullSafe(targets.source)).select(
        ranges.source.alias("of"), F.col("range").alias("at"), "offset", "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(ranges, (placed.range == ranges["at"]) & placed.source.eqNullSafe(ranges["of"]))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    placed = placed.withColumn("epochs", epochs.cast("long")).withColumn("part", F.greatest(F.lit(0), F.least(
        "size", budget - F.col("epochs") * F.col("source_size") - F.col("offset") - F.col("start"))).cast("long"))
    return placed.select("doc_id", "source", "key", "size", "source_size", "target", "epochs", "part",
                         (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """The mix itself: each document once per pass that takes it, the column `epoch` counting from 1.

    The last pass may cut one document per source; its text then ends after the words that still fit. Rows that share
    doc_id, source and text are taken alike. Documents that the mix doesn't take, such as those without words, are left
    out.
    """
    plan = mix_plan(documents, seed=seed, **settings).filter("taken > 0").groupBy(
        F.col("key").alias("_key"), F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(
        F.max("epochs").alias("_whole"), F.max("part").alias("_part"), F.max("size").alias("_size"))
    taken = documents.drop("epoch").join(plan, (place_key(seed) == F.col("_key")) & F.col("doc_id").eqNullSafe(
        F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    last = F.col("_whole") + F.when(F.col("_part") > 0, 1).otherwise(0)
    rows = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), last)))
    cut = (F.col("epoch") > F.col("_whole")) & (F.col("_part") < F.col("_size"))
    head = F.array_join(F.slice(F.split("text", AFTER_WORD), F.lit(1), F.col("_part").cast("int")), "")
    columns = [F.when(cut, head).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
               for c in documents.columns if c != "epoch"]
    return rows.select(*columns, "epoch")
