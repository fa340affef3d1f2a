"""Near-duplicate documents by word shingles: fast similarity sketches, banding, and a check on the full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.config import stored

from .components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 40
BAND_ROWS = 6
GROUP_SHINGLES = 500_000
BROADCAST_ROWS = 200_000


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct word shingles.

    Words are separated by ASCII white space and A to Z count as lower case. A text with fewer words than a shingle is
    one shingle, and one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashed = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    length = min(shingle_words, len(words))
    if not length:
        return hashed
    shingles = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        shingles = mixed(shingles * np.uint64(0x9E3779B97F4A7C15) + hashed[i:i + len(shingles)])
    return np.unique(shingles)


def similarity_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """A sketch of `size` coordinates; two sets agree at each one with a chance equal to their Jaccard similarity.

    In each of the first `size` rounds, every element is thrown into one coordinate by a fresh hash; in the rounds
    after that, all elements are thrown into the same one, each coordinate in turn, so that none stays empty. A
    coordinate keeps the smallest hash of the first round that reached it. Rounds stop once all are filled: large sets
    need one or two, and no set needs more than about size * log(size) throws.
    """
    empty = np.uint64(2 ** 64 - 1)
    sketch = np.full(size, empty)
    start = 0
    while start < 2 * size and (sketch == empty).any():
        count = min(size - start % size, math.ceil(size * math.log(size) / len(shingles)))
        rounds = np.arange(start, start + count, dtype=np.uint64)[:, None]
        hashed = mixed(shingles[None, :] + mixed(rounds + np.uint64(1)))
        if start < size:
            at = ((hashed & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        else:
            at = np.broadcast_to(rounds - np.uint64(size), hashed.shape)
        value = (rounds << np.uint64(48)) | (mixed(hashed) >> np.uint64(16))
        np.minimum.at(sketch, at.ravel().astype(np.int64), value.ravel())
        start += count
    return sketch


def band_keys(shingles: np.ndarray, bands: int = BANDS, band_rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of the sketch; none for an empty set."""
    if not len(shingles):
        return np.empty(0, np.int64)
    rows = similarity_sketch(shingles, bands * band_rows).reshape(bands, band_rows)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(band_rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view(np.int64)


def sketched(documents: DataFrame, shingle_words: int) -> DataFrame:
    """One row per input row: doc_id, text_hash, n_shingles, set_id (a 128-bit hash of the set) and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_hash"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([band_keys(s) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "keys"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash bigint, n_shingles bigint, set_id binary, keys array<bigint>")


def full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """The shingles of each wanted set, taken from one document that has it: set_id, shingles (64-bit hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t.as_py(), shingle_words).tobytes() for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("set_id"), pa.array(sets, pa.binary())],
                                             names=["set_id", "shingles"])
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    source = wanted.select("set_id", "source.*").select("set_id", F.col("doc_id").alias("_id"), F.col(
        "text_hash").alias("_hash"))
    found = texts.join(_small(source), texts.doc_id.eqNullSafe(F.col("_id")) & (texts.text_hash == F.col("_hash")))
    return found.select("set_id", "text").mapInArrow(run, "set_id binary, shingles binary").groupBy("set_id").agg(
        F.first("shingles").alias("shingles"))


def linked_sets(sets: list[np.ndarray], pivots: list[int], min_similarity: float) -> np.ndarray:
    """For each set the index of a set that it is connected to by links; equal for all sets of a component.

    Each pivot's overlap with all sets is counted at once. That ends as soon as everything is connected.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    root = np.arange(len(sets))
    percent = round(100 * min_similarity)
    for p in pivots:
        held = np.zeros(len(values), bool)
        held[places[starts[p]:starts[p] + sizes[p]]] = True
        both = np.add.reduceat(held[places].astype(np.int64), starts)
        near = 100 * both >= percent * (sizes + sizes[p] - both)
        joined = np.isin(root, root[near])
        root[joined] = root[joined].min()
        if not root.any():
            break
    return root


def set_links(groups: DataFrame, sets: DataFrame, min_similarity: float, group_shingles: int) -> DataFrame:
    """Links `a`, `b` that connect all sets of a group with at least `min_similarity`, checked on the full sets.

    `groups` has group, set_id and n_shingles. A group with more than `group_shingles` shingles is cut into blocks of
    about that size, and every pair of its blocks is a task of its own.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_pylist()
        block = table.column("block").to_numpy()
        held = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        root = linked_sets(held, np.flatnonzero(block == block.min()).tolist(), min_similarity)
        pairs = [(ids[i], ids[r]) for i, r in enumerate(root.tolist()) if i != r]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()),
                         "b": pa.array([b for _, b in pairs], pa.binary())})
    totals = groups.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / group_shingles).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    placed = groups.join(_small(totals), "group").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    placed = placed.select("group", "set_id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.join(sets, "set_id").withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return placed.groupBy("group", "low", "high").applyInArrow(run, "a binary, b binary")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_similarity: float = SIMILARITY,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Per input row: doc_id, n_shingles (distinct shingles) and component_id, the smallest doc_id it reaches by links.

    Rows link when their shingle sets have a Jaccard similarity of at least `min_similarity` (whole percents). Sets
    that share a band of their sketches are candidates; at a similarity of 0.8 all bands miss a pair once in 200,000
    times. Candidates are checked on their full sets. Equal sets are handled as one.

    Null, empty and blank texts have no shingles and link with nothing. Rows with a null doc_id link like others but
    never name a component; one without any doc_id has a null component_id. Repeated rows are returned as often as
    they are given.
    """
    prints = sketched(documents, shingle_words).transform(stored)
    row = F.struct("doc_id", "text_hash")
    distinct = prints.filter("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("smallest"), F.min(row).alias("source"))
    keys = prints.select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low < high")
    shared = keys.join(_small(shared.select("key", "low")), "key").distinct().transform(stored)
    candidates = connected_components(shared.select(F.col("set_id").alias("a"), F.col("low").alias("b")).distinct())
    members = distinct.join(_small(candidates), distinct.set_id == F.col("id")).drop("id").transform(stored)

    # each set travels once, with all it may link to; only in very large groups it travels once for each band
    large = members.groupBy("component").agg(F.sum("n_shingles").alias("all")).filter(F.col("all") > group_shingles)
    large = _small(large.select("component"))
    whole = members.join(large, "component", "left_anti").select(
        F.xxhash64("component").alias("group"), "set_id", "n_shingles")
    by_band = members.join(large, "component", "left_semi").join(shared, "set_id").select(
        F.col("key").alias("group"), "set_id", "n_shingles")
    sets = full_sets(documents, members, shingle_words).transform(stored)
    links = set_links(whole.unionByName(by_band), sets, min_similarity, group_shingles)

    components = connected_components(links).transform(stored)
    reached = distinct.join(components, distinct.set_id == components.id).groupBy("component").agg(
        F.min("smallest").alias("reached"))
    named = components.join(reached, "component").select(F.col("id").alias("set_id"), "reached")
    own = distinct.select("set_id", "smallest").join(_small(named), "set_id", "left").select(
        "set_id", F.coalesce("reached", "smallest").alias("component_id"))
    found = prints.select("doc_id", "n_shingles", "set_id")
    return found.filter("n_shingles > 0").join(own, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(
        found.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _small(table: DataFrame) -> DataFrame:
    """The stored table, to be broadcast if it is small enough; Spark plans a shuffled join otherwise."""
    table = table.transform(stored)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
