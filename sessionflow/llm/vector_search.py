"""Nearest neighbours by inner product: inverted lists, and an adaptive scan of rotated dimensions inside them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import checkpointed

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000
TRIAL_QUERIES = 400
RECALL = 0.97
BLOCK_ROWS = 8192
DIMENSIONS_AT_ONCE = 16
DEVIATIONS = 3.0


@dataclass
class Space:
    """What is learned from a sample: a rotation, list centres, and how many lists a query must visit.

    Each vector gets one more component that brings all of them to the same length `radius`, and each query a zero
    there. The smallest distance is then the largest inner product. A random rotation spreads every distance evenly
    over the dimensions, so that the first few of them estimate it.
    """

    radius: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    sample: np.ndarray
    sample_lists: np.ndarray

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.radius ** 2 - (vectors ** 2).sum(axis=1)))
        return np.c_[vectors, rest] @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.rotation[:-1]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and b."""
    return np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None] - 2 * a @ b.T)


def learn_space(sample: np.ndarray, radius: float, rows: int, neighbours: int, recall: float) -> Space:
    """Fit the lists on sample vectors; try some of them as queries to see how many lists reach the wanted recall."""
    random = np.random.default_rng(0)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    none = np.zeros((0, len(rotation)))
    space = Space(radius, rotation, none, 1, none, np.zeros(0, int))
    points = space.sample = space.stored(sample)
    n_lists = min(len(points), max(1, int(np.ceil(np.sqrt(rows) / 4))))
    centres = points[random.choice(len(points), n_lists, replace=False)]
    for _ in range(12):
        nearest = distances(points, centres).argmin(axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=n_lists)[:, None]
        np.add.at(sums, nearest, points)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    space.centres = centres
    nearest = space.sample_lists = distances(points, centres).argmin(axis=1)
    trial = random.choice(len(points), min(len(points), TRIAL_QUERIES), replace=False)
    asked = space.asked(sample[trial])
    found = distances(asked, points)
    found[np.arange(len(trial)), trial] = np.inf
    best = np.argsort(found, axis=1)[:, :max(1, min(neighbours, len(points) - 1))]
    visit = np.argsort(np.argsort(distances(asked, centres), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(visit, nearest[best], axis=1), axis=None)
    space.probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return space


def scan_list(queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of one list that may be within each query's distance limit.

    Distances grow block by block of dimensions. After each block, a pair is abandoned when its partial distance is
    so large that a true distance within the limit would show it only DEVIATIONS standard deviations above its mean.
    """
    size = queries.shape[1]
    first = slice(0, DIMENSIONS_AT_ONCE)
    partial = distances(queries[:, first], vectors[:, first])
    q, v = np.nonzero(partial <= _bound(limits, DIMENSIONS_AT_ONCE, size)[:, None])
    partial = partial[q, v]
    for start in range(DIMENSIONS_AT_ONCE, size, DIMENSIONS_AT_ONCE):
        block = slice(start, start + DIMENSIONS_AT_ONCE)
        partial += ((queries[q, block] - vectors[v, block]) ** 2).sum(axis=1)
        kept = partial <= _bound(limits[q], start + DIMENSIONS_AT_ONCE, size)
        q, v, partial = q[kept], v[kept], partial[kept]
    return q, v


def _bound(limits: np.ndarray, seen: int, size: int) -> np.ndarray:
    share = min(1.0, seen / size)
    return limits * share * (1 + DEVIATIONS * np.sqrt(2 / min(seen, size) * (1 - share))) + 1e-5


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                    sample_rows: int = SAMPLE_ROWS, recall: float = RECALL) -> DataFrame:
    """The nearest rows of `vectors` for each row of `queries`: query_id, rank, vec_id, score (inner product).

    Both tables have vec_id and embedding; a query never finds the row with its own vec_id. The search is approximate:
    `recall` is the share of true neighbours that the visited lists held for trial queries from a sample of at most
    `sample_rows` vectors, on which the lists are fitted. Every vector is in a list, and scores are exact.

    Vectors that are null, all zero, or hold null or non-finite components take no part, nor do those whose length
    differs from the most frequent one. Equal vectors are searched once, with their smallest ids; ties go to the
    smaller vec_id. Empty tables and too few candidates give fewer rows.
    """
    good = (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    def usable(df):
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
            F.coalesce(good, F.lit(False)) & F.col("vec_id").isNotNull())

    session = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score double"
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable(vectors).withColumn("place", F.row_number().over(by_vector)).filter(
        F.col("place") <= neighbours + 1).groupBy("embedding").agg(
        F.min("vec_id").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids")).transform(checkpointed)
    length = F.size("embedding")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    kinds = distinct.groupBy(length.alias("length")).agg(F.count("*").alias("rows"), F.max(norm).alias("radius"))
    kind = kinds.orderBy(F.desc("rows"), "length").first()
    if kind is None:
        return session.createDataFrame([], result)
    distinct = distinct.filter(length == kind.length)
    sample = distinct.orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).select("embedding").toArrow()
    sample = sample.column(0).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, kind.length)
    space = session.sparkContext.broadcast(learn_space(sample, kind.radius, kind.rows, neighbours, recall))

    asked = usable(queries).filter(length == kind.length).select(F.col("vec_id").alias("query_id"), "embedding")
    asked = asked.groupBy("embedding").agg(F.min("query_id").alias("vector"))
    stored = distinct.select("vector", "embedding").mapInPandas(
        _to_lists(space), "list int, vector bigint, embedding array<double>").transform(checkpointed)
    sizes = np.zeros(len(space.value.centres), np.int64)
    for held in stored.groupBy("list").count().collect():
        sizes[held["list"]] = held["count"]
    probing = asked.select("vector", "embedding").mapInPandas(
        _to_probes(space, sizes, neighbours), "list int, vector bigint, embedding array<double>, limit double").transform(
        checkpointed)

    def parts(df, name):
        return df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    grid = parts(stored, "rows").join(parts(probing, "columns"), "list").transform(checkpointed)
    row, column = F.pmod(F.xxhash64("vector"), "rows").cast("int"), F.pmod(F.xxhash64("vector"), "columns").cast("int")
    stored = stored.join(grid, "list").select("list", row.alias("row"), "vector", "embedding", F.explode(
        F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    probing = probing.join(grid, "list").select(
        "list", column.alias("column"), "vector", "embedding", "limit",
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"))
    cell = ["list", "row", "column"]
    found = probing.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInPandas(
        _search_cell(space, neighbours), "asked bigint, vector bigint, score double")

    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vector")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= neighbours + 1)
    found = found.join(distinct.select("vector", "ids"), "vector").select(
        "asked", F.explode("ids").alias("vec_id"), "score")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= neighbours + 1).groupBy(
        "asked").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    rows = usable(queries).withColumnRenamed("vec_id", "query_id").join(
        asked.withColumnRenamed("vector", "asked"), "embedding").join(found, "asked")
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, neighbours)
    return rows.select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


def _to_lists(space):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                points = space.value.stored(np.stack(rows["embedding"]))
                yield rows.assign(list=distances(points, space.value.centres).argmin(axis=1))[
                    ["list", "vector", "embedding"]]
    return run


def _to_probes(space, sizes: np.ndarray, neighbours: int):
    """Queries with the lists to visit, and a distance limit.

    A query visits as many lists as the trial queries needed, and further ones until they hold enough vectors.
    The sample vectors in those lists already bound how far the last wanted neighbour can be. Half as many neighbours
    again are counted, so that the few that a scan abandons wrongly leave enough.
    """
    wanted = neighbours * 3 // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = space.value
        for all_rows in batches:
            for start in range(0, len(all_rows), 500):
                rows = all_rows.iloc[start:start + 500]
                points = s.asked(np.stack(rows["embedding"]))
                order = np.argsort(distances(points, s.centres), axis=1)
                held_before = np.cumsum(sizes[order], axis=1) - sizes[order]
                near_enough = (np.arange(len(sizes)) < s.probes) | (held_before <= wanted)
                visited = np.zeros((len(rows), len(s.centres)), bool)
                np.put_along_axis(visited, order, near_enough, axis=1)
                lists = [np.flatnonzero(v) for v in visited]
                limits = np.full(len(rows), np.inf)
                if len(s.sample) > wanted:
                    near = np.where(visited[:, s.sample_lists], distances(points, s.sample), np.inf)
                    limits = np.partition(near, wanted, axis=1)[:, wanted]
                yield rows.assign(limit=limits, list=lists).explode("list")[
                    ["list", "vector", "embedding", "limit"]]
    return run


def _search_cell(space, neighbours: int):
    def run(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"asked": [], "vector": [], "score": []})]
        if len(asked) and len(stored):
            vectors = np.stack(stored["embedding"])
            points = space.value.stored(vectors)
            for start in range(0, len(asked), 500):
                some = asked.iloc[start:start + 500]
                queries = np.stack(some["embedding"])
                q, v = scan_list(space.value.asked(queries), some["limit"].to_numpy(), points)
                found = pd.DataFrame({"asked": some["vector"].to_numpy()[q], "vector": stored["vector"].to_numpy()[v],
                                      "score": np.einsum("ij,ij->i", queries[q], vectors[v])})
                found = found.sort_values(["asked", "score", "vector"], ascending=[True, False, True])
                parts.append(found.groupby("asked").head(neighbours + 1))
        return pd.concat(parts).astype({"asked": "int64", "vector": "int64", "score": "float64"})
    return run
