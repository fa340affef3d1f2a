import numpy as np

from sessionflow.llm.vector_search import nearest_vectors

VECTOR = "vec_id bigint, embedding array<float>, label int"


def test_recall_and_order(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:200] = vectors[100]  # a group of equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [(2000, None, 0), (2001, [0.0] * 24, 0), (2002, [float("nan")] * 24, 0), (2003, [None] + [1.0] * 23, 0),
           (2004, [1.0, 2.0], 0), (2005, [], 0)]
    df = spark.createDataFrame(rows + bad, VECTOR)
    found = {}
    for r in nearest_vectors(df, df.filter("vec_id % 20 = 0"), 10, sample_rows=700).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    wide, hits = vectors.astype(np.float64), 0
    assert set(found) == set(range(0, 1500, 20))
    for q, ranks in found.items():
        scores = wide @ wide[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        assert sorted(ranks) == list(range(1, 11)) and q not in {v for v, _ in ranks.values()}
        assert all(abs(scores[v] - s) < 1e-9 for v, s in ranks.values())
        hits += len(set(best.tolist()) & {v for v, _ in ranks.values()})
    assert hits / (10 * len(found)) >= 0.9
    assert [found[120][i][0] for i in range(1, 11)] == list(range(100, 110))


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0), (3, [1.0, 0.0], 0)], VECTOR)
    rows = nearest_vectors(df, df, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in rows] == [(1, 3), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert nearest_vectors(df.limit(0), df, 5).count() == 0


def test_vectors_of_small_groups_find_as_many_neighbours(spark):
    """Lists that hold a few vectors each are not enough for a query."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(300, 16)) * 10
    rows = [(i, (centres[i % 300] + random.normal(size=16) * 0.01).tolist()) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), sample_rows=600)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20}
