import pytest

from sessionflow.llm.mixing import mix_plan, mixed_documents

from .helpers import DOCUMENT, odd_documents, sentences


def test_targets_and_exact_cuts(spark):
    rows = [(100 + i, sentences(i, 5 + i % 7), "en", source, "x") for i, source in enumerate("aaaabbbbbbbbbbbbbbbbbbbbcccccc")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    plan = mix_plan(docs).collect()
    source = {r[0]: r[3] for r in rows}
    size = {s: sum(r["size"] for r in plan if source[r.doc_id] == s) for s in "abc"}
    total = sum(size.values())
    assert 5 * total / 8 > 3 * size["a"]  # the first source can't take its share, so the others get more
    rest = total - 3 * size["a"]
    want = {"a": 3 * size["a"], "b": rest * 2 / 3, "c": rest / 3}
    for s in "abc":
        own = [r for r in plan if source[r.doc_id] == s]
        assert {round(r.target, 6) for r in own} == {round(want[s], 6)}
        assert sum(r.taken for r in own) == pytest.approx(want[s], abs=0.5)
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
    assert sorted(plan) == sorted(mix_plan(docs.repartition(5)).collect())
    mixed = mixed_documents(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in plan)
    texts = {r[0]: r[1] for r in rows}
    assert all(texts[r.doc_id].startswith(r.text) and r.leaks == "x" for r in mixed)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    plan = mix_plan(docs).collect()
    assert len(plan) == docs.count() and {r.doc_id: r.taken for r in plan}[1] == 0
    assert mix_plan(docs.filter("doc_id < 3")).agg({"taken": "sum"}).first()[0] == 0
    assert mix_plan(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_documents_without_or_with_repeated_ids(spark):
    rows = [(None, sentences(1, 9), "en", "a", "x"), (None, sentences(2, 7), "en", "a", "x"),
            (7, sentences(3, 5), "en", None, "x"), (7, sentences(4, 31), "en", None, "x")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    plan = mix_plan(docs, weights=(1.0,)).collect()
    mixed = mixed_documents(docs, weights=(1.0,)).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in plan) == 52
    assert {r.source for r in mixed} == {"a", None}
