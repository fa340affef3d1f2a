import re

import numpy as np
import pytest
import xxhash

from sessionflow.llm.simhash import drop_near_duplicates, near_duplicates, near_links, trie_links

from .helpers import DOCUMENT, components, odd_documents, plain_lower, sentences


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", plain_lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
              for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_values(seed, n, centres):
    random = np.random.default_rng(seed)
    values = random.integers(0, 2 ** 64, centres, dtype=np.uint64)[random.integers(0, centres, n)]
    for _ in range(4):
        values = values ^ (np.uint64(1) << random.integers(0, 64, n).astype(np.uint64))
    return np.unique(values)


@pytest.mark.parametrize("centres", [1, 20])
def test_trie_join_connects_what_all_pairs_connect(centres):
    leaves = near_values(2, 150, centres)
    a, b = trie_links(leaves, np.array([[0, len(leaves), 0, len(leaves)]]), 4)
    links = set(zip(a.tolist(), b.tolist(), strict=True))
    assert all((x ^ y).bit_count() <= 4 for x, y in links) and len(links) < len(leaves)
    values = leaves.tolist()
    assert components(values, lambda x, y: (x, y) in links) == components(
        values, lambda x, y: (x ^ y).bit_count() <= 4)


@pytest.mark.parametrize("task_leaves", [5, 1000])
def test_links_on_the_cluster_lose_nothing(spark, task_leaves):
    """With few leaves to a task, the tries are cut into pairs of subtrees."""
    values = near_values(3, 120, 3).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = {(r.a, r.b) for r in near_links(prints, 4, task_leaves).collect()}
    assert components(values, lambda x, y: (x, y) in links) == components(
        values, lambda x, y: ((x ^ y) & (1 << 64) - 1).bit_count() <= 4)


def test_groups(spark):
    text = sentences(9, 600)
    copies = [(20, text), (21, text), (22, text.replace("ao", "AO", 3)), (23, text + " end"), (24, sentences(8, 600))]
    docs = odd_documents(spark).unionByName(
        spark.createDataFrame([(i, t, "en", "s", "x") for i, t in copies], DOCUMENT))
    rows = near_duplicates(docs).collect()
    prints = {r.doc_id: by_hand(r.text) for r in docs.collect()}
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.fingerprint & (1 << 64) - 1, r.component_id) == (prints[r.doc_id], want[r.doc_id])
    assert want[21] == want[22] == 20 and want[2] == want[3] == 1
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(want.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Ids that repeat or are missing neither save a copy nor cost another text its row."""
    a, b, c = sentences(11, 300), sentences(12, 300), sentences(13, 300)
    rows = [(1, a), (1, a), (1, b), (2, b), (None, a), (None, c), (None, c), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], DOCUMENT)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect() if r.text) == sorted([(1, a), (1, b), (0, c)])
    assert [r.doc_id for r in kept.collect() if not r.text] == [3]
