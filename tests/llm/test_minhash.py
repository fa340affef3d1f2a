import random
import re

import numpy as np
import pytest

from sessionflow.llm.minhash import near_duplicates, similarity_sketch

from .helpers import DOCUMENT, components, odd_documents, plain_lower, sentences


def shingles(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", plain_lower(text))
    return {" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def edited(seed, text, edits):
    """The text with some words replaced."""
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 6)}"
    return " ".join(words)


def test_sketch_coordinates_agree_as_often_as_the_sets_overlap():
    values = np.random.default_rng(1).integers(0, 2 ** 63, 3000, dtype=np.uint64)
    for size in (5, 50, 900):
        a, b = values[:size * 2], values[size // 2:size * 2 + size // 2]
        agree = np.mean(similarity_sketch(a, 4000) == similarity_sketch(b, 4000))
        assert abs(agree - len(set(a) & set(b)) / len(set(a) | set(b))) < 0.04
    assert (similarity_sketch(values[:1], 240) != 2 ** 64 - 1).all()


@pytest.mark.parametrize("group_shingles", [500, 500_000])
def test_components_equal_those_of_all_pairs(spark, group_shingles):
    """With few shingles to a group, the large groups are cut by band and into blocks."""
    bases = [sentences(i, 150) for i in range(3)]
    rows = [(100 + i, edited(i, bases[i % 3], i % 9)) for i in range(60)]
    rows += [(200, bases[0]), (201, bases[0].upper()), (202, "one  TWO"), (203, "One two"), (204, "two one")]
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], DOCUMENT))
    found = near_duplicates(docs, 4, group_shingles=group_shingles).collect()
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    want = components(sorted(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(
        sets[a] | sets[b]))
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), want[i]) for i in sets}
    assert want[1] == 1 and want[2] == 2 and want[203] == 5 and len(set(want.values())) < len(want) - 20


def test_rows_without_an_id_and_empty_tables(spark):
    text = sentences(5, 50)
    docs = spark.createDataFrame([(None, text), (7, text + " end"), (None, "alone here"), (None, None)],
                                 "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicates(docs).collect()) == [
        (0, 0, 0), (0, 1, 0), (0, 46, 7), (7, 47, 7)]
    assert near_duplicates(docs.limit(0)).count() == 0
