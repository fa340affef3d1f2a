import re

import numpy as np
import pytest

from sessionflow.llm.decontamination import find_leaks, remove_leaks
from sessionflow.llm.fm_index import FMIndex, suffix_order

from .helpers import DOCUMENT, odd_documents, plain_lower, sentences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("symbols", [[1], [2, 2, 2, 2, 2], [1, 2, 3] * 40, list(np.random.default_rng(1).integers(1, 4, 300))])
def test_index_finds_every_occurrence(symbols):
    symbols = np.array(symbols)
    text = symbols.tolist()
    assert suffix_order(symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    index = FMIndex(symbols, 5, sample_every=4)
    patterns = [[1], [2, 2], [1, 2, 3], [3, 1, 2], [4], [2, 2, 2, 2, 2, 2]]
    rows = np.zeros((len(patterns), 6), int)
    for i, p in enumerate(patterns):
        rows[i, :len(p)] = p
    low, high = index.ranges(rows, np.array([len(p) for p in patterns]))
    for p, a, b in zip(patterns, low, high, strict=True):
        found = sorted(index.locate(np.arange(a, max(a, b))).tolist())
        assert found == [i for i in range(len(text)) if text[i:i + len(p)] == p]


def expected(text, items, size):
    words = WORD.findall(plain_lower(text))
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall(plain_lower(item_text))
        for i in range(max(1, len(own) - size + 1)) if own and item is not None else ():
            phrase = own[i:i + size]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [5, 1000])
def test_leaks_equal_a_search_by_hand(spark, block_words):
    passage = sentences(1, 14)
    items = [(1, passage), (2, "Short item"), (3, None), (None, passage), (4, passage), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [f"before, {passage.upper()}! after", f"{passage} {passage}", "a short ITEM here", "short x item",
             " ".join(passage.split()[2:13]), passage[:-1]]
    docs = spark.createDataFrame([(i + 10, t, "en", "s", "x") for i, t in enumerate(texts)], DOCUMENT).unionByName(
        odd_documents(spark))
    rows = find_leaks(docs, benchmark, phrase_words=4, shard_words=20, block_words=block_words).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) == expected(r.text, items, 4)
    clean = {r.doc_id: r for r in remove_leaks(docs, benchmark, phrase_words=4).collect()}
    assert clean[10].text == "before, ! after" and clean[12].text == "a  here" and clean[13].text == "short x item"
    assert clean[1].text is None and clean[10].leaks == "x"


def test_empty_tables(spark):
    docs, none = odd_documents(spark), spark.createDataFrame([], "item_id bigint, text string")
    assert {r.leaks.n_hit for r in find_leaks(docs, none).collect()} == {0}
    assert find_leaks(docs.limit(0), none).count() == 0
