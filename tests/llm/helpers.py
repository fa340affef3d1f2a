"""Small made-up corpora for the tests of the corpus operators."""

import random
import re

DOCUMENT = "doc_id bigint, text string, lang string, source string, leaks string"


def plain_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentences(seed, n_words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('abcdefgh')}o{pick.randrange(vocabulary)}" for _ in range(n_words))


def odd_documents(spark):
    """Null, empty, blank and very long texts, a repeated row, null languages and sources, and a clashing column."""
    rows = [(1, None, "en", "a", "x"), (2, "", None, "a", "x"), (3, " \n\t ", "en", None, None),
            (4, sentences(4, 30_000), "en", "b", "x"), (5, "one two", "fr", "b", "x"), (5, "one two", "fr", "b", "x"),
            (6, "É ñ — 12", "es", "a", "x")]
    return spark.createDataFrame(rows, DOCUMENT)


def components(nodes, linked):
    """Smallest reachable node of each node, by comparing all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root
