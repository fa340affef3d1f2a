import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sessionflow.llm import collocations as co

from .helpers import odd_documents, plain_lower, sentences


def by_hand(rows, max_words, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, max_words + 1)
                          for i in range(len(words) - n + 1))
    found = []
    held = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    for (lang, words), a in held.items():
        n = totals[lang]
        score, _, left, right = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                                     counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        if not any(other == lang and len(longer) > len(words) and b >= a and any(
                longer[i:i + len(words)] == words for i in range(len(longer))) for (other, longer), b in held.items()):
            found.append((lang, -score, -a, " ".join(words).encode(), left, right, n))
    ranks = Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, n, -score


def texts(seed, n):
    pick = random.Random(seed)
    common = ["the", "of", "New York", "new york  city", "à la carte", "in\tthe end", "x", "Zoë"]
    return ["".join(pick.choice(common) + pick.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(pick.randrange(60)))
            for _ in range(n)]


@pytest.mark.parametrize("common_share", [8, 26])
def test_phrases_equal_a_count_by_hand(spark, common_share):
    """With a larger share number, more words count as common, and their phrases are added up from several tasks."""
    rows = [(t, random.Random(i).choice(["en", "fr", None])) for i, t in enumerate(texts(1, 200))]
    docs = spark.createDataFrame(rows, "text string, lang string").unionByName(odd_documents(spark).select("text", "lang"))
    found = [tuple(r) for r in co.collocations(docs, 5, 8, 40, common_share).collect()]
    want = list(by_hand([(r.text, r.lang) for r in docs.collect()], 5, 8, 40))
    assert len(want) > 60 and sorted(found) == sorted(want)
    assert co.collocations(docs.limit(0)).count() == 0


def test_sequences_with_one_fingerprint_are_told_apart(monkeypatch):
    text = " ".join(texts(2, 3)).encode().translate(co.NORMAL)
    words = co.Words(text, "en")
    everything = np.full(1, 2 ** 64 - 1, np.uint64)
    want = Counter(dict(co.phrases_at(words, 2, everything)))
    fingerprints = co.Words.fingerprints

    def colliding(self, n):
        first, prints = fingerprints(self, n)
        return first, prints % np.uint64(5)
    monkeypatch.setattr(co.Words, "fingerprints", colliding)
    found = Counter()
    for phrase, count in co.phrases_at(words, 2, everything):
        found[phrase] += count
    assert found == want and len(want) > 10


def test_large_texts_are_cut_between_pieces(monkeypatch):
    batch = pa.record_batch({"text": texts(3, 50), "lang": ["en", "fr"] * 25})

    def counted():
        found = Counter()
        for language, words in co.chunks(batch):
            for phrase, count in co.phrases_at(words, 3, np.full(1, 2 ** 64 - 1, np.uint64)):
                found[language, phrase] += count
        return found
    whole = counted()
    monkeypatch.setattr(co, "CHUNK_BYTES", 100)
    assert len(list(co.chunks(batch))) > 20 and counted() == whole


def test_each_phrase_becomes_text_once(spark, monkeypatch):
    """However many tasks hold a phrase, only its total is written out."""
    rows = [(t, "en") for t in texts(4, 240)]
    made = []
    frame = type(spark.range(1))
    plain = frame.mapInArrow

    def kept(self, *args, **kwargs):
        made.append(plain(self, *args, **kwargs))
        return made[-1]
    monkeypatch.setattr(frame, "mapInArrow", kept)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(8)
    found = co.phrase_counts(docs, 5, 8).filter("words > 1").count()
    written = sum(f.filter("words > 1").count() for f in made if "words" in f.columns)
    assert written == found > 60


@pytest.mark.parametrize("n_texts", [50, 250])
def test_each_word_is_passed_on_at_most_once(spark, monkeypatch, n_texts):
    """In the larger table most pairs of words are frequent; its rows still grow with its words only."""
    rows = [(sentences(i, 200, 4), "en") for i in range(n_texts)]
    made = []
    frame = type(spark.range(1))
    plain = frame.mapInArrow

    def kept(self, *args, **kwargs):
        made.append(plain(self, *args, **kwargs))
        return made[-1]
    monkeypatch.setattr(frame, "mapInArrow", kept)
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = co.phrase_counts(docs, 5, 30, 8).filter("words > 1").count()
    assert max(f.count() for f in made) <= n_texts * 200
    assert (found > 900) == (n_texts == 250)


def test_phrases_of_a_large_vocabulary_need_several_columns(spark):
    """Five words with numbers of 21 bits or more don't fit into one 64-bit integer."""
    names = [f"w{i}" for i in range(1 << 20)] + ["à", "b"]
    sequences = co.Sequences(pa.table({"lang": ["en"] * len(names), "phrase": names}))
    text = "à b w0 w7 à. b w1048575 " * 3
    docs = spark.createDataFrame([(text, "en"), (text, "fr")], "text string, lang string")
    found = sequences.phrases(sequences.counts(docs, range(2, 6), None, 3))
    want = Counter(" ".join(words[i:i + n]) for piece in text.split(".") for words in [piece.split()]
                   for n in range(2, 6) for i in range(len(words) - n + 1))
    assert len(sequences.columns(5)) == 2
    assert {(r.lang, r.phrase, r.words, r.n) for r in found.collect()} == {
        ("en", phrase, phrase.count(" ") + 1, n) for phrase, n in want.items() if n >= 3}
