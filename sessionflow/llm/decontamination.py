"""Find benchmark passages in training documents and cut them out.

Every task packs its documents into shards, builds one FM-index per shard and looks up all test phrases in it by
backward search. Words are runs of digits, letters a to z (A to Z count as lower case) and all characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fm_index import FMIndex

PHRASE_WORDS = 10
SHARD_WORDS = 4_000_000
BLOCK_WORDS = 2_000_000

TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BREAK = 1

LEAKS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("word_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("char_spans", T.ArrayType(T.ArrayType(T.LongType()))),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


class Phrases:
    """Distinct phrases of some test items as symbol rows, and the items that hold each phrase."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.symbols: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.symbols.setdefault(w, len(self.symbols) + BREAK + 1) for w in words]
            for i in range(max(1, len(ids) - size + 1)):
                holders.setdefault(tuple(ids[i:i + size]), set()).add(item)
        self.lengths = np.array([len(p) for p in holders])
        self.rows = np.zeros((len(holders), size), np.int64)
        for i, phrase in enumerate(holders):
            self.rows[i, :len(phrase)] = phrase
        self.items = [sorted(x) for x in holders.values()]


def phrase_blocks(benchmark: DataFrame, size: int, block_words: int) -> Iterator[Phrases]:
    """The test items in blocks of bounded size; items without an id or without words hold no phrase."""
    block, held = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(text)
        if item is not None and words:
            block.append((item, words))
            held += len(words)
        if held >= block_words:
            yield Phrases(block, size)
            block, held = [], 0
    if block:
        yield Phrases(block, size)


def search_shard(ids: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and phrase numbers of all occurrences in one shard.

    A word that no phrase has ends every match, so the index holds only the runs between such words that are long
    enough for the shortest phrase.
    """
    edges = np.flatnonzero(np.diff(np.r_[False, ids > BREAK, False]))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= phrases.lengths.min()
    starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.repeat(starts, sizes) + within
    kept = np.append(ids, BREAK)[place]
    index = FMIndex(kept, len(phrases.symbols) + BREAK + 1)
    low, high = index.ranges(phrases.rows, phrases.lengths)
    count = np.maximum(0, high - low)
    rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return place[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def merged(spans: np.ndarray) -> np.ndarray:
    """Union of half-open spans; spans that touch become one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.c_[spans[first, 0], reach[np.r_[first[1:], True]]]


def leaks_of(texts: list, ids: list[np.ndarray], known: list, phrases: Phrases) -> list[dict]:
    """The leaks of one shard's documents, joined with those already known from earlier phrase blocks."""
    offsets = np.r_[0, np.cumsum([len(x) + 1 for x in ids])]
    at, phrase = search_shard(np.concatenate([y for x in ids for y in (x, [BREAK])]), phrases)
    doc = np.searchsorted(offsets, at, side="right") - 1
    by = np.argsort(doc, kind="stable")
    at, phrase, cuts = at[by], phrase[by], np.searchsorted(doc[by], np.arange(len(ids) + 1))
    out = []
    for i, text in enumerate(texts):
        old = known[i] or {"items": [], "word_spans": [], "char_spans": []}
        leak = {"n_words": len(ids[i]), "items": old["items"], "word_spans": old["word_spans"],
                "char_spans": old["char_spans"]}
        if cuts[i] < cuts[i + 1]:
            start, which = at[cuts[i]:cuts[i + 1]] - offsets[i], phrase[cuts[i]:cuts[i + 1]]
            new = np.c_[start, start + phrases.lengths[which]]
            spans = merged(np.r_[np.array(old["word_spans"], np.int64).reshape(-1, 2), new])
            places = [m.span() for m in WORD.finditer(text)]
            leak["word_spans"] = spans.tolist()
            leak["char_spans"] = [[places[a][0], places[b - 1][1]] for a, b in spans]
            leak["items"] = sorted({x for w in np.unique(which) for x in phrases.items[w]}.union(old["items"]))
        leak["n_hit"] = sum(b - a for a, b in leak["word_spans"])
        out.append(leak)
    return out


def find_leaks(documents: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
               shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a column `leaks` that says where each document's text repeats phrases of the test items.

    A phrase is `phrase_words` consecutive words of an item; an item with fewer words is one phrase. `leaks` holds the
    number of words, of words inside any occurrence, the items found, and the merged spans in words and in characters
    (half-open). Documents with null or empty texts have no words and no leaks; repeated rows are each searched; all
    other columns pass through, and an input column named `leaks` is replaced. An empty benchmark finds nothing.

    Test items are sent to the tasks in blocks of about `block_words` words, one pass over the documents for each, so
    a task's memory holds one block and one shard of `shard_words` words (or one longer document) at a time.
    """
    leaks = F.lit(None).cast(LEAKS)
    out = documents.withColumn("leaks", leaks)
    context = documents.sparkSession.sparkContext
    blocks = list(context.broadcast(b) for b in phrase_blocks(benchmark, phrase_words, block_words))
    for block in blocks or [context.broadcast(Phrases([("", [b""])], phrase_words))]:
        out = out.mapInArrow(_searcher(block, shard_words), out.schema)
    return out


def _searcher(block, shard_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        lookup = phrases.symbols.get
        held, ids, size = [], [], 0

        def finish():
            texts = [t for b in held for t in b.column("text").to_pylist()]
            known = [x for b in held for x in b.column("leaks").to_pylist()]
            leaks, done = leaks_of(texts, ids, known, phrases), 0
            for b in held:
                part = leaks[done:done + b.num_rows]
                done += b.num_rows
                at = b.schema.get_field_index("leaks")
                yield b.set_column(at, b.schema.field(at), pa.array(part, b.schema.field(at).type))

        for batch in batches:
            held.append(batch)
            for text in batch.column("text"):
                words = words_of(text.as_py())
                ids.append(np.fromiter((lookup(w, BREAK) for w in words), np.int64, len(words)))
                size += len(words)
            if size >= shard_words:
                yield from finish()
                held, ids, size = [], [], 0
        if ids:
            yield from finish()
    return search


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given character spans, which are sorted and disjoint."""
    size = F.size(spans)
    after = F.transform(F.sequence(F.lit(0), size), lambda i: F.substring(
        text,
        F.when(i == 0, F.lit(1)).otherwise(F.get(F.get(spans, i - 1), F.lit(1)).cast("int") + 1),
        F.greatest(F.lit(0), F.when(i == size, F.char_length(text)).otherwise(
            F.get(F.get(spans, i), F.lit(0)).cast("int"))
            - F.when(i == 0, F.lit(0)).otherwise(F.get(F.get(spans, i - 1), F.lit(1)).cast("int")))))
    return F.when(size > 0, F.concat_ws("", after)).otherwise(text)


def remove_leaks(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents with every benchmark passage cut out of the text; all other text stays as it is."""
    own = {"leaks": "_leaks"} if "leaks" in documents.columns else {}
    found = find_leaks(documents.withColumnsRenamed(own), benchmark, **settings)
    found = found.withColumn("text", without_spans(F.col("text"), F.col("leaks.char_spans"))).drop("leaks")
    return found.withColumnsRenamed({new: old for old, new in own.items()})
