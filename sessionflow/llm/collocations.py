"""Mine phrases whose words keep together: each word is passed on once, with the words after it, and sorting these
windows brings all occurrences of a phrase together. Only frequent phrases become text.

The fingerprint of a window has the numbers of its words as digits. Only frequent words have a number, and the base
exceeds the largest one, so different windows never share a fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import stored

from .minhash import mixed

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
COMMON_SHARE = 200
CHUNK_BYTES = 2_000_000
HELD_ROWS = 1_000_000
HELD_WORDS = 500_000
COMPARED_BYTES = 64
BREAK, SPACE = 10, 32

#: A to Z to lower case, the marks and line breaks that end a piece to a line feed, and tabs to spaces.
NORMAL = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))
EVERYTHING = np.full(1, (1 << 64) - 1, np.uint64)


class Words:
    """The words of a piece of normalised text, and the fingerprints of their sequences.

    Between two words stands one byte: a space, or a line feed where a piece ends. So a phrase is a span of the bytes,
    and its fingerprint is a difference of two prefix polynomials, moved to the start of the text.
    """

    def __init__(self, text: bytes, language: str):
        raw = np.frombuffer(text, np.uint8)
        letter = (raw != SPACE) & (raw != BREAK)
        edges = np.flatnonzero(np.diff(np.r_[False, letter, False]))
        starts, ends = edges[::2], edges[1::2]
        breaks = np.cumsum(raw == BREAK)
        self.piece = breaks[starts] if len(starts) else starts
        keep = letter.copy()
        keep[ends[ends < len(raw)]] = True
        raw = np.where(letter, raw, SPACE).astype(np.uint8)
        last = np.flatnonzero(np.diff(self.piece))
        raw[ends[last]] = BREAK
        place = np.cumsum(keep)
        self.bytes = raw[keep]
        self.starts, self.ends = place[starts] - 1, place[ends - 1]
        powers = np.full(len(self.bytes) + 1, BASE)
        powers[0] = 1
        self.prefix = np.r_[np.uint64(0), np.cumsum(SYMBOLS[self.bytes] * np.cumprod(powers)[:-1])]
        powers[1:] = INVERSE
        self.back = np.cumprod(powers)
        seed = np.frombuffer(language.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64)
        self.seed = mixed(np.r_[np.uint64(7), seed + np.uint64(1)] * (BASE ** np.arange(len(seed) + 1, dtype=np.uint64))
                          ).sum(dtype=np.uint64)

    def __len__(self) -> int:
        return len(self.starts)

    def sequences(self, n: int) -> np.ndarray:
        """First word of every sequence of n words within a piece."""
        first = np.arange(max(0, len(self) - n + 1))
        return first[self.piece[first] == self.piece[first + n - 1]]

    def fingerprints(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every sequence of n words within a piece."""
        first = self.sequences(n)
        start = self.starts[first]
        return first, mixed((self.prefix[self.ends[first + n - 1]] - self.prefix[start]) * self.back[start] + self.seed)


def has_bit(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    cell = prints & np.uint64(len(bits) * 64 - 1)
    return (bits[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """All texts of a batch by language, in parts of about CHUNK_BYTES cut where a piece ends."""
    texts: dict[str, list[bytes]] = {}
    for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
        if text:
            texts.setdefault(language, []).append(text.encode("utf-8", "surrogatepass").translate(NORMAL))
    for language, group in texts.items():
        whole, start = b"\n".join(group), 0
        while start < len(whole):
            end = whole.find(b"\n", start + CHUNK_BYTES)
            end = len(whole) if end < 0 else end
            yield language, Words(whole[start:end], language)
            start = end


class Spans:
    """The sequences of n words that are set in a bit field, grouped by text.

    One occurrence of each fingerprint, at `pointer`, gives the text of its group, and all others are compared with it.
    `same` is false for those that differ.
    """

    def __init__(self, words: Words, n: int, frequent: np.ndarray):
        first, prints = words.fingerprints(n)
        set_ = has_bit(frequent, prints)
        first, prints = first[set_], prints[set_]
        self.bytes = words.bytes.tobytes()
        self.start = start = words.starts[first]
        self.length = length = words.ends[first + n - 1] - start
        _, self.pointer, self.group = np.unique(prints, return_index=True, return_inverse=True)
        other = self.pointer[self.group]
        self.same = same = length == length[other]
        open_ = np.flatnonzero(same & (other != np.arange(len(other))))
        for k in range(COMPARED_BYTES):
            open_ = open_[length[open_] > k]
            differs = words.bytes[start[open_] + k] != words.bytes[start[other[open_]] + k]
            same[open_[differs]] = False
        long = open_[(length[open_] > COMPARED_BYTES) & same[open_]]
        same[long] = [a == b for a, b in zip(self.texts(long), self.texts(other[long]), strict=True)]

    def texts(self, at: np.ndarray) -> list[str]:
        starts, ends = self.start[at], self.start[at] + self.length[at]
        return [self.bytes[a:b].decode("utf-8", "surrogatepass") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def phrases_at(words: Words, n: int, frequent: np.ndarray) -> Iterator[tuple[str, int]]:
    """The text and number of every sequence of n words that is set in `frequent`.

    An occurrence that differs from others with its fingerprint counts under its own text.
    """
    spans = Spans(words, n, frequent)
    counts = np.bincount(spans.group[spans.same], minlength=len(spans.pointer))
    yield from zip(spans.texts(spans.pointer), counts.tolist(), strict=True)
    for text in spans.texts(np.flatnonzero(~spans.same)):
        yield text, 1


def word_numbers(words: Words, known: dict[str, int]) -> np.ndarray:
    """The number that `known` gives each word, 0 for others."""
    spans = Spans(words, 1, EVERYTHING)
    numbers = np.array([known.get(t, 0) for t in spans.texts(spans.pointer)], np.int64)[spans.group]
    numbers[~spans.same] = [known.get(t, 0) for t in spans.texts(np.flatnonzero(~spans.same))]
    return numbers


def word_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """Frequent words: lang, phrase, words (1), n. With an empty phrase and no words, n counts all words of lang."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for language, counts in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(language, pa.string()), len(counts)), pa.array(counts.keys(), pa.string()),
                     pa.array(counts.values(), pa.int64())], names=["lang", "phrase", "n"])
            held.clear()
        for batch in batches:
            for language, words in chunks(batch):
                counts = held.setdefault(language, Counter())
                counts[""] += len(words)
                for word, count in phrases_at(words, 1, EVERYTHING):
                    counts[word] += count
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from rows()
        yield from rows()
    counts = texts.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"))
    return counts.select("lang", "phrase", (F.col("phrase") != "").cast("int").alias("words"), "n").filter(
        (F.col("n") >= min_count) | (F.col("words") == 0))


def runs(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of `keys`, in which equal ones are neighbours, and the sums of each."""
    new = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    return keys[:, new], np.add.reduceat(sums, new) if len(new) else sums


class Sequences:
    """Counts sequences of frequent words by their fingerprints, and turns fingerprints back into text.

    `vocabulary` has the columns lang and phrase; a word's number is its row, from 1. A fingerprint takes as many 64-bit
    columns as its words need, the first word in the highest bits.
    """

    def __init__(self, vocabulary: pa.Table):
        self.vocabulary = vocabulary.combine_chunks()
        self.bits = max(1, vocabulary.num_rows.bit_length())
        self.digits = 63 // self.bits

    def columns(self, max_words: int) -> list[str]:
        return [f"print{i}" for i in range(-(-max_words // self.digits))]

    def shift(self, word: int) -> int:
        return self.bits * (self.digits - 1 - word % self.digits)

    def number(self, prints, word: int):
        """The number of one word of each fingerprint, from the columns `prints`."""
        return (prints[word // self.digits] >> self.shift(word)) & ((1 << self.bits) - 1)

    def windows(self, texts: DataFrame, lengths: range) -> DataFrame:
        """Fingerprint and n of the words from each word on, up to the longest length, a rare word or the piece's end."""
        columns = self.columns(lengths.stop - 1)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: dict[str, dict[str, int]] = {}
            for i, (language, word) in enumerate(zip(*(c.to_pylist() for c in self.vocabulary.columns), strict=True), 1):
                known.setdefault(language, {})[word] = i
            held: list[np.ndarray] = []

            def rows() -> Iterator[pa.RecordBatch]:
                if held:
                    prints = np.concatenate(held, axis=1)
                    held.clear()
                    prints = prints[:, np.lexsort(prints[::-1])]
                    prints, sums = runs(prints, np.ones(prints.shape[1], np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*prints, sums)], names=[*columns, "n"])
            for batch in batches:
                for language, words in chunks(batch):
                    if len(words):
                        held.append(self.prints(words.piece, word_numbers(words, known.get(language, {})), lengths))
                    if sum(p.shape[1] for p in held) > HELD_ROWS:
                        yield from rows()
            yield from rows()
        return texts.mapInArrow(run, ", ".join(f"{c} bigint" for c in [*columns, "n"]))

    def prints(self, piece: np.ndarray, numbers: np.ndarray, lengths: range) -> np.ndarray:
        """The fingerprint of each window that has at least the shortest length."""
        size = len(numbers) + int(piece[-1])
        line = np.zeros(size + lengths.stop, np.int64)
        line[np.arange(len(numbers)) + piece] = numbers
        start = np.flatnonzero(np.all([line[i:size + i] for i in range(lengths.start)], axis=0))
        found = np.zeros((len(self.columns(lengths.stop - 1)), len(start)), np.int64)
        inside = np.ones(len(start), bool)
        for i in range(lengths.stop - 1):
            number = line[start + i]
            inside &= number > 0
            found[i // self.digits] |= (number * inside) << self.shift(i)
        return found

    def counts(self, texts: DataFrame, lengths: range, common: int | None, min_count: int) -> DataFrame:
        """Fingerprint and n of every sequence with at least `min_count` occurrences.

        A task gets all windows that are equal up to their first word which is not among the `common` first ones of the
        vocabulary. So no phrase brings more windows into one task than such a word has occurrences.
        """
        columns, common = self.columns(lengths.stop - 1), common or 0

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *prints, sums = (c.to_numpy() for c in batch.columns)
                for n in lengths:
                    kept = np.zeros((len(columns), len(sums)), np.int64)
                    for i in range(n):
                        kept[i // self.digits] |= self.number(prints, i) << self.shift(i)
                    found, total = runs(kept, sums)
                    # Further occurrences can be in the batches beside this one, and those of common words in other tasks.
                    passed = (total >= min_count) | np.all([self.number(found, i) <= common for i in range(n)], axis=0)
                    passed[:1] = passed[-1:] = True
                    passed &= self.number(found, n - 1) > 0
                    yield pa.RecordBatch.from_arrays([pa.array(c[passed]) for c in (*found, total)], names=[*columns, "n"])
        numbers = [F.expr(f"shiftright(print{i // self.digits}, {self.shift(i)}) & {(1 << self.bits) - 1}L")
                   for i in range(lengths.stop - 1)]
        keys, before = numbers[:1], F.lit(True)
        for last, number in zip(numbers, numbers[1:], strict=False):
            before = before & (last <= common)
            keys.append(F.when(before, number))
        windows = self.windows(texts, lengths).repartition(*keys).sortWithinPartitions(*columns)
        return windows.mapInArrow(run, windows.schema).groupBy(*columns).agg(F.sum("n").alias("n")).filter(
            F.col("n") >= min_count)

    def phrases(self, counts: DataFrame) -> DataFrame:
        """The text of each fingerprint: lang, phrase, words, n."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            languages, names = self.vocabulary.columns
            for batch in batches:
                prints = [c.to_numpy() for c in batch.columns[:-1]]
                numbers = [self.number(prints, i) for i in range(len(prints) * self.digits)]
                rows = [pa.array(d - 1, mask=d == 0) for d in numbers]
                phrase = pc.binary_join_element_wise(*(names.take(r) for r in rows), " ", null_handling="skip")
                yield from pa.table({"lang": languages.take(rows[0]), "phrase": phrase, "words": pa.array(
                    np.count_nonzero(numbers, axis=0).astype(np.int32)), "n": batch.column("n")}).to_batches()
        return counts.mapInArrow(run, "lang string, phrase string, words int, n bigint")


def phrase_counts(documents: DataFrame, max_words: int, min_count: int, common_share: int = COMMON_SHARE) -> DataFrame:
    """Frequent sequences of 1 to `max_words` words: lang, phrase, words, n. With no words, n counts all words of lang."""
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    found = word_counts(texts, min_count).transform(stored)
    if max_words < 2:
        return found
    words = found.filter("words = 1").select("lang", "phrase", "n").toArrow().sort_by([("n", "descending")])
    n = words.column("n").to_numpy()
    sequences = Sequences(words.select(["lang", "phrase"]))
    common = int(np.count_nonzero(n > n.sum() / common_share))
    return found.unionByName(sequences.phrases(sequences.counts(texts, range(2, max_words + 1), common, min_count)))


def part_of(phrase: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 common_share: int = COMMON_SHARE) -> DataFrame:
    """The `top` phrases of each language by how much more often than chance their parts stand together.

    Returns lang, rank, phrase, a (occurrences), l and r (those of its two parts), n (words of the language) and score,
    floor(1000 * a * n / (l * r)) at the cut where that is lowest. A phrase has 2 to `max_words` words, stands within
    marks of punctuation and line breaks, and occurs at least `min_count` times. One that only occurs inside a longer
    phrase is left out.

    A to Z count as lower case. Null and empty texts have no words, a null language is `und`, repeated rows count as
    often as they are given, and ties go to the more frequent phrase, then to the first in byte order.

    Phrases that begin with words which make up more than one in `common_share` of all are counted by several tasks.
    """
    counts = phrase_counts(documents, max_words, min_count, common_share).transform(stored)
    known = counts.filter("words > 0").select("lang", "phrase", "n")
    found = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part_of("phrase", F.lit(1), F.col("k")).alias("left"),
        part_of("phrase", F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(
        known.toDF("lang", "right", "r"), ["lang", "right"])
    totals = counts.filter("words = 0").select("lang", "n")
    score = F.expr("1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) "
                   "div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = found.filter("words > 2").select("lang", "words", "a", "phrase", F.explode(
        F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select("lang", "words", "a", "phrase", "size", F.explode(
            F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    inner = inner.select("lang", part_of("phrase", F.col("start"), F.col("size")).alias("phrase"), "a").distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.join(inner, ["lang", "phrase", "a"], "left_anti").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
