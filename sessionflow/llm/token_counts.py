"""Token counts that survive edits: only the parts of a text that an edit touches are encoded again."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

LEAF_CHARS = 250

# how the rank file's vocabulary splits a text into pre-tokens
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# a single space between such characters always starts a pre-token, whatever else the text holds, and so does a line end or
# a mark that follows a letter or digit; code and languages without spaces have many of these
CUT = re.compile(r"(?<=[^\W_]|[.,;:!?]) (?=[^\W_])|(?<=[^\W_])(?=[\n.,;:!?(){}\[\]=，。、；：！？])")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int) -> list[str]:
    """Cut a text at starts of pre-tokens, each piece `size` characters or a little more."""
    cuts = [0]
    while (cut := CUT.search(text, cuts[-1] + size)) is not None:
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class CountedText:
    """A text as the leaves of a segment tree whose nodes hold sums of characters and tokens.

    Leaves begin at pre-token starts, so their token counts add up to that of the whole text.
    """

    def __init__(self, encoder: tiktoken.Encoding, leaves: list[str], tokens: list[int] | None = None):
        self.encoder, self.leaves = encoder, leaves
        self.encoded = 0
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(leaves):
            self.chars[self.size + i] = len(leaf)
            self.tokens[self.size + i] = self._count(leaf) if tokens is None else tokens[i]
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoder.encode_ordinary(text))

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the place inside it; the last leaf for the end of the text."""
        node = 1
        while node < self.size:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.size, place

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace `length` characters from `start` on; places beyond the text mean its end.

        The touched leaves are taken together with their neighbours until both ends are pre-token starts again.
        """
        start = min(max(0, start), self.chars[1])
        stop = min(start + max(0, length), self.chars[1])
        (first, at), (last, _) = self.leaf_at(start), self.leaf_at(max(start, stop - 1))
        text = "".join(self.leaves[first:last + 1])
        text = text[:at] + new + text[at + stop - start:]
        while first and not self._parts(self.leaves[first - 1], text):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and not self._parts(text, self.leaves[last + 1]):
            last += 1
            text += self.leaves[last]
        slots = last - first + 1
        new_leaves = pieces(text, max(LEAF_CHARS, len(text) // slots + 1))
        for i in range(slots):
            leaf = new_leaves[i] if i < len(new_leaves) else ""
            self.leaves[first + i] = leaf
            node = self.size + first + i
            self.chars[node], self.tokens[node] = len(leaf), self._count(leaf)
            while node := node // 2:
                self._add_up(node)

    @staticmethod
    def _parts(before: str, after: str) -> bool:
        return bool(before and after and CUT.match(before[-1] + after[:2], 1))


def tree_columns() -> str:
    return "leaf_chars array<int>, leaf_tokens array<int>, n_tokens bigint"


def count_tokens(documents: DataFrame, rank_file: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """doc_id and text with their token trees: `leaf_chars`, `leaf_tokens` and the total `n_tokens`.

    `rank_file` is a byte-pair vocabulary in tiktoken's format, read here and sent to the tasks. Null texts have no
    leaves and no tokens. Store the result, and later edits need not encode the texts again.
    """
    ranks = _ranks(documents, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for b in batches:
            trees = [CountedText(encoder, pieces(t, leaf_chars) if t else []) for t in b.column("text").to_pylist()]
            yield _with_trees(b.select(["doc_id", "text"]), trees)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, {tree_columns()}")


def apply_edits(counted: DataFrame, rank_file: str) -> DataFrame:
    """Apply each row's `edits` to its text and token tree; adds `n_encoded`, the characters encoded again.

    `counted` is a result of `count_tokens` with one more column `edits`: an array of (start, length, text), where
    each edit replaces `length` characters and refers to the text as the edits before it left it. Null edits change
    nothing, and a null text is edited like an empty one but stays null if it ends up empty.
    """
    ranks = _ranks(counted, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for b in batches:
            trees, texts = [], []
            for row in b.to_pylist():
                leaves, at = [], 0
                for n in row["leaf_chars"] or []:
                    leaves.append(row["text"][at:at + n])
                    at += n
                tree = CountedText(encoder, leaves or [""], row["leaf_tokens"] or [0])
                for e in row["edits"] or []:
                    if e is not None:
                        tree.edit(e["start"] or 0, e["length"] or 0, e["text"] or "")
                trees.append(tree)
                texts.append("".join(tree.leaves) or (None if row["text"] is None else ""))
            out = pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])
            yield _with_trees(out, trees).append_column("n_encoded", pa.array([t.encoded for t in trees], pa.int64()))
    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.select("doc_id", "text", "leaf_chars", "leaf_tokens", "edits").mapInArrow(
        run, f"doc_id {kind}, text string, {tree_columns()}, n_encoded bigint")


def _ranks(frame: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return frame.sparkSession.sparkContext.broadcast(f.read())


def _with_trees(batch: pa.RecordBatch, trees: list[CountedText]) -> pa.RecordBatch:
    leaves = [slice(t.size, t.size + len(t.leaves)) for t in trees]
    columns = {
        "leaf_chars": pa.array([t.chars[s] for t, s in zip(trees, leaves, strict=True)], pa.list_(pa.int32())),
        "leaf_tokens": pa.array([t.tokens[s] for t, s in zip(trees, leaves, strict=True)], pa.list_(pa.int32())),
        "n_tokens": pa.array([t.tokens[1] for t in trees], pa.int64())}
    for name, values in columns.items():
        batch = batch.append_column(name, values)
    return batch
