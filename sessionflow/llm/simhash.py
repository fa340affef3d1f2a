"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join under a Hamming budget."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.config import checkpointed

from .components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TASK_LEAVES = 50_000
SPLIT_BITS = 8
ROWS_AT_ONCE = 500_000
BROADCAST_ROWS = 100_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles as a signed integer; a text without words has fingerprint zero.

    Words are separated by ASCII white space and A to Z count as lower case. A text with fewer words than a shingle
    is one shingle. A bit is set if more than half of the shingles' XXH64 values have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                          for i in range(count)), np.uint64, count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: doc_id, a hash of the text (`text_hash`) and its fingerprint, both as longs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [simhash(t.as_py(), shingle_words) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_hash"), pa.array(values, pa.int64())],
                                             names=["doc_id", "text_hash", "fingerprint"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash bigint, fingerprint bigint")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, task_leaves: int = TASK_LEAVES) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints with at most `max_bits` differing bits.

    The 64 bits are cut into max_bits + 2 blocks. Two such fingerprints agree in at least two whole blocks, so they
    meet in one of the tries that start with a pair of blocks. Each trie's subtrees below that start are joined with
    themselves in parallel. A subtree with more than `task_leaves` leaves is first cut a few levels deeper, into all
    pairs of smaller subtrees that the bit budget still allows. Pairs inside a dense subtree are not listed: the links
    are a spanning forest of what each task found, which connects the same fingerprints.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(edges)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    starts = F.array(*[F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m)).alias("start")) for i, m in enumerate(masks)])
    leaves = prints.select("fingerprint").distinct().select("fingerprint", F.inline(starts))
    large = leaves.groupBy("trie", "start").count().filter(F.col("count") > task_leaves).select(
        "trie", "start", F.lit(True).alias("large")).transform(checkpointed)
    if large.count() <= BROADCAST_ROWS:
        large = F.broadcast(large)

    free = [[b for b in reversed(range(64)) if not m >> b & 1][:SPLIT_BITS] for m in masks]
    subtree = F.coalesce(*[F.when(F.col("trie") == i, sum(
        (F.shiftright("fingerprint", b).bitwiseAND(F.lit(1)) * (1 << SPLIT_BITS - 1 - k)
         for k, b in enumerate(bits)), F.lit(0))) for i, bits in enumerate(free)]).cast("int")
    whole = F.array(F.struct(F.lit(0).alias("flip"), F.lit(0).alias("node"), F.lit(0).alias("side")))
    flips = F.array(*[F.lit(f) for f in range(1 << SPLIT_BITS) if f.bit_count() <= max_bits])
    cut = F.transform(flips, lambda f: F.struct(
        f.alias("flip"), F.least("subtree", F.col("subtree").bitwiseXOR(f)).alias("node"),
        (F.col("subtree") > F.col("subtree").bitwiseXOR(f)).cast("int").alias("side")))
    key = ["trie", "start", "flip", "node"]
    groups = leaves.join(large, ["trie", "start"], "left").withColumn("subtree", subtree).select(
        "trie", "start", "fingerprint", F.inline(F.when(F.col("large"), cut).otherwise(whole)))
    return groups.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda batches: _join_groups(batches, max_bits), "a bigint, b bigint").distinct()


def _join_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Join the sorted groups of a partition, many at a time; the last group may go on, so it is carried over."""
    def links(rows: np.ndarray):
        new = np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)]
        group = np.cumsum(new)
        rows = rows[np.lexsort((rows[:, 5].view(np.uint64), rows[:, 4], group))]
        low = np.flatnonzero(new)
        high = np.r_[low[1:], len(rows)]
        middle = high - np.add.reduceat(rows[:, 4], low)
        own = rows[low, 2] == 0
        nodes = np.c_[low, np.where(own, high, middle), np.where(own, low, middle), high]
        a, b = trie_links(np.ascontiguousarray(rows[:, 5]).view(np.uint64), nodes, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                                     for c in ("trie", "start", "flip", "node", "side", "fingerprint")]))
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            rows = np.concatenate(held)
            last = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield links(rows[:cut])
            held = [rows[cut:]]
    if sum(map(len, held)):
        yield links(np.concatenate(held))


def trie_links(leaves: np.ndarray, nodes: np.ndarray, max_bits: int, frontier: int = 1 << 20
               ) -> tuple[np.ndarray, np.ndarray]:
    """Links between leaves that differ in 1 to `max_bits` bits, as a spanning forest.

    A trie node is a range of sorted leaves (unsigned numbers); `nodes` holds the pairs of nodes to join, as rows of
    two ranges, and a node may be joined with itself. Node pairs descend together, one bit at a time; opposite
    branches add a differing bit, and a pair over the budget is dropped. A pair is also dropped once all its leaves
    are known to be connected, so dense groups don't list all their pairs. About `frontier` pairs are open at a time.
    """
    parent = np.arange(len(leaves))
    nodes = np.c_[nodes, np.zeros(len(nodes), np.int64)]
    stack = [(64, _open_pairs(nodes, max_bits))]
    left, right = [leaves[:0]], [leaves[:0]]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > frontier:
            half = len(nodes) // 2
            stack += [(depth, nodes[half:]), (depth, nodes[:half])]
            continue
        single = (nodes[:, 1] - nodes[:, 0] == 1) & (nodes[:, 3] - nodes[:, 2] == 1)
        a, b = nodes[single, 0], nodes[single, 2]
        differing = np.bitwise_count(leaves[a] ^ leaves[b])
        near = (differing > 0) & (differing <= max_bits)
        new = _connect(parent, a[near], b[near])
        left.append(leaves[a[near][new]])
        right.append(leaves[b[near][new]])
        nodes = nodes[~single]
        nodes = nodes[~_within_one(parent, nodes)]
        if len(nodes) and depth:
            stack.append((depth - 1, _open_pairs(_children(leaves, nodes, depth - 1), max_bits)))
    return np.concatenate(left), np.concatenate(right)


def _open_pairs(nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """Node pairs within the budget whose two sides have leaves; a single leaf isn't paired with itself."""
    alone = (nodes[:, 0] == nodes[:, 2]) & (nodes[:, 1] - nodes[:, 0] < 2)
    return nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (nodes[:, 4] <= max_bits) & ~alone]


def _children(leaves: np.ndarray, nodes: np.ndarray, bit: int) -> np.ndarray:
    """The pairs of children of node pairs; a node paired with itself has three."""
    def middle(low, high):
        """First leaf of each node with the bit set: a binary search in all nodes at once."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            at = (low + high) // 2
            one = (leaves[np.minimum(at, len(leaves) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
            high, low = np.where(open_ & one, at, high), np.where(open_ & ~one, at + 1, low)
        return low

    a, b, c, d, bits = nodes.T
    m, n, same = middle(a, b), middle(c, d), a == c
    return np.r_[np.c_[a, m, c, n, bits], np.c_[m, b, n, d, bits], np.c_[a, m, n, d, bits + 1],
                 np.c_[m, b, c, n, bits + 1][~same]]


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while (parent[at] != at).any():
        at = parent[at]
    return at


def _connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of a[i] and b[i] and tell which of these pairs were needed for it."""
    needed = np.zeros(len(a), bool)
    open_ = np.arange(len(a))
    while open_.size:
        x, y = _roots(parent, a[open_]), _roots(parent, b[open_])
        apart = x != y
        open_, low, high = open_[apart], np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        _, first = np.unique(high, return_index=True)
        parent[high[first]] = low[first]
        needed[open_[first]] = True
    parent[:] = _roots(parent, np.arange(len(parent)))
    return needed


def _within_one(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Which node pairs have all their leaves in one component."""
    changes = np.r_[0, np.cumsum(parent[1:] != parent[:-1])]
    whole = (changes[nodes[:, 1] - 1] == changes[nodes[:, 0]]) & (changes[nodes[:, 3] - 1] == changes[nodes[:, 2]])
    return whole & (parent[nodes[:, 0]] == parent[nodes[:, 2]])


def _with_groups(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The fingerprints of all rows, and `first`: the smallest row (doc_id, then text_hash) of each one's group."""
    prints = fingerprints(documents, shingle_words).transform(checkpointed)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = prints.groupBy("fingerprint").agg(F.min(row).alias("smallest"))
    groups = connected_components(near_links(prints, max_bits)).transform(checkpointed)
    smallest = groups.join(distinct, groups.id == distinct.fingerprint).groupBy("component").agg(
        F.min("smallest").alias("reached"))
    named = distinct.join(groups, distinct.fingerprint == groups.id, "left").join(smallest, "component", "left")
    return prints.join(named.select("fingerprint", F.coalesce("reached", "smallest").alias("first")), "fingerprint")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per input row: doc_id, fingerprint (long) and component_id, the smallest doc_id it reaches by links.

    Rows link when their fingerprints differ in at most `max_bits` bits. Null, empty and blank texts all have
    fingerprint zero and link like any other. Rows with a null doc_id get the component of their fingerprint but never
    name one; a component without any doc_id has a null component_id. An empty table gives an empty result.
    """
    return _with_groups(documents, shingle_words, max_bits).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest doc_id.

    Rows that share a doc_id are told apart by their texts, and of rows that share both one is kept. A row without a
    doc_id is kept only if no row of its group has one.
    """
    row = ["doc_id", "text_hash"]
    found = _with_groups(documents, shingle_words, max_bits)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col(
        "first.text_hash"))).groupBy(*row).agg(F.count("*").alias("copies")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "copies").transform(checkpointed)
    hashed = documents.withColumn("_text", F.xxhash64("text"))

    def rows_of(some: DataFrame) -> DataFrame:
        return hashed.join(some, hashed["_text"].eqNullSafe(some["_hash"]) & hashed.doc_id.eqNullSafe(some["_id"]),
                           "left_semi")
    once, repeated = rows_of(kept.filter("copies = 1")), rows_of(kept.filter("copies > 1"))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "_text"])).select(*documents.columns)
