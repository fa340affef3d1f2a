"""Repair the structure of conversations with the cheapest edits, by a dynamic program with checkpoints.

A repaired conversation may start with a system turn, and then users and assistants take turns, an assistant last. Rows
can be kept, deleted or given another role, and empty turns can be inserted. The program's costs are found backwards, and
the edits forwards. Only the costs at checkpoints are stored, a block of rows apart; a block finds its own again while it
writes its edits. With blocks as long as the square root of the longest conversation, both stay small, and the blocks of
a long conversation are spread over the cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.config import stored

MIN_BLOCK_ROWS = 256
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60

#: States: nothing yet, after a system turn, after a user, after an assistant. Each has one next role but for the first.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
DONE = [0, 2 * INSERT, INSERT, 0]
TURNS = {"su", "ua", "au"}


def costs_before(row: tuple[str, str], after: list[int]) -> list[int]:
    """Lowest cost from each state on, before a row (first letter of its role, fault), given those behind it."""
    initial, fault = row
    must_go, extra = fault in ("blank", "duplicate"), TRUNCATED * (fault == "truncated")
    costs = []
    for state in range(4):
        cost = DELETE + after[state]
        if not must_go:
            cost = min(cost, RETYPE + extra + after[NEXT[state]])
            if initial in KEPT[state]:
                cost = min(cost, extra + after[KEPT[state][initial]])
        costs.append(cost)
    costs[USER] = min(costs[USER], INSERT + costs[ASSISTANT])
    costs[ASSISTANT] = min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + costs[USER]), min(costs[SYSTEM], INSERT + costs[USER]), *costs[2:]]


def block_costs(rows: list[tuple[str, str]], after: list[int]) -> list[list[int]]:
    """The costs before each row of a block and, last, those behind it."""
    costs = [after]
    for row in reversed(rows):
        costs.append(costs_before(row, costs[-1]))
    return costs[::-1]


def block_edits(rows: list[tuple[str, str]], costs: list[list[int]], state: int, last: bool) -> tuple[str, int]:
    """The block's cheapest edits from a state on, first in byte order among equals, and the state behind it.

    D deletes a row, I inserts a turn, K keeps a row and R gives it the role that is due.
    """
    edits = []
    for i, (initial, fault) in enumerate(rows):
        extra = TRUNCATED * (fault == "truncated")
        while True:
            left = costs[i][state]
            if left == DELETE + costs[i + 1][state]:
                edits.append("D")
            elif left == INSERT + costs[i][NEXT[state]]:
                edits.append("I")
                state = NEXT[state]
                continue
            elif initial in KEPT[state] and fault not in ("blank", "duplicate") and left == extra + costs[i + 1][
                    KEPT[state][initial]]:
                edits.append("K")
                state = KEPT[state][initial]
            else:
                edits.append("R")
                state = NEXT[state]
            break
    while last and costs[-1][state]:
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def ordered_rows(conversations: DataFrame, block_rows: int | None = None) -> DataFrame:
    """conv_id, turn, role, text, `place` (rises in the order of the turns), `block` and `fault`.

    Rows of one turn follow each other by role, then text. Blocks have at most `block_rows` rows, by default the square
    root of the longest conversation's.
    """
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    if not block_rows:
        longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0]
        block_rows = max(MIN_BLOCK_ROWS, math.isqrt(longest or 0))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()).withColumn("block", F.floor(F.col("place") / block_rows)).transform(
        stored)
    first = rows.groupBy("conv_id", "role", F.md5("text").alias("hash")).agg(F.min("place").alias("place"))
    words = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = F.when(words == "", "blank").when(F.col("first").isNull(), "duplicate").when(
        ~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.join(first.select("place", F.lit(True).alias("first")), "place", "left").withColumn(
        "fault", fault).drop("first").transform(stored)


def by_group(rows: DataFrame, keys: list[str], order: list[Column | str], schema: str,
             run: Callable[[tuple, Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Run a function over the rows of each group, in order and one at a time; it gives rows of the schema."""
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}
    key = itemgetter(*range(len(keys))) if len(keys) > 1 else lambda r: r[:1]

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kinds[kind])
                                               for i, (_, kind) in enumerate(fields)], names=[f for f, _ in fields])
        out = []
        given = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for group, held in groupby(given, key):
            for row in run(group, held):
                out.append(row)
                if len(out) == 5000:
                    yield packed()
                    out = []
        yield packed()
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(batches_of, schema)


def checkpoints(blocks: DataFrame, kind: str) -> DataFrame:
    """Costs behind every block but the last of each conversation that has several: conv_id, block, after.

    Each block first gives its costs between any two states. Put together from the last block on, they give the costs
    at the checkpoints.
    """
    def between(group: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        rows = [(r[3], r[4]) for r in rows]
        ends = [[0 if s == end else NEVER for s in range(4)] for end in range(4)]
        yield (*group, [c for end in ends for c in block_costs(rows, end)[0]])

    def backwards(group: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        after = DONE
        for _, block, costs in rows:
            yield (*group, block, after)
            after = [min(costs[4 * end + s] + after[end] for end in range(4)) for s in range(4)]
    keys = f"conv_id {kind}, block bigint"
    costs = by_group(blocks.filter("blocks > 1").select("conv_id", "block", "place", "initial", "fault"),
                     ["conv_id", "block"], ["place"], f"{keys}, costs array<bigint>", between)
    return by_group(costs, ["conv_id"], [F.desc("block")], f"{keys}, after array<bigint>", backwards)


def repair_edits(rows: DataFrame) -> DataFrame:
    """The cheapest edits of each block of the `ordered_rows`: conv_id, block, start, edits, cost, illegal.

    `start` is the state before the block, `cost` that of its edits and all behind them, and `illegal` the number of its
    rows whose role may not follow the one before.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    rows = rows.select("conv_id", "block", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    blocks = rows.join(rows.groupBy("conv_id").agg(
        F.min("block").alias("first"), F.max("block").alias("last"), F.count_distinct("block").alias("blocks")), "conv_id")
    after = checkpoints(blocks, kind)

    def forwards(group: tuple, held: Iterator[tuple]) -> Iterator[tuple]:
        held = list(held)
        first, last, after = held[0][5:8]
        found = [r[3:5] for r in held]
        costs = block_costs(found, after or DONE)
        turns = [r[3] for r in held]
        illegal = sum(a + b not in TURNS for a, b in zip(turns, turns[1:], strict=False))
        for state in [START] if group[1] == first else range(4):
            edits, end = block_edits(found, costs, state, group[1] == last)
            yield (*group, state, end, edits, costs[0][state], illegal, turns[0], turns[-1])

    def joined(group: tuple, held: Iterator[tuple]) -> Iterator[tuple]:
        state, before, done = START, None, None
        for _, block, start, end, edits, cost, illegal, first, last in held:
            if block != done and start == state:
                yield (*group, block, state, edits, cost, illegal + (before is not None and before + first not in TURNS))
                state, before, done = end, last, block
    edits = by_group(blocks.join(after, ["conv_id", "block"], "left").select(
        "conv_id", "block", "place", "initial", "fault", "first", "last", "after"), ["conv_id", "block"], ["place"],
        f"conv_id {kind}, block bigint, start int, end int, edits string, cost bigint, illegal bigint, "
        "head string, tail string", forwards)
    return by_group(edits, ["conv_id"], ["block", "start"],
                    f"conv_id {kind}, block bigint, start int, edits string, cost bigint, illegal bigint", joined)


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """All edits in order, with the turns that they leave: conv_id, block, step, edit, role, text; a deleted row has no role."""
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(group: tuple, held: Iterator[tuple]) -> Iterator[tuple]:
        state, edits = next(held)[3:5]
        for step, edit in enumerate(edits):
            role, text = (None, "") if edit == "I" else next(held)[5:]
            if edit == "K":
                state = KEPT[state][role[0]]
            elif edit != "D":
                state = NEXT[state]
                role = ROLES[state]
            yield (*group, step, edit, None if edit == "D" else role, text)
    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    given = edits.select("conv_id", "block", F.lit(-1).cast("long").alias("place"), "start", "edits",
                         none("role", "string"), none("text", "string"))
    given = given.unionByName(rows.select("conv_id", "block", "place", none("start", "int"), none("edits", "string"),
                                          "role", "text"))
    return by_group(given, ["conv_id", "block"], ["place"],
                    f"conv_id {kind}, block bigint, step int, edit string, role string, text string", run)


def repair_report(conversations: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Per conversation its faults, the cheapest repair and a digest of the repaired turns.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated (rows
    by their first fault: no text, role and text seen earlier, no mark that ends a sentence); illegal (rows whose role
    may not follow the one before); cost; audit (the edits' letters); and repaired_sha256 of `role:text`, joined by line
    feeds.

    Null roles and texts count as one space, and null turns come first. Rows without a conv_id are left out, repeated
    rows are duplicates, and other columns are ignored.
    """
    rows = ordered_rows(conversations, block_rows)
    kind = rows.schema["conv_id"].dataType.simpleString()
    edits = repair_edits(rows).transform(stored)

    def digest(group: tuple, held: Iterator[tuple]) -> Iterator[tuple]:
        # the turns pass one by one, so a conversation of any length is hashed in little memory
        sha, letters, joint = hashlib.sha256(), [], b""
        for _, _, _, edit, role, text in held:
            letters.append(edit)
            if role is not None:
                sha.update(joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                joint = b"\n"
        yield (*group, "".join(letters), sha.hexdigest())
    repaired = by_group(repaired_turns(rows, edits), ["conv_id"], ["block", "step"],
                        f"conv_id {kind}, audit string, repaired_sha256 string", digest)
    fault = lambda name: F.count_if(F.col("fault").eqNullSafe(name)).alias(name)
    faults = rows.groupBy("conv_id").agg(fault("blank"), fault("duplicate"), fault("truncated"))
    gaps = rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    costs = edits.groupBy("conv_id").agg(F.min_by("cost", "block").alias("cost"), F.sum("illegal").alias("illegal"))
    return faults.join(gaps, "conv_id").join(costs, "conv_id").join(repaired, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
