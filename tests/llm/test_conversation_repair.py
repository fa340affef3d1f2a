import hashlib
import random
import re

import pytest

from sessionflow.llm.conversation_repair import block_costs, block_edits, repair_report

LEGAL = re.compile(r"(s?(ua)+)?")


def repairs(rows, limit):
    """All edits of up to `limit` cost that give a legal order, with the repaired turns."""
    def go(i, cost, edits, turns):
        if cost > limit or not re.fullmatch(r"(s?(ua)*u?)?", "".join(r[:1] for r, _ in turns)):
            return
        if i == len(rows) and LEGAL.fullmatch("".join(r[:1] for r, _ in turns)):
            yield cost, edits, turns
        for role in ("user", "assistant"):
            yield from go(i, cost + 5, edits + "I", [*turns, (role, "")])
        if i < len(rows):
            role, text, fault = rows[i]
            yield from go(i + 1, cost + 2, edits + "D", turns)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                yield from go(i + 1, cost + extra, edits + "K", [*turns, (role, text)])
                for other in ("user", "assistant"):
                    yield from go(i + 1, cost + extra + 1, edits + "R", [*turns, (other, text)])
    yield from go(0, 0, "", [])


def with_faults(rows):
    seen = set()
    for role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        yield role, text, ("blank" if not last else "duplicate" if (role, text) in seen
                           else None if last in ".!?" else "truncated")
        seen.add((role, text))


def made_up(seed, n):
    """Made-up turns: short replies, some empty, cut off or said twice."""
    pick = random.Random(seed)
    return [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
             pick.choice(["Yes.", "No!", "Why?", "So it", " \n", f"Well {pick.randrange(99)}."])) for _ in range(n)]


@pytest.mark.parametrize("block_rows", [2, None])
def test_repairs_are_the_cheapest_and_first_of_all(spark, block_rows):
    """With two rows to a block, every conversation has checkpoints."""
    convs = {i: made_up(i, i % 6) for i in range(60)}
    given = [(i, 2 * t, role, text) for i, rows in convs.items() for t, (role, text) in enumerate(rows)]
    random.Random(1).shuffle(given)
    docs = spark.createDataFrame(given, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in repair_report(docs, block_rows).collect()}
    assert set(found) == {i for i, rows in convs.items() if rows}
    for i, r in found.items():
        rows = list(with_faults(convs[i]))
        cost, audit, turns = min(repairs(rows, 2 * len(rows)), key=lambda x: x[:2])
        joined = "\n".join(f"{role}:{text}" for role, text in turns)
        faults = [f for _, _, f in rows]
        letters = [role[0] for role, _ in convs[i]]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(joined.encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == len(rows) - 1
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))


def test_a_long_conversation_has_the_same_repair_in_blocks(spark):
    rows = made_up(7, 3000)
    docs = spark.createDataFrame([(1, t, role, f"{text[:-1]} {t}{text[-1]}") for t, (role, text) in enumerate(rows)],
                                 "conv_id bigint, turn bigint, role string, text string")
    found = repair_report(docs, 100).first()
    marked = [(role[0], fault) for role, _, fault in with_faults([tuple(r)[2:] for r in docs.orderBy("turn").collect()])]
    costs = block_costs(marked, [0, 10, 5, 0])
    assert (found.cost, found.audit) == (costs[0][0], block_edits(marked, costs, 0, True)[0])


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None, None, "x"), (1, 4, "user", "Hi.", "x"), (1, 4, "user", "Hi.", "x"), (2, None, "user", "Hi.", "x"),
         (None, 1, "user", "Lost.", "x"), (3, 1, "", "No role.", "x")],
        "conv_id bigint, turn bigint, role string, text string, block string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repair_report(docs).collect()}
    assert found == {1: (0, 1, 1, 6, "DDD"), 2: (0, 0, 0, 2, "D"), 3: (0, 0, 0, 2, "D")}
    assert repair_report(docs.limit(0)).count() == 0
