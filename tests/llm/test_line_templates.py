import random
import re
from collections import Counter, defaultdict

from sessionflow.llm.line_templates import drop_recurring_lines

from .helpers import DOCUMENT, odd_documents, sentences


def test_recurring_templates_go_from_all_documents_but_the_first(spark):
    own = [sentences(100 + i, 12) for i in range(12)]
    docs = spark.createDataFrame([
        (100 + i, f"{own[i]}\nPosted by user{i} on 2024-01-{i:02d} at noon\n\n"
                  f"Share this page with all your {'dear' if i % 2 else 'good'} friends and their family today", "en", "s", "x")
        for i in range(12)], DOCUMENT).unionByName(odd_documents(spark))
    found = {r.doc_id: r for r in drop_recurring_lines(docs, min_documents=5).collect()}
    assert found[100].n_dropped == 0 and found[100].text.count("\n") == 3
    for i in range(1, 12):
        assert found[100 + i].text == own[i] + "\n" and (found[100 + i].n_lines, found[100 + i].n_dropped) == (4, 2)
    assert found[1].text is None and found[1].n_lines == 0 and found[3].text == " \n\t "
    assert found[4].text == sentences(4, 30_000) and found[4].leaks == "x"


def test_different_lines_of_one_leaf_stay(spark):
    words = str.maketrans("0123456789", "abcdefghij")  # tokens with digits would count as variable fields
    docs = spark.createDataFrame([(i, f"the same start {sentences(i, 9).translate(words)}", "en", "s", "x")
                                  for i in range(20)], DOCUMENT)
    assert {r.n_dropped for r in drop_recurring_lines(docs, min_documents=3).collect()} == {0}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_a_template_forms_beside_more_frequent_lines_of_its_leaf(spark):
    names = [f"{a}{b}" for a in "abcdefgh" for b in "klm"]
    fixed = ["This page was " + " ".join([w] * 3) for w in ("red", "green", "blue", "white")]
    docs = spark.createDataFrame(
        [(i, f"This page was written by {name}", "en", "s", "x") for i, name in enumerate(names)]
        + [(100 + 10 * k + i, line, "en", "s", "x") for k, line in enumerate(fixed) for i in range(4)], DOCUMENT)
    found = {r.doc_id: r.n_dropped for r in drop_recurring_lines(docs, min_documents=10).collect()}
    assert found == {i: int(0 < i < len(names)) for i in found}


def test_long_passages_need_few_documents_and_single_words_a_share(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # tokens with digits would count as variable fields
    text = lambda seed, words: sentences(seed, words).translate(letters)
    passage, whole = text(1, 60), text(2, 90)
    rows = [(i, text(100 + i, 80) + ("\nThe." if i % 100 == 0 else "") + ("\nMenu" if i % 20 == 0 else ""))
            for i in range(1, 2001)]
    rows += [(3001, f"{text(3, 80)}\n{passage}"), (3002, f"{text(4, 80)}\n{passage}"),
             (3003, f"{whole}\nfirst copy"), (3004, f"{whole}\nsecond copy")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.n_dropped for r in drop_recurring_lines(docs).collect() if r.n_dropped}
    assert found == {3002: 1} | {i: 1 for i in range(40, 2001, 20)}


def recurring_by_hand(docs, needed):
    """Per document the lines that it repeats; all lines have ten words and stand in more than one document."""
    lines = {(d, line): re.sub(r"\S*\d\S*", "<*>", line).split() for d, text in docs for line in text.split("\n")}
    holders = defaultdict(set)
    for (d, _), tokens in lines.items():
        for place in enumerate(tokens):
            holders[(*tokens[:3], *place)].add((d, tuple(tokens)))
    choices, sizes = {}, Counter()
    for tokens in map(tuple, lines.values()):
        fixed = [i for i, t in enumerate(tokens) if len(holders[(*tokens[:3], i, t)]) >= needed]
        shapes = [fixed] + [[i for i in fixed if i != left_out] for left_out in fixed]
        choices[tokens] = [tuple((i, tokens[i]) for i in s) for s in shapes if len(s) >= 8]
    for _, tokens in {(d, tuple(t)) for (d, _), t in lines.items()}:
        sizes.update(set(choices[tokens]))
    found = defaultdict(set)
    for (d, line), tokens in lines.items():
        able = [(sizes[c], len(c), c) for c in choices[tuple(tokens)] if sizes[c] >= needed]
        found[max(able)[2] if able else tuple(tokens)].add((d, line))
    dropped = Counter()
    for held in found.values():
        ids = {d for d, _ in held}
        if len(ids) >= needed:
            dropped.update(d for d, _ in held if d != min(ids))
    return dropped


def test_templates_equal_a_count_by_hand(spark):
    """Lines of a few made-up templates with one or two variable words each, some of them frequent."""
    pick = random.Random(3)
    names = ["anna", "bela", "carl", *(f"{a}{b}o" for a in "defghijk" for b in "lmnpqrst")]
    shapes = ["this page was written by {} for all our good readers", "this page was last changed by {} in the old office",
              "please call {} or {} if you need help with it", "all of these words are only here to be read"]
    docs = [(d, "\n".join(f"{s.format(pick.choice(names[:3] + names), pick.choice(names))}" for s in pick.sample(shapes, 2)))
            for d in range(150)]
    found = {r.doc_id: r.n_dropped for r in drop_recurring_lines(
        spark.createDataFrame(docs, "doc_id bigint, text string"), min_documents=12).collect() if r.n_dropped}
    assert found == dict(recurring_by_hand(docs, 12)) and len(found) > 100
