import os
import random

import pytest

from sessionflow.llm.token_counts import CountedText, apply_edits, count_tokens, encoding, pieces

from .helpers import odd_documents, sentences


@pytest.fixture(scope="module")
def rank_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(rank_file):
    with open(rank_file, "rb") as f:
        return encoding(f.read())


def test_edited_counts_equal_fresh_ones(encoder):
    pick = random.Random(3)
    parts = ["the ", "cat", " ", "  ", "\n", "'re", "'s", "x", "9", ". ", "é", "!", "_", " a", "(", "=", "，", "中文", "。\n"]
    some = lambda n: "".join(pick.choice(parts) for _ in range(pick.randint(0, n)))
    for _ in range(500):
        text = some(60)
        tree = CountedText(encoder, pieces(text, pick.randint(1, 12)))
        for _ in range(4):
            start, length, new = pick.randint(0, len(text) + 2), pick.randint(0, 9), some(4)
            tree.edit(start, length, new)
            start = min(start, len(text))
            text = text[:start] + new + text[start + length:]
            assert "".join(tree.leaves) == text and tree.chars[1] == len(text)
            assert tree.tokens[1] == len(encoder.encode_ordinary(text))


def test_only_touched_parts_are_encoded(spark, rank_file, encoder):
    docs = odd_documents(spark)
    counted = count_tokens(docs, rank_file)
    edited = counted.selectExpr("*", "array(named_struct('start', 50000, 'length', 3, 'text', 'new'), null) edits")
    rows = {r.doc_id: r for r in apply_edits(edited, rank_file).collect()}
    text = sentences(4, 30_000)
    text = text[:50_000] + "new" + text[50_003:]
    assert rows[4].text == text and rows[4].n_tokens == len(encoder.encode_ordinary(text)) == sum(rows[4].leaf_tokens)
    assert rows[4].n_encoded < 2000 and rows[1].text == "new"
    untouched = apply_edits(counted.selectExpr("*", "cast(null as array<struct<start:int,length:int,text:string>>) edits"),
                            rank_file)
    before, after = ({(r.doc_id, r.text, r.n_tokens) for r in df.collect()} for df in (counted, untouched))
    assert before == after and counted.limit(0).count() == 0


def test_an_edit_in_a_text_without_spaces_stays_local(encoder):
    chinese = "我们今天去公园散步，天气很好。" * 4000
    code = "".join(f"\tvalue{i}=call({i})\n" for i in range(5000))
    for text in (chinese, code):
        tree = CountedText(encoder, pieces(text, 250))
        assert max(map(len, tree.leaves)) < 400
        tree.encoded = 0
        tree.edit(30_000, 5, "x")
        text = text[:30_000] + "x" + text[30_005:]
        assert tree.encoded < 1500 and tree.tokens[1] == len(encoder.encode_ordinary(text))
