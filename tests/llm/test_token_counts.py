"""Token counts after edits against counting the edited text again.

All texts and edits here are made up for the tests.
"""

import os
import random

import pytest

from carehouse.llm.token_counts import LEAF, TokenCounter, count_tokens, recount_tokens

EDITS = "array<struct<start: int, end: int, text: string>>"
BITS = ["walk", "ing", " ", "  ", "\n", " \n\n ", "it's", "...", "é́ Σ", "12", "\u00a0", "\u3000x", "😀"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def counter(ranks):
    with open(ranks, "rb") as f:
        return TokenCounter(f.read())


def _whole(counter, text):
    return len(counter._encoding.encode_ordinary(text))


def test_counts_texts_and_columns_after_edits(spark, ranks, counter):
    long = "walk it's  " * 300
    rows = [(1, long, [(3, 9, ""), (700, 701, " it's  ")]), (1, long, None), (2, None, [(0, 0, "new text")]), (3, "", []), (4, " \n", [(5, 2, None), (1, 9, "x")])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS}")
    docs = docs.selectExpr("*", "doc_id AS _new", "doc_id AS row", "doc_id AS new", "doc_id AS new_text")
    counted = count_tokens(docs, ranks)
    found = recount_tokens(counted, ranks)
    assert len(set(found.columns)) == len(found.columns)
    texts = {1: {long, long[:3] + long[9:700] + " it's  " + long[701:]}, 2: {"new text"}, 3: {""}, 4: {" x"}}
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["new_text"] in texts[r["doc_id"]] and r["_new"] == r["row"] == r["new"] == r["doc_id"]
        assert r["n_tokens"] == _whole(counter, r["text"] or "") and r["new_n_tokens"] == _whole(counter, r["new_text"])
    assert recount_tokens(counted.limit(0), ranks).collect() == []


@pytest.mark.parametrize("seed", range(40))
def test_many_rounds_of_edits(counter, seed):
    """Insertions, deletions over many leaves, and edits beside leaves that those emptied."""
    draw = random.Random(seed)
    text = "".join(draw.choices(BITS, k=draw.choice([0, 5, 3000])))
    chars, sums = counter.tree(text)
    for _ in range(12):
        at = sorted(draw.randint(0, len(text)) for _ in range(2 * draw.randint(1, 3)))
        edits = [(a, b if draw.random() < 0.5 else a, "".join(draw.choices(BITS, k=draw.choice([0, 1, 4, 900])))) for a, b in zip(at[::2], at[1::2])]
        expected, here = "", 0
        for start, end, new in edits:
            expected, here = expected + text[here:start] + new, end
        expected += text[here:]
        text, chars, sums, _ = counter.edit(text, chars, sums, edits)
        assert text == expected and chars.sum() == len(text)
        assert sums[1] == _whole(counter, text)


def test_suffix_joins_the_word_before_emptied_leaves(counter):
    text = " ".join(["walk"] * 400)
    text, chars, sums, _ = counter.edit(text, *counter.tree(text), [(9, len(text), "")])
    assert text == "walk walk" and 0 in chars.tolist()
    text, chars, sums, _ = counter.edit(text, chars, sums, [(9, 9, "ing")])
    assert text == "walk walking" and sums[1] == _whole(counter, text)


def test_edits_at_one_place_stay_cheap(counter):
    """A hundred edits each encode a few leaves, though the document grows at that place."""
    text = " ".join(["walk"] * 20_000)
    chars, sums = counter.tree(text)
    for i in range(100):
        at = 50_000 + 7 * i
        text, chars, sums, encoded = counter.edit(text, chars, sums, [(at, at, " several more words" * 10)])
        assert encoded <= 5 * 2 * LEAF * 10
    assert sums[1] == _whole(counter, text)
    assert max(chars) <= 2 * LEAF * 10
