"""Fill-in-the-middle examples against a plain rearrangement of each text.

All texts here are made up for the tests.
"""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carehouse.llm.fill_in_middle import UNITS, WaveletMatrix, cut_texts, fill_in_middle, restored_text

ODD = [None, "", " ", "a", "no <S> here", "<", "é😀́ x", "one\ntwo. Three!\r\n\n", "P><M", "long words " * 40_000]


def _expected(id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_every_text_is_cut_as_drawn_and_comes_back(spark):
    rows = [(i, f"text {i} of\nsome words. " * (i % 7 + 1), "x") for i in range(150)]
    rows += [(200 + 50 * j + i, t, None) for j in range(4) for i, t in enumerate(ODD)]
    rows += [rows[3], rows[3], (None, "without an id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string").withColumn("form", F.lit(1))
    out = fill_in_middle(docs).withColumn("restored", restored_text("output", "form")).collect()
    assert len(out) == len(rows)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.row.doc_id, r.row.text)
        assert r.restored == (r.row.text or "")
    assert sorted((str(r.row.doc_id), r.row.row or "") for r in out) == sorted((str(i), x or "") for i, _, x in rows)


def test_empty_table_and_bad_arguments(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).count() == 0
    for markers in (("", "b", "c"), ("<P>", "<P>", "<M>"), ("ab", "bc", "d"), ("aba", "x", "y")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="page")


def test_ranks_equal_counts():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = WaveletMatrix(symbols), np.arange(1001)
    for symbol in range(4):
        assert matrix.rank(symbol, at).tolist() == [0, *np.cumsum(symbols == symbol)]


@pytest.mark.parametrize("unit, pattern", [("character", r"."), ("word", r"\S*\s|\S+"), ("sentence", r"[^.!?\n]*[.!?\n]|[^.!?\n]+"), ("line", r"[^\n]*\n|[^\n]+")])
def test_cuts_fall_between_units(unit, pattern):
    assert unit in UNITS
    texts = [t or "" for t in ODD[:-1]] + ["a b  c\n", "x.y", "\n\n"]
    for one, two in ((0, 1), (5, 2), (11, 10)):
        found = cut_texts(texts, np.array([[one, two]] * len(texts)), unit)
        for text, (n, first, second) in zip(texts, found):
            units = re.findall(pattern, text, re.S)
            cuts = sorted((one % (len(units) + 1), two % (len(units) + 1)))
            assert n == len(units)
            assert [first, second] == [len("".join(units[:c])) for c in cuts]
