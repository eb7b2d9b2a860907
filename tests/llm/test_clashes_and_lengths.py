"""Columns with the operators' own names, vectors of several lengths, and targets met by choice.

All texts and vectors here are made up for the tests.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from carehouse.llm.language_id import identify_languages, train_language_model
from carehouse.llm.mixing import _fitting, mixture
from carehouse.llm.near_duplicates import drop_near_duplicates
from carehouse.llm.vector_links import vector_links
from carehouse.llm.vector_search import nearest_vectors

NAMES = ["row", "_row", "doc", "key", "_key", "group", "draw", "_draw", "pattern", "found", "_found", "times", "a b", "x.y"]


def test_other_columns_stay(spark):
    words = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(i, t) for i, t in enumerate([words, words + " more", "another text altogether", None, "", "½ ²", "Ⅷ"])]
    docs = spark.createDataFrame(rows + [rows[0]], "doc_id long, text string")
    docs = docs.select("*", F.lit("en").alias("lang"), *[F.col("doc_id").alias(n) for n in NAMES])
    kept = drop_near_duplicates(docs, least=0.5)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 5, 6]
    assert all(r[n] == r["doc_id"] for r in kept.collect() for n in NAMES)
    found = identify_languages(docs, train_language_model(docs)).collect()
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {3, 4, 5, 6}
    assert all(r[n] == r["doc_id"] for r in found for n in NAMES)
    mixed = mixture(docs.withColumns({"sources": F.array(F.lit("s")), "size": F.lit(5)}))
    assert set(docs.columns) < set(mixed.columns)
    assert all(r[n] == r["doc_id"] for r in mixed.collect() for n in NAMES)


def test_chosen_documents_come_nearest_the_rest():
    rng = np.random.default_rng(8)
    for _ in range(50):
        sizes = rng.integers(0, 40, rng.integers(1, 9))
        gap = int(rng.integers(1, 90))
        rows = pd.DataFrame({"pattern": "p", "draw": rng.permutation(len(sizes)), "size": sizes, "gap": gap})
        taken = rows.set_index("draw").loc[_fitting(rows)["draw"], "size"].sum()
        sums = [sum(c) for n in range(len(sizes) + 1) for c in itertools.combinations(sizes.tolist(), n)]
        assert abs(taken - gap) == min(abs(s - gap) for s in sums)


def test_vectors_of_each_length_meet_their_own(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (np.array([1.0, 1.0]) + rng.normal(0, 0.01, 2)).tolist()) for i in range(4)]
    rows += [(10 + i, rng.standard_normal(3).tolist()) for i in range(6)] + [(20, [2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    cosine = {(i, j): float(units[i] @ units[j]) for i in units for j in units if i != j and len(units[i]) == len(units[j])}
    links = {r["vec_id"]: r for r in vector_links(frame).collect()}
    for i in units:
        assert links[i]["n_links"] == sum(c >= 0.9 for (a, _), c in cosine.items() if a == i)
    assert [links[i]["component_id"] for i in range(4)] == [0] * 4 and links[20]["kept"]
    found = nearest_vectors(frame, F.lit(True), nearest=3).collect()
    for i in units:
        near = sorted((-c, b) for (a, b), c in cosine.items() if a == i)[:3]
        mine = sorted((r for r in found if r["query_id"] == i), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in mine] == [b for _, b in near]
        assert np.allclose([r["score"] for r in mine], [-c for c, _ in near])


def test_links_of_more_vectors_than_a_small_sample_meets(spark):
    x = np.random.default_rng(10).standard_normal((700, 4))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    for pivots in (None, 1, 5):
        found = {r["vec_id"]: r["n_links"] for r in vector_links(frame, pivots=pivots).collect()}
        assert [found[i] for i in range(700)] == expected
