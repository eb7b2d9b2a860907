"""The quality vote on held-out texts, and against plain cosines.

All texts here are made up for the tests.
"""

import numpy as np

from carehouse.llm.quality_votes import fit, score_quality, term_counts, train_quality_model

WORDS = "river stone under cloud walk seven light often green paper".split()


def _text(rng, good):
    words = list(rng.choice(WORDS, rng.integers(8, 60)))
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.integers(3)
    return [" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join(w for w in words for _ in range(6))][kind]


def _tables(spark, n=400):
    rng = np.random.default_rng(6)
    rows = [(i, _text(rng, i % 4 > 0), "x") for i in range(n)]
    odd = [None, "", "  \n", "?", "word " * 300_000, "😀 é"]
    rows += [(1000 + i, t, None) for i, t in enumerate(odd)] + [(None, "No id here.", "x"), rows[1], rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = [(i, int(i % 4 > 0)) for i in range(0, n, 2)] + [(None, 1), (4, None), (99_999, 0), (1000, 0)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int")


def test_unseen_texts_get_their_label(spark):
    docs, labels = _tables(spark)
    model = train_quality_model(docs, labels)
    found = score_quality(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.row.doc_id is not None and r.row.doc_id < 400 and r.row.doc_id % 2]
    right = [(r.score >= 0.5) == (r.row.doc_id % 4 > 0) for r in unseen]
    assert np.mean(right) > 0.97
    assert {r.row.score for r in found} == {"x", None}
    again = score_quality(docs.repartition(3), train_quality_model(docs, labels)).collect()
    before, after = ([r.score for r in sorted(rows, key=lambda r: (str(r.row.doc_id), r.row.text or ""))] for rows in (found, again))
    assert np.allclose(before, after, atol=1e-5)


def test_bound_and_missing_labels(spark):
    docs, labels = _tables(spark, 100)
    assert len(train_quality_model(docs, labels, most=20).labels) <= 20
    none = train_quality_model(docs, labels.where("false"))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.where("false"), none).count() == 0


def test_votes_equal_plain_cosines():
    rng = np.random.default_rng(7)
    texts = [_text(rng, i % 3 > 0) for i in range(90)]
    counts, labels = np.stack([term_counts(t) for t in texts]), np.array([i % 3 > 0 for i in range(90)], float)
    model = fit(counts[:60], labels[:60])
    for row, score in zip(counts[60:], model.scores(counts[60:])):
        x = np.sqrt(row) @ model.axes
        near = sorted(((float(x @ v) / float(np.linalg.norm(x)), i) for i, v in enumerate(model.vectors)), reverse=True)[:7]
        assert abs(score - sum(c * labels[i] for c, i in near) / sum(c for c, _ in near)) < 1e-3
