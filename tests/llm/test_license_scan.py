"""License texts with changed words, against an alignment of whole texts.

The words around the licenses are made up for the tests.
"""

import numpy as np
import pytest

from carehouse.llm.license_scan import LicenseIndex, _WORD, scan_licenses
from carehouse.llm.license_texts import LICENSE_TEXTS


def _common(a, b):
    """Length of the longest common subsequence, by the whole table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


@pytest.mark.parametrize("number", range(len(LICENSE_TEXTS)), ids=[f"{n}-{len(t)}" for n, t in LICENSE_TEXTS])
def test_changed_texts_are_named_as_by_full_alignment(number):
    license, text = LICENSE_TEXTS[number]
    index, rng = LicenseIndex(LICENSE_TEXTS, 0.8), np.random.default_rng(number)
    words = _WORD.findall(text.lower())
    for changed in (0, len(words) // 25, len(words) // 12):
        now = list(words)
        # Digits and names tell licenses apart, so they stay.
        usual = [i for i, w in enumerate(words) if len(w) > 3 and w not in license.lower()]
        for i in rng.choice(usual, min(changed, len(usual)), replace=False) if usual else []:
            now[i] = "changed"
        body = " ".join(now)
        whole = f"some code here {body} and more text"
        found = index.find(whole)
        assert [f[0] for f in found] == [license]
        assert found[0][1] == pytest.approx(_common(words, now) / len(words))
        if not changed:
            assert whole[found[0][2] : found[0][3]] == body


def test_several_licenses_and_odd_texts(spark):
    mit, gpl = LICENSE_TEXTS[0][1], dict(LICENSE_TEXTS)["GPL-3.0-or-later"]
    texts = [f"{mit}\n\n{gpl}", f"{mit} filler words {mit}", None, "", "free of charge, to any person", "Released under the BSD License.", "the " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS license")
    found = [(r["doc_id"], r["license"]) for r in scan_licenses(docs).collect()]
    assert found == [(0, "MIT"), (0, "GPL-3.0-or-later"), (1, "MIT"), (1, "MIT")]
    assert scan_licenses(docs.where("false")).isEmpty()
