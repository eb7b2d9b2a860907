"""Find license texts and notices in documents, with how much of each is there and where.

License texts and documents are fingerprinted alike: each two neighbouring words have a hash, and of
every few neighbouring hashes the smallest is kept. An inverted index over the license texts'
fingerprints picks candidates in each document. A text that lacks one word in five still has
stretches of common words; the number of hashes to keep one of is the largest for which such a
stretch always shares a fingerprint. An alignment within a band around the place of the common
fingerprint then finds which words match despite inserted, missing or changed ones.

Where several licenses match one place, the one most alike is reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from carehouse.llm.license_texts import LICENSE_TEXTS

RUN = 2  # words of a fingerprint
WINDOWS = (1, 2, 3)  # neighbouring fingerprints of which the smallest is kept

_WORD = re.compile(r"[^\W_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_runs(words: list[str]) -> np.ndarray:
    """A hash of each two neighbouring words."""
    from xxhash import xxh3_64_intdigest

    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return ((codes[:-1] ^ (codes[:-1] >> np.uint64(29))) * _BASE + codes[1:]) if len(codes) > 1 else codes[:0]


def winnow(runs: np.ndarray, window: int) -> np.ndarray:
    """The places of the smallest hash of every ``window`` neighbouring ones."""
    if window == 1 or len(runs) < window:
        return np.arange(len(runs))
    shifted = np.stack([runs[i : len(runs) - window + 1 + i] for i in range(window)])
    return np.unique(shifted.argmin(axis=0) + np.arange(len(runs) - window + 1))


def align(template: list[str], words: list[str], offset: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence of a license text and a document, within a band.

    Template word i may match document words offset + i - band to offset + i + band. Returns the
    number of matches and the first and last matched place in the document.
    """
    best = (0, 0, 0, 0)  # matches, minus length of the stretch, first, last
    before = {}
    for i, word in enumerate(template):
        row, left = {}, None
        for j in range(max(0, offset + i - band), min(len(words), offset + i + band + 1)):
            up = before.get(j)
            if up is not None and (left is None or up > left):
                left = up
            if words[j] == word:
                matches, _, first, _ = before.get(j - 1, (0, 0, j, j))
                option = (matches + 1, first - j, first, j)
                if left is None or option > left:
                    left = option
            if left is not None:
                row[j] = left
        before = row
        if row:
            best = max(best, max(row.values()))
    return best[0], best[2], best[3]


class Template:
    """One license text, and what a document must have to hold it."""

    def __init__(self, license: str, text: str, least: float):
        self.license = license
        self.words = _WORD.findall(text.lower())
        n = len(self.words)
        missing = math.floor((1 - least) * n + 1e-9)
        self.needed = n - missing
        # The words left lie in at most missing + 1 stretches; the longest has so many at least.
        stretch = math.ceil(self.needed / (missing + 1))
        self.window = min(max(WINDOWS), max(1, stretch - RUN + 1))
        # Each missing word spoils so many windows; every other one has a common fingerprint.
        spoilt = (missing + 1) * (self.window + RUN - 1)
        self.common = max(1, (n - spoilt) // self.window)
        self.band = max(8, missing)
        # Words that a short notice shares with its license's name, such as a version.
        self.naming = set(_WORD.findall(license.lower())) & set(self.words) if n < 32 else set()


class LicenseIndex:
    """An inverted index of the license texts' fingerprints."""

    def __init__(self, texts: Sequence[tuple[str, str]], least: float):
        self.templates = [Template(license, text, least) for license, text in texts]
        entries = []
        for t, template in enumerate(self.templates):
            runs = word_runs(template.words)
            places = winnow(runs, template.window)
            entries += zip(runs[places].tolist(), [t] * len(places), places.tolist())
        entries.sort()
        self._hashes = np.array([e[0] for e in entries], np.uint64)
        self._owner = np.array([e[1] for e in entries], np.int64)
        self._place = np.array([e[2] for e in entries], np.int64)

    def candidates(self, runs: np.ndarray) -> Iterator[tuple[Template, np.ndarray, np.ndarray]]:
        """Templates with enough fingerprints in common, with the places of these in text and template."""
        low, high = (np.searchsorted(self._hashes, runs, side) for side in ("left", "right"))
        hits = np.flatnonzero(high > low)
        if not len(hits):
            return
        kept = {w: np.isin(hits, winnow(runs, w)) for w in WINDOWS}
        counts = (high - low)[hits]
        entry = np.repeat(low[hits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        which = np.repeat(np.arange(len(hits)), counts)
        for t in np.unique(self._owner[entry]).tolist():
            template = self.templates[t]
            mine = (self._owner[entry] == t) & kept[template.window][which]
            at, place = hits[which[mine]], self._place[entry[mine]]
            # Enough of them must lie within the length of the template.
            span = len(template.words) + template.band
            around = np.searchsorted(at, at + span, "right") - np.searchsorted(at, at - span)
            near = around >= template.common
            if near.any():
                yield template, at[near], place[near]

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licenses in a text: name, share of its words found, first and end character."""
        lower = text.lower()
        words = _WORD.findall(lower)
        found = []
        for template, places, own in self.candidates(word_runs(words)):
            done, tried = [], set()
            for at, place in zip(places.tolist(), own.tolist()):
                offset, band, n = at - place, template.band, len(template.words)
                if offset in tried or any(first <= at <= last for first, last in done):
                    continue
                tried.add(offset)
                near = set(words[max(0, offset - band) : offset + n + band])
                if sum(w in near for w in template.words) < template.needed:
                    continue
                matches, first, last = align(template.words, words, offset, band)
                if matches >= template.needed and template.naming.issubset(words[first : last + 1]):
                    done.append((first, last))
                    alike = 2 * matches / (n + last - first + 1)
                    found.append((alike, matches, template.license, matches / n, first, last))
        chosen, spans = [], None
        for _, _, license, share, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            if not any(a <= last and first <= b for *_, a, b in chosen):
                chosen.append((license, share, first, last))
        if chosen:
            # Lower case has other lengths for a few characters; then spans refer to it.
            spans = [m.span() for m in _WORD.finditer(lower)]
        return sorted(((x, share, spans[a][0], spans[b][1]) for x, share, a, b in chosen), key=lambda x: (x[2], x[0]))


def scan_licenses(docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS, least: float = 0.8) -> DataFrame:
    """Every license text and notice in the documents (doc_id, text).

    Output, one row per place: doc_id, license, coverage (share of the license text's words, at
    least ``least``), start and end (characters of the text, from 0, end excluded). A notice that
    occurs several times gives several rows. Null and empty texts and an empty table give none;
    repeated rows give theirs each; further columns are ignored. ``texts`` (pairs of name and text)
    is sent to all tasks. Words that a short notice shares with its name must all be there.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenseIndex(texts, least)
        for frame in frames:
            rows = [
                (doc_id, *hit)
                for doc_id, text in zip(frame["doc_id"], frame["text"])
                if text
                for hit in index.find(text)
            ]
            out = pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])
            yield out.astype({"doc_id": "Int64", "coverage": float, "start": np.int64, "end": np.int64})

    schema = "doc_id bigint, license string, coverage double, start bigint, end bigint"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(scan, schema)
