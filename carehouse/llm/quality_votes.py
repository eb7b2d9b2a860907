"""Text quality by a vote of the most similar labelled texts.

A text is described by how it is written, not by what it says: runs of one to four character
shapes (a stretch of letters is one shape; symbols, digits, capitals and blanks are told apart)
and how often words repeat. The labelled texts' term weights are reduced to a latent space, whose
axes are the directions in which those texts differ most. Each labelled text is a vector of a few
dozen numbers there, and all of them reach every task. A text's score is the share of label 1
among its nearest labelled texts by cosine, each weighted by its similarity. The cosines are
exact products of a block of texts with all labelled ones.

Only the fit samples, at most ``most`` labelled texts. Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 13  # runs of shapes are told apart by so many bits of a hash
_ADJACENT, _REPEATED = 0, 1  # terms for words that repeat the one before, or any earlier one
_LOWER, _UPPER, _DIGIT = (ord(c) for c in "aA0")
_PART = 1 << 20  # characters of a text that are described at once
_BLOCK = 256  # texts that are compared at once

_SHAPES = np.arange(129, dtype=np.uint32)
_SHAPES[ord("a") : ord("z") + 1] = _LOWER
_SHAPES[ord("A") : ord("Z") + 1] = _UPPER
_SHAPES[ord("0") : ord("9") + 1] = _DIGIT
_SHAPES[[9, 11, 12, 13]] = ord(" ")
_SHAPES[128] = _LOWER  # all beyond ASCII


def term_counts(text: str | None) -> np.ndarray:
    """How often each term occurs in a text. A null text is an empty one, which has terms too."""
    counts = np.zeros(1 << BITS, np.float32)
    text = text or ""
    for at in range(0, max(1, len(text)), _PART):
        codes = np.frombuffer(f" {text[at : at + _PART]} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        shapes = _SHAPES[np.minimum(codes, 128)]
        starts = np.append(True, (shapes[1:] != shapes[:-1]) | (shapes[1:] != _LOWER))
        shapes = shapes[starts]
        hashed = np.zeros(len(shapes), np.uint32)
        for n in range(1, min(4, len(shapes)) + 1):
            hashed = hashed[: len(shapes) - n + 1] * np.uint32(0x9E3779B1) + shapes[n - 1 :] + np.uint32(n)
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(32 - BITS), minlength=1 << BITS)
        blank = codes <= 32
        first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        after = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        if len(first):
            mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            sums = np.cumsum(mixed ^ (mixed >> np.uint64(29)), dtype=np.uint64)
            words = sums[after - 1] - sums[first - 1]
            counts[_ADJACENT] += 3 * np.count_nonzero(words[1:] == words[:-1])
            counts[_REPEATED] += 3 * (len(words) - len(np.unique(words)))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Labelled texts as unit vectors in the latent space, and the way into it."""

    axes: np.ndarray  # terms by dimensions, with the terms' weights multiplied in
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 7

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) @ self.axes)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among each text's nearest labelled texts, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.latent(counts) @ self.vectors.T
        nearest = np.argsort(-cosines, axis=1, kind="stable")[:, : self.neighbours]
        weights = np.clip(np.take_along_axis(cosines, nearest, axis=1), 1e-6, 1).astype(np.float64)
        return (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def fit(counts: np.ndarray, labels: np.ndarray, dims: int = 32) -> QualityModel:
    """Find the latent space of labelled texts (rows of term counts) and their places in it."""
    if not len(labels):
        return QualityModel(np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0), np.float32), labels)
    rare = np.log((1 + len(labels)) / (1 + np.count_nonzero(counts, axis=0))) + 1
    rows = _unit(np.sqrt(counts) * rare.astype(np.float32))
    # The right singular vectors of the rows, by way of the smaller matrix of their products.
    values, left = np.linalg.eigh((rows @ rows.T).astype(np.float64))
    keep = np.flatnonzero(values > 1e-6 * values[-1])[-dims:]
    axes = rare[:, None] * (rows.T @ (left[:, keep] / np.sqrt(values[keep])))
    model = QualityModel(axes.astype(np.float32), np.empty(0), labels.astype(np.float64))
    model.vectors = model.latent(counts)
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", most: int = 2048
) -> QualityModel:
    """Fit on the texts of at most ``most`` labelled ids, drawn by hash of the id.

    ``labels`` holds ids with a label of 0 or 1; null ids and labels are left out. Without any
    labelled text the model scores 0.5.
    """
    usable = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
    drawn = usable.select(id, F.col(label).cast("double").alias("label")).orderBy(F.xxhash64(id), id, "label").limit(most)

    @F.pandas_udf("struct<terms: array<int>, counts: array<float>>")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = [term_counts(t) for t in texts]
        terms = [np.flatnonzero(r).astype(np.int32) for r in rows]
        return pd.DataFrame({"terms": terms, "counts": [r[t] for r, t in zip(rows, terms)]})

    found = docs.select(id, text).join(F.broadcast(drawn), id).select(id, "label", described(text).alias("found"))
    # Copies of a document beyond the bound are left out as well.
    rows = found.dropDuplicates([id]).orderBy(F.xxhash64(id)).limit(most).select("label", "found.*").toPandas()
    counts = np.zeros((len(rows), 1 << BITS), np.float32)
    for i, (terms, values) in enumerate(zip(rows["terms"], rows["counts"])):
        counts[i, terms] = values
    return fit(counts, rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Score every row from its text alone.

    Output: row (a struct of all columns, whatever their names) and score (0 to 1, higher for
    label 1). Null texts count as empty; they and texts of blanks are scored like others.
    An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [
                shared.value.scores(np.stack([term_counts(t) for t in texts.iloc[at : at + _BLOCK]]))
                for at in range(0, len(texts), _BLOCK)
            ]
            yield pd.Series(np.concatenate(found) if found else np.empty(0))

    return docs.select(F.struct("*").alias("row"), score(text).alias("score"))
