"""Language identification with a blended-spectrum string kernel.

Two texts are as similar as the share of character n-grams (one to three characters) that
both have: the number of common n-grams over the geometric mean of their numbers. Kernel
ridge regression separates each language from the rest; a Nyström approximation with a
bounded set of landmark texts keeps the model small. The kernel against all landmarks is a
product of n-gram presence rows with the landmarks' presence matrix, so a batch of texts is
scored by one matrix product, with the regression weights multiplied into that matrix once.

Only the fit samples: at most ``per_language`` labelled texts a language, as sets of n-grams.
Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carehouse.session import send_small_batches

BITS = 18  # n-grams are told apart by so many bits of a hash
UNDETERMINED = "und"
_PART = 1 << 20
_FACTORS = [np.array(f, np.uint32) for f in ([0x9E3779B1], [0x85EBCA6B, 0xC2B2AE35], [0x27D4EB2F, 0x165667B1, 0xD3A2646D])]


def _presence(text: str) -> np.ndarray:
    """Which n-grams of one to three characters a text has; all that isn't a letter is a gap."""
    present = np.zeros(1 << BITS, dtype=bool)
    text = text.lower()
    for at in range(0, len(text), _PART):
        part = text[max(0, at - 2) : at + _PART]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        ascii_gap = (codes < 97) | ((codes > 122) & (codes < 0xC0))
        codes = np.where(ascii_gap, np.uint32(32), codes)
        for factors in _FACTORS:
            n = len(codes) - len(factors) + 1
            if n > 0:
                mixed = codes[:n] * factors[0]
                for i, f in enumerate(factors[1:], 1):
                    mixed = mixed + codes[i : i + n] * f
                mixed ^= mixed >> np.uint32(15)
                present[(mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)] = True
    return present


@dataclass
class LanguageModel:
    """``weights[i, j]`` is what n-gram ``ngrams[i]`` says for language ``j``."""

    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Regression values of each text (rows) for each language."""
        rows = np.empty((len(texts), len(self.ngrams)), np.float32)
        for i, text in enumerate(texts):
            present = _presence(text)
            rows[i] = present[self.ngrams]
            rows[i] /= np.sqrt(max(1, np.count_nonzero(present)))
        return rows @ self.weights


def fit(ngrams: list[np.ndarray], labels: list[str], landmarks: int = 200, ridge: float = 1e-2) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on the texts' n-gram sets."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32))
    # Landmarks take turns by language, so that a rare one has as many.
    turn = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    chosen = np.argsort(turn, kind="stable")[:landmarks]
    known = np.unique(np.concatenate([ngrams[i] for i in chosen]))

    def rows(sets: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sets), len(known)), np.float32)
        for i, s in enumerate(sets):
            out[i, np.searchsorted(known, np.intersect1d(s, known))] = 1 / np.sqrt(max(1, len(s)))
        return out

    marks = rows([ngrams[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (rows(ngrams) @ marks.T).astype(np.float64) @ root
    wanted = (np.array(labels)[:, None] == np.array(languages)).astype(float)
    gram = features.T @ features + ridge * len(labels) / 100 * np.eye(features.shape[1])
    solved = root @ np.linalg.solve(gram, features.T @ wanted)
    return LanguageModel(languages, known, (marks.T @ solved).astype(np.float32))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _ngrams_of(texts: pd.Series) -> pd.Series:
    return pd.Series([np.flatnonzero(_presence(t)).astype(np.int32) for t in texts])


def train_language_model(docs: DataFrame, per_language: int = 250, landmarks: int = 200) -> LanguageModel:
    """Fit on at most ``per_language`` rows (text, lang) of each language, chosen by hash.

    Rows without a label or a letter are left out. The sample reaches the driver as n-gram
    numbers, at most 2^18 a text.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    send_small_batches(docs.sparkSession)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    # A fifth more than wanted is let through, then cut to the bound.
    limits = [(lang, int(min(1.0, 1.2 * per_language / n) * (1 << 30))) for lang, n in counts.items()]
    limits = docs.sparkSession.createDataFrame(limits, "lang string, below bigint")
    sample = labelled.join(F.broadcast(limits), "lang").withColumn("draw", draw).where("draw < below")
    sample = sample.where(F.col("text").rlike(r"\p{L}"))
    rows = sample.select("lang", "draw", _ngrams_of("text").alias("ngrams")).toPandas()
    rows = rows.sort_values(["lang", "draw"]).groupby("lang").head(per_language)
    return fit([np.asarray(x) for x in rows["ngrams"]], rows["lang"].tolist(), landmarks)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, from its text alone.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the model
    knows no language. Other columns stay as they are.
    """
    send_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            found = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            some = [i for i, t in enumerate(texts) if t is not None and model.languages and any(map(str.isalpha, t))]
            for at in range(0, len(some), 64):
                rows = some[at : at + 64]
                scores = model.scores([texts.iloc[i] for i in rows])
                best = scores.argmax(axis=1)
                found.iloc[rows, 0] = [model.languages[j] for j in best]
                found.iloc[rows, 1] = np.clip(scores.max(axis=1), 0, 1).astype(float)
            yield found

    found = docs.select(F.struct(docs.drop("lang_pred", "score")["*"]).alias("doc"), predict("text").alias("found"))
    return found.select("doc.*", F.col("found.lang").alias("lang_pred"), "found.score")
