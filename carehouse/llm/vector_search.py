"""Nearest neighbours by an adaptive scan over the dimensions of clustered vectors.

Vectors are dealt to lists by their nearest centre; a query looks through the lists of its
nearest centres. Within a list vectors are rotated at random and scanned in blocks of columns:
after each block the distance so far predicts the whole one, and a candidate whose prediction
is too far, by a test that errs rarely, is given up. What is left is ranked by the exact
cosine of the original vectors.

The centres, and how many lists a query needs, come from a bounded sample: lists are added
until the sample's own neighbours are found as often as ``recall`` asks. All rows are indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.llm.vectors import by_length, matrix, pair_blocks, sample_vectors, unit, usable_vectors
from carehouse.session import stage

COLUMNS = 16
BLOCK = 4096
#: How many deviations a predicted distance must lie beyond the limit.
DOUBT = 2.1


@dataclass
class Lists:
    """Cluster centres, the rotation, and how many lists a query looks through."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int


def fit_lists(sample: np.ndarray, lists: int, nearest: int, recall: float, rounds: int = 8) -> Lists:
    """Cluster a sample of vectors of length 1 and choose the number of lists to look through."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        filled = np.abs(sums).max(axis=1) > 0
        centres[filled] = unit(sums[filled])
    own = (sample @ centres.T).argmax(axis=1)
    queries = sample[:500]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -2)
    near = np.argsort(-scores, axis=1)[:, :nearest]
    order = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    place = np.sort(np.take_along_axis(order, own[near], axis=1).ravel())
    probes = int(place[min(len(place) - 1, math.ceil(recall * len(place)))]) + 1 if len(place) else 1
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    return Lists(centres, rotation, probes)


def _dealt(rows: DataFrame, lists: Lists, count: int) -> DataFrame:
    """Each vector with the ``count`` lists of its nearest centres as cells."""

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1024):
                some = frame.iloc[at : at + 1024]
                near = np.argsort(-(unit(matrix(some["vector"])) @ lists.centres.T), axis=1, kind="stable")[:, :count]
                yield some.iloc[np.repeat(np.arange(len(some)), near.shape[1])].assign(cell=near.ravel())

    return rows.mapInPandas(assign, "row bigint, vec_id bigint, vector array<double>, cell bigint")


def scan(query: np.ndarray, blocks: list[np.ndarray], nearest: int, limit: float) -> np.ndarray:
    """Candidates that may be among the ``nearest``, by squared distance over column blocks.

    ``limit`` is a squared distance that so many candidates are known to keep.
    """
    total = sum(b.shape[1] for b in blocks)
    alive, so_far, done = np.arange(len(blocks[0])), np.zeros(len(blocks[0])), 0
    for block in blocks:
        part = query[done : done + block.shape[1]]
        so_far = so_far + ((block[alive] - part) ** 2).sum(axis=1)
        done += block.shape[1]
        doubt = (1 + DOUBT / math.sqrt(done)) ** 2 if done < total else 1 + 1e-9
        keep = so_far * (total / done) <= limit * doubt
        alive, so_far = alive[keep], so_far[keep]
    return alive


def _search_block(rows: pd.DataFrame, rotation: np.ndarray, nearest: int) -> pd.DataFrame:
    asked, held = rows[rows["is_left"]], rows[~rows["is_left"]].sort_values("vec_id")
    out = []
    if len(asked) and len(held):
        x, y = unit(matrix(asked["vector"])), unit(matrix(held["vector"]))
        turned, queries = y @ rotation, x @ rotation
        blocks = [np.ascontiguousarray(turned[:, i : i + COLUMNS]) for i in range(0, y.shape[1], COLUMNS)]
        ids, numbers = held["vec_id"].to_numpy(), held["row"].to_numpy()
        for q, vector, query_id, number in zip(queries, x, asked["vec_id"], asked["row"]):
            others = numbers != number
            first = np.flatnonzero(others[: 16 * nearest])
            squares = np.sort(((turned[first] - q) ** 2).sum(axis=1))
            limit = squares[nearest - 1] * (1 + 1e-9) if len(squares) >= nearest else np.inf
            found = scan(q, blocks, nearest, limit)
            found = found[others[found]]
            scores = np.clip(y[found] @ vector, -1, 1)
            best = np.lexsort((ids[found], -scores))[:nearest]
            out += [(number, query_id, ids[found[i]], scores[i]) for i in best]
    frame = pd.DataFrame(out, columns=["query_row", "query_id", "vec_id", "score"])
    return frame.astype({"query_row": np.int64, "query_id": "Int64", "vec_id": "Int64", "score": float})


def nearest_vectors(
    vectors: DataFrame, is_query: Column, nearest: int = 5, recall: float = 0.98, sample: int = 8192
) -> DataFrame:
    """The ``nearest`` rows to each query row (where ``is_query`` over vec_id holds) by cosine.

    Output: query_id, rank (from 1), vec_id, score; nearest first, ties to the smaller vec_id.
    A row isn't its own neighbour, but a repeated one is. Fewer candidates than ``nearest``
    are all returned. Vectors that are null, zero, or hold null or non-finite components take
    no part, and only vectors of one length are compared. Further columns are ignored.
    """
    rows = usable_vectors(vectors)
    found = [_nearest_of(usable, is_query, nearest, recall, sample) for usable in by_length(rows).values()]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest_of(usable: DataFrame, is_query: Column, nearest: int, recall: float, sample: int) -> DataFrame:
    """The search among usable vectors of one length."""
    known = sample_vectors(usable, sample)
    lists = fit_lists(known, max(1, min(1024, math.ceil(usable.count() / BLOCK))), nearest, recall)
    held = stage(_dealt(usable, lists, 1), "lists")
    asked = stage(_dealt(usable.where(is_query), lists, lists.probes), "queries")
    rotation = lists.rotation
    schema = "query_row bigint, query_id bigint, vec_id bigint, score double"
    found = pair_blocks(asked, held, BLOCK).groupBy("cell", "i", "j").applyInPandas(
        lambda g: _search_block(g, rotation, nearest), schema
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
