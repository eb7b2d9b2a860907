"""All pairs of vectors within a cosine similarity, by an exact range join in metric space.

On vectors of length 1 a cosine of at least s is a distance of at most sqrt(2 - 2s). Pivots
taken from the table divide it into cells: each vector belongs to its nearest pivot. By the
triangle inequality a vector can have a partner in another cell only if it lies within that
distance of the boundary between both pivots, so it is copied to those cells alone, and every
cell is joined by itself, in blocks of bounded size. Each pair is compared once or in one cell.

A block gives, instead of its pairs, how many links each vector has and a spanning forest of
them, so a group of n near copies makes some n rows, not n squared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.llm.components import connected_components
from carehouse.llm.vectors import block_rows, by_length, matrix, pair_blocks, sample_vectors, unit, usable_vectors
from carehouse.session import stage

MOST_PIVOTS = 1024


def _cells(rows: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Each vector in its own cell (home) and copied to earlier cells within ``reach``."""
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1024):
                some = frame.iloc[at : at + 1024]
                squares = 2 - 2 * unit(matrix(some["vector"])) @ pivots.T
                home = squares.argmin(axis=1)
                apart = squares - squares[np.arange(len(some)), home][:, None]
                near = apart <= 2 * (reach + 1e-9) * between[home]
                near &= np.arange(len(pivots)) <= home[:, None]
                which, cell = np.nonzero(near)
                yield some.iloc[which].assign(cell=cell, home=cell == home[which])

    return rows.mapInPandas(assign, "row bigint, vec_id bigint, vector array<double>, cell bigint, home boolean")


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 with links (a, b): the smallest node each one reaches."""
    lowest = np.arange(n)
    while True:
        least = np.minimum(lowest[a], lowest[b])
        before = lowest.copy()
        np.minimum.at(lowest, a, least)
        np.minimum.at(lowest, b, least)
        lowest = lowest[lowest]
        if (before == lowest).all():
            return lowest


def _join_block(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    left, right = rows[rows["is_left"]], rows[~rows["is_left"]]
    names = {"row": np.int64, "links": np.int64, "root": np.int64}
    if left.empty or right.empty:
        return pd.DataFrame({c: pd.Series(dtype=t) for c, t in names.items()})
    x, y = unit(matrix(left["vector"])), unit(matrix(right["vector"]))
    ids, others, home = left["row"].to_numpy(), right["row"].to_numpy(), right["home"].to_numpy()
    nodes, at = np.unique(np.concatenate([ids, others]), return_inverse=True)
    a, b = at[: len(ids)], at[len(ids) :]
    links, lowest = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for start in range(0, len(x), 256):
        i, j = np.nonzero(x[start : start + 256] @ y.T >= least)
        i += start
        other = ids[i] != others[j]
        i, j = i[other], j[other]
        np.add.at(links, a[i], 1)
        # Two vectors of one cell meet in both orders, a copied one only here.
        np.add.at(links, b[j[~home[j]]], 1)
        if len(i):
            known = np.flatnonzero(lowest != np.arange(len(nodes)))
            lowest = _forest(np.concatenate([a[i], known]), np.concatenate([b[j], lowest[known]]), len(nodes))
    some = links > 0
    some |= lowest != np.arange(len(nodes))
    return pd.DataFrame({"row": nodes[some], "links": links[some], "root": nodes[lowest[some]]})


def _links(usable: DataFrame, length: int, least: float, pivots: int | None) -> DataFrame:
    """Links and forests of all usable vectors of one length."""
    size = block_rows(length)
    wanted = pivots or min(MOST_PIVOTS, math.ceil(usable.count() / size))
    chosen = np.unique(sample_vectors(usable, wanted), axis=0)
    cells = stage(_cells(usable, chosen, math.sqrt(max(0.0, 2 - 2 * least))), "cells")
    units = pair_blocks(cells.where("home"), cells, size)
    schema = "row bigint, links bigint, root bigint"
    return units.groupBy("cell", "i", "j").applyInPandas(lambda g: _join_block(g, least), schema)


def vector_links(vectors: DataFrame, least: float = 0.9, pivots: int | None = None) -> DataFrame:
    """Link all vectors (vec_id, embedding) with a cosine of at least ``least``.

    Output, one row per input row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable by links, its own included), kept (vec_id = component_id).
    Vectors that are null, zero, or hold null or non-finite components link with nothing, and
    those of different lengths not with each other. Repeated rows link. Further columns are
    ignored; an empty table gives no rows.
    """
    rows = usable_vectors(vectors)
    found = [_links(usable, length, least, pivots) for length, usable in by_length(rows).items()]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stage(reduce(DataFrame.unionByName, found), "links")
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("row", "root"))
    named = rows.select("row", "vec_id").join(counts, "row", "left").join(groups, F.col("row") == F.col("node"), "left")
    named = named.withColumn("component", F.coalesce("component", "row"))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(smallest, "component").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
