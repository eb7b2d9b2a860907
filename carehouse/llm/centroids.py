"""Centroid clustering whose nearest-centroid search is a threshold algorithm.

For each dimension the centroids are sorted by their value in it. From a vector's own value the
lists are walked outward, all dimensions in step: each step meets the next nearest centroid of
every dimension and computes the exact distance of those not met before. A centroid not met yet
is at least as far away as the squared gaps at the frontier add up to, so the walk stops as soon
as that sum exceeds the best distance. At an equal sum it goes on, since an equally near
centroid with a smaller number may follow.

Components are whole numbers, so that distances, sums and centroids are exact and don't depend
on how the rows are dealt out. Each pass sends one sum a cluster and dimension from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.session import stage

_LARGEST = float(1 << 60)  # squared length up to which every distance fits into 64 bits
_TOGETHER = 2048  # vectors that are compared at once


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smaller one of equals) and its squared distance."""
    n, dims = vectors.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    dim = np.arange(dims)
    right = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dim], axis=1)
    left = right - 1
    met = np.zeros((n, k), bool)
    best = np.full(n, np.iinfo(np.int64).max)
    nearest = np.full(n, k)
    active = np.arange(n)
    while len(active):
        x, lo, hi = vectors[active], left[active], right[active]
        below = x - values[np.maximum(lo, 0), dim]
        above = values[np.minimum(hi, k - 1), dim] - x
        step_down = (hi == k) | ((lo >= 0) & (below <= above))
        gaps = np.where(step_down, below, above)
        now = np.zeros((len(active), k), bool)
        now[np.arange(len(active))[:, None], order[np.where(step_down, lo, hi), dim]] = True
        left[active], right[active] = lo - step_down, hi + ~step_down
        new = now & ~met[active]
        met[active] |= now
        for c in np.flatnonzero(new.any(axis=0)):
            rows = active[new[:, c]]
            apart = vectors[rows] - centroids[c]
            distance = np.einsum("ij,ij->i", apart, apart)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (c < nearest[rows]))
            best[rows[closer]], nearest[rows[closer]] = distance[closer], c
        frontier = np.einsum("ij,ij->i", gaps, gaps)
        active = active[(frontier <= best[active]) & ~met[active].all(axis=1)]
    return nearest, best


def _whole_vectors(vectors: DataFrame, column: str, dims: int, scale: int) -> DataFrame:
    """Rows (row, vector) with components floor(scale * x); unusable vectors are left out."""
    x = F.col(column).cast("array<double>")
    sound = (F.size(x) == dims) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v))
    length = F.aggregate(x, F.lit(0.0), lambda total, v: total + scale * v * scale * v)
    # Finite, and short enough for exact distances.
    whole = F.when(sound, F.when(length <= _LARGEST, F.transform(x, lambda v: F.floor(scale * v))))
    return vectors.select(F.struct("*").alias("row"), whole.alias("vector")).where("vector is not null")


def _cluster_sums(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each cluster the exact sums of its vectors' components, and last their number."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)
    k, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, dims)
            sums = np.zeros((k, dims + 1), np.int64)
            for at in range(0, len(vectors), _TOGETHER):
                part = vectors[at : at + _TOGETHER]
                nearest, _ = nearest_centroids(part, centroids)
                for c in np.unique(nearest):
                    sums[c, :dims] += part[nearest == c].sum(axis=0)
                    sums[c, dims] += np.count_nonzero(nearest == c)
            cells = np.arange(sums.size, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel())], ["cell", "part"])

    parts = rows.select("vector").mapInArrow(add_up, "cell bigint, part bigint")
    sums = parts.groupBy("cell").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    # As many rows as centroids times dimensions.
    found = {r["cell"]: int(r["total"]) for r in sums.collect()}
    return np.array([found.get(i, 0) for i in range(k * (dims + 1))], object).reshape(k, dims + 1)


def cluster_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    column: str = "embedding",
    dims: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster the vectors of ``dims`` components around ``clusters`` centroids.

    The vectors whose ids have the smallest hashes are the first centroids. Each round moves
    every centroid to the floor of its vectors' mean; one without vectors stays.

    Returns the centroids, in units of 1/``scale``, and a row per clustered vector: row (a struct
    of its columns, whatever their names), cluster and distance (squared, in the same units).
    Vectors that are null, of another length, with null or non-finite components, or longer than
    2^30 units take no part. Repeated rows count each time, and a table with fewer vectors than
    ``clusters`` has as many centroids as vectors; without any there are no rows.
    """
    rows = stage(_whole_vectors(vectors, column, dims, scale), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"row.{id}").cast("string"), F.lit(""))), 256)
    first = rows.select("vector", draw.alias("draw")).orderBy("draw", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return rows.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    for _ in range(rounds):
        sums = _cluster_sums(rows, centroids)
        moved = [s[:-1] // s[-1] if s[-1] else c for s, c in zip(sums, centroids)]
        centroids = np.array(moved).astype(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    @F.pandas_udf("struct<cluster: int, distance: bigint>")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        found = [
            np.stack(nearest_centroids(np.stack(vectors.iloc[at : at + _TOGETHER].to_numpy()), shared.value), axis=1)
            for at in range(0, len(vectors), _TOGETHER)
        ]
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["cluster", "distance"])

    found = rows.select("row", nearest("vector").alias("found")).select("row", "found.cluster", "found.distance")
    return stage(found, "clustered-vectors"), centroids.tolist()


def cluster_totals(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """The sum of distances in each cluster (cluster_inertia) and in all (inertia), and its centroid.

    A sum that does not fit into 64 bits is null. Clusters without vectors have 0.
    """
    sums = clustered.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    found = {r["cluster"]: int(r["total"]) for r in sums.collect()}

    def fits(total: int) -> int | None:
        return total if total < 1 << 63 else None

    whole = fits(sum(found.values()))
    rows = [(i, fits(found.get(i, 0)), whole, c) for i, c in enumerate(centroids)]
    return clustered.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
