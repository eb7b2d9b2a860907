"""Shared steps of the vector operators: usable vectors, and pairing rows block by block."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.session import stage


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) numbered by ``row``, with ``vector`` null where it can't be compared.

    Comparable, with others of the same length, are vectors that are not all zero and hold no
    null or non-finite component.
    """
    e = F.col("embedding").cast("array<double>")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), F.when(sound, e).alias("vector"))
    return stage(rows, "vectors")


def by_length(rows: DataFrame) -> dict[int, DataFrame]:
    """The usable vectors apart by length: one part for each model that made them."""
    usable = rows.where("vector is not null")
    lengths = [r[0] for r in usable.select(F.size("vector")).distinct().collect()]
    return {n: usable.where(F.size("vector") == n) for n in sorted(lengths)}


def block_rows(length: int) -> int:
    """How many vectors of a length one side of a comparison holds: 16 MB of them."""
    return max(256, (1 << 21) // length)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.empty((0, 0))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sample_vectors(rows: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` usable vectors, scaled to length 1, spread over the table by hash."""
    usable = rows.where("vector is not null")
    n = usable.count()
    # Somewhat more than wanted are let through, so that even a sample of one is never empty.
    wanted = most + 5 * math.sqrt(most) + 20
    part = usable.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < math.ceil(1_000_000 * wanted / max(n, 1)))
    found = matrix(part.orderBy(F.xxhash64("row")).limit(most).select("vector").toPandas()["vector"])
    return unit(found) if len(found) else found


def pair_blocks(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
    """Bring each left row together with each right row of its cell, in groups of bounded size.

    Both sides have the same columns, among them cell and row. The rows of a cell are dealt into blocks of
    about ``size``; group (cell, i, j) holds left block i (``is_left``) and right block j. So a
    cell with most of the rows makes many groups, not a large one.
    """
    counts = left.groupBy("cell").count().withColumnRenamed("count", "n_left").join(
        right.groupBy("cell").count().withColumnRenamed("count", "n_right"), "cell"
    )
    # One row per cell: as many as there are pivots.
    blocks = F.broadcast(counts.select("cell", F.ceil(F.col("n_left") / size).alias("lefts"), F.ceil(F.col("n_right") / size).alias("rights")))

    def dealt(rows: DataFrame, own: str, other: str, is_left: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("row"), F.col(own)).alias("mine")
        rows = rows.join(blocks, "cell").select("*", mine, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias("theirs"))
        i, j = ("mine", "theirs") if is_left else ("theirs", "mine")
        return rows.select(*left.columns, F.col(i).alias("i"), F.col(j).alias("j"), F.lit(is_left).alias("is_left"))

    return dealt(left, "lefts", "rights", True).unionByName(dealt(right, "rights", "lefts", False))
