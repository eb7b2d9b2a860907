"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is ever shipped to every executor. Dimensions of
# this warehouse hold about a hundred rows; anything past the bound is joined by
# shuffle and left to adaptive execution.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side and finding it within ``max_rows``.

    The count is one cheap job over a lookup table. A side over the bound is returned
    unhinted, so Spark plans a shuffle join (sort-merge, or broadcast if adaptive
    execution measures it small at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a large frame to a lookup, broadcasting the lookup when its size allows."""
    return big.join(broadcast_if_small(lookup, max_rows), on, how)


# Rows of one side that a task of a join of two large tables gets, about.
TASK_ROWS = 500_000


def join_large(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join two large frames by a key that few rows share, with tasks of a fixed size.

    Both sides are counted and dealt out by the key into as many partitions as the larger one
    needs, so that larger tables give more tasks, not tasks that hold more.
    """
    parts = 1 + max(left.count(), right.count()) // TASK_ROWS
    return left.repartition(parts, on).join(right.repartition(parts, on), on, how)


def join_id_ranges(rows: DataFrame, id_column: str, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to the id ranges (first_id, last_id, both included) that hold their id.

    Both sides meet on blocks of 65,536 ids, so that a row is compared with the few ranges of its
    own block. ``how`` may be inner, left_semi or left_anti.
    """
    block = F.explode(F.sequence(F.shiftright("first_id", 16), F.shiftright("last_id", 16)))
    blocks = broadcast_if_small(ranges.where("first_id <= last_id").withColumn("_block", block))
    held = F.col(id_column).between(F.col("first_id"), F.col("last_id"))
    joined = rows.withColumn("_own_block", F.shiftright(id_column, 16))
    return joined.join(blocks, (F.col("_own_block") == F.col("_block")) & held, how).drop("_own_block", "_block")
