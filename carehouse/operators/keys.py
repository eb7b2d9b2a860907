"""Dense surrogate keys for feed lines, assigned without a single-task numbering.

Each loaded line gets one id shared by its visit, admission and fact rows. Ids are
exactly ``start_after + 1 .. start_after + n`` and follow a total order of the lines
(delivery, line number, then every value), so the same lines always get the same ids
whatever the input partitioning. Identical repeated lines are interchangeable, so
their relative order does not matter.

How: a range-partitioned sort (Spark samples bounds, each task sorts its range), a
per-partition row count (one row per partition, a bounded table), running offsets over
those counts, and a broadcast of the offsets back onto the rows. No step gathers the
lines into one task, and a hot delivery is split across ranges by its line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carehouse.session import stage

DEFAULT_ORDER = ["delivery_id", "line_no"]


def assign_surrogate_keys(
    lines: DataFrame,
    start_after: int = 0,
    order: list[str] | None = None,
    id_column: str = "id",
) -> DataFrame:
    """Add ``id_column`` numbering ``lines`` from ``start_after + 1`` in a total order.

    ``order`` lists the leading sort columns (default delivery_id, line_no); the
    remaining columns break ties. The sorted lines are staged as a Parquet table in
    the shared work folder with their partition and position, so the counted
    partitions are exactly the numbered ones and a lost executor cannot renumber
    anything. Output: id, then the input columns.
    """
    leading = list(order or DEFAULT_ORDER)
    ties = [c for c in lines.columns if c not in leading]
    columns = lines.columns
    # Partition index and position are stored with each row, so the numbering below
    # depends only on stored values, not on how the staged table is read back.
    staged = stage(
        lines.orderBy(*[F.col(c).asc_nulls_first() for c in leading + ties])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "keyed_lines",
    )
    sizes = staged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    # One row per partition: the running sum runs in one task over a table whose size
    # is the partition count, not the data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    keyed = staged.join(F.broadcast(offsets), "_part")
    new_id = (
        F.lit(start_after).cast("bigint")
        + F.col("_before")
        + (F.col("_pos") - F.col("_first"))
        + F.lit(1)
    )
    return keyed.select(new_id.alias(id_column), *columns)
