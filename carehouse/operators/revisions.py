"""Revisions of the feed: the current row of each department, day and age code, and its past.

Later files revise earlier days, sometimes months back. Deliveries follow each other by
publication time (ties: by id); within one, the largest line number counts. Both tables
here are merged with hash aggregates that combine before the shuffle, so a hot department
is never gathered in one task. Merging is idempotent and order-free: a delivery merged
twice, late or in any order gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carehouse.functions.joins import broadcast_if_small
from carehouse.operators.keys import assign_surrogate_keys
from carehouse.schemas import FEED_KEY_COLUMNS, KEPT_COUNT_COLUMNS

STATE_COLUMNS = [*FEED_KEY_COLUMNS, *KEPT_COUNT_COLUMNS, "delivery_id", "line_no"]


def revision_candidates(clean_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Clean lines with their delivery's publication time, in state-table columns."""
    published = broadcast_if_small(deliveries.select("delivery_id", "published_at"))
    return clean_lines.join(published, "delivery_id").select(*STATE_COLUMNS, "published_at")


def _together(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    return rows if stored is None else stored.select(*rows.columns).unionByName(rows)


def merge_revisions(current: DataFrame | None, candidates: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Merge candidate lines into a current-state table (same columns, with published_at).

    ``deliveries`` (delivery_id, published_at) names the candidates' deliveries; without it they
    are gathered from the candidates, which reads those twice.

    Output: one row per (dep, date_de_passage, sursaud_cl_age_corona) with the
    winning line's values, delivery_id, line_no and published_at.
    """
    rows = _together(current, candidates)
    # A line's place in time as one integer: its delivery's rank, then its number. Columns
    # of fixed width keep the aggregate a hash aggregate, without sorting the feed.
    files = _together(current, (candidates if deliveries is None else deliveries).select("delivery_id", "published_at"))
    files = files.groupBy("delivery_id").agg(F.max("published_at").alias("published_at"))
    ranks = assign_surrogate_keys(files, order=["published_at", "delivery_id"], id_column="_rank")
    placed = rows.join(broadcast_if_small(ranks.select("delivery_id", "_rank")), "delivery_id")
    place = F.shiftleft("_rank", 32) + F.coalesce("line_no", F.lit(0))
    values = [c for c in rows.columns if c not in FEED_KEY_COLUMNS]
    placed = placed.select(*FEED_KEY_COLUMNS, *values, place.alias("_place"))
    return placed.groupBy(*FEED_KEY_COLUMNS).agg(*[F.max_by(c, "_place").alias(c) for c in values])


def merge_observations(stored: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge candidate lines into a table of what each delivery said of each key.

    Every delivery's counts are kept, repeated ones too: a late delivery may come to lie
    between two that agree. Columns as in the current-state table.
    """
    rows = _together(stored, candidates).withColumn("_place", F.coalesce("line_no", F.lit(0)))
    values = [c for c in candidates.columns if c not in (*FEED_KEY_COLUMNS, "delivery_id")]
    return rows.groupBy(*FEED_KEY_COLUMNS, "delivery_id").agg(*[F.max_by(c, "_place").alias(c) for c in values])


def revision_history(observations: DataFrame) -> DataFrame:
    """When each version of a key's counts was valid.

    One row per key and delivery that changed a count: the key, the counts, delivery_id,
    valid_from (its publication) and valid_to (the next change; null for the current row).
    The window of a key holds one row per delivery that names it.
    """
    past = Window.partitionBy(*FEED_KEY_COLUMNS).orderBy("published_at", "delivery_id")
    before = [F.lag(c).over(past).alias(f"_{c}") for c in ("delivery_id", *KEPT_COUNT_COLUMNS)]
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEPT_COUNT_COLUMNS])
    changes = observations.select("*", *before).where(F.col("_delivery_id").isNull() | ~same)
    return changes.select(
        *FEED_KEY_COLUMNS,
        *KEPT_COUNT_COLUMNS,
        "delivery_id",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(past).alias("valid_to"),
    )
