"""Take deliveries that were loaded twice back out of a published warehouse.

A load numbers the lines of a delivery in a row. The table ``loaded_deliveries`` keeps that range
of ids, so the rows that a delivery gave can be found, and only parts that hold such ids are
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.joins import join_id_ranges
from carehouse.plans.load import LoadResult
from carehouse.plans.published import WarehouseLoad
from carehouse.plans.standing import start_sums
from carehouse.schemas import LARGE_TABLES, PRIMARY_KEYS
from carehouse.session import stage

LOADED = "loaded_deliveries"


def record_deliveries(load: WarehouseLoad, result: LoadResult, deliveries: DataFrame, mode: str = "append") -> None:
    """Note which deliveries a load took, and the ids of their rows (null without lines)."""
    ranges = result.keyed.groupBy("delivery_id").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    taken = result.decisions.where("accepted").select("delivery_id")
    taken = taken.join(deliveries.select("delivery_id", "file_name", "published_at"), "delivery_id")
    load.write(LOADED, taken.join(ranges, "delivery_id", "left"), mode)


def withdraw_resent_files(load: WarehouseLoad) -> DataFrame:
    """Remove the rows of every loaded delivery whose file was sent again later.

    Of deliveries with the same file name the one published last stays, at equal times the one
    with the larger id. Stored report sums are made anew. Output, one row per withdrawn delivery:
    delivery_id, file_name, kept_delivery_id, rows_removed, visits_removed.
    """
    loaded = load.table(LOADED)
    latest = loaded.groupBy("file_name").agg(F.max(F.struct("published_at", "delivery_id")).alias("latest"))
    latest = latest.select("file_name", F.col("latest.delivery_id").alias("kept_delivery_id"))
    gone = stage(loaded.join(latest, "file_name").where("delivery_id != kept_delivery_id"), "withdrawn")
    ranges = gone.where("first_id is not null").select("delivery_id", "first_id", "last_id")
    first, last = ranges.agg(F.min("first_id"), F.max("last_id")).first()

    removed = {}
    for name in LARGE_TABLES:
        touched = load.now().with_ids(name, first, last)
        rows = load.now().read(touched, load.table(name).schema)
        key = PRIMARY_KEYS[name]
        visits = F.sum("nombre_passage_total") if name == "passage" else F.lit(0)
        found = join_id_ranges(rows, key, ranges).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"), visits.alias("visits"))
        removed[name] = stage(found, f"removed-{name}")
        if touched:
            left = join_id_ranges(rows, key, ranges, "left_anti")
            load.replace_parts(touched)
            load.write(name, left)
    load.write(LOADED, stage(loaded.join(gone.select("delivery_id"), "delivery_id", "left_anti"), "left"), "overwrite")
    if load.now().parts_of("visit_sums"):
        start_sums(load)

    facts = removed["urgence_covid"].select("delivery_id", F.col("n").alias("rows_removed"))
    visits = removed["passage"].select("delivery_id", F.col("visits").alias("visits_removed"))
    out = gone.join(facts, "delivery_id", "left").join(visits, "delivery_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_removed", "visits_removed")]
    return out.select("delivery_id", "file_name", "kept_delivery_id", *counts)
