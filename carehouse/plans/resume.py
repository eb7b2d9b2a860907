"""Finish a warehouse load that stopped midway.

A load log has one row per attempt to load a delivery, with the ids that the attempt took:
``started`` before anything is written, ``complete`` once the facts are. Facts are written
last and in one commit, so an attempt either has all its facts or none; without them, its
measure rows are leftovers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.joins import broadcast_if_small, join_id_ranges
from carehouse.operators.keys import assign_surrogate_keys
from carehouse.plans.load import FeedBatch, prepare_load, write_keyed
from carehouse.plans.state import StoredState
from carehouse.plans.warehouse import Warehouse
from carehouse.schemas import PRIMARY_KEYS
from carehouse.session import stage

LOG_COLUMNS = ["load_id", "delivery_id", "state", "first_id", "last_id"]


def settle_log(log: DataFrame, fact: DataFrame) -> DataFrame:
    """The log with those stopped attempts marked complete whose facts are stored after all."""
    stored = log.where("state = 'started'").join(fact, F.col("first_id") == F.col("id_urgence_covid"), "left_semi")
    stored = broadcast_if_small(stored.select("load_id", F.lit("complete").alias("_state")).distinct())
    settled = log.join(stored, "load_id", "left").withColumn("state", F.coalesce("_state", "state"))
    return settled.select(*LOG_COLUMNS)


def partial_rows(warehouse: Warehouse, table: str, log: DataFrame) -> DataFrame:
    """Ids (and years) of measure rows that a stopped attempt left: no fact refers to them."""
    key = PRIMARY_KEYS[table]
    orphans = warehouse.table(table).select(F.col(key).alias("id"), "year")
    orphans = orphans.join(warehouse.table("urgence_covid").select(F.col(key).alias("id")), "id", "left_anti")
    return join_id_ranges(orphans, "id", log.where("state = 'started'").select("first_id", "last_id"), "left_semi")


def resume_load(warehouse: Warehouse, batch: FeedBatch, log: StoredState) -> DataFrame:
    """Remove what stopped attempts left, then load the accepted deliveries not yet loaded.

    ``log`` is the warehouse's load log. It is updated before and after the load, so this job
    may itself stop at any point and be run again. Output, one row per delivery of the batch:
    delivery_id, outcome ('already loaded', 'loaded' or 'rejected') and the ids its rows took
    (first_id, last_id; null if it has no rows).
    """
    settled = log.replace(settle_log(log.read(), warehouse.table("urgence_covid")))
    for table in ("passage", "hospitalisation"):
        warehouse.delete(table, stage(partial_rows(warehouse, table, settled), f"partial-{table}"))

    done = settled.where("state = 'complete'").select("delivery_id", "first_id", "last_id")
    names = broadcast_if_small(done.select("delivery_id").distinct())
    rest = FeedBatch(
        batch.lines.join(names, "delivery_id", "left_anti"),
        batch.deliveries.join(names, "delivery_id", "left_anti"),
        batch.departements_src,
    )
    taken = settled.agg(F.max("last_id"), F.max("load_id")).first()
    # Ids of stopped attempts are not used again.
    load = prepare_load(warehouse, rest, "append", max(taken[0] or 0, warehouse.max_key()))
    ranges = load.keyed.groupBy("delivery_id").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    attempts = assign_surrogate_keys(ranges, taken[1] or 0, ["delivery_id"], "load_id")
    attempts = stage(attempts.withColumn("state", F.lit("started")).select(*LOG_COLUMNS), "attempts")
    log.replace(settled.unionByName(attempts))
    write_keyed(warehouse, load.keyed, "append")
    log.replace(settled.unionByName(attempts.withColumn("state", F.lit("complete"))))

    before = done.groupBy("delivery_id").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    old = batch.deliveries.select("delivery_id").join(before, "delivery_id")
    new = load.decisions.select("delivery_id", "accepted").join(attempts, "delivery_id", "left")
    outcome = F.when(F.col("accepted"), "loaded").otherwise("rejected").alias("outcome")
    old = old.select("delivery_id", F.lit("already loaded").alias("outcome"), "first_id", "last_id")
    return old.unionByName(new.select("delivery_id", outcome, "first_id", "last_id"))
