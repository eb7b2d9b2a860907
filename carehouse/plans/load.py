"""Loading feed deliveries into the warehouse.

A load checks every delivery before writing anything: the header names, then each
line against the load rules (``carehouse.operators.validate``). Only accepted
deliveries load, whole; a rejected one writes nothing. Accepted lines are cleaned,
numbered (``assign_surrogate_keys``), and split into three projections of the same
keyed rows: visit measures, admission measures and facts. The measure tables are
written first and the fact table last.

Repeated lines and re-sent files load as separate rows, as the original pipeline did;
``upsert_feed_revisions`` keeps one current row per key instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.clean import clean_departments
from carehouse.operators.keys import assign_surrogate_keys
from carehouse.operators.validate import accepted_lines, broken_lines, checked_decisions, checked_lines
from carehouse.plans.warehouse import Warehouse, WarehouseTables
from carehouse.session import stage
from carehouse.sources.feed import feed_lines
from carehouse.schemas import (
    ADMISSION_MEASURES,
    KEPT_COUNT_COLUMNS,
    LARGE_TABLES,
    VISIT_MEASURES,
    WAREHOUSE_TABLES,
)


def visit_measure_rows(keyed: DataFrame) -> DataFrame:
    """Rows for ``passage`` from keyed clean lines: the id, six visit counts, visit year."""
    return keyed.select(
        F.col("id").alias("id_passage"),
        *[F.col(src).alias(dst) for src, dst in VISIT_MEASURES.items()],
        F.year("date_de_passage").alias("year"),
    )


def admission_measure_rows(keyed: DataFrame) -> DataFrame:
    """Rows for ``hospitalisation``: the id, three admission counts, visit year."""
    return keyed.select(
        F.col("id").alias("id_hospitalisation"),
        *[F.col(src).alias(dst) for src, dst in ADMISSION_MEASURES.items()],
        F.year("date_de_passage").alias("year"),
    )


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Rows for ``urgence_covid``: the line's id three times, date, age code, department, year."""
    return keyed.select(
        F.col("id").alias("id_urgence_covid"),
        "date_de_passage",
        F.col("id").alias("id_hospitalisation"),
        F.col("id").alias("id_passage"),
        F.col("sursaud_cl_age_corona").alias("id_age"),
        F.col("dep").alias("num_departement"),
        F.year("date_de_passage").alias("year"),
    )


@dataclass
class FeedBatch:
    """The inputs of one load: raw lines, their delivery manifest, the department lookup."""

    lines: DataFrame
    deliveries: DataFrame
    departements_src: DataFrame


@dataclass
class LoadResult:
    decisions: DataFrame
    lines: DataFrame  # accepted clean lines, before numbering
    broken: DataFrame  # raw lines that break a load rule
    keyed: DataFrame
    start_after: int
    departments_added: DataFrame
    ages_added: DataFrame


def prepare_load(
    warehouse: WarehouseTables, batch: FeedBatch, mode: str, start_after: int | None = None
) -> LoadResult:
    """Create and seed the warehouse, check the batch and number its accepted lines.

    Nothing of the feed is written yet. Department additions and the age seed are
    written here, since they do not depend on which deliveries pass. ``start_after`` is the
    largest id taken so far, if it is not the warehouse's own.
    """
    warehouse.create()
    ages_added = warehouse.seed_age()
    departments_added = warehouse.add_departments(clean_departments(batch.departements_src))
    known = warehouse.table("departement").select("num_departement")
    # Deliveries with an incomplete header are out before any line is checked.
    lines = feed_lines(batch.lines, batch.deliveries)
    checked = stage(checked_lines(lines, known, warehouse.table("age")), "checked_lines")
    decisions = stage(checked_decisions(checked, batch.deliveries), "delivery_decisions")
    lines = accepted_lines(checked.drop("broken"), decisions)
    if start_after is None:
        start_after = 0 if mode == "overwrite" else warehouse.max_key()
    keyed = assign_surrogate_keys(lines, start_after)
    return LoadResult(decisions, lines, broken_lines(checked), keyed, start_after, departments_added, ages_added)


# What a keyed line gives each large table, measures before the facts that refer to them.
KEYED_ROWS = {"passage": visit_measure_rows, "hospitalisation": admission_measure_rows, "urgence_covid": fact_rows}


def write_keyed(warehouse: WarehouseTables, keyed: DataFrame, mode: str, tables: Iterable[str] = LARGE_TABLES) -> None:
    """Write the projections of keyed lines: measures first, the fact table last."""
    for name in tables:
        warehouse.write(name, KEYED_ROWS[name](keyed), mode)


def load_feed(warehouse: WarehouseTables, batch: FeedBatch, mode: str = "overwrite") -> LoadResult:
    """Check, number and write a feed batch. ``mode`` 'overwrite' replaces facts and measures."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown load mode {mode!r}")
    result = prepare_load(warehouse, batch, mode)
    write_keyed(warehouse, result.keyed, mode)
    return result


def build_warehouse(warehouse: WarehouseTables, batch: FeedBatch) -> DataFrame:
    """Load a batch replacing stored facts and measures; row counts per table after the load.

    Output: table_name, rows.
    """
    load_feed(warehouse, batch, "overwrite")
    counts = warehouse.row_counts()
    spark = warehouse.spark
    return spark.createDataFrame(
        [(name, counts[name]) for name in WAREHOUSE_TABLES], "table_name string, rows bigint"
    )


def append_feed_batch(warehouse: WarehouseTables, batch: FeedBatch) -> DataFrame:
    """Append a batch after the stored rows, continuing the ids.

    Output: table_name, rows_added, rows_after.
    """
    before = warehouse.row_counts()
    load_feed(warehouse, batch, "append")
    after = warehouse.row_counts()
    return warehouse.spark.createDataFrame(
        [(name, after[name] - before[name], after[name]) for name in WAREHOUSE_TABLES],
        "table_name string, rows_added bigint, rows_after bigint",
    )


def reconcile_loaded_totals(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Compare each kept count's total in the accepted clean lines with the written table.

    Output: column_name, feed_sum, warehouse_sum, lines, stored_rows; a correct load
    has feed_sum = warehouse_sum and lines = stored_rows on every row.
    """
    feed = lines.agg(
        F.count(F.lit(1)).alias("_lines"), *[F.sum(c).cast("bigint").alias(c) for c in KEPT_COUNT_COLUMNS]
    ).first()
    rows = []
    for table, mapping in (("passage", VISIT_MEASURES), ("hospitalisation", ADMISSION_MEASURES)):
        stored = warehouse.table(table).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.sum(dst).cast("bigint").alias(dst) for dst in mapping.values()],
        ).first()
        for src, dst in mapping.items():
            rows.append((src, feed[src], stored[dst], feed["_lines"], stored["_rows"]))
    order = {c: i for i, c in enumerate(KEPT_COUNT_COLUMNS)}
    rows.sort(key=lambda r: order[r[0]])
    return warehouse.spark.createDataFrame(
        rows, "column_name string, feed_sum bigint, warehouse_sum bigint, lines bigint, stored_rows bigint"
    )
