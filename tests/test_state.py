"""Revisions merged into stored tables, repaired warehouses and resumed loads; all rows are made up."""

import datetime as dt
import os

from fixtures import GOLDEN_DEPARTMENTS

from carehouse.jobs import _batch
from carehouse.operators.quality import check_foreign_keys, check_primary_keys
from carehouse.operators.revisions import merge_observations, revision_history
from carehouse.plans.repair import repair_warehouse
from carehouse.schemas import AGE_SEED, KEPT_COUNT_COLUMNS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

DAY = dt.date(2022, 3, 1)
CANDIDATES = (
    "dep string, date_de_passage date, sursaud_cl_age_corona int, "
    + ", ".join(f"{c} int" for c in KEPT_COUNT_COLUMNS)
    + ", delivery_id bigint, line_no int, published_at timestamp"
)


def _published(day):
    return dt.datetime(2022, 4, day)


def _delivery(spark, delivery_id, day, *lines):
    """Lines (dep, count) of one delivery; every count column holds the same number."""
    rows = [(dep, DAY, 0, *[n] * 9, delivery_id, i + 1, _published(day)) for i, (dep, n) in enumerate(lines)]
    return spark.createDataFrame(rows, CANDIDATES)


def test_repeated_counts_make_no_revision(spark):
    rows = _delivery(spark, 1, 1, ("01", 5)).unionByName(_delivery(spark, 2, 2, ("01", 5)))
    history = revision_history(merge_observations(None, rows)).select("delivery_id", "valid_to").collect()
    assert [tuple(r) for r in history] == [(1, None)]


def test_repair_sets_aside_what_breaks_a_key_or_reference(spark, tmp_path):
    visits = [(1, *[5] * 6, 2022), (1, *[5] * 6, 2022), (2, *[1] * 6, 2022), (2, *[2] * 6, 2022), (3, *[None] * 6, None)]
    admissions = [(i, 1, 1, 0, 2022) for i in (1, 2, 3)]
    facts = [(1, 1, 1, "01", 0), (2, 2, 2, "01", 0), (3, 3, 3, "1", 0), (4, None, None, None, None), (5, 3, 9, "01", 99)]
    names = ["id_urgence_covid", "id_passage", "id_hospitalisation", "num_departement", "id_age"]
    facts = [{**dict.fromkeys(WAREHOUSE_SCHEMAS["urgence_covid"].fieldNames()), **dict(zip(names, f))} for f in facts]
    rows = {"departement": GOLDEN_DEPARTMENTS, "age": AGE_SEED, "passage": visits, "hospitalisation": admissions, "urgence_covid": facts}
    tables = {n: spark.createDataFrame(rows[n], WAREHOUSE_SCHEMAS[n]) for n in WAREHOUSE_TABLES}
    counts = {r[0]: tuple(r)[1:] for r in repair_warehouse(tables, str(tmp_path / "once")).collect()}
    assert counts["passage"] == (5, 1, 2, 2)
    assert counts["hospitalisation"] == (3, 0, 0, 3)
    assert counts["urgence_covid"] == (5, 0, 3, 2)
    aside = spark.read.parquet(str(tmp_path / "once/set_aside/urgence_covid"))
    broken = {r["id_urgence_covid"]: r["broken"] for r in aside.collect()}
    assert {k: sorted(v) for k, v in broken.items()} == {2: ["id_passage"], 3: ["num_departement"], 5: ["id_age", "id_hospitalisation"]}

    repaired = {n: spark.read.parquet(str(tmp_path / "once" / n)) for n in WAREHOUSE_TABLES}
    for check in (check_primary_keys, check_foreign_keys):
        assert {r["violations"] for r in check(repaired).collect()} == {0}
    again = repair_warehouse(repaired, str(tmp_path / "twice")).collect()
    assert all(r["rows_before"] == r["rows_kept"] for r in again)
