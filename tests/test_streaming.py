"""Streaming ingestion: whole deliveries, quarantine, and restarts without loss or repeats."""

import os

import pytest
from fixtures import GOLDEN_LINES, lines_to_rows, write_inputs
from helpers import spark_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carehouse import jobs
from carehouse.sources.stored import read_table
from carehouse.streaming.ingest import (
    daily_region_counts,
    feed_stream,
    ingest_feed_stream,
    read_accepted,
)


def _three_deliveries():
    """Golden lines split over three deliveries; the second has an impossible date."""
    rows = []
    for delivery, chunk in ((1, GOLDEN_LINES[:3]), (2, ["01;31/02/2022;0;1;2;0;;;;;;"]), (3, GOLDEN_LINES[3:])):
        rows += lines_to_rows(chunk, delivery)
    return rows


def _land(spark, folder, landing, delivery_id):
    feed = read_table(spark, folder, "er_feed").where(F.col("delivery_id") == delivery_id)
    feed.coalesce(1).write.parquet(os.path.join(landing, f"d{delivery_id}"))


def _ingest(spark, folder, landing, out, checkpoint, manifest=None):
    t = {n: read_table(spark, folder, n) for n in ("departement", "departements_src", "age")}
    query = ingest_feed_stream(
        feed_stream(spark, landing + "/*/*.parquet", 1),
        manifest or (lambda: read_table(spark, folder, "deliveries")),
        t["departement"], t["departements_src"], t["age"], out, checkpoint,
        jobs.known_departments_named(t["departement"], t["departements_src"]),
    )
    query.awaitTermination()


TOTALS = {
    ("2022-03-01", "East"): 400,
    ("2023-03-01", "East"): 200,
    ("2023-03-01", "Island"): 8,
    ("2023-04-02", "Overseas"): 0,
}


def _totals(spark, out):
    return {(r["date_de_passage"].isoformat(), r["nom_region"]): r["pass_tot"] for r in daily_region_counts(spark, out).collect()}


def test_restart_and_replay_neither_lose_nor_repeat(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path / "in"), _three_deliveries())
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))

    _land(spark, folder, landing, 1)
    _land(spark, folder, landing, 2)
    _ingest(spark, folder, landing, out, checkpoint)
    _land(spark, folder, landing, 3)
    _ingest(spark, folder, landing, out, checkpoint)
    # A crash between a batch's output and its commit: the batch runs again after the restart.
    commits = sorted(tmp_path.joinpath("checkpoint", "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)
    _ingest(spark, folder, landing, out, checkpoint)

    expected = jobs.clean_feed(spark, folder).where("delivery_id IN (1, 3)")
    assert spark_rows(read_accepted(spark, out)) == spark_rows(expected)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert {(r["delivery_id"], r["rule"]) for r in quarantine.collect()} == {(2, "domain")}
    assert _totals(spark, out) == TOTALS


def test_delivery_before_its_manifest_row_is_loaded_later(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path / "in"), _three_deliveries())
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for delivery in (1, 3):
        _land(spark, folder, landing, delivery)
    with pytest.raises(StreamingQueryException, match="no manifest row"):
        _ingest(spark, folder, landing, out, checkpoint, lambda: read_table(spark, folder, "deliveries").where("delivery_id = 2"))
    _ingest(spark, folder, landing, out, checkpoint)
    assert _totals(spark, out) == TOTALS


def test_a_backlog_of_small_files_takes_one_micro_batch(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path / "in"), _three_deliveries())
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for delivery in (1, 2, 3):
        _land(spark, folder, landing, delivery)
    t = {n: read_table(spark, folder, n) for n in ("deliveries", "departement", "departements_src", "age")}
    ingest_feed_stream(
        feed_stream(spark, landing + "/*/*.parquet", max_bytes_per_trigger=1 << 20), lambda: t["deliveries"],
        t["departement"], t["departements_src"], t["age"], out, checkpoint,
        jobs.known_departments_named(t["departement"], t["departements_src"]),
    ).awaitTermination()
    assert os.listdir(os.path.join(out, "decisions")) == ["batch_id=0"]
    assert spark_rows(read_accepted(spark, out)) == spark_rows(jobs.clean_feed(spark, folder).where("delivery_id IN (1, 3)"))
    assert _totals(spark, out) == TOTALS
