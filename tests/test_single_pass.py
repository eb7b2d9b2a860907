"""Loads and the streaming ingestion read the raw feed text once."""

import pytest
from fixtures import GOLDEN_LINES, lines_to_rows, write_inputs
from pyspark.sql import functions as F

from carehouse import jobs
from carehouse.plans.load import FeedBatch, load_feed
from carehouse.sources.stored import read_table
from carehouse.streaming.ingest import feed_stream, ingest_feed_stream


@pytest.fixture()
def counted(spark):
    """Lets lines through and counts how often one is read."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def through(value):
        reads.add(1)
        return value

    through = through.asNondeterministic()
    return lambda lines: lines.withColumn("date_de_passage", through("date_de_passage")), reads


def test_a_load_reads_each_raw_line_once(spark, tmp_path, counted):
    count, reads = counted
    folder = write_inputs(spark, str(tmp_path / "in"), lines_to_rows(GOLDEN_LINES, 1))
    t = {n: read_table(spark, folder, n) for n in ("er_feed", "deliveries", "departements_src")}
    warehouse = jobs.warehouse_from_stored(spark, folder, "single_pass", ["departement", "age"])
    load_feed(warehouse, FeedBatch(count(t["er_feed"]), t["deliveries"], t["departements_src"]))
    assert warehouse.table("urgence_covid").count() == t["er_feed"].count() == reads.value


def test_a_micro_batch_reads_each_raw_line_once(spark, tmp_path, counted):
    count, reads = counted
    folder = write_inputs(spark, str(tmp_path / "in"), lines_to_rows(GOLDEN_LINES, 1))
    t = {n: read_table(spark, folder, n) for n in ("er_feed", "deliveries", "departement", "departements_src", "age")}
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    t["er_feed"].coalesce(1).write.parquet(landing)
    ingest_feed_stream(
        count(feed_stream(spark, landing)), lambda: t["deliveries"],
        t["departement"], t["departements_src"], t["age"], out, checkpoint,
    ).awaitTermination()
    assert reads.value == t["er_feed"].count()
