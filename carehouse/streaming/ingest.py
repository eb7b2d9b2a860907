"""Streaming ingestion of feed deliveries, and running daily totals per region.

Deliveries land as files in a folder, each file holding all raw lines of one or more
deliveries (the 18 feed columns as text, ``delivery_id``, ``line_no``). Spark's file
source reads them in arrival order and never splits a file across micro-batches, so
each delivery is judged whole. Every micro-batch has a fixed cost of some dozens of small
jobs; bound it by bytes rather than by files, so that a backlog of many small files takes
few micro-batches. The manifest is read again for every micro-batch; a delivery
that it doesn't list yet stops the query before anything of the batch is committed, and a
restart takes the batch up again, so no delivery is lost.

``ingest_feed_stream`` checks every delivery of a micro-batch with the same rules as a
batch load and writes, per micro-batch, the clean lines of accepted deliveries, the
per-delivery decisions, and the quarantined lines of rejected ones. Each micro-batch
writes to folders named by its batch id with overwrite, so a batch replayed after a
restart replaces its own output: nothing is lost or written twice. Progress is kept in
the query's checkpoint folder.

With ``departments`` given, each micro-batch also writes its sums per visit date and region,
under the same batch id. ``daily_region_counts`` adds these up: a replayed batch replaces its
sums, so nothing counts twice, and a line dated months back still reaches its own day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carehouse.functions.joins import join_lookup
from carehouse.operators.clean import drop_act_columns
from carehouse.operators.headers import check_feed_header
from carehouse.operators.validate import (
    accepted_lines,
    broken_lines,
    checked_decisions,
    checked_lines,
    known_departments,
    quarantine_lines,
)
from carehouse.schemas import CLEAN_FEED_SCHEMA, FEED_COLUMNS
from carehouse.session import WorkArea

LANDED_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
)


# Totals kept per visit date and region, and the feed column each one sums.
REGION_COUNTS = {
    "pass_corona": "nbre_pass_corona",
    "pass_tot": "nbre_pass_tot",
    "hospit_h": "nbre_hospit_corona_h",
    "hospit_f": "nbre_hospit_corona_f",
}


def feed_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of landed feed lines; each file holds whole deliveries.

    A micro-batch takes up to so many files or bytes (at least one file); give one limit only.
    """
    reader = spark.readStream.schema(LANDED_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(landing)


def _batch_path(root: str, kind: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{kind}/batch_id={batch_id}"


class MissingManifestError(RuntimeError):
    """Deliveries arrived whose manifest rows have not."""


def _region_sums(lines: DataFrame, departments: DataFrame) -> DataFrame:
    names = departments.select("num_departement", "nom_region")
    return (
        join_lookup(lines.withColumnRenamed("dep", "num_departement"), names, "num_departement")
        .groupBy("date_de_passage", "nom_region")
        .agg(*[F.sum(source).cast("bigint").alias(name) for name, source in REGION_COUNTS.items()])
    )


def ingest_feed_stream(
    lines: DataFrame,
    deliveries: Callable[[], DataFrame],
    departement: DataFrame,
    departements_src: DataFrame,
    age: DataFrame,
    output: str,
    checkpoint: str,
    departments: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion query. Outputs under ``output``: accepted/, decisions/, quarantine/.

    ``deliveries`` reads the manifest (delivery_id, file_name, published_at, header_line) as it
    is now; a micro-batch with deliveries it lacks fails with ``MissingManifestError``.
    ``departments`` maps num_departement to nom_region; with it, sums go to region_sums/.
    """
    known = known_departments(departement, departements_src)

    def process(batch: DataFrame, batch_id: int) -> None:
        with WorkArea(batch.sparkSession, "micro-batch") as area:
            # A micro-batch is read from its files each time it is used, so it is used once.
            write_outputs(area.stage(checked_lines(batch, known, age), "lines"), batch_id)

    def write_outputs(checked: DataFrame, batch_id: int) -> None:
        ids = checked.select("delivery_id").distinct()
        now = deliveries()
        absent = [r[0] for r in ids.join(now, "delivery_id", "left_anti").take(5)]
        if absent:
            raise MissingManifestError(f"no manifest row yet for deliveries {absent}")
        manifest = now.join(ids, "delivery_id", "left_semi")
        decisions = checked_decisions(checked, manifest)
        decisions.write.mode("overwrite").parquet(_batch_path(output, "decisions", batch_id))
        decided = checked.sparkSession.read.parquet(_batch_path(output, "decisions", batch_id))
        accepted = accepted_lines(checked.drop("broken"), decided)
        accepted.write.mode("overwrite").parquet(_batch_path(output, "accepted", batch_id))
        if departments is not None:
            written = checked.sparkSession.read.schema(accepted.schema).parquet(_batch_path(output, "accepted", batch_id))
            sums = _region_sums(written, departments)
            sums.write.mode("overwrite").parquet(_batch_path(output, "region_sums", batch_id))
        rejected = decided.where(~F.col("accepted")).select("delivery_id")
        quarantined = quarantine_lines(broken_lines(checked), known, age)
        headers = check_feed_header(manifest.join(rejected, "delivery_id", "left_semi"))
        header_rows = headers.select(
            "delivery_id",
            F.lit(None).cast("int").alias("line_no"),
            F.lit("header").alias("rule"),
            F.explode("missing_columns").alias("column_name"),
            F.lit(None).cast("string").alias("raw_value"),
        )
        quarantined.unionByName(header_rows).write.mode("overwrite").parquet(
            _batch_path(output, "quarantine", batch_id)
        )

    writer = drop_act_columns(lines).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_region_counts(spark: SparkSession, output: str) -> DataFrame:
    """Totals per visit date and region over all accepted lines ingested so far."""
    sums = spark.read.parquet(f"{output.rstrip('/')}/region_sums")
    return sums.groupBy("date_de_passage", "nom_region").agg(*[F.sum(c).alias(c) for c in REGION_COUNTS])


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    """Every accepted clean line the ingestion wrote, in clean-feed columns."""
    return spark.read.schema(
        T.StructType(CLEAN_FEED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    ).parquet(f"{output.rstrip('/')}/accepted").drop("batch_id")
