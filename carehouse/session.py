"""Spark session settings and the shared work folder.

Jobs that cut lineage or stage intermediate tables do it under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every executor
reaches, so a lost executor never takes a needed file with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; applied by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (adaptive execution, UTC session time)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python functions at most ``rows`` rows at once, for rows that hold whole texts.

    Spark's default of 10,000 texts takes hundreds of megabytes a task. A smaller setting
    stays; the session keeps this one, since results may be computed later.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's setting.

    A session that names neither gets a folder beside its tables, under
    ``spark.sql.warehouse.dir``, which every executor reaches as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext._jsc.sc()
    if not configured and not context.getCheckpointDir().isEmpty():
        return context.getCheckpointDir().get()
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if context.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run's staged tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/carehouse-work/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared work folder and read it back.

    Cuts the lineage: later jobs read the stored rows instead of recomputing them, a
    lost executor loses nothing, and each value (row positions included) is fixed
    once, even if a later job re-plans.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkArea:
    """Staged tables that last as long as one job: ``with WorkArea(spark, "load") as area``.

    Every table staged through the area lies in one fresh folder, which leaving the
    block deletes. Only use it for tables that nothing reads afterwards.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = work_dir(spark, purpose)
        self._count = 0

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self._folder}/{self._count:03d}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "WorkArea":
        return self

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
