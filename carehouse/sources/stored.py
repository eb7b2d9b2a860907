"""Read tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carehouse.schemas import WAREHOUSE_TABLES


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table. Parquet keeps column pruning and filter pushdown down to the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five warehouse tables stored in ``folder``."""
    return read_tables(spark, folder, WAREHOUSE_TABLES)
