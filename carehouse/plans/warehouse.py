"""The star-schema warehouse as Spark catalog tables stored in Parquet.

Five managed tables in one database: dimensions ``departement`` and ``age``, measure
tables ``passage`` and ``hospitalisation``, and the fact table ``urgence_covid``. The
three large tables are partitioned by visit year, so a filter on the stored year prunes
whole folders; rows loaded elsewhere may have a year that differs from their date, so
reports filter on the date. Spark's Parquet tables do not enforce keys, so the constraints of the original
design are jobs in ``carehouse.operators.quality``.

Writes go measure tables first and the fact table last: an interrupted append leaves
only measure rows no fact points to (``find_orphan_measures`` lists them). These
tables change one after the other; ``carehouse.plans.published`` changes all at once.

A warehouse with ``buckets`` also stores facts and measures in so many buckets by measure id.
A fact and its measures then lie in the same bucket, and joining them shuffles nothing. Take
about one bucket for each 500 MB of the largest table: a bucket is read by one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.session import stage
from carehouse.schemas import (
    AGE_SCHEMA,
    AGE_SEED,
    LARGE_TABLES,
    PRIMARY_KEYS,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# What a bucketed table is dealt out by: facts go where their visit measures are.
BUCKETED_BY = {"passage": "id_passage", "hospitalisation": "id_hospitalisation", "urgence_covid": "id_passage"}

# Drop order: the fact table first, since it references all the others.
DROP_ORDER = ["urgence_covid", "passage", "hospitalisation", "age", "departement"]


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class WarehouseTables:
    """What every kind of warehouse does with its five tables.

    A kind says how to read (``table``), write (``write``) and create them.
    """

    spark: SparkSession

    def create(self) -> list[str]:
        raise NotImplementedError

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def write(self, name: str, rows: DataFrame, mode: str = "append") -> None:
        raise NotImplementedError

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    def seed_age(self) -> DataFrame:
        """Insert the seven fixed age rows whose id is not stored yet; returns those added."""
        seed = self.spark.createDataFrame(AGE_SEED, AGE_SCHEMA)
        added = seed.join(self.table("age").select("id_age"), "id_age", "left_anti")
        added = stage(added, "age_seed")
        self.write("age", added)
        return added

    def add_departments(self, incoming: DataFrame) -> DataFrame:
        """Append incoming department rows whose code is not stored; a stored row always wins.

        ``incoming`` must already hold one row per code (``clean_departments``).
        Returns the rows added.
        """
        stored = self.table("departement").select("num_departement")
        added = incoming.join(stored, "num_departement", "left_anti").select(
            "num_departement", "nom_departement", "nom_region"
        )
        added = stage(added, "departments_added")
        self.write("departement", added)
        return added

    def max_key(self) -> int:
        """Largest id stored in any of the three large tables (0 when empty)."""
        maxima = [
            self.table(name).agg(F.max(PRIMARY_KEYS[name])).first()[0] for name in LARGE_TABLES
        ]
        return max([m for m in maxima if m is not None], default=0)


class Warehouse(WarehouseTables):
    """A warehouse database in the Spark catalog.

    ``location`` places the database's managed tables in a chosen folder (a shared
    file system on a cluster); without it the catalog's default warehouse folder is
    used. ``buckets`` applies to tables that ``create`` makes; open a stored warehouse with
    the number it was made with.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, buckets: int | None = None):
        if not _NAME.match(database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location
        self.buckets = buckets

    # -- naming and reading -------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def row_counts(self) -> dict[str, int]:
        return {name: (self.table(name).count() if self.exists(name) else 0) for name in WAREHOUSE_TABLES}

    # -- create and drop ----------------------------------------------------------

    def create(self) -> list[str]:
        """Create the database and any absent table; existing tables keep their rows.

        Returns the names of the tables created.
        """
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        created = []
        for name, schema in WAREHOUSE_SCHEMAS.items():
            if self.exists(name):
                continue
            partition = " PARTITIONED BY (`year`)" if name in LARGE_TABLES else ""
            if self.buckets and name in LARGE_TABLES:
                partition += f" CLUSTERED BY (`{BUCKETED_BY[name]}`) INTO {int(self.buckets)} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(schema)}) "
                f"USING parquet{partition}"
            )
            created.append(name)
        return created

    def reset(self) -> list[str]:
        """Drop all five tables, the fact table first. Returns the tables dropped."""
        dropped = []
        for name in DROP_ORDER:
            if self.exists(name):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
                dropped.append(name)
        return dropped

    # -- writing ------------------------------------------------------------------

    def delete(self, name: str, rows: DataFrame) -> None:
        """Delete the rows of a large table that ``rows`` (id, year) names.

        Only the years that lose rows are written again. Each is replaced whole, so a job
        that stops here leaves every year with either its old or its new rows.
        """
        years = [r[0] for r in rows.select("year").distinct().collect()]
        if not years:
            return
        among = F.col("year").isin([y for y in years if y is not None])
        if None in years:
            among = F.coalesce(among, F.lit(True))
        gone = rows.select(F.col("id").alias(PRIMARY_KEYS[name]))
        left = stage(self.table(name).where(among).join(gone, PRIMARY_KEYS[name], "left_anti"), f"{name}-kept")
        self._insert(name, left, "dynamic", overwrite=True)
        for year in set(years) - {r[0] for r in left.select("year").distinct().collect()}:
            value = "null" if year is None else int(year)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION (year = {value})")

    def _insert(self, name: str, rows: DataFrame, replaces: str, overwrite: bool) -> None:
        """Insert by column name; overwriting replaces the table ('static') or the years in ``rows``."""
        ordered = rows.select(*WAREHOUSE_SCHEMAS[name].fieldNames())
        if self.buckets and name in LARGE_TABLES:
            # One task a bucket, so a load adds one file to each bucket and year.
            ordered = ordered.repartition(self.buckets, BUCKETED_BY[name])
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, replaces)
        try:
            ordered.write.insertInto(self.qualified(name), overwrite=overwrite)
        finally:
            self.spark.conf.set(setting, before)

    def write(self, name: str, rows: DataFrame, mode: str = "append") -> None:
        """Insert rows into a table, by column name; ``mode`` is 'append' or 'overwrite'.

        Large tables are written partitioned by year (dynamic partitions): each task
        sorts its own rows by year and writes one file per year it holds, so no shuffle
        by year (a handful of values) funnels the table through a few writers.
        Overwrite replaces the whole table.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"unknown write mode {mode!r}")
        # A session set to dynamic overwrite would keep the years that ``rows`` lacks.
        self._insert(name, rows, "static", overwrite=(mode == "overwrite"))

    def import_tables(self, frames: dict[str, DataFrame]) -> None:
        """Start the warehouse from existing stored tables (e.g. an export of an older one).

        Each given table is appended as it is; absent tables are created empty.
        """
        self.create()
        for name in WAREHOUSE_TABLES:
            if name in frames:
                self.write(name, frames[name])

    # -- querying -----------------------------------------------------------------

    def sql(self, text: str) -> DataFrame:
        """Run Spark SQL text with this warehouse as the current database."""
        self.spark.catalog.setCurrentDatabase(self.database)
        return self.spark.sql(text)
