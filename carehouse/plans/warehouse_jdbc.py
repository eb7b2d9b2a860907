"""Copy warehouse tables to a relational database over JDBC and read them back.

Writes go in batches (``batchsize``); reads are split on the table's id column into
``num_partitions`` ranges, so no single task reads a whole large table. The round
trip compares the rows read back with the stored rows as multisets, by an
``exceptAll`` in both directions, which Spark runs as a distributed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.schemas import PRIMARY_KEYS


def write_table(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="overwrite", properties=properties)


def read_table(
    df_like: DataFrame, url: str, table: str, properties: dict, num_partitions: int = 8
) -> DataFrame:
    """Read ``table`` back, split on its id column when it is numeric."""
    spark = df_like.sparkSession
    key = PRIMARY_KEYS.get(table)
    if key and dict(df_like.dtypes).get(key) in ("bigint", "int"):
        bounds = df_like.agg(F.min(key), F.max(key)).first()
        if bounds[0] is not None:
            return spark.read.jdbc(
                url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                numPartitions=num_partitions, properties=properties,
            )
    return spark.read.jdbc(url, table, properties=properties)


def round_trip(tables: dict[str, DataFrame], url: str, properties: dict) -> DataFrame:
    """Write each table, read it back; table_name, rows_written, rows_read, same."""
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        write_table(df, url, name, properties)
        back = read_table(df, url, name, properties).select(*df.columns)
        same = back.exceptAll(df).limit(1).count() == 0 and df.exceptAll(back).limit(1).count() == 0
        rows.append((name, df.count(), back.count(), same))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, same boolean")
