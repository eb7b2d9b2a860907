"""Small hand-made input tables for golden and edge-case tests.

All names, places and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from helpers import feed_row
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from carehouse.schemas import AGE_SCHEMA, AGE_SEED, DEPARTEMENT_SCHEMA, FEED_COLUMNS, WAREHOUSE_SCHEMAS

FULL_HEADER = ";".join(FEED_COLUMNS)

# Ten golden lines (first twelve feed columns), one delivery. Made up for the tests.
GOLDEN_LINES = [
    "01;2022-03-01;0;30;200;9;24;6;120;80;7;2",
    "01;2022-03-01;5;10;120;3;;;;;;",
    "01;2022-03-01;6;20;80;6;;;;;;",
    "01;2023-03-01;0;25;100;3;9;16;50;50;3;0",
    "01;2023-03-01;5;5;60;1;;;;;;",
    "01;2023-03-01;6;20;40;2;;;;;;",
    "2A;2023-03-01;0;4;4;3;1;3;1;3;1;2",
    "2A;2023-03-01;3;4;4;3;;;;;;",
    "2B;2023-03-01;0;;;;;;;;;",
    "971;2023-04-02;0;;;;;;;;;",
]

# Made-up department lookup: code, name, region.
GOLDEN_DEPARTMENTS = [
    ("01", "Dept Un", "East"),
    ("2A", "Dept Deux A", "Island"),
    ("2B", "Dept Deux B", "Island"),
    ("971", "Dept Outre", "Overseas"),
]

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
)
DELIVERIES_SCHEMA = (
    "delivery_id bigint, file_name string, published_at timestamp, header_line string"
)
DEPARTMENTS_SRC_SCHEMA = "pos int, num_dep string, dep_name string, region_name string"


def lines_to_rows(lines: list[str], delivery_id: int = 1) -> list[dict]:
    return [feed_row(text.split(";"), delivery_id, i + 1) for i, text in enumerate(lines)]


def write_inputs(
    spark: SparkSession,
    folder: str,
    feed_rows: list[dict],
    deliveries: list[tuple] | None = None,
    departments: list[tuple] = GOLDEN_DEPARTMENTS,
    stored_departments: list[tuple] | None = None,
    stored: dict[str, list] | None = None,
) -> str:
    """Write a folder of input tables: feed, manifest, lookups and stored warehouse."""
    os.makedirs(folder, exist_ok=True)

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    ids = sorted({r["delivery_id"] for r in feed_rows}) or [1]
    if deliveries is None:
        deliveries = [
            (i, f"feed-{i}.csv", dt.datetime(2023, 5, 1) + dt.timedelta(days=i), FULL_HEADER) for i in ids
        ]
    put("er_feed", [tuple(r[c] for c in FEED_SCHEMA.fieldNames()) for r in feed_rows], FEED_SCHEMA)
    put("deliveries", deliveries, DELIVERIES_SCHEMA)
    put("departements_src", [(i, *d) for i, d in enumerate(departments)], DEPARTMENTS_SRC_SCHEMA)
    put("age_codes_src", [(str(i), label) for i, label in AGE_SEED], "code string, label string")
    put("departement", stored_departments or [], DEPARTEMENT_SCHEMA)
    put("age", AGE_SEED, AGE_SCHEMA)
    for name in ("passage", "hospitalisation", "urgence_covid"):
        put(name, (stored or {}).get(name, []), WAREHOUSE_SCHEMAS[name])
    return folder
