"""Sums over joined facts, and compact pre-aggregates the reports share.

Every report is a ratio of sums. Sums are additive, so the fact-measure join can be
summed once at the finest grain any report groups by (visit date, department, age
code) and every report rolled up from that much smaller table. Its size is bounded by
days x departments x age codes, whatever the number of feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.star import ADMISSION_COLUMNS, VISIT_COLUMNS

# Finest grain any report groups by.
CUBE_KEYS = ["date_de_passage", "num_departement", "id_age"]


def visit_rows(fact: DataFrame, passage: DataFrame) -> DataFrame:
    """Facts joined to visit counts on id_passage, pruned to report columns."""
    measures = passage.select("id_passage", *VISIT_COLUMNS)
    return fact.select("id_passage", *CUBE_KEYS).join(measures, "id_passage").drop("id_passage")


def admission_rows(fact: DataFrame, hospitalisation: DataFrame) -> DataFrame:
    """Facts joined to admission counts on id_hospitalisation, pruned to report columns."""
    measures = hospitalisation.select("id_hospitalisation", *ADMISSION_COLUMNS)
    return (
        fact.select("id_hospitalisation", *CUBE_KEYS)
        .join(measures, "id_hospitalisation")
        .drop("id_hospitalisation")
    )


def sum_by(rows: DataFrame, keys: list, measures: list[str]) -> DataFrame:
    """Group and sum each measure as bigint (null when every value is null)."""
    return rows.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def visit_cube(fact: DataFrame, passage: DataFrame) -> DataFrame:
    """Visit counts summed per (date, department, age code): the reports' shared input."""
    return sum_by(visit_rows(fact, passage), CUBE_KEYS, VISIT_COLUMNS)


def admission_cube(fact: DataFrame, hospitalisation: DataFrame) -> DataFrame:
    """Admission counts summed per (date, department, age code)."""
    return sum_by(admission_rows(fact, hospitalisation), CUBE_KEYS, ADMISSION_COLUMNS)


def grouped_sums(fact: DataFrame, passage: DataFrame) -> DataFrame:
    """Suspected and total visits per (year, age code); code 0 stays apart from the bands.

    Output: year, id_age, sum_corona, sum_total.
    """
    rows = visit_rows(fact, passage)
    return rows.groupBy(F.year("date_de_passage").alias("year"), "id_age").agg(
        F.sum("nombre_passage_corona").cast("bigint").alias("sum_corona"),
        F.sum("nombre_passage_total").cast("bigint").alias("sum_total"),
    )
