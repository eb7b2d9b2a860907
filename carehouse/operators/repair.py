"""Set aside the warehouse rows that break a declared key or reference.

Copies of a measure row become one. An id that then still has several measure rows is in
doubt, so all of them are set aside, as are facts that refer to a row that isn't kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.joins import broadcast_if_small
from carehouse.schemas import FACT_REFERENCES

#: Added columns: how many equal rows there were, and the keys or references a row breaks.
COPIES, BROKEN = "_copies", "broken"


def judge_measures(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows with how often each occurs, and ``[key]`` as broken where its id is in doubt.

    A null id is in doubt as well.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(COPIES))
    versions = distinct.groupBy(F.col(key).alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    judged = distinct.join(versions, F.col(key) == F.col("_id"), "left")
    doubtful = F.col("_id").isNotNull() | F.col(key).isNull()
    broken = F.when(doubtful, F.array(F.lit(key))).otherwise(F.array().cast("array<string>"))
    return judged.select(*rows.columns, COPIES, broken.alias(BROKEN))


def judge_facts(fact: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the references it breaks: those not null that no row of ``kept`` has."""
    out, broken = fact, []
    for column, (table, key) in FACT_REFERENCES.items():
        parent = kept[table].select(F.col(key).alias(f"_{column}")).distinct()
        if table in ("age", "departement"):
            parent = broadcast_if_small(parent)
        out = out.join(parent, F.col(column) == F.col(f"_{column}"), "left")
        broken.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(column)))
    found = F.filter(F.array(*broken), lambda c: c.isNotNull())
    return out.select(*fact.columns, F.lit(1).cast("bigint").alias(COPIES), found.alias(BROKEN))
