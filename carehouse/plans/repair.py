"""Make a stored warehouse meet its declared keys and references again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.repair import BROKEN, COPIES, judge_facts, judge_measures
from carehouse.schemas import PRIMARY_KEYS, WAREHOUSE_TABLES
from carehouse.session import WorkArea


def repair_warehouse(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write repaired copies of the five tables to ``out_dir/<table>``.

    Rows set aside go to ``out_dir/set_aside/<table>``, with the keys or references that they
    break. The given tables stay as they are. Repairing a repaired warehouse changes nothing.
    Output: table_name, rows_before, copies_dropped, rows_set_aside, rows_kept.
    """
    spark = tables["urgence_covid"].sparkSession
    out_dir, kept, counts = out_dir.rstrip("/"), {}, []
    with WorkArea(spark, "repair") as area:
        # The fact table comes last: it is judged by the rows that the others keep.
        for name in WAREHOUSE_TABLES:
            if name in ("passage", "hospitalisation"):
                judged = judge_measures(tables[name], PRIMARY_KEYS[name])
            elif name == "urgence_covid":
                continue
            else:
                judged = tables[name].select("*", F.lit(1).cast("bigint").alias(COPIES), F.array().cast("array<string>").alias(BROKEN))
            kept[name] = _write(area.stage(judged, name), name, out_dir, counts)
        facts = area.stage(judge_facts(tables["urgence_covid"], kept), "urgence_covid")
        _write(facts, "urgence_covid", out_dir, counts)
    columns = "table_name string, rows_before bigint, copies_dropped bigint, rows_set_aside bigint, rows_kept bigint"
    return spark.createDataFrame(counts, columns)


def _write(judged: DataFrame, name: str, out_dir: str, counts: list[tuple]) -> DataFrame:
    """Write the kept rows and those set aside, and note how many there are."""
    whole = F.size(BROKEN) == 0
    judged.where(whole).drop(COPIES, BROKEN).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    judged.where(~whole).drop(COPIES).write.mode("errorifexists").parquet(f"{out_dir}/set_aside/{name}")
    total = F.coalesce(F.sum(COPIES), F.lit(0))
    n = judged.agg(total, total - F.count(F.lit(1)), F.count_if(~whole), F.count_if(whole)).first()
    counts.append((name, *n))
    return judged.sparkSession.read.parquet(f"{out_dir}/{name}")
