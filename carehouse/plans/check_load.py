"""Key checks of what a load appended, before it is committed.

The stored range of ids of each part shows which older rows could share or hold an id. Only those
parts are read, so after a usual append, whose ids are all new, no older fact or measure is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.quality import check_foreign_keys
from carehouse.plans.published import WarehouseLoad
from carehouse.schemas import FACT_REFERENCES, LARGE_TABLES, PRIMARY_KEYS, RULE_PRIMARY_KEY, WAREHOUSE_SCHEMAS


def _older_rows(load: WarehouseLoad, name: str, first: int | None, last: int | None) -> DataFrame:
    """The rows of earlier loads in parts that may hold ids from ``first`` to ``last``."""
    parts = [p for p in load.now().with_ids(name, first, last) if p not in load.added(name)]
    return load.now().read(parts, WAREHOUSE_SCHEMAS[name])


def check_appended_rows(load: WarehouseLoad) -> DataFrame:
    """Count the appended rows that break a key or a reference.

    Output as for the checks of whole tables: table_name, rule, column_name, violations. For a
    primary key these are the ids of appended rows that another row has too.
    """
    frames = []
    for name in LARGE_TABLES:
        key, new = PRIMARY_KEYS[name], load.added(name)
        first, last = min((p.first_id for p in new), default=None), max((p.last_id for p in new), default=None)
        ids = load.new_rows(name).select(key, F.lit(1).alias("appended"))
        ids = ids.unionByName(_older_rows(load, name, first, last).select(key, F.lit(0).alias("appended")))
        repeated = ids.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max("appended").alias("appended"))
        found = repeated.where("appended = 1 and n > 1").agg(F.count(F.lit(1)).alias("violations"))
        frames.append(found.select(F.lit(name).alias("table_name"), F.lit(RULE_PRIMARY_KEY).alias("rule"), F.lit(key).alias("column_name"), "violations"))

    facts = load.new_rows("urgence_covid")
    tables = {"urgence_covid": facts, "age": load.table("age"), "departement": load.table("departement")}
    references = {c: parent for c, (parent, _) in FACT_REFERENCES.items() if parent in LARGE_TABLES}
    spans = facts.agg(*[f(c) for c in references for f in (F.min, F.max)]).first()
    for i, parent in enumerate(references.values()):
        older = _older_rows(load, parent, spans[2 * i], spans[2 * i + 1])
        tables[parent] = load.new_rows(parent).unionByName(older)
    return reduce(DataFrame.unionByName, [*frames, check_foreign_keys(tables)])
