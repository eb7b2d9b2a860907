"""Reports that stay up to date without reading the stored facts again.

Beside a published warehouse's tables lie sums of the visit and admission counts per date,
department and age code. Each load adds the sums of its own rows, and the reports roll up from
all of them. They are keyed by code, so a department or age row that comes later brings in the
facts that already had its code.

A stored fact may refer to a measure row that isn't there (yet). A new measure row could take
that id, so such facts are kept apart in a small table and joined to every load's measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carehouse.operators.aggregate import CUBE_KEYS, admission_cube, visit_cube
from carehouse.plans.published import Version, WarehouseLoad
from carehouse.plans.reports import REPORTS

# What is summed: stored sums, facts without a measure row, measure table and key, sums of a join.
_KINDS = {
    "visits": ("visit_sums", "facts_without_visits", "passage", "id_passage", visit_cube),
    "admissions": ("admission_sums", "facts_without_admissions", "hospitalisation", "id_hospitalisation", admission_cube),
}


def start_sums(load: WarehouseLoad) -> None:
    """Sum all stored facts, replacing any earlier sums."""
    facts = load.table("urgence_covid")
    for sums, waiting, table, key, cube in _KINDS.values():
        measures = load.table(table)
        load.write(sums, cube(facts, measures), "overwrite")
        alone = facts.select(key, *CUBE_KEYS).where(f"{key} is not null").join(measures.select(key), key, "left_anti")
        load.write(waiting, alone, "overwrite")


def add_sums(load: WarehouseLoad) -> None:
    """Add the sums of what this load appended; older facts and measures aren't read."""
    for sums, waiting, table, key, cube in _KINDS.values():
        facts = load.new_rows("urgence_covid").select(key, *CUBE_KEYS).unionByName(load.table(waiting))
        load.write(sums, cube(facts, load.new_rows(table)))


def standing_reports(version: Version) -> dict[str, DataFrame]:
    """The six reports, from the stored sums alone."""
    out = {}
    for name, (builder, kind, dimension) in REPORTS.items():
        out[name] = builder(version.table(_KINDS[kind][0]), version.table(dimension))
    return out
