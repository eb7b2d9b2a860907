"""Reference SQL for the integrity checks, over views named like the tables."""

from carehouse.functions.reference_sql import (
    int32,
    missing,
    present,
    too_long,
    visit_date,
)
from carehouse.operators.clean_sql import CLEAN_FEED_SQL
from carehouse.schemas import FACT_REFERENCES, FEED_KEY_COLUMNS, KEPT_COUNT_COLUMNS, PRIMARY_KEYS


def _row(table: str, rule: str, column: str, count_sql: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
        f"CAST(({count_sql}) AS BIGINT) AS violations"
    )


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _row(
        t,
        "primary_key",
        k,
        f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1) d)"
        f" + (SELECT count(*) FROM {t} WHERE {k} IS NULL)",
    )
    for t, k in PRIMARY_KEYS.items()
)

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_row("er_feed", "not_null", c, f"SELECT count_if({missing(c)}) FROM er_feed") for c in FEED_KEY_COLUMNS]
    + [
        _row("departements_src", "not_null", c, f"SELECT count_if({c} IS NULL) FROM departements_src")
        for c in ("num_dep", "dep_name", "region_name")
    ]
    + [_row("age", "not_null", "tranche_age", "SELECT count_if(tranche_age IS NULL) FROM age")]
)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _row(
        "urgence_covid",
        "foreign_key",
        c,
        f"SELECT count(*) FROM urgence_covid f WHERE f.{c} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = f.{c})",
    )
    for c, (parent, key) in FACT_REFERENCES.items()
)

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        _row(
            "er_feed",
            "domain",
            "date_de_passage",
            f"SELECT count_if({present('date_de_passage')} AND {visit_date('date_de_passage')} IS NULL) FROM er_feed",
        )
    ]
    + [
        _row("er_feed", "domain", c, f"SELECT count_if({present(c)} AND {int32(c)} IS NULL) FROM er_feed")
        for c in ["sursaud_cl_age_corona", *KEPT_COUNT_COLUMNS]
    ]
    + [_row("er_feed", "domain", "dep", f"SELECT count_if({too_long('dep')}) FROM er_feed")]
    + [
        _row("departements_src", "domain", c, f"SELECT count_if({too_long(c)}) FROM departements_src")
        for c in ("num_dep", "dep_name", "region_name")
    ]
)

BAND_TOTAL_MISMATCHES_SQL = f"""
SELECT delivery_id, dep, date_de_passage, total_all_ages, total_of_bands, bands_present
FROM (
  SELECT delivery_id, dep, date_de_passage,
         CAST(sum(CASE WHEN sursaud_cl_age_corona = 0 THEN nbre_pass_tot END) AS BIGINT) AS total_all_ages,
         CAST(sum(CASE WHEN sursaud_cl_age_corona BETWEEN 1 AND 6 THEN nbre_pass_tot END) AS BIGINT) AS total_of_bands,
         CAST(count(DISTINCT CASE WHEN sursaud_cl_age_corona BETWEEN 1 AND 6 THEN sursaud_cl_age_corona END) AS INTEGER)
           AS bands_present
  FROM ({CLEAN_FEED_SQL}) c
  WHERE dep IS NOT NULL AND date_de_passage IS NOT NULL AND sursaud_cl_age_corona IS NOT NULL
  GROUP BY 1, 2, 3
) s
WHERE total_all_ages IS NULL OR total_of_bands IS NULL OR total_all_ages <> total_of_bands OR bands_present < 6
"""

ORPHAN_MEASURES_SQL = """
SELECT 'passage' AS table_name, id_passage AS id, count(*) AS rows
FROM passage
WHERE id_passage IS NOT NULL
  AND id_passage NOT IN (SELECT id_passage FROM urgence_covid WHERE id_passage IS NOT NULL)
GROUP BY id_passage
UNION ALL
SELECT 'hospitalisation' AS table_name, id_hospitalisation AS id, count(*) AS rows
FROM hospitalisation
WHERE id_hospitalisation IS NOT NULL
  AND id_hospitalisation NOT IN (SELECT id_hospitalisation FROM urgence_covid WHERE id_hospitalisation IS NOT NULL)
GROUP BY id_hospitalisation
"""

RESENT_FILES_SQL = """
SELECT file_name, count(*) AS deliveries,
       list(delivery_id ORDER BY published_at, delivery_id) AS delivery_ids,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM deliveries
GROUP BY file_name
HAVING count(*) >= 2
"""
