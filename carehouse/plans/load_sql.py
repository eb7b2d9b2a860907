"""Reference SQL for loads into the warehouse, over the landed inputs and stored tables."""

from carehouse.functions.reference_sql import ACCEPTED_CLEAN_LINES, CLEAN_DEPARTMENTS, DELIVERY_DECISIONS
from carehouse.schemas import (
    ADMISSION_MEASURES,
    AGE_SEED,
    KEPT_COUNT_COLUMNS,
    VISIT_MEASURES,
)

_SEED_VALUES = ", ".join(f"({i}, '{label}')" for i, label in AGE_SEED)
SEED_ROWS = f"SELECT * FROM (VALUES {_SEED_VALUES}) s(id_age, tranche_age)"

_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["delivery_id", "line_no", "dep", "date_de_passage", "sursaud_cl_age_corona", *KEPT_COUNT_COLUMNS]
)

LARGEST_STORED_KEY = """
greatest(coalesce((SELECT max(id_passage) FROM passage), 0),
         coalesce((SELECT max(id_hospitalisation) FROM hospitalisation), 0),
         coalesce((SELECT max(id_urgence_covid) FROM urgence_covid), 0))
"""

# Accepted clean lines numbered after the largest stored key, in the load's total order.
KEYED_LINES_SQL = f"""
SELECT CAST({LARGEST_STORED_KEY} + row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS id, lines.*
FROM ({ACCEPTED_CLEAN_LINES}) lines
"""

APPENDED_VISIT_ROWS_SQL = f"""
SELECT id AS id_passage, {', '.join(f'{s} AS {d}' for s, d in VISIT_MEASURES.items())},
       CAST(year(date_de_passage) AS INTEGER) AS year
FROM ({KEYED_LINES_SQL}) k
"""

APPENDED_ADMISSION_ROWS_SQL = f"""
SELECT id AS id_hospitalisation, {', '.join(f'{s} AS {d}' for s, d in ADMISSION_MEASURES.items())},
       CAST(year(date_de_passage) AS INTEGER) AS year
FROM ({KEYED_LINES_SQL}) k
"""

APPENDED_FACT_ROWS_SQL = f"""
SELECT id AS id_urgence_covid, date_de_passage, id AS id_hospitalisation, id AS id_passage,
       sursaud_cl_age_corona AS id_age, dep AS num_departement, CAST(year(date_de_passage) AS INTEGER) AS year
FROM ({KEYED_LINES_SQL}) k
"""

DEPARTMENTS_ADDED = f"""
SELECT c.* FROM ({CLEAN_DEPARTMENTS}) c
WHERE c.num_departement NOT IN (SELECT num_departement FROM departement)
"""

DEPARTMENTS_AFTER_LOAD_SQL = f"""
SELECT num_departement, nom_departement, nom_region FROM departement
UNION ALL
SELECT num_departement, nom_departement, nom_region FROM ({DEPARTMENTS_ADDED}) a
"""

AGE_AFTER_SEED_SQL = f"""
SELECT id_age, tranche_age FROM age
UNION ALL
SELECT id_age, tranche_age FROM ({SEED_ROWS}) s WHERE id_age NOT IN (SELECT id_age FROM age)
"""

_ADDED = f"""
SELECT 'departement' AS table_name, (SELECT count(*) FROM ({DEPARTMENTS_ADDED}) a) AS added, (SELECT count(*) FROM departement) AS stored
UNION ALL
SELECT 'age', (SELECT count(*) FROM ({SEED_ROWS}) s WHERE id_age NOT IN (SELECT id_age FROM age)), (SELECT count(*) FROM age)
UNION ALL
SELECT 'passage', (SELECT count(*) FROM ({ACCEPTED_CLEAN_LINES}) l), (SELECT count(*) FROM passage)
UNION ALL
SELECT 'hospitalisation', (SELECT count(*) FROM ({ACCEPTED_CLEAN_LINES}) l), (SELECT count(*) FROM hospitalisation)
UNION ALL
SELECT 'urgence_covid', (SELECT count(*) FROM ({ACCEPTED_CLEAN_LINES}) l), (SELECT count(*) FROM urgence_covid)
"""

# Overwrite: dimensions keep stored rows plus additions; large tables hold the accepted lines.
TABLE_ROWS_AFTER_BUILD_SQL = f"""
SELECT table_name,
       CAST(CASE WHEN table_name IN ('departement', 'age') THEN stored + added ELSE added END AS BIGINT) AS rows
FROM ({_ADDED}) t
"""

TABLE_ROWS_AFTER_APPEND_SQL = f"""
SELECT table_name, CAST(added AS BIGINT) AS rows_added, CAST(stored + added AS BIGINT) AS rows_after
FROM ({_ADDED}) t
"""

_FEED_TO_STORED = {**VISIT_MEASURES, **ADMISSION_MEASURES}

LOADED_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(sum({c}) AS BIGINT) AS feed_sum, CAST(sum({c}) AS BIGINT) AS warehouse_sum, "
    f"CAST(count(*) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS stored_rows FROM ({ACCEPTED_CLEAN_LINES}) l{i}"
    for i, c in enumerate(KEPT_COUNT_COLUMNS)
)

TABLE_ROWS_CREATE_RESET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_after_create, "
    f"CAST(0 AS BIGINT) AS rows_after_reset"
    for t in ["departement", "age", "passage", "hospitalisation", "urgence_covid"]
)

# Loaded deliveries whose file was sent again later, with the rows and visits that they had given.
WITHDRAWN_DELIVERIES_SQL = f"""
WITH loaded AS (
  SELECT d.delivery_id, d.file_name,
         first_value(d.delivery_id) OVER (PARTITION BY d.file_name ORDER BY d.published_at DESC, d.delivery_id DESC) AS kept_delivery_id
  FROM deliveries d JOIN ({DELIVERY_DECISIONS}) c ON c.delivery_id = d.delivery_id WHERE c.accepted
),
lines AS (SELECT delivery_id, count(*) AS n, sum(nbre_pass_tot) AS visits FROM ({ACCEPTED_CLEAN_LINES}) l GROUP BY delivery_id)
SELECT l.delivery_id, l.file_name, l.kept_delivery_id,
       CAST(coalesce(n, 0) AS BIGINT) AS rows_removed, CAST(coalesce(visits, 0) AS BIGINT) AS visits_removed
FROM loaded l LEFT JOIN lines USING (delivery_id) WHERE l.delivery_id <> l.kept_delivery_id
"""
