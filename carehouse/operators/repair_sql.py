"""Reference SQL for the rows that a repair keeps, drops and sets aside."""


def _measures(table: str, key: str) -> str:
    return f"""
{table}_rows AS (SELECT DISTINCT * FROM {table}),
{table}_doubtful AS (SELECT {key} FROM {table}_rows GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL),
{table}_counts AS (
  SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
         (SELECT count(*) FROM {table}_rows) AS distinct_rows,
         (SELECT count(*) FROM {table}_rows r JOIN {table}_doubtful b ON r.{key} IS NOT DISTINCT FROM b.{key}) AS aside
),
{table}_ids AS (SELECT {key} FROM {table}_rows WHERE {key} NOT IN (SELECT {key} FROM {table}_doubtful WHERE {key} IS NOT NULL))"""


REPAIRED_ROWS_SQL = f"""
WITH {_measures('passage', 'id_passage')}, {_measures('hospitalisation', 'id_hospitalisation')},
facts AS (
  SELECT coalesce(id_passage NOT IN (SELECT id_passage FROM passage_ids), false)
      OR coalesce(id_hospitalisation NOT IN (SELECT id_hospitalisation FROM hospitalisation_ids), false)
      OR coalesce(id_age NOT IN (SELECT id_age FROM age WHERE id_age IS NOT NULL), false)
      OR coalesce(num_departement NOT IN
           (SELECT num_departement FROM departement WHERE num_departement IS NOT NULL), false) AS broken
  FROM urgence_covid
),
counts AS (
  SELECT * FROM passage_counts UNION ALL SELECT * FROM hospitalisation_counts
  UNION ALL SELECT 'urgence_covid', count(*), count(*), count_if(broken) FROM facts
  UNION ALL SELECT 'age', count(*), count(*), 0 FROM age
  UNION ALL SELECT 'departement', count(*), count(*), 0 FROM departement
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_before - distinct_rows AS BIGINT) AS copies_dropped,
       CAST(aside AS BIGINT) AS rows_set_aside, CAST(distinct_rows - aside AS BIGINT) AS rows_kept
FROM counts
"""
