"""Reference SQL for waves, reporting gaps and estimates of late figures."""

from carehouse.functions.reference_sql import ACCEPTED_CLEAN_LINES, DELIVERY_DECISIONS
from carehouse.plans.load_sql import DEPARTMENTS_AFTER_LOAD_SQL

EPIDEMIC_WAVES_SQL = """
WITH rows AS (
  SELECT d.nom_region, f.date_de_passage AS day, p.nombre_passage_corona AS sc, p.nombre_passage_total AS st
  FROM urgence_covid f JOIN passage p ON p.id_passage = f.id_passage
  JOIN departement d ON d.num_departement = f.num_departement
  WHERE f.date_de_passage IS NOT NULL
),
calendar AS (
  SELECT nom_region, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM rows GROUP BY nom_region
),
shares AS (
  SELECT c.nom_region, c.day, 100.0::DOUBLE * sum(r.sc) / nullif(sum(r.st), 0) AS share
  FROM calendar c LEFT JOIN rows r ON r.nom_region = c.nom_region AND r.day BETWEEN c.day - 6 AND c.day
  GROUP BY c.nom_region, c.day
),
marked AS (
  SELECT *, sum(CASE WHEN share >= 5 THEN 0 ELSE 1 END) OVER (PARTITION BY nom_region ORDER BY day) AS wave FROM shares
)
SELECT nom_region, min(day) AS starts_on, max(day) AS ends_on,
       first(day ORDER BY share DESC, day) AS peak_on, max(share) AS peak_share
FROM marked WHERE share >= 5 GROUP BY nom_region, wave
"""

REPORTING_GAPS_SQL = f"""
WITH lines AS MATERIALIZED (SELECT DISTINCT dep, date_de_passage AS day FROM ({ACCEPTED_CLEAN_LINES}) l),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM lines), (SELECT max(day) FROM lines), INTERVAL 1 DAY)) AS DATE) AS day),
missing AS (
  SELECT k.num_departement, d.day, d.day - CAST(row_number() OVER (PARTITION BY k.num_departement ORDER BY d.day) AS INTEGER) AS run
  FROM (SELECT DISTINCT num_departement FROM ({DEPARTMENTS_AFTER_LOAD_SQL}) t) k CROSS JOIN days d
  WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.dep = k.num_departement AND l.day = d.day)
)
SELECT num_departement, min(day) AS missing_from, max(day) AS missing_to, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY num_departement, run
"""

RECENT_VISITS_ESTIMATE_SQL = f"""
WITH lines AS MATERIALIZED (
  SELECT l.*, d.published_at, CAST(d.published_at AS DATE) AS published_on
  FROM ({ACCEPTED_CLEAN_LINES}) l JOIN deliveries d ON d.delivery_id = l.delivery_id WHERE l.sursaud_cl_age_corona = 0
),
t AS (SELECT CAST(max(d.published_at) AS DATE) AS today FROM deliveries d JOIN ({DELIVERY_DECISIONS}) c ON c.delivery_id = d.delivery_id WHERE c.accepted),
current AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY dep, date_de_passage ORDER BY published_at DESC, delivery_id DESC, line_no DESC) = 1
),
delays AS (SELECT CAST(unnest(range(14)) AS INTEGER) AS delay_days),
early AS (
  SELECT delay_days, nbre_pass_tot FROM lines CROSS JOIN delays, t
  WHERE date_de_passage < today - 13 AND published_on <= date_de_passage + delay_days
  QUALIFY row_number() OVER (PARTITION BY delay_days, dep, date_de_passage ORDER BY published_at DESC, delivery_id DESC, line_no DESC) = 1
),
whole AS (SELECT sum(nbre_pass_tot) AS b FROM current, t WHERE date_de_passage < today - 13),
share AS (
  SELECT delay_days, CAST(coalesce((SELECT sum(nbre_pass_tot) FROM early e WHERE e.delay_days = d.delay_days), 0) AS DOUBLE) / nullif((SELECT b FROM whole), 0) AS completeness
  FROM delays d
),
newest AS (
  SELECT c.date_de_passage, n.nom_region, CAST(today - c.date_de_passage AS INTEGER) AS delay_days, CAST(sum(nbre_pass_tot) AS BIGINT) AS known
  FROM current c JOIN ({DEPARTMENTS_AFTER_LOAD_SQL}) n ON n.num_departement = c.dep, t
  WHERE c.date_de_passage BETWEEN today - 13 AND today GROUP BY ALL
)
SELECT date_de_passage, nom_region, delay_days, known, completeness, known / nullif(completeness, 0) AS estimate
FROM newest JOIN share USING (delay_days)
"""
