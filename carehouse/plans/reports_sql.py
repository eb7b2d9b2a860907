"""Reference SQL for the six reports, in both modes, and for the stacked suite."""

import re

from carehouse.plans.load_sql import AGE_AFTER_SEED_SQL, DEPARTMENTS_AFTER_LOAD_SQL, KEYED_LINES_SQL
from carehouse.functions.reference_sql import ACCEPTED_CLEAN_LINES, CLEAN_DEPARTMENTS
from carehouse.operators.revisions_sql import LATEST_REVISIONS_SQL
from carehouse.operators.star_sql import in_year
from carehouse.schemas import ADMISSION_MEASURES, VISIT_MEASURES


def _pct(sc: str, st: str, as_written: bool) -> str:
    if as_written:
        return f"CASE WHEN {st} <> 0 THEN (CAST({sc} AS BIGINT) // CAST({st} AS BIGINT)) * 100 END"
    return f"CASE WHEN {st} <> 0 THEN 100.0::DOUBLE * CAST({sc} AS DOUBLE) / CAST({st} AS DOUBLE) END"


def _ratio(a: str, b: str, as_written: bool) -> str:
    if as_written:
        return f"CASE WHEN {b} <> 0 THEN CAST({a} AS BIGINT) // CAST({b} AS BIGINT) END"
    return f"CASE WHEN {b} <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


YEAR = "CAST(year(f.date_de_passage) AS INTEGER)"
MONTH = "CAST(month(f.date_de_passage) AS INTEGER)"
VISIT_JOIN = "FROM urgence_covid f JOIN passage p ON p.id_passage = f.id_passage"


def monthly_regional_share(as_written: bool = False) -> str:
    return f"""
SELECT month, year, nom_region, {_pct('sc', 'st', as_written)} AS pourcentage_passage_corona
FROM (
  SELECT {MONTH} AS month, {YEAR} AS year, d.nom_region,
         sum(p.nombre_passage_corona) AS sc, sum(p.nombre_passage_total) AS st
  {VISIT_JOIN} JOIN departement d ON d.num_departement = f.num_departement
  GROUP BY 1, 2, 3
) s"""


def age_band_share(year: int = 2022, as_written: bool = False) -> str:
    return f"""
SELECT year, tranche_age, {_pct('sc', 'st', as_written)} AS pourcentage_passage_corona
FROM (
  SELECT {YEAR} AS year, a.tranche_age,
         sum(p.nombre_passage_corona) AS sc, sum(p.nombre_passage_total) AS st
  {VISIT_JOIN} JOIN age a ON a.id_age = f.id_age
  WHERE {in_year('f.date_de_passage', year)}
  GROUP BY 1, 2
) s"""


def senior_share(year: int = 2023, as_written: bool = False) -> str:
    if as_written:
        cond = (
            f"({in_year('f.date_de_passage', year)} AND a.tranche_age = '65-74 ans') "
            "OR a.tranche_age = '75 ans et plus'"
        )
    else:
        cond = f"{in_year('f.date_de_passage', year)} AND a.tranche_age IN ('65-74 ans', '75 ans et plus')"
    return f"""
SELECT year, {_pct('sc', 'st', as_written)} AS pourcentage_passage_corona
FROM (
  SELECT {YEAR} AS year, sum(p.nombre_passage_corona) AS sc, sum(p.nombre_passage_total) AS st
  {VISIT_JOIN} JOIN age a ON a.id_age = f.id_age
  WHERE {cond}
  GROUP BY 1
) s"""


def share_by_sex(suffix: str, as_written: bool = False) -> str:
    return f"""
SELECT year, num_departement, nom_departement,
       {_pct('sc', 'st', as_written)} AS pourcentage_passage_corona_{suffix}
FROM (
  SELECT {YEAR} AS year, f.num_departement, d.nom_departement,
         sum(p.nombre_passage_corona_{suffix}) AS sc, sum(p.nombre_passage_total_{suffix}) AS st
  {VISIT_JOIN} JOIN departement d ON d.num_departement = f.num_departement
  GROUP BY 1, 2, 3
) s"""


def admission_ratio(as_written: bool = False) -> str:
    return f"""
SELECT date_de_passage, nom_region, {_ratio('sh', 'sf', as_written)} AS rapport_hospitalisations_h_f
FROM (
  SELECT f.date_de_passage, d.nom_region,
         sum(h.nombre_hospitalisation_corona_h) AS sh, sum(h.nombre_hospitalisation_corona_f) AS sf
  FROM urgence_covid f
  JOIN hospitalisation h ON h.id_hospitalisation = f.id_hospitalisation
  JOIN departement d ON d.num_departement = f.num_departement
  GROUP BY 1, 2
) s"""


MONTHLY_REGIONAL_SHARE_SQL = monthly_regional_share()
MONTHLY_REGIONAL_SHARE_AS_WRITTEN_SQL = monthly_regional_share(True)
AGE_BAND_SHARE_SQL = age_band_share()
AGE_BAND_SHARE_AS_WRITTEN_SQL = age_band_share(as_written=True)
SENIOR_SHARE_SQL = senior_share()
SENIOR_SHARE_AS_WRITTEN_SQL = senior_share(as_written=True)
WOMEN_SHARE_SQL = share_by_sex("f")
WOMEN_SHARE_AS_WRITTEN_SQL = share_by_sex("f", True)
MEN_SHARE_SQL = share_by_sex("h")
MEN_SHARE_AS_WRITTEN_SQL = share_by_sex("h", True)
ADMISSION_RATIO_SQL = admission_ratio()
ADMISSION_RATIO_AS_WRITTEN_SQL = admission_ratio(True)


def _stacked(as_written: bool) -> str:
    def key(cols: list[str]) -> str:
        return " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)

    parts = [
        ("suspected_share_by_month_region", monthly_regional_share(as_written), ["month", "year", "nom_region"], "pourcentage_passage_corona"),
        ("suspected_share_by_age_band", age_band_share(as_written=as_written), ["year", "tranche_age"], "pourcentage_passage_corona"),
        ("suspected_share_seniors", senior_share(as_written=as_written), ["year"], "pourcentage_passage_corona"),
        ("suspected_share_women", share_by_sex("f", as_written), ["year", "num_departement", "nom_departement"], "pourcentage_passage_corona_f"),
        ("suspected_share_men", share_by_sex("h", as_written), ["year", "num_departement", "nom_departement"], "pourcentage_passage_corona_h"),
        ("admission_sex_ratio", admission_ratio(as_written), ["date_de_passage", "nom_region"], "rapport_hospitalisations_h_f"),
    ]
    kind = "BIGINT" if as_written else "DOUBLE"
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, {key(cols)} AS group_key, CAST({value} AS {kind}) AS value FROM ({sql}) r{i}"
        for i, (name, sql, cols, value) in enumerate(parts)
    )


STACKED_REPORTS_SQL = _stacked(False)
STACKED_REPORTS_AS_WRITTEN_SQL = _stacked(True)

# The monthly regional share computed from accepted feed lines instead of the warehouse.
MONTHLY_REGIONAL_SHARE_FROM_FEED_SQL = f"""
WITH lines AS ({ACCEPTED_CLEAN_LINES}),
deps AS (
  SELECT num_departement, nom_region FROM departement
  UNION ALL
  SELECT c.num_departement, c.nom_region FROM ({CLEAN_DEPARTMENTS}) c
  WHERE c.num_departement NOT IN (SELECT num_departement FROM departement)
)
SELECT month, year, nom_region,
       CASE WHEN st <> 0 THEN 100.0::DOUBLE * CAST(sc AS DOUBLE) / CAST(st AS DOUBLE) END AS pourcentage_passage_corona
FROM (
  SELECT CAST(month(l.date_de_passage) AS INTEGER) AS month, CAST(year(l.date_de_passage) AS INTEGER) AS year,
         d.nom_region, sum(l.nbre_pass_corona) AS sc, sum(l.nbre_pass_tot) AS st
  FROM lines l JOIN deps d ON d.num_departement = l.dep
  GROUP BY 1, 2, 3
) s
"""

WEEKLY_REGIONAL_SHARE_SQL = f"""
SELECT iso_year, iso_week, nom_region, {_pct('sc', 'st', False)} AS pourcentage_passage_corona
FROM (
  SELECT CAST(isoyear(f.date_de_passage) AS INTEGER) AS iso_year, CAST(week(f.date_de_passage) AS INTEGER) AS iso_week,
         d.nom_region, sum(p.nombre_passage_corona) AS sc, sum(p.nombre_passage_total) AS st
  {VISIT_JOIN} JOIN departement d ON d.num_departement = f.num_departement
  GROUP BY 1, 2, 3
) s"""

# The suite over the current revision of each key, in place of the stored facts and measures.
_current = re.sub(r"\b(urgence_covid|passage|hospitalisation|departement) ([fphd])\b", r"current_\1 \2", STACKED_REPORTS_SQL)
_counts = ", ".join(f"{src} AS {dst}" for src, dst in {**VISIT_MEASURES, **ADMISSION_MEASURES}.items())
CURRENT_STATE_REPORTS_SQL = f"""
WITH state AS ({LATEST_REVISIONS_SQL}),
numbered AS (SELECT *, row_number() OVER () AS id FROM state),
rows AS (
  SELECT id AS id_passage, id AS id_hospitalisation, date_de_passage, dep AS num_departement,
         sursaud_cl_age_corona AS id_age, {_counts}
  FROM numbered
),
current_urgence_covid AS (SELECT id_passage, id_hospitalisation, date_de_passage, num_departement, id_age FROM rows),
current_passage AS (SELECT id_passage, {', '.join(VISIT_MEASURES.values())} FROM rows),
current_hospitalisation AS (SELECT id_hospitalisation, {', '.join(ADMISSION_MEASURES.values())} FROM rows),
current_departement AS (
  SELECT num_departement, nom_departement, nom_region FROM departement
  UNION ALL
  SELECT c.* FROM ({CLEAN_DEPARTMENTS}) c WHERE c.num_departement NOT IN (SELECT num_departement FROM departement)
)
{_current}
"""

# The suite over the stored tables with the feed's accepted lines appended.
_appended = re.sub(r"\b(urgence_covid|passage|hospitalisation|departement|age) ([a-z])\b", r"all_\1 \2", STACKED_REPORTS_SQL)
REPORTS_AFTER_APPEND_SQL = f"""
WITH keyed AS MATERIALIZED ({KEYED_LINES_SQL}),
all_urgence_covid AS (
  SELECT id_passage, id_hospitalisation, date_de_passage, num_departement, id_age FROM urgence_covid
  UNION ALL SELECT id, id, date_de_passage, dep, sursaud_cl_age_corona FROM keyed
),
all_passage AS (
  SELECT id_passage, {', '.join(VISIT_MEASURES.values())} FROM passage UNION ALL SELECT id, {', '.join(VISIT_MEASURES)} FROM keyed
),
all_hospitalisation AS (
  SELECT id_hospitalisation, {', '.join(ADMISSION_MEASURES.values())} FROM hospitalisation
  UNION ALL SELECT id, {', '.join(ADMISSION_MEASURES)} FROM keyed
),
all_departement AS ({DEPARTMENTS_AFTER_LOAD_SQL}),
all_age AS ({AGE_AFTER_SEED_SQL})
{_appended}
"""
