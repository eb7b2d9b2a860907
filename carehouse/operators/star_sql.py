"""Reference SQL for star-schema filters, joins and per-row ratios, over the stored tables."""

FACT = (
    "f.id_urgence_covid, f.date_de_passage, f.id_hospitalisation, f.id_passage, "
    "f.id_age, f.num_departement, f.year"
)
VISITS = (
    "p.nombre_passage_corona, p.nombre_passage_total, p.nombre_passage_corona_h, "
    "p.nombre_passage_corona_f, p.nombre_passage_total_h, p.nombre_passage_total_f"
)
ADMISSIONS = (
    "h.nombre_hospitalisation_corona, h.nombre_hospitalisation_corona_h, "
    "h.nombre_hospitalisation_corona_f"
)


def in_year(c: str, year: int) -> str:
    return f"({c} >= DATE '{year}-01-01' AND {c} < DATE '{year + 1}-01-01')"


FACTS_OF_2022_SQL = f"SELECT {FACT} FROM urgence_covid f WHERE {in_year('f.date_de_passage', 2022)}"

SENIOR_FACTS_OF_2023_SQL = f"""
SELECT {FACT}, a.tranche_age
FROM urgence_covid f JOIN age a ON a.id_age = f.id_age
WHERE {in_year('f.date_de_passage', 2023)} AND a.tranche_age IN ('65-74 ans', '75 ans et plus')
"""

SENIOR_FACTS_AS_WRITTEN_SQL = f"""
SELECT {FACT}, a.tranche_age
FROM urgence_covid f JOIN age a ON a.id_age = f.id_age
WHERE ({in_year('f.date_de_passage', 2023)} AND a.tranche_age = '65-74 ans') OR a.tranche_age = '75 ans et plus'
"""

FACTS_WITH_VISITS_SQL = f"SELECT {FACT}, {VISITS} FROM urgence_covid f JOIN passage p ON p.id_passage = f.id_passage"

FACTS_WITH_ADMISSIONS_SQL = f"""
SELECT {FACT}, {ADMISSIONS}
FROM urgence_covid f JOIN hospitalisation h ON h.id_hospitalisation = f.id_hospitalisation
"""

FACTS_WITH_DEPARTMENTS_SQL = f"""
SELECT {FACT}, d.nom_departement, d.nom_region
FROM urgence_covid f JOIN departement d ON d.num_departement = f.num_departement
"""

FACTS_WITH_AGE_BANDS_SQL = f"SELECT {FACT}, a.tranche_age FROM urgence_covid f JOIN age a ON a.id_age = f.id_age"

WIDE_STAR_SQL = f"""
SELECT f.id_urgence_covid, f.date_de_passage, CAST(year(f.date_de_passage) AS INTEGER) AS year,
       f.num_departement, d.nom_departement, d.nom_region, f.id_age, a.tranche_age,
       {VISITS}, {ADMISSIONS}
FROM urgence_covid f
JOIN passage p ON p.id_passage = f.id_passage
JOIN hospitalisation h ON h.id_hospitalisation = f.id_hospitalisation
JOIN departement d ON d.num_departement = f.num_departement
JOIN age a ON a.id_age = f.id_age
"""

CALENDAR_PARTS_SQL = """
SELECT id_urgence_covid, date_de_passage,
       CAST(year(date_de_passage) AS INTEGER) AS year, CAST(month(date_de_passage) AS INTEGER) AS month
FROM urgence_covid
"""

VISITS_BY_YEAR_AND_AGE_SQL = """
SELECT CAST(year(f.date_de_passage) AS INTEGER) AS year, f.id_age,
       CAST(sum(p.nombre_passage_corona) AS BIGINT) AS sum_corona,
       CAST(sum(p.nombre_passage_total) AS BIGINT) AS sum_total
FROM urgence_covid f JOIN passage p ON p.id_passage = f.id_passage
GROUP BY 1, 2
"""

ADMISSION_RATIO_PER_ROW_SQL = """
SELECT id_hospitalisation,
       CASE WHEN nombre_hospitalisation_corona_f <> 0
            THEN CAST(nombre_hospitalisation_corona_h AS DOUBLE) / CAST(nombre_hospitalisation_corona_f AS DOUBLE)
       END AS ratio
FROM hospitalisation
"""

ADMISSION_RATIO_PER_ROW_AS_WRITTEN_SQL = """
SELECT id_hospitalisation,
       CASE WHEN nombre_hospitalisation_corona_f <> 0
            THEN CAST(nombre_hospitalisation_corona_h AS BIGINT) // CAST(nombre_hospitalisation_corona_f AS BIGINT)
       END AS ratio
FROM hospitalisation
"""

VISIT_PERCENTAGE_PER_ROW_SQL = """
SELECT id_passage,
       CASE WHEN nombre_passage_total <> 0
            THEN 100.0::DOUBLE * CAST(nombre_passage_corona AS DOUBLE) / CAST(nombre_passage_total AS DOUBLE)
       END AS pct
FROM passage
"""

VISIT_PERCENTAGE_PER_ROW_AS_WRITTEN_SQL = """
SELECT id_passage,
       CASE WHEN nombre_passage_total <> 0
            THEN (CAST(nombre_passage_corona AS BIGINT) // CAST(nombre_passage_total AS BIGINT)) * 100
       END AS pct
FROM passage
"""
