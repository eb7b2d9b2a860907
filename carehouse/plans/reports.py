"""The six surveillance reports: shares of suspected cases and an admission sex ratio.

Each report is a ratio of sums, never an average of row ratios; none sorts, rounds or
fills empty groups. ``as_written=True`` reproduces the original SQL: integer division
(the quotient truncated before scaling) and, for the senior share, the ``a AND b OR c``
filter that keeps the oldest band in every year.

Reports take *visit rows* (facts joined to ``passage``) or *admission rows* (facts
joined to ``hospitalisation``) with columns date_de_passage, num_departement, id_age
and the counts. Raw joined rows and the pre-summed cubes of
``carehouse.operators.aggregate`` give the same result, so a suite of reports can join
once and roll every report up from the cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.joins import join_lookup
from carehouse.functions.ratios import safe_percentage, safe_ratio
from carehouse.operators.aggregate import admission_rows, visit_rows
from carehouse.operators.star import in_year
from carehouse.schemas import SENIOR_BANDS

DEFAULT_AGE_BAND_YEAR = 2022
DEFAULT_SENIOR_YEAR = 2023


def _share(rows: DataFrame, keys: list, numerator: str, denominator: str, out: str, as_written: bool):
    sums = rows.groupBy(*keys).agg(
        F.sum(numerator).cast("bigint").alias("_sc"), F.sum(denominator).cast("bigint").alias("_st")
    )
    key_cols = [n for n in sums.columns if n not in ("_sc", "_st")]
    return sums.select(*key_cols, safe_percentage("_sc", "_st", as_written).alias(out))


def suspected_share_by_month_region(
    visits: DataFrame, departement: DataFrame, as_written: bool = False
) -> DataFrame:
    """Suspected visits as a % of all visits per (month, year, nom_region); all age codes count."""
    rows = join_lookup(visits, departement.select("num_departement", "nom_region"), "num_departement")
    keys = [
        F.month("date_de_passage").alias("month"),
        F.year("date_de_passage").alias("year"),
        "nom_region",
    ]
    return _share(
        rows, keys, "nombre_passage_corona", "nombre_passage_total", "pourcentage_passage_corona", as_written
    )


def suspected_share_by_week_region(visits: DataFrame, departement: DataFrame) -> DataFrame:
    """Suspected visits as a % of all visits per (iso_year, iso_week, nom_region).

    A week starts on Monday and belongs to the year of its Thursday, so the days of a week
    across New Year share one row.
    """
    rows = join_lookup(visits, departement.select("num_departement", "nom_region"), "num_departement")
    keys = [
        F.date_part(F.lit("YEAROFWEEK"), "date_de_passage").cast("int").alias("iso_year"),
        F.weekofyear("date_de_passage").alias("iso_week"),
        "nom_region",
    ]
    return _share(rows, keys, "nombre_passage_corona", "nombre_passage_total", "pourcentage_passage_corona", False)


def suspected_share_by_age_band(
    visits: DataFrame, age: DataFrame, year: int = DEFAULT_AGE_BAND_YEAR, as_written: bool = False
) -> DataFrame:
    """Suspected visits as a % of all visits per (year, tranche_age) in one year."""
    rows = join_lookup(
        visits.where(in_year("date_de_passage", year)), age.select("id_age", "tranche_age"), "id_age"
    )
    keys = [F.year("date_de_passage").alias("year"), "tranche_age"]
    return _share(
        rows, keys, "nombre_passage_corona", "nombre_passage_total", "pourcentage_passage_corona", as_written
    )


def suspected_share_seniors(
    visits: DataFrame,
    age: DataFrame,
    year: int = DEFAULT_SENIOR_YEAR,
    labels: list[str] = SENIOR_BANDS,
    as_written: bool = False,
) -> DataFrame:
    """Suspected visits as a % of all visits for the senior bands pooled, per year.

    Corrected: one row at most, for ``year``. As written: the last band counts in
    every year, so other years (and a null year) may appear.
    """
    rows = join_lookup(visits, age.select("id_age", "tranche_age"), "id_age")
    label = F.col("tranche_age")
    if as_written:
        cond = (in_year("date_de_passage", year) & (label == labels[0])) | label.isin(*labels[1:])
    else:
        cond = in_year("date_de_passage", year) & label.isin(*labels)
    keys = [F.year("date_de_passage").alias("year")]
    return _share(
        rows.where(cond),
        keys,
        "nombre_passage_corona",
        "nombre_passage_total",
        "pourcentage_passage_corona",
        as_written,
    )


def _share_by_sex(visits: DataFrame, departement: DataFrame, suffix: str, as_written: bool):
    rows = join_lookup(
        visits, departement.select("num_departement", "nom_departement"), "num_departement"
    )
    keys = [F.year("date_de_passage").alias("year"), "num_departement", "nom_departement"]
    return _share(
        rows,
        keys,
        f"nombre_passage_corona_{suffix}",
        f"nombre_passage_total_{suffix}",
        f"pourcentage_passage_corona_{suffix}",
        as_written,
    )


def suspected_share_women(visits: DataFrame, departement: DataFrame, as_written: bool = False) -> DataFrame:
    """Women's suspected visits as a % of women's visits per (year, department)."""
    return _share_by_sex(visits, departement, "f", as_written)


def suspected_share_men(visits: DataFrame, departement: DataFrame, as_written: bool = False) -> DataFrame:
    """Men's suspected visits as a % of men's visits per (year, department)."""
    return _share_by_sex(visits, departement, "h", as_written)


def admission_sex_ratio(
    admissions: DataFrame, departement: DataFrame, as_written: bool = False
) -> DataFrame:
    """Men's over women's admissions among suspected visits per (date, region), not scaled."""
    rows = join_lookup(
        admissions, departement.select("num_departement", "nom_region"), "num_departement"
    )
    sums = rows.groupBy("date_de_passage", "nom_region").agg(
        F.sum("nombre_hospitalisation_corona_h").cast("bigint").alias("_h"),
        F.sum("nombre_hospitalisation_corona_f").cast("bigint").alias("_f"),
    )
    return sums.select(
        "date_de_passage",
        "nom_region",
        safe_ratio("_h", "_f", as_written).alias("rapport_hospitalisations_h_f"),
    )


# Report name -> (builder, input kind, dimension) for suites and exports.
REPORTS = {
    "suspected_share_by_month_region": (suspected_share_by_month_region, "visits", "departement"),
    "suspected_share_by_age_band": (suspected_share_by_age_band, "visits", "age"),
    "suspected_share_seniors": (suspected_share_seniors, "visits", "age"),
    "suspected_share_women": (suspected_share_women, "visits", "departement"),
    "suspected_share_men": (suspected_share_men, "visits", "departement"),
    "admission_sex_ratio": (admission_sex_ratio, "admissions", "departement"),
}


def run_report(name: str, tables: dict[str, DataFrame], as_written: bool = False) -> DataFrame:
    """One report straight from the stored tables, joining only what it needs."""
    builder, kind, dimension = REPORTS[name]
    fact = tables["urgence_covid"]
    if kind == "visits":
        rows = visit_rows(fact, tables["passage"])
    else:
        rows = admission_rows(fact, tables["hospitalisation"])
    return builder(rows, tables[dimension], as_written=as_written)
