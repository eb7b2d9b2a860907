"""Joins and filters over the stored star schema.

The fact table ``urgence_covid`` holds no measures: each fact points to one row of
``passage`` (visit counts) and one of ``hospitalisation`` (admission counts). Those
two measure tables are as large as the fact table, so fact-to-measure joins are
shuffle joins on the id; the two dimensions (``departement``, ``age``) are small and
broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.joins import join_lookup
from carehouse.schemas import (
    ADMISSION_MEASURES,
    SENIOR_BANDS,
    URGENCE_COVID_SCHEMA,
    VISIT_MEASURES,
)

FACT_COLUMNS = URGENCE_COVID_SCHEMA.fieldNames()
VISIT_COLUMNS = list(VISIT_MEASURES.values())
ADMISSION_COLUMNS = list(ADMISSION_MEASURES.values())


def in_year(date_col: Column | str, year: int) -> Column:
    """date in [year-01-01, next January 1): a range, so it reaches the Parquet scan."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def calendar_parts(fact: DataFrame) -> DataFrame:
    """Each fact's visit year and month: id_urgence_covid, date_de_passage, year, month."""
    return fact.select(
        "id_urgence_covid",
        "date_de_passage",
        F.year("date_de_passage").alias("year"),
        F.month("date_de_passage").alias("month"),
    )


def filter_year(fact: DataFrame, year: int = 2022) -> DataFrame:
    """Facts whose visit date falls in ``year``; null dates are excluded."""
    return fact.where(in_year("date_de_passage", year)).select(*FACT_COLUMNS)


def join_visit_measures(fact: DataFrame, passage: DataFrame) -> DataFrame:
    """Facts with their six visit counts; one row per matching (fact, passage row) pair."""
    measures = passage.select("id_passage", *VISIT_COLUMNS)
    return fact.join(measures, "id_passage").select(*FACT_COLUMNS, *VISIT_COLUMNS)


def join_admission_measures(fact: DataFrame, hospitalisation: DataFrame) -> DataFrame:
    """Facts with their three admission counts; one row per matching pair."""
    measures = hospitalisation.select("id_hospitalisation", *ADMISSION_COLUMNS)
    return fact.join(measures, "id_hospitalisation").select(*FACT_COLUMNS, *ADMISSION_COLUMNS)


def join_departments(fact: DataFrame, departement: DataFrame) -> DataFrame:
    """Facts with department and region names; codes compare exactly."""
    names = departement.select("num_departement", "nom_departement", "nom_region")
    return join_lookup(fact, names, "num_departement").select(
        *FACT_COLUMNS, "nom_departement", "nom_region"
    )


def join_age_bands(fact: DataFrame, age: DataFrame) -> DataFrame:
    """Facts with their age band label; null or unknown codes give no row."""
    labels = age.select("id_age", "tranche_age")
    return join_lookup(fact, labels, "id_age").select(*FACT_COLUMNS, "tranche_age")


def filter_year_and_bands(
    fact: DataFrame,
    age: DataFrame,
    year: int = 2023,
    labels: list[str] = SENIOR_BANDS,
    as_written: bool = False,
) -> DataFrame:
    """Facts of one year in the given age bands, with the band label.

    With ``as_written`` the year applies to the first band only, as the original
    report's ``a AND b OR c`` filter did: the last band is kept in every year,
    null dates included.
    """
    labelled = join_age_bands(fact, age)
    label = F.col("tranche_age")
    if as_written:
        first, rest = labels[0], labels[1:]
        cond = (in_year("date_de_passage", year) & (label == first)) | label.isin(*rest)
    else:
        cond = in_year("date_de_passage", year) & label.isin(*labels)
    return labelled.where(cond)


def star_join_wide(
    fact: DataFrame,
    passage: DataFrame,
    hospitalisation: DataFrame,
    departement: DataFrame,
    age: DataFrame,
) -> DataFrame:
    """Facts with all measures and both dimensions; any unresolved reference drops the fact."""
    wide = join_visit_measures(fact, passage).join(
        hospitalisation.select("id_hospitalisation", *ADMISSION_COLUMNS), "id_hospitalisation"
    )
    return _with_dimensions(wide, departement, age)


def join_bucketed_measures(fact: DataFrame, passage: DataFrame, hospitalisation: DataFrame) -> DataFrame:
    """Facts with all nine counts, without a shuffle if the tables are stored in buckets by measure id.

    Loads give a fact's two measure rows the same id, so both are found in the fact's own
    bucket. Facts whose two ids differ (imported from elsewhere) are joined apart, by shuffle.
    """
    admissions = hospitalisation.select("id_hospitalisation", *ADMISSION_COLUMNS)
    visits = passage.select("id_passage", *VISIT_COLUMNS)
    in_place = fact.where("id_hospitalisation = id_passage")
    in_place = in_place.join(visits, "id_passage").join(admissions.withColumnRenamed("id_hospitalisation", "id_passage"), "id_passage")
    columns = [*FACT_COLUMNS, *VISIT_COLUMNS, *ADMISSION_COLUMNS]
    elsewhere = fact.where("id_hospitalisation <> id_passage")
    if elsewhere.isEmpty():  # reads two columns of the facts
        return in_place.select(*columns)
    elsewhere = elsewhere.join(visits, "id_passage").join(admissions, "id_hospitalisation")
    return in_place.select(*columns).unionByName(elsewhere.select(*columns))


def star_join_bucketed(
    fact: DataFrame,
    passage: DataFrame,
    hospitalisation: DataFrame,
    departement: DataFrame,
    age: DataFrame,
) -> DataFrame:
    """``star_join_wide`` for tables stored in buckets by measure id."""
    return _with_dimensions(join_bucketed_measures(fact, passage, hospitalisation), departement, age)


def _with_dimensions(wide: DataFrame, departement: DataFrame, age: DataFrame) -> DataFrame:
    """Facts and measures with the names of their department, region and age band."""
    wide = join_lookup(
        wide, departement.select("num_departement", "nom_departement", "nom_region"), "num_departement"
    )
    wide = join_lookup(wide, age.select("id_age", "tranche_age"), "id_age")
    return wide.select(
        "id_urgence_covid",
        "date_de_passage",
        F.year("date_de_passage").alias("year"),
        "num_departement",
        "nom_departement",
        "nom_region",
        "id_age",
        "tranche_age",
        *VISIT_COLUMNS,
        *ADMISSION_COLUMNS,
    )
