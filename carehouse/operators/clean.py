"""Cleaning steps that turn raw feed lines and the department lookup into typed rows.

Every step is a narrow projection (no shuffle), built from Spark expressions, and
keeps every input row: repeated lines are never merged here. A value that fails its
rule becomes null in its own column; the row stays, so the load checks can see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.parsing import (
    DATE_LAYOUTS,
    fill_missing,
    pad_code,
    parse_date,
    parse_int32,
    too_long,
)
from carehouse.schemas import (
    ACT_COLUMNS,
    DEPARTMENT_RENAMES,
    FEED_COLUMNS,
    FEED_KEY_COLUMNS,
    KEPT_COUNT_COLUMNS,
    LINE_ID_COLUMNS,
)


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Fail naming every absent column (Spark's drop and rename ignore absent names)."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"missing feed columns: {', '.join(missing)}")


def drop_act_columns(raw: DataFrame) -> DataFrame:
    """Remove the six on-call-doctor act columns, keeping the twelve the warehouse uses.

    Output: the three keys, the nine kept counts, then delivery_id and line_no, as text.
    """
    require_columns(raw, FEED_COLUMNS)
    kept = [c for c in raw.columns if c not in ACT_COLUMNS]
    extra = [c for c in kept if c not in FEED_KEY_COLUMNS + KEPT_COUNT_COLUMNS]
    return raw.select(*FEED_KEY_COLUMNS, *KEPT_COUNT_COLUMNS, *extra)


def fill_missing_counts(raw: DataFrame) -> DataFrame:
    """Set null or missing-token counts to '0'; other text (bad, negative, spaced) is kept.

    Output: delivery_id, line_no and the nine kept counts, as text.
    """
    return raw.select(*LINE_ID_COLUMNS, *[fill_missing(c).alias(c) for c in KEPT_COUNT_COLUMNS])


def cast_counts(raw: DataFrame) -> DataFrame:
    """Filled counts as 32-bit integers; text that is not an integer becomes null, never 0.

    Output: delivery_id, line_no and the nine kept counts as int.
    """
    return raw.select(
        *LINE_ID_COLUMNS, *[parse_int32(fill_missing(c)).alias(c) for c in KEPT_COUNT_COLUMNS]
    )


def parse_visit_date(raw: DataFrame, layouts=DATE_LAYOUTS) -> DataFrame:
    """The visit date parsed ISO first, then day-first: delivery_id, line_no, date_text, date_de_passage."""
    return raw.select(
        *LINE_ID_COLUMNS,
        F.col("date_de_passage").alias("date_text"),
        parse_date("date_de_passage", layouts).alias("date_de_passage"),
    )


def conform_keys(raw: DataFrame) -> DataFrame:
    """Department codes as comparable text (one character padded), age codes as integers.

    Output: delivery_id, line_no, dep, sursaud_cl_age_corona.
    """
    return raw.select(
        *LINE_ID_COLUMNS,
        pad_code("dep").alias("dep"),
        parse_int32("sursaud_cl_age_corona").alias("sursaud_cl_age_corona"),
    )


def clean_columns(layouts=DATE_LAYOUTS) -> list:
    """The clean-feed projection as a list of expressions over raw feed columns."""
    return [
        *[F.col(c) for c in LINE_ID_COLUMNS],
        pad_code("dep").alias("dep"),
        parse_date("date_de_passage", layouts).alias("date_de_passage"),
        parse_int32("sursaud_cl_age_corona").alias("sursaud_cl_age_corona"),
        *[parse_int32(fill_missing(c)).alias(c) for c in KEPT_COUNT_COLUMNS],
    ]


def clean_feed(raw: DataFrame, layouts=DATE_LAYOUTS) -> DataFrame:
    """Raw feed lines as typed twelve-column rows ready to load, plus delivery_id, line_no.

    dep padded, date parsed, age code and the nine counts as integers (missing counts
    are 0, bad text is null). The act columns are dropped. One row per input row.
    """
    require_columns(raw, FEED_COLUMNS + LINE_ID_COLUMNS)
    return raw.select(*clean_columns(layouts))


def rename_department_columns(raw: DataFrame) -> DataFrame:
    """The department lookup under warehouse names: pos, num_departement, nom_departement, nom_region."""
    require_columns(raw, ["pos", *DEPARTMENT_RENAMES])
    return raw.withColumnsRenamed(DEPARTMENT_RENAMES).select(
        "pos", *DEPARTMENT_RENAMES.values()
    )


def _department_candidates(raw: DataFrame) -> DataFrame:
    """First row per padded code (smallest pos), with the reason it cannot load, if any."""
    renamed = rename_department_columns(raw).withColumn("code", pad_code("num_departement"))
    first = (
        renamed.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.min_by(F.struct("pos", "nom_departement", "nom_region"), "pos").alias("w"))
        .select(
            F.col("w.pos").alias("pos"),
            F.col("code").alias("num_departement"),
            F.col("w.nom_departement").alias("nom_departement"),
            F.col("w.nom_region").alias("nom_region"),
        )
    )
    reason = (
        F.when(F.col("nom_departement").isNull(), F.lit("null nom_departement"))
        .when(F.col("nom_region").isNull(), F.lit("null nom_region"))
        .when(too_long("num_departement"), F.lit("num_departement over 255 characters"))
        .when(too_long("nom_departement"), F.lit("nom_departement over 255 characters"))
        .when(too_long("nom_region"), F.lit("nom_region over 255 characters"))
    )
    return first.withColumn("reason", reason)


def clean_departments(raw: DataFrame) -> DataFrame:
    """Valid warehouse department rows, one per padded code, first source position winning.

    The winner for a code is kept only when code, name and region are present and fit
    255 characters; names are not trimmed or normalised.
    Output: num_departement, nom_departement, nom_region.
    """
    return (
        _department_candidates(raw)
        .where(F.col("reason").isNull())
        .select("num_departement", "nom_departement", "nom_region")
    )


def rejected_departments(raw: DataFrame) -> DataFrame:
    """Lookup rows left out by ``clean_departments`` and why: pos, num_dep, reason.

    A row loses to an earlier position with the same padded code, has no usable code,
    or wins its code but holds a null or over-long field.
    """
    renamed = rename_department_columns(raw).withColumn("code", pad_code("num_departement"))
    candidates = _department_candidates(raw).select(
        F.col("pos").alias("winner_pos"), F.col("num_departement").alias("code"), "reason"
    )
    joined = renamed.join(candidates, "code", "left")
    why = (
        F.when(F.col("code").isNull(), F.lit("null num_departement"))
        .when(F.col("pos") != F.col("winner_pos"), F.lit("code already given at an earlier position"))
        .otherwise(F.col("reason"))
    )
    return (
        joined.select(
            "pos", F.col("num_departement").alias("num_dep"), why.alias("reason")
        ).where(F.col("reason").isNotNull())
    )

