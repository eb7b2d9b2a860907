"""Integrity checks: the constraints the warehouse design declares, run as Spark jobs.

Parquet tables do not enforce primary keys, NOT NULL or foreign keys, so each rule is
a job returning ``(table_name, rule, column_name, violations)``, one row per checked
column, zeros included. Each check is a partial aggregate or an anti-join; only key
columns are shuffled, never whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.joins import broadcast_if_small, join_large
from carehouse.functions.parsing import is_bad_date, is_bad_int32, is_missing, too_long
from carehouse.schemas import (
    ALL_AGES_CODE,
    BAND_CODES,
    FACT_REFERENCES,
    FEED_KEY_COLUMNS,
    KEPT_COUNT_COLUMNS,
    PRIMARY_KEYS,
    RULE_DOMAIN,
    RULE_FOREIGN_KEY,
    RULE_NOT_NULL,
    RULE_PRIMARY_KEY,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _melt_counts(counts: DataFrame, table: str, rule: str, columns: list[str]) -> DataFrame:
    """One row of counts (one column per checked column) -> one row per column."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")) for c in columns]
    )
    return counts.select(F.inline(pairs)).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "column_name", "violations"
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct non-null keys held by more than one row, plus rows with a null key."""
    frames = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_key.agg(
            (
                F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1))
                + F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
            ).alias(key)
        )
        frames.append(_melt_counts(counts, name, RULE_PRIMARY_KEY, [key]))
    return _union(frames)


def check_not_null(
    er_feed: DataFrame, departements_src: DataFrame, age: DataFrame
) -> DataFrame:
    """Missing values in columns that must be present.

    Feed keys count a missing token as null; empty or blank text is not null.
    """
    feed = er_feed.agg(*[F.count_if(is_missing(c)).alias(c) for c in FEED_KEY_COLUMNS])
    dep_cols = ["num_dep", "dep_name", "region_name"]
    deps = departements_src.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in dep_cols])
    ages = age.agg(F.count_if(F.col("tranche_age").isNull()).alias("tranche_age"))
    return _union(
        [
            _melt_counts(feed, "er_feed", RULE_NOT_NULL, FEED_KEY_COLUMNS),
            _melt_counts(deps, "departements_src", RULE_NOT_NULL, dep_cols),
            _melt_counts(ages, "age", RULE_NOT_NULL, ["tranche_age"]),
        ]
    )


def check_value_domains(er_feed: DataFrame, departements_src: DataFrame) -> DataFrame:
    """Incoming values that do not fit their warehouse type.

    Feed: present dates that are not real dates in an accepted layout; present age
    codes and kept counts that are not 32-bit integers; department codes over 255
    characters. Lookup: codes and names over 255 characters. Negative counts are valid.
    """
    int_cols = ["sursaud_cl_age_corona", *KEPT_COUNT_COLUMNS]
    feed = er_feed.agg(
        F.count_if(is_bad_date("date_de_passage")).alias("date_de_passage"),
        *[F.count_if(is_bad_int32(c)).alias(c) for c in int_cols],
        F.count_if(too_long("dep")).alias("dep"),
    )
    dep_cols = ["num_dep", "dep_name", "region_name"]
    deps = departements_src.agg(*[F.count_if(too_long(c)).alias(c) for c in dep_cols])
    return _union(
        [
            _melt_counts(feed, "er_feed", RULE_DOMAIN, ["date_de_passage", *int_cols, "dep"]),
            _melt_counts(deps, "departements_src", RULE_DOMAIN, dep_cols),
        ]
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null reference matches no parent row, per reference column.

    Measure parents are as large as the facts, so those anti-joins shuffle on the id;
    dimension parents are broadcast after a size check. Nulls pass.
    """
    fact = tables["urgence_covid"]
    frames = []
    for column, (parent, key) in FACT_REFERENCES.items():
        keys = tables[parent].select(F.col(key).alias(column))
        if parent in ("age", "departement"):
            keys = broadcast_if_small(keys.distinct())
        broken = fact.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        counts = broken.agg(F.count(F.lit(1)).alias(column))
        frames.append(_melt_counts(counts, "urgence_covid", RULE_FOREIGN_KEY, [column]))
    return _union(frames)


def check_feed_band_totals(clean: DataFrame) -> DataFrame:
    """Department-days of a delivery whose all-ages row is missing or differs from its bands.

    Input: clean feed rows (``clean_feed``). Output: delivery_id, dep, date_de_passage,
    total_all_ages, total_of_bands, bands_present; only groups where a total is null,
    the totals differ, or fewer than six bands are present.
    """
    age = F.col("sursaud_cl_age_corona")
    rows = clean.where(
        F.col("dep").isNotNull() & F.col("date_de_passage").isNotNull() & age.isNotNull()
    )
    sums = rows.groupBy("delivery_id", "dep", "date_de_passage").agg(
        F.sum(F.when(age == ALL_AGES_CODE, F.col("nbre_pass_tot"))).cast("bigint").alias("total_all_ages"),
        F.sum(F.when(age.isin(*BAND_CODES), F.col("nbre_pass_tot"))).cast("bigint").alias("total_of_bands"),
        F.count_distinct(F.when(age.isin(*BAND_CODES), age)).cast("int").alias("bands_present"),
    )
    # A total with no rows, or only null counts, is null: the check reports it.
    flagged = sums.where(
        F.col("total_all_ages").isNull()
        | F.col("total_of_bands").isNull()
        | (F.col("total_all_ages") != F.col("total_of_bands"))
        | (F.col("bands_present") < len(BAND_CODES))
    )
    return flagged.select(
        "delivery_id", "dep", "date_de_passage", "total_all_ages", "total_of_bands", "bands_present"
    )


def find_orphan_measures(
    passage: DataFrame, hospitalisation: DataFrame, fact: DataFrame
) -> DataFrame:
    """Measure ids no fact references, with how many rows carry each.

    Output: table_name ('passage' or 'hospitalisation'), id, rows.
    """
    frames = []
    for name, table, key in (
        ("passage", passage, "id_passage"),
        ("hospitalisation", hospitalisation, "id_hospitalisation"),
    ):
        ids, referenced = (t.select(F.col(key).alias("id")).where(F.col("id").isNotNull()) for t in (table, fact))
        # Nearly every id is its own group, so only those left over are grouped.
        orphans = join_large(ids, referenced, "id", "left_anti")
        frames.append(
            orphans.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "id", "rows")
        )
    return _union(frames)


def find_resent_files(deliveries: DataFrame) -> DataFrame:
    """Feed files received more than once.

    Output: file_name, deliveries, delivery_ids (ordered by published_at, then id),
    first_published_at, last_published_at.
    """
    grouped = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sort_array(F.collect_list(F.struct("published_at", "delivery_id"))).alias("_arrivals"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )
    return grouped.where(F.col("deliveries") >= 2).select(
        "file_name",
        "deliveries",
        F.transform("_arrivals", lambda a: a["delivery_id"]).alias("delivery_ids"),
        "first_published_at",
        "last_published_at",
    )
