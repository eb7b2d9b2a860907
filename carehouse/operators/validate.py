"""Load rules for feed lines, and the per-delivery accept or reject decision.

A delivery (one received file) loads whole or not at all: one line that breaks a rule,
or a header lacking a column, rejects it. The rules are those the warehouse enforces:
present keys, values that fit their column types, and references that resolve to a
known department and age code.

Scale: line checks are a projection plus two broadcast lookups (departments and age
codes, both counted before broadcasting); the per-delivery decision is a partial
aggregate, so the feed itself is never shuffled. Loads store ``checked_lines`` once and
take decisions, accepted lines and broken rules from there, so the raw text is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.joins import broadcast_if_small
from carehouse.functions.parsing import (
    is_bad_date,
    is_bad_int32,
    is_missing,
    pad_code,
    parse_int32,
    too_long,
)
from carehouse.operators.clean import clean_columns, clean_departments
from carehouse.operators.headers import header_status
from carehouse.schemas import (
    CLEAN_FEED_SCHEMA,
    FEED_KEY_COLUMNS,
    KEPT_COUNT_COLUMNS,
    LINE_ID_COLUMNS,
    RULE_DOMAIN,
    RULE_FOREIGN_KEY,
    RULE_NOT_NULL,
)

_KNOWN_DEP = "_known_dep"
_KNOWN_AGE = "_known_age"


def known_departments(departement: DataFrame, departements_src: DataFrame) -> DataFrame:
    """Codes a feed line may reference: stored departments plus the lookup's new ones."""
    stored = departement.select("num_departement")
    incoming = clean_departments(departements_src).select("num_departement")
    return stored.unionByName(incoming).distinct()


def _with_lookups(raw: DataFrame, known_deps: DataFrame, age: DataFrame) -> DataFrame:
    deps = broadcast_if_small(
        known_deps.select(F.col("num_departement").alias(_KNOWN_DEP)).distinct()
    )
    ages = broadcast_if_small(age.select(F.col("id_age").alias(_KNOWN_AGE)).distinct())
    lines = raw.withColumn("_dep", pad_code("dep")).withColumn(
        "_age", parse_int32("sursaud_cl_age_corona")
    )
    return lines.join(deps, lines["_dep"] == deps[_KNOWN_DEP], "left").join(
        ages, lines["_age"] == ages[_KNOWN_AGE], "left"
    )


def _rule_checks() -> list[tuple[str, str, Column]]:
    """(rule, raw column, broken) for every load rule, over a line with lookups joined."""
    checks = [
        (RULE_NOT_NULL, "dep", is_missing("dep")),
        (RULE_NOT_NULL, "date_de_passage", is_missing("date_de_passage")),
        (RULE_NOT_NULL, "sursaud_cl_age_corona", is_missing("sursaud_cl_age_corona")),
        (RULE_DOMAIN, "dep", too_long("dep")),
        (RULE_DOMAIN, "date_de_passage", is_bad_date("date_de_passage")),
        (RULE_DOMAIN, "sursaud_cl_age_corona", is_bad_int32("sursaud_cl_age_corona")),
    ]
    checks += [(RULE_DOMAIN, c, is_bad_int32(c)) for c in KEPT_COUNT_COLUMNS]
    checks += [
        (RULE_FOREIGN_KEY, "dep", F.col("_dep").isNotNull() & F.col(_KNOWN_DEP).isNull()),
        (
            RULE_FOREIGN_KEY,
            "sursaud_cl_age_corona",
            F.col("_age").isNotNull() & F.col(_KNOWN_AGE).isNull(),
        ),
    ]
    return checks


def line_is_bad(checks: list[tuple[str, str, Column]] | None = None) -> Column:
    conds = [F.coalesce(c, F.lit(False)) for _, _, c in checks or _rule_checks()]
    return reduce(lambda a, b: a | b, conds)


def line_violations(raw: DataFrame, known_deps: DataFrame, age: DataFrame) -> DataFrame:
    """Every (line, rule, column) a raw feed line breaks.

    Output: delivery_id, line_no, rule, column_name, raw_value (null for not_null).
    Identical repeated lines give identical rows; callers deduplicate as they need.
    """
    # The cheap boolean test runs first; only the rare bad lines build the rule list.
    lines = _with_lookups(raw, known_deps, age).where(line_is_bad())
    found = F.array(
        *[
            F.when(
                F.coalesce(cond, F.lit(False)),
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"),
                    (F.lit(None).cast("string") if rule == RULE_NOT_NULL else F.col(column)).alias(
                        "raw_value"
                    ),
                ),
            )
            for rule, column, cond in _rule_checks()
        ]
    )
    return (
        lines.select(*LINE_ID_COLUMNS, F.filter(found, lambda v: v.isNotNull()).alias("v"))
        .where(F.size("v") > 0)
        .select(*LINE_ID_COLUMNS, F.explode("v").alias("v"))
        .select(*LINE_ID_COLUMNS, "v.rule", "v.column_name", "v.raw_value")
    )


def quarantine_lines(raw: DataFrame, known_deps: DataFrame, age: DataFrame) -> DataFrame:
    """One row per distinct (delivery_id, line_no, rule, column_name) a line breaks.

    Repeated copies of a line collapse to one row. Only violating rows are shuffled.
    """
    return line_violations(raw, known_deps, age).dropDuplicates(
        ["delivery_id", "line_no", "rule", "column_name"]
    )


def checked_lines(raw: DataFrame, known_deps: DataFrame, age: DataFrame) -> DataFrame:
    """Every line in clean-feed columns, with its raw values as ``broken`` if it breaks a load rule.

    Cleaning gives null exactly where a value is missing or does not fit its type (a missing
    count is 0), so a line is good if no column is null, its keys are known and its code fits.
    """
    texts = [*FEED_KEY_COLUMNS, *KEPT_COUNT_COLUMNS]
    lines = raw.select(*clean_columns(), *[F.col(c).alias(f"_raw_{c}") for c in texts])
    deps = known_deps.select(F.col("num_departement").alias(_KNOWN_DEP)).distinct()
    ages = age.select(F.col("id_age").alias(_KNOWN_AGE)).distinct()
    lines = lines.join(broadcast_if_small(deps), F.col("dep") == F.col(_KNOWN_DEP), "left")
    lines = lines.join(broadcast_if_small(ages), F.col("sursaud_cl_age_corona") == F.col(_KNOWN_AGE), "left")
    needed = [_KNOWN_DEP, _KNOWN_AGE, "date_de_passage", *KEPT_COUNT_COLUMNS]
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in needed], too_long("dep"))
    values = F.struct(*[F.col(f"_raw_{c}").alias(c) for c in texts])
    return lines.select(*CLEAN_FEED_SCHEMA.fieldNames(), F.when(bad, values).alias("broken"))


def broken_lines(checked: DataFrame) -> DataFrame:
    """The lines of ``checked_lines`` that break a rule, as they came."""
    return checked.where("broken is not null").select(*LINE_ID_COLUMNS, "broken.*")


def delivery_decisions(
    raw: DataFrame, deliveries: DataFrame, known_deps: DataFrame, age: DataFrame
) -> DataFrame:
    """Per delivery: delivery_id, lines, bad_lines, header_ok, accepted.

    lines counts repeated lines each time; a delivery with no lines has 0 and 0.
    accepted = header_ok and bad_lines = 0. One row per ``deliveries`` row.
    """
    flagged = _with_lookups(raw, known_deps, age).select(
        "delivery_id", line_is_bad().alias("bad")
    )
    return _decided(flagged, deliveries)


def checked_decisions(checked: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``delivery_decisions`` from stored ``checked_lines``."""
    return _decided(checked.select("delivery_id", F.col("broken").isNotNull().alias("bad")), deliveries)


def _decided(flagged: DataFrame, deliveries: DataFrame) -> DataFrame:
    counts = flagged.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines")
    )
    return (
        header_status(deliveries)
        .join(counts, "delivery_id", "left")
        .select(
            "delivery_id",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
            "header_ok",
            (F.col("header_ok") & (F.coalesce("bad_lines", F.lit(0)) == 0)).alias("accepted"),
        )
    )


def accepted_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Lines (raw or clean) of accepted deliveries, repeats kept.

    The accepted-delivery list is one row per delivered file; it is broadcast when
    counted small and shuffle-joined otherwise.
    """
    accepted = decisions.where("accepted").select("delivery_id")
    return lines.join(broadcast_if_small(accepted), "delivery_id", "left_semi")
