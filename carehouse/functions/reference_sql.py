"""The feed rules written as plain SQL text, for checking the Spark jobs with another engine.

Each builder returns an SQL fragment (DuckDB dialect) stating the same rule as the
matching Spark expression in ``carehouse.functions.parsing``: missing tokens, 32-bit
integers, accepted date layouts, code padding, header checks, and the load decision
per delivery. Modules build their reference queries from these fragments, over views
named like the tables.
"""

from __future__ import annotations

from carehouse.schemas import (
    FEED_COLUMNS,
    KEPT_COUNT_COLUMNS,
    MAX_TEXT_LENGTH,
    MISSING_TOKENS,
)

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def present(c: str) -> str:
    return f"(NOT {missing(c)})"


def int32(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS INTEGER) END)"


def filled_int32(c: str) -> str:
    return int32(f"(CASE WHEN {missing(c)} THEN '0' ELSE {c} END)")


def visit_date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)"
    )


def pad(c: str) -> str:
    v = f"(CASE WHEN {missing(c)} THEN NULL ELSE {c} END)"
    return f"(CASE WHEN length({v}) = 1 THEN '0' || {v} ELSE {v} END)"


def too_long(c: str) -> str:
    return f"coalesce(length({c}) > {MAX_TEXT_LENGTH}, false)"


def header_names(h: str) -> str:
    return (
        f"string_split(CASE WHEN starts_with({h}, chr(65279)) THEN substr({h}, 2) ELSE {h} END, ';')"
    )


def header_missing(h: str) -> str:
    required = "[" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + "]"
    return f"[x FOR x IN {required} IF NOT list_contains({header_names(h)}, x)]"


def header_ok(h: str) -> str:
    return "(" + " AND ".join(f"list_contains({header_names(h)}, '{c}')" for c in FEED_COLUMNS) + ")"


CLEAN_DEPARTMENTS = f"""
SELECT code AS num_departement, dep_name AS nom_departement, region_name AS nom_region
FROM (
  SELECT {pad('num_dep')} AS code, dep_name, region_name,
         row_number() OVER (PARTITION BY {pad('num_dep')} ORDER BY pos) AS rn
  FROM departements_src
) s
WHERE rn = 1 AND code IS NOT NULL AND dep_name IS NOT NULL AND region_name IS NOT NULL
  AND NOT {too_long('code')} AND NOT {too_long('dep_name')} AND NOT {too_long('region_name')}
"""

KNOWN_DEPARTMENTS = f"""
SELECT num_departement FROM departement
UNION
SELECT num_departement FROM ({CLEAN_DEPARTMENTS}) c
"""


def clean_select(alias: str = "f") -> str:
    """The clean-feed projection over raw feed alias ``alias``."""
    a = alias + "."
    counts = ",\n       ".join(f"{filled_int32(a + c)} AS {c}" for c in KEPT_COUNT_COLUMNS)
    return (
        f"{a}delivery_id, {a}line_no, {pad(a + 'dep')} AS dep,\n"
        f"       {visit_date(a + 'date_de_passage')} AS date_de_passage,\n"
        f"       {int32(a + 'sursaud_cl_age_corona')} AS sursaud_cl_age_corona,\n"
        f"       {counts}"
    )


def rule_checks(alias: str = "l") -> list[tuple[str, str, str]]:
    """(rule, column, broken) over a raw line ``alias`` with ``_dep``/``_age``/``_kd``/``_ka``."""
    a = alias + "."
    checks = [
        ("not_null", "dep", missing(a + "dep")),
        ("not_null", "date_de_passage", missing(a + "date_de_passage")),
        ("not_null", "sursaud_cl_age_corona", missing(a + "sursaud_cl_age_corona")),
        ("domain", "dep", too_long(a + "dep")),
        (
            "domain",
            "date_de_passage",
            f"({present(a + 'date_de_passage')} AND {visit_date(a + 'date_de_passage')} IS NULL)",
        ),
        (
            "domain",
            "sursaud_cl_age_corona",
            f"({present(a + 'sursaud_cl_age_corona')} AND {int32(a + 'sursaud_cl_age_corona')} IS NULL)",
        ),
    ]
    checks += [
        ("domain", c, f"({present(a + c)} AND {int32(a + c)} IS NULL)") for c in KEPT_COUNT_COLUMNS
    ]
    checks += [
        ("foreign_key", "dep", f"({a}_dep IS NOT NULL AND {a}_kd IS NULL)"),
        ("foreign_key", "sursaud_cl_age_corona", f"({a}_age IS NOT NULL AND {a}_ka IS NULL)"),
    ]
    return checks


LINES_WITH_LOOKUPS = f"""
SELECT f.*, k.num_departement AS _kd, a.id_age AS _ka
FROM (SELECT *, {pad('dep')} AS _dep, {int32('sursaud_cl_age_corona')} AS _age FROM er_feed) f
LEFT JOIN ({KNOWN_DEPARTMENTS}) k ON k.num_departement = f._dep
LEFT JOIN (SELECT DISTINCT id_age FROM age) a ON a.id_age = f._age
"""

_ANY_BAD = " OR ".join(cond for _, _, cond in rule_checks("l"))

DELIVERY_DECISIONS = f"""
SELECT d.delivery_id,
       CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(c.bad_lines, 0) AS BIGINT) AS bad_lines,
       {header_ok('d.header_line')} AS header_ok,
       {header_ok('d.header_line')} AND coalesce(c.bad_lines, 0) = 0 AS accepted
FROM deliveries d
LEFT JOIN (
  SELECT l.delivery_id, count(*) AS lines, count_if({_ANY_BAD}) AS bad_lines
  FROM ({LINES_WITH_LOOKUPS}) l
  GROUP BY l.delivery_id
) c ON c.delivery_id = d.delivery_id
"""

ACCEPTED_CLEAN_LINES = f"""
SELECT {clean_select('f')}
FROM er_feed f
WHERE f.delivery_id IN (SELECT delivery_id FROM ({DELIVERY_DECISIONS}) dd WHERE accepted)
"""
