"""Reference SQL for the cleaning steps, over views named like the landed tables."""

from carehouse.functions.reference_sql import (
    CLEAN_DEPARTMENTS,
    clean_select,
    filled_int32,
    int32,
    missing,
    pad,
    visit_date,
)
from carehouse.schemas import FEED_KEY_COLUMNS, KEPT_COUNT_COLUMNS

KEPT_FEED_COLUMNS_SQL = f"""
SELECT {', '.join(FEED_KEY_COLUMNS + KEPT_COUNT_COLUMNS)}, delivery_id, line_no FROM er_feed
"""

FILLED_COUNTS_SQL = (
    "SELECT delivery_id, line_no, "
    + ", ".join(f"CASE WHEN {missing(c)} THEN '0' ELSE {c} END AS {c}" for c in KEPT_COUNT_COLUMNS)
    + " FROM er_feed"
)

INTEGER_COUNTS_SQL = (
    "SELECT delivery_id, line_no, "
    + ", ".join(f"{filled_int32(c)} AS {c}" for c in KEPT_COUNT_COLUMNS)
    + " FROM er_feed"
)

PARSED_VISIT_DATES_SQL = f"""
SELECT delivery_id, line_no, date_de_passage AS date_text, {visit_date('date_de_passage')} AS date_de_passage
FROM er_feed
"""

CONFORMED_KEYS_SQL = f"""
SELECT delivery_id, line_no, {pad('dep')} AS dep, {int32('sursaud_cl_age_corona')} AS sursaud_cl_age_corona
FROM er_feed
"""

CLEAN_FEED_SQL = f"SELECT {clean_select('f')} FROM er_feed f"

RENAMED_DEPARTMENTS_SQL = """
SELECT pos, num_dep AS num_departement, dep_name AS nom_departement, region_name AS nom_region
FROM departements_src
"""

CLEAN_DEPARTMENTS_SQL = CLEAN_DEPARTMENTS
