"""Reference SQL for the source scans, over views named like the landed tables."""

from carehouse.functions.reference_sql import header_missing, header_ok
from carehouse.schemas import FEED_COLUMNS

# Feed lines of deliveries whose header names every feed column, all text as stored.
FEED_LINES_SQL = f"""
SELECT {', '.join(FEED_COLUMNS)}, delivery_id, line_no
FROM er_feed
WHERE delivery_id NOT IN (
  SELECT delivery_id FROM deliveries WHERE NOT {header_ok('header_line')}
)
"""

# Deliveries whose header lacks feed columns, with the names it lacks.
INCOMPLETE_HEADERS_SQL = f"""
SELECT delivery_id, file_name, missing_columns
FROM (SELECT delivery_id, file_name, {header_missing('header_line')} AS missing_columns FROM deliveries) d
WHERE len(missing_columns) > 0
"""

AGE_BANDS_AS_STORED_SQL = "SELECT code, label FROM age_codes_src"

DEPARTMENTS_AS_STORED_SQL = "SELECT pos, num_dep, dep_name, region_name FROM departements_src"
