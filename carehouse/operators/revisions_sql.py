"""Reference SQL for the current-state table of feed revisions."""

from carehouse.functions.reference_sql import ACCEPTED_CLEAN_LINES
from carehouse.schemas import KEPT_COUNT_COLUMNS

LATEST_REVISIONS_SQL = f"""
WITH lines AS ({ACCEPTED_CLEAN_LINES}),
ranked AS (
  SELECT l.*, row_number() OVER (
           PARTITION BY l.dep, l.date_de_passage, l.sursaud_cl_age_corona
           ORDER BY d.published_at DESC, l.delivery_id DESC, l.line_no DESC) AS rn
  FROM lines l JOIN deliveries d ON d.delivery_id = l.delivery_id
)
SELECT dep, date_de_passage, sursaud_cl_age_corona, {', '.join(KEPT_COUNT_COLUMNS)}, delivery_id, line_no
FROM ranked WHERE rn = 1
"""

REVISION_HISTORY_SQL = f"""
WITH lines AS ({ACCEPTED_CLEAN_LINES}),
said AS (
  SELECT l.*, d.published_at FROM lines l JOIN deliveries d ON d.delivery_id = l.delivery_id
  QUALIFY row_number() OVER (PARTITION BY l.dep, l.date_de_passage, l.sursaud_cl_age_corona, l.delivery_id
                             ORDER BY l.line_no DESC) = 1
),
compared AS (
  SELECT *, struct_pack({', '.join(f'{c} := {c}' for c in KEPT_COUNT_COLUMNS)}) AS counts,
         lag(counts) OVER w AS counts_before
  FROM said
  WINDOW w AS (PARTITION BY dep, date_de_passage, sursaud_cl_age_corona ORDER BY published_at, delivery_id)
)
SELECT dep, date_de_passage, sursaud_cl_age_corona, {', '.join(KEPT_COUNT_COLUMNS)}, delivery_id,
       published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY dep, date_de_passage, sursaud_cl_age_corona
                                ORDER BY published_at, delivery_id) AS valid_to
FROM compared WHERE counts IS DISTINCT FROM counts_before
"""
