"""Reference SQL for the per-delivery load decision and the quarantine of bad lines."""

from carehouse.functions.reference_sql import DELIVERY_DECISIONS, LINES_WITH_LOOKUPS, rule_checks

DELIVERY_DECISIONS_SQL = DELIVERY_DECISIONS

QUARANTINED_LINES_SQL = f"""
WITH l AS ({LINES_WITH_LOOKUPS})
SELECT DISTINCT delivery_id, line_no, rule, column_name, raw_value FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT l.delivery_id, l.line_no, '{rule}' AS rule, '{column}' AS column_name, "
    f"{'CAST(NULL AS VARCHAR)' if rule == 'not_null' else 'l.' + column} AS raw_value FROM l WHERE {cond}"
    for rule, column, cond in rule_checks("l")
) + "\n) v"
