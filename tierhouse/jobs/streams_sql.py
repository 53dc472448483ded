"""DuckDB SQL for the expected output of each streaming job after it processes the full feed."""

from tierhouse.jobs.increments_sql import SILVER_AFTER_CHANGES
from tierhouse.jobs.shared_sql import (
    FACTS_WITH_KEY_CHECKS,
    FACT_SELECT_LIST,
    IS_LATEST_CHANGE,
    ORDERABLE_CHANGES,
    RAW_ROWS_WITH_FILE,
    expand_template,
)
from tierhouse.plans.subscribers import PLAN_COLUMNS

DELIVERED_ROWS_WITH_FILE = RAW_ROWS_WITH_FILE

DISTINCT_CHANGES = "SELECT DISTINCT * FROM subscriber_changes"

CURRENT_SILVER = f"SELECT * EXCLUDE (change_id) FROM ({SILVER_AFTER_CHANGES})"

DAILY_FINDINGS = """
SELECT coalesce(changed_at, received_at)::DATE AS change_date, count(*) AS changes,
    count(*) - count(customerid) AS null_ids,
    count(*) FILTER (NOT is_delete AND
        (tenure >= 0 AND NOT isnan(monthlycharges) AND NOT isnan(totalcharges)) IS NOT TRUE)
        AS bad_measures,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
    null_ids = 0 AND bad_measures = 0 AS passed
FROM (SELECT DISTINCT * FROM subscriber_changes)
GROUP BY change_date"""

ROUTED_FACTS = f"""
SELECT change_id, {FACT_SELECT_LIST},
    concat_ws(',', {expand_template("CASE WHEN NOT has_# THEN '#' END", ["customerid", *PLAN_COLUMNS])})
        AS unresolved_keys,
    CASE WHEN unresolved_keys = '' THEN 'fact' ELSE 'quarantine' END AS route
FROM ({FACTS_WITH_KEY_CHECKS})"""

CONTRACT_TOTALS = f"""
SELECT contract, count(*) AS customers,
       coalesce(sum(monthlycharges) FILTER (NOT isnan(monthlycharges)), 0) AS monthly_total
FROM (FROM ({ORDERABLE_CHANGES}) QUALIFY {IS_LATEST_CHANGE})
WHERE NOT is_delete
GROUP BY contract"""
