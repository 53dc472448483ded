"""DuckDB SQL equivalents of the incremental and historical jobs."""

from tierhouse.jobs.shared_sql import (
    FACT_SELECT_LIST,
    HAS_PLAN,
    IS_LATEST_CHANGE,
    ORDERABLE_CHANGES,
    VALID_CHANGES,
    cleanse_sql,
    expand_template,
)
from tierhouse.plans.subscribers import COLUMNS, PLAN_COLUMNS

_SILVER_COLUMNS = (*COLUMNS, "issenior")
_CLEANSED_EXTRACT = cleanse_sql("bronze_subscribers")

SNAPSHOT_DIFFERENCES = f"""
SELECT coalesce(old.customerid, new.customerid) AS customerid,
    CASE WHEN old.customerid IS NULL THEN 'added' WHEN new.customerid IS NULL THEN 'removed'
         ELSE 'changed' END AS difference,
    CASE WHEN difference = 'changed' THEN
        concat_ws(',',
            {expand_template("CASE WHEN old.# IS DISTINCT FROM new.# THEN '#' END", _SILVER_COLUMNS)})
    END AS changed_columns
FROM silver_subscribers AS old FULL JOIN ({_CLEANSED_EXTRACT}) AS new ON old.customerid = new.customerid
WHERE changed_columns IS DISTINCT FROM ''"""

MERGED_SILVER = f"""
WITH source AS ({_CLEANSED_EXTRACT}), equal AS (FROM source INTERSECT FROM silver_subscribers)
SELECT *, CASE WHEN customerid IN (SELECT customerid FROM equal) THEN 'unchanged'
               WHEN customerid IN (SELECT customerid FROM silver_subscribers) THEN 'updated'
               ELSE 'inserted' END AS merge_action
FROM source
UNION ALL SELECT *, 'kept' FROM silver_subscribers ANTI JOIN source USING (customerid)"""

SILVER_AFTER_CHANGES = f"""
WITH deciding AS (FROM ({VALID_CHANGES}) QUALIFY {IS_LATEST_CHANGE})
SELECT {expand_template("#", _SILVER_COLUMNS)}, change_id FROM deciding WHERE NOT is_delete
UNION ALL SELECT *, NULL FROM silver_subscribers ANTI JOIN deciding USING (customerid)"""

REFRESHED_FACT = f"""
WITH old AS (SELECT {FACT_SELECT_LIST} FROM silver_subscribers WHERE {HAS_PLAN}),
deciding AS (FROM ({VALID_CHANGES}) WHERE is_delete OR {HAS_PLAN} QUALIFY {IS_LATEST_CHANGE})
SELECT *, {expand_template("(# NOT IN (SELECT # FROM old))::INT", ["customerid", *PLAN_COLUMNS], " + ")} AS new_keys
FROM (
    SELECT {FACT_SELECT_LIST} FROM deciding WHERE NOT is_delete
    UNION ALL FROM old ANTI JOIN deciding USING (customerid)
)"""

PLAN_VERSIONS = f"""
WITH events AS (
    SELECT * FROM (
        SELECT *,
            CASE WHEN NOT is_delete THEN row(contract, internetservice, paymentmethod) END AS plan
        FROM ({ORDERABLE_CHANGES})
    )
    QUALIFY is_delete OR plan IS DISTINCT FROM
        lag(plan) OVER (PARTITION BY customerid ORDER BY changed_at, change_id)
)
SELECT change_id, customerid, contract, internetservice, paymentmethod, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customerid ORDER BY changed_at, change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM events
QUALIFY NOT is_delete"""

CONTRACT_MOVES = f"""
SELECT contract AS from_contract, CASE WHEN NOT left_provider THEN next_contract END AS to_contract,
       left_provider, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY contract) AS move_share
FROM (
    SELECT contract, is_delete, lead(contract) OVER in_order AS next_contract,
           lead(is_delete) OVER in_order AS left_provider
    FROM ({ORDERABLE_CHANGES})
    WINDOW in_order AS (PARTITION BY customerid ORDER BY changed_at, change_id)
)
WHERE NOT is_delete AND left_provider IS NOT NULL
GROUP BY 1, 2, 3"""

_WITH_MONTHS_AND_STATES = f"""
WITH changes AS ({ORDERABLE_CHANGES}),
months AS (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start FROM changes),
states AS (
    SELECT customerid, changed_at, change_id, is_delete, contract, monthlycharges FROM changes
    UNION ALL
    SELECT customerid, '-infinity'::TIMESTAMP, 0, false, contract, monthlycharges
    FROM silver_subscribers
)"""


def _customers_as_of_sql(cutoff_expr: str) -> str:
    return f"""
    SELECT month_start, customerid, contract,
           CASE WHEN NOT isnan(monthlycharges) THEN monthlycharges ELSE 0 END AS charge
    FROM months JOIN states ON changed_at < {cutoff_expr}
    QUALIFY NOT is_delete AND row_number() OVER (
        PARTITION BY month_start, customerid ORDER BY changed_at DESC, change_id DESC) = 1"""


_AT_MONTH_END = _customers_as_of_sql("month_start + INTERVAL 1 MONTH")

MONTH_END_TOTALS = f"""{_WITH_MONTHS_AND_STATES}
SELECT month_start, contract, count(*) AS customers, sum(charge) AS monthly_total
FROM ({_AT_MONTH_END})
GROUP BY month_start, contract"""

REVENUE_MOVEMENTS = f"""{_WITH_MONTHS_AND_STATES}
SELECT month_start,
       CASE WHEN old.charge IS NULL THEN 'gained' WHEN new.charge IS NULL THEN 'lost'
            WHEN new.charge > old.charge THEN 'raised' ELSE 'lowered' END AS movement,
       count(*) AS customers,
       sum(coalesce(new.charge, 0) - coalesce(old.charge, 0)) AS monthly_change
FROM ({_customers_as_of_sql("month_start")}) AS old
FULL JOIN ({_AT_MONTH_END}) AS new USING (month_start, customerid)
WHERE old.charge IS DISTINCT FROM new.charge
GROUP BY 1, 2"""

ROWS_PER_STORED_DAY = """
SELECT changed_at::DATE AS change_date, count(DISTINCT change_id) AS stored_rows,
       count(DISTINCT change_id) FILTER (received_at >= TIMESTAMP '2024-06-01') AS added_rows,
       CASE added_rows WHEN 0 THEN 'untouched' WHEN stored_rows THEN 'new' ELSE 'backfilled' END
           AS outcome
FROM subscriber_changes WHERE changed_at IS NOT NULL
GROUP BY change_date"""
