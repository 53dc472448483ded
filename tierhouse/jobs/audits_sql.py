"""DuckDB SQL equivalents of the audit jobs."""

from tierhouse.jobs.shared_sql import (
    NUMERIC_CASTS,
    parse_double_sql,
    parse_int_sql,
    cleanse_sql,
    union_for_each,
)
from tierhouse.plans.subscribers import COLUMNS, NUMERIC_TYPES

_REQUIRED_COLUMNS = ("customerid", "tenure", "monthlycharges", "totalcharges")
_FACT_KEYS = ("customerid", "contract", "internetservice", "paymentmethod")

BRONZE_ROW_COUNT = "SELECT count(*) AS row_count FROM bronze_subscribers"

DISTINCT_CUSTOMER_COUNT = """
SELECT count(*) AS distinct_count FROM (SELECT DISTINCT customerid FROM bronze_subscribers)"""

NOT_EMPTY_VERDICT = """
SELECT 'bronze' AS gate_name, 'not_empty' AS rule_name, '' AS column_name, count(*) AS observed,
       count(*) > 0 AS passed, count(*) > 0 AS gate_passed
FROM bronze_subscribers"""

NULL_COUNTS = union_for_each(
    """SELECT '#' AS column_name, count(*) - count(#) AS null_count, count(*) = count(#) AS passed
    FROM bronze_subscribers""",
    _REQUIRED_COLUMNS,
)


def _gate_findings_sql(table: str) -> str:
    not_empty = (
        f"SELECT '{table}', '#', 'not_empty', '', count(*), count(*) > 0 FROM {table}"
    )
    not_null = f"'not_null', '#', count(*) - count(#), count(*) = count(#) FROM {table}"
    return f"""{union_for_each(not_empty, ["bronze", "silver", "fact"])}
    UNION ALL {union_for_each(f"SELECT '{table}', 'silver', {not_null}", _REQUIRED_COLUMNS)}
    UNION ALL {union_for_each(f"SELECT '{table}', 'fact', {not_null}", _FACT_KEYS)}"""


GATE_FINDINGS = f"""
SELECT *, bool_and(passed) OVER (PARTITION BY table_name, gate_name) AS gate_passed
FROM (
    {_gate_findings_sql("bronze_subscribers")}
    UNION ALL {_gate_findings_sql("silver_subscribers")}
    UNION ALL {_gate_findings_sql("subscriber_changes")}
) AS findings(table_name, gate_name, rule_name, column_name, observed, passed)"""

KEY_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
        coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        coalesce(max(n), 0) AS most_rows, coalesce(max(n), 0) <= 1 AS passed
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in {
        "bronze_subscribers": "customerid",
        "silver_subscribers": "customerid",
        "subscriber_changes": "change_id",
        "served_contracts": "contract",
        "served_services": "internetservice",
        "served_payments": "paymentmethod",
    }.items()
)

NEGATIVE_TENURE_ROWS = f"""
SELECT *, {parse_int_sql("tenure")} AS tenure_months FROM bronze_subscribers WHERE tenure_months < 0"""

NEGATIVE_CHARGE_ROWS = """
SELECT *, CASE WHEN totalcharges >= 0 THEN 'monthlycharges'
               WHEN monthlycharges >= 0 THEN 'totalcharges'
               ELSE 'both' END AS broken_bound
FROM silver_subscribers WHERE monthlycharges < 0 OR totalcharges < 0"""

ROWS_PER_STEP = f"""
WITH complete AS (
    SELECT * FROM (SELECT * REPLACE ({NUMERIC_CASTS}) FROM bronze_subscribers)
    WHERE customerid IS NOT NULL AND tenure IS NOT NULL
      AND monthlycharges IS NOT NULL AND totalcharges IS NOT NULL
), steps(step_no, step_name, rows_kept) AS (
    SELECT 1, 'bronze', count(*) FROM bronze_subscribers
    UNION ALL SELECT 2, 'complete', count(*) FROM complete
    UNION ALL SELECT 3, 'in_range', count(*) FROM complete WHERE tenure >= 0
    UNION ALL SELECT 4, 'deduplicated', count(DISTINCT trim(customerid, ' '))
              FROM complete WHERE tenure >= 0
)
SELECT *, coalesce(lag(rows_kept) OVER (ORDER BY step_no) - rows_kept, 0) AS rows_removed
FROM steps"""


def _conversion_counts_sql(cast_expr: str) -> str:
    return f"""
    SELECT '#' AS column_name, count(*) - count(#) AS null_count,
           count(*) FILTER (trim(#, ' ') = '') AS blank_count, count(number) AS converted_count,
           count(#) - blank_count - converted_count AS malformed_count,
           min(number) AS min_value, max(number) AS max_value, sum(number) AS sum_value
    FROM (SELECT #, ({cast_expr})::DOUBLE AS number FROM bronze_subscribers)"""


CONVERSION_COUNTS = f"""
{union_for_each(_conversion_counts_sql(parse_int_sql("#")), ["seniorcitizen", "tenure"])}
UNION ALL {union_for_each(_conversion_counts_sql(parse_double_sql("#")), ["monthlycharges", "totalcharges"])}"""

_TEXT_COLUMNS = [name for name in COLUMNS if name not in NUMERIC_TYPES]
_VIOLATION_COUNT_BY_RULE_KIND = {
    "not_null": ("count(*) - count(#)", [*COLUMNS, "issenior"]),
    "unique": ("count(*) - count(DISTINCT row(#))", [*COLUMNS, "issenior"]),
    "between": (
        "count(*) FILTER (# < low_bound AND NOT isnan(low_bound) OR # > high_bound)",
        NUMERIC_TYPES,
    ),
    "one_of": (
        "count(#) FILTER (NOT coalesce(list_contains(allowed_values, #), false))",
        _TEXT_COLUMNS,
    ),
}
_VIOLATIONS = "\nUNION ALL ".join(
    union_for_each(
        f"""SELECT rule_id, (SELECT {count_expr} FROM silver_subscribers) AS violations
        FROM quality_rules WHERE rule_kind = '{rule_kind}' AND target_column = '#'""",
        columns,
    )
    for rule_kind, (count_expr, columns) in _VIOLATION_COUNT_BY_RULE_KIND.items()
)

RULE_VERDICTS = f"""
SELECT rule_id,
       CASE WHEN violations = 0 THEN 'passed' WHEN violations > 0 THEN 'failed' ELSE 'invalid' END
           AS status,
       violations
FROM quality_rules LEFT JOIN ({_VIOLATIONS}) USING (rule_id)"""

CHARGE_OUTLIERS = """
WITH finite AS (
    SELECT customerid, internetservice, monthlycharges FROM silver_subscribers
    WHERE isfinite(monthlycharges)
), quartiles AS (
    SELECT internetservice AS service,
           list_sort(list(monthlycharges))[(count(*) + 3) // 4] AS q1,
           list_sort(list(monthlycharges))[(3 * count(*) + 3) // 4] AS q3
    FROM finite GROUP BY service
)
SELECT finite.*, q1, q3, CASE WHEN monthlycharges < q1 THEN 'low' ELSE 'high' END AS side
FROM finite JOIN quartiles ON internetservice IS NOT DISTINCT FROM service
WHERE monthlycharges < q1 - 1.5::DOUBLE * (q3 - q1)
   OR monthlycharges > q3 + 1.5::DOUBLE * (q3 - q1)"""

SILVER_AUDIT_COUNTS = f"""
WITH silver AS ({cleanse_sql("bronze_subscribers")})
SELECT 'rows_before' AS measure, count(*) AS observed FROM bronze_subscribers
UNION ALL SELECT 'rows_after', count(*) FROM silver
UNION ALL SELECT 'distinct_customers', count(DISTINCT customerid) FROM silver
UNION ALL SELECT 'negative_tenure', count(*) FROM silver WHERE tenure < 0
UNION ALL SELECT 'negative_charges', count(*) FROM silver
          WHERE least(monthlycharges, totalcharges) < 0
UNION ALL SELECT 'seniorcitizen=' || coalesce(seniorcitizen::VARCHAR, 'null'), count(*)
          FROM silver GROUP BY seniorcitizen"""
