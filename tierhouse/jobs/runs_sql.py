"""DuckDB SQL equivalents of the end-to-end pipeline runs that start from raw text tables."""

from tierhouse.jobs.shared_sql import (
    CUSTOMER_SELECT_LIST,
    FACT_SELECT_LIST,
    HAS_PLAN,
    RAW_ROWS,
    SERVICES_SELECT_LIST,
    cleanse_sql,
    first_row_per_key_sql,
)
from tierhouse.plans.subscribers import ADD_ON_COLUMNS


def _union_star_sql(fact_sql: str, contracts_sql: str, services_sql: str) -> str:
    return f"""
    WITH silver AS ({cleanse_sql(f"({RAW_ROWS})")})
    SELECT 'fact_churn' AS table_name, * FROM ({fact_sql})
    UNION ALL BY NAME SELECT 'dim_customer' AS table_name, {CUSTOMER_SELECT_LIST} FROM silver
    UNION ALL BY NAME SELECT 'dim_contract' AS table_name, * FROM ({contracts_sql})
    UNION ALL BY NAME SELECT 'dim_services' AS table_name, * FROM ({services_sql})
    UNION ALL BY NAME SELECT DISTINCT 'dim_payment' AS table_name, paymentmethod FROM silver"""


LENIENT_STAR = _union_star_sql(
    f"SELECT {FACT_SELECT_LIST} FROM silver WHERE {HAS_PLAN}",
    first_row_per_key_sql("contract", ["paperlessbilling"], "silver"),
    first_row_per_key_sql("internetservice", ADD_ON_COLUMNS, "silver"),
)

COMBINATION_STAR = _union_star_sql(
    f"SELECT {FACT_SELECT_LIST} FROM silver",
    "SELECT DISTINCT contract, paperlessbilling FROM silver",
    f"SELECT DISTINCT {SERVICES_SELECT_LIST} FROM silver",
)

_ATTEMPT_METRICS = f"""count(*) AS input_rows, count(*) FILTER (NOT ({HAS_PLAN})) AS null_key_rows,
    input_rows > 0 AND null_key_rows = 0 AS passed, sum(monthlycharges) AS monthly"""

REFRESH_ATTEMPTS = f"""
SELECT attempt, input_rows, null_key_rows, passed,
       arg_max(input_rows, attempt) FILTER (passed) OVER (ORDER BY attempt) AS stored_fact_rows,
       arg_max(monthly, attempt) FILTER (passed) OVER (ORDER BY attempt) AS stored_monthly_total
FROM (
    SELECT 1 AS attempt, {_ATTEMPT_METRICS} FROM silver_subscribers
    UNION ALL SELECT 2, {_ATTEMPT_METRICS} FROM ({cleanse_sql("bronze_subscribers")})
)"""
