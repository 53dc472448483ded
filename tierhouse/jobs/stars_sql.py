"""DuckDB SQL equivalents of the star schema jobs."""

from tierhouse.jobs.shared_sql import (
    FACTS_WITH_KEY_CHECKS,
    CUSTOMER_SELECT_LIST,
    FACT_SELECT_LIST,
    HAS_PLAN,
    SERVICES_SELECT_LIST,
    first_row_per_key_sql,
    union_for_each,
)
from tierhouse.plans.subscribers import ADD_ON_COLUMNS, PLAN_COLUMNS

CUSTOMER_DIMENSION = f"SELECT {CUSTOMER_SELECT_LIST} FROM silver_subscribers"
CONTRACT_DIMENSION = first_row_per_key_sql(
    "contract", ["paperlessbilling"], "silver_subscribers"
)
SERVICES_DIMENSION = first_row_per_key_sql(
    "internetservice", ADD_ON_COLUMNS, "silver_subscribers"
)
PAYMENT_DIMENSION = "SELECT DISTINCT paymentmethod FROM silver_subscribers"
CONTRACT_COMBINATIONS = (
    "SELECT DISTINCT contract, paperlessbilling FROM silver_subscribers"
)
SERVICES_COMBINATIONS = (
    f"SELECT DISTINCT {SERVICES_SELECT_LIST} FROM silver_subscribers"
)
UNCHECKED_FACT = f"SELECT {FACT_SELECT_LIST} FROM silver_subscribers"

BRONZE_CUSTOMER_DIMENSION = first_row_per_key_sql(
    "customerid",
    [
        "gender",
        "seniorcitizen",
        "partner",
        "dependents",
        "phoneservice",
        "multiplelines",
    ],
    "(FROM bronze_subscribers WHERE customerid IS NOT NULL)",
)

JOINED_STAR = f"""
SELECT * FROM ({UNCHECKED_FACT})
JOIN ({CUSTOMER_DIMENSION}) USING (customerid)
JOIN ({CONTRACT_DIMENSION}) USING (contract)
JOIN ({SERVICES_DIMENSION}) USING (internetservice)
WHERE (SELECT bool_and({HAS_PLAN}) FROM silver_subscribers)"""

ORDER_LINES_FACT = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice FROM lineitem
WHERE l_quantity >= 0 AND NOT isnan(l_quantity) AND NOT isnan(l_extendedprice)
  AND l_orderkey IN (SELECT o_orderkey FROM orders)
  AND l_partkey IN (SELECT p_partkey FROM part)
  AND l_suppkey IN (SELECT s_suppkey FROM supplier)"""

RESOLVED_FACTS = f"""
SELECT change_id, {FACT_SELECT_LIST} FROM ({FACTS_WITH_KEY_CHECKS})
WHERE has_customerid AND has_contract AND has_internetservice AND has_paymentmethod"""

ORPHAN_KEYS = f"WITH facts AS ({FACTS_WITH_KEY_CHECKS}) " + union_for_each(
    """SELECT '#' AS key_column, # AS key_value, count(*) AS fact_rows,
              min(received_at) AS first_received
    FROM facts WHERE NOT has_# GROUP BY #""",
    ["customerid", *PLAN_COLUMNS],
)

JOIN_FANOUT = """
SELECT contract, internetservice, count(*) AS customers,
       count(*) FILTER (multiplier = 0) AS lost_customers, sum(multiplier)::BIGINT AS joined_rows,
       sum(monthlycharges) AS true_monthly,
       coalesce(sum(monthlycharges * multiplier) FILTER (multiplier > 0), 0) AS joined_monthly
FROM (
    SELECT *, (SELECT count(*) FROM served_contracts WHERE contract = silver.contract)
            * (SELECT count(*) FROM served_services WHERE internetservice = silver.internetservice)
            * (SELECT count(*) FROM served_payments WHERE paymentmethod = silver.paymentmethod)
              AS multiplier
    FROM silver_subscribers AS silver
)
GROUP BY contract, internetservice"""


def _value_counts_by_key_sql(key: str) -> str:
    return f"""SELECT '#' AS attribute_name, {key} AS key_value, # AS value, count(*) AS n
    FROM silver_subscribers GROUP BY ALL"""


KEY_DEPENDENCIES = f"""
SELECT attribute_name, key_value, sum(n)::BIGINT AS customers, count(*) AS distinct_values,
       first(value ORDER BY n DESC, value NULLS LAST) AS usual_value,
       (sum(n) - max(n))::BIGINT AS other_customers
FROM (
    {union_for_each(_value_counts_by_key_sql("contract"), ["paperlessbilling"])}
    UNION ALL {union_for_each(_value_counts_by_key_sql("internetservice"), ADD_ON_COLUMNS)}
)
GROUP BY attribute_name, key_value"""
