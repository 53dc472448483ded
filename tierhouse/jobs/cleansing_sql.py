"""DuckDB SQL equivalents of the cleansing jobs."""

from tierhouse.jobs.profiles_sql import VARIANT_SPELLINGS
from tierhouse.jobs.shared_sql import (
    DOUBLE_CASTS,
    INT_CASTS,
    REJECTION_REASON,
    TRIM_EXPRS,
    cleanse_sql,
    expand_template,
    first_row_per_key_sql,
)
from tierhouse.plans.subscribers import CATEGORICAL_COLUMNS, COLUMNS

CLEANSED_CUSTOMERS = cleanse_sql("bronze_subscribers")

REJECTED_ROWS = f"""
SELECT *, {REJECTION_REASON} AS reason FROM bronze_subscribers WHERE reason IS NOT NULL"""

_CANONICAL_SPELLING = (
    "(SELECT usual_spelling FROM variants WHERE column_name = '#' AND spelling = #)"
)

STANDARDIZED_CUSTOMERS = f"""
WITH variants AS ({VARIANT_SPELLINGS})
SELECT * REPLACE ({expand_template(f"coalesce({_CANONICAL_SPELLING}, #) AS #", CATEGORICAL_COLUMNS)}) FROM silver_subscribers"""

TRIMMED_ROWS = f"SELECT * REPLACE ({TRIM_EXPRS}) FROM bronze_subscribers"

BLANK_TOTALS_AS_NULL = """
SELECT * REPLACE (CASE WHEN trim(totalcharges, ' ') <> '' THEN totalcharges END AS totalcharges)
FROM bronze_subscribers"""

ROWS_WITH_INTS = f"SELECT * REPLACE ({INT_CASTS}) FROM bronze_subscribers"

ROWS_WITH_DOUBLES = f"SELECT * REPLACE ({DOUBLE_CASTS}) FROM bronze_subscribers"

COMPLETE_CHANGES = """
SELECT * FROM subscriber_changes
WHERE customerid IS NOT NULL AND tenure IS NOT NULL
  AND NOT isnan(monthlycharges) AND NOT isnan(totalcharges)"""

CHANGES_IN_RANGE = "SELECT * FROM subscriber_changes WHERE tenure >= 0"

FLAGGED_CHANGES = (
    "SELECT *, coalesce(seniorcitizen = 1, false) AS issenior FROM subscriber_changes"
)

FIRST_ROW_PER_CUSTOMER = first_row_per_key_sql(
    "customerid", COLUMNS[1:], "bronze_subscribers"
)

DISTINCT_ROWS = "SELECT *, count(*) AS copies FROM bronze_subscribers GROUP BY ALL"

LAST_SHIPPED_LINES = """
SELECT * FROM lineitem
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC NULLS LAST, l_partkey NULLS LAST, l_suppkey NULLS LAST,
             l_quantity NULLS LAST, l_extendedprice NULLS LAST, l_discount NULLS LAST,
             l_tax NULLS LAST, l_returnflag NULLS LAST, l_linestatus NULLS LAST
) = 1"""
