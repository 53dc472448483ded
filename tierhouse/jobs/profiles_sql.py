"""DuckDB SQL equivalents of the exact profiling jobs."""

from tierhouse.jobs.shared_sql import expand_template, union_for_each
from tierhouse.plans.subscribers import CATEGORICAL_COLUMNS, COLUMNS

FIRST_CUSTOMERS = "SELECT * FROM silver_subscribers ORDER BY customerid LIMIT 20"

VALUE_COUNTS = union_for_each(
    """SELECT '#' AS column_name, # AS raw_value, count(*) AS row_count,
              count(*) / sum(count(*)) OVER () AS row_share
    FROM bronze_subscribers GROUP BY #""",
    [*CATEGORICAL_COLUMNS, "seniorcitizen", "churn"],
)

COLUMN_PROFILE = union_for_each(
    """SELECT '#' AS column_name, count(*) - count(#) AS null_count,
        count(*) FILTER (trim(#, ' ') = '') AS blank_count,
        count(*) FILTER (trim(#, ' ') NOT IN ('', #)) AS padded_count,
        count(DISTINCT #) AS distinct_count, max(length(#))::INT AS max_length,
        (SELECT # FROM bronze_subscribers WHERE # IS NOT NULL
         GROUP BY # ORDER BY count(*) DESC, # LIMIT 1) AS top_value,
        (SELECT count(*) FROM bronze_subscribers WHERE # IS NOT NULL
         GROUP BY # ORDER BY count(*) DESC LIMIT 1) AS top_count
    FROM bronze_subscribers""",
    COLUMNS,
)

DUPLICATE_CONFLICTS = f"""
SELECT customerid, count(*) AS row_count, count(DISTINCT trimmed) AS version_count,
       concat_ws(',', {expand_template("CASE WHEN count(DISTINCT row(#)) > 1 THEN '#' END", COLUMNS)})
           AS conflicting_columns
FROM (SELECT {expand_template("trim(#, ' ') AS #", COLUMNS)} FROM bronze_subscribers) AS trimmed
WHERE customerid IS NOT NULL
GROUP BY customerid HAVING count(*) > 1"""

_SPELLING_COUNTS = union_for_each(
    """SELECT '#' AS column_name, # AS spelling, count(*) AS customers
    FROM silver_subscribers WHERE # IS NOT NULL GROUP BY #""",
    CATEGORICAL_COLUMNS,
)

VARIANT_SPELLINGS = f"""
SELECT column_name, spelling, first_value(spelling) OVER alike AS usual_spelling,
       customers, first_value(customers) OVER alike AS usual_customers
FROM ({_SPELLING_COUNTS})
WINDOW alike AS (
    PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' ' || chr(9) || chr(160))))
    ORDER BY customers DESC, spelling
)
QUALIFY spelling <> usual_spelling"""

VALUE_DRIFT = union_for_each(
    """SELECT '#' AS column_name,
        CASE WHEN count(old) > 0 AND count(new) > 0
             THEN sum(abs(coalesce(old, 0) - coalesce(new, 0))) / 2 END AS distance,
        count(*) - count(old) AS new_values, count(*) - count(new) AS lost_values
    FROM (SELECT trim(#, ' ') AS before, count(*) / sum(count(*)) OVER () AS old
          FROM silver_subscribers GROUP BY 1)
    FULL JOIN (SELECT trim(#, ' ') AS after, count(*) / sum(count(*)) OVER () AS new
               FROM bronze_subscribers GROUP BY 1) ON before IS NOT DISTINCT FROM after""",
    CATEGORICAL_COLUMNS,
)
