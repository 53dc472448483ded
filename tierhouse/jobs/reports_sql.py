"""DuckDB SQL equivalents of the dashboard jobs."""

from tierhouse.jobs.shared_sql import expand_template, union_for_each
from tierhouse.plans.subscribers import CATEGORICAL_COLUMNS, SERVICE_COLUMNS

_WITH_CUSTOMERS = """
WITH people AS (
    SELECT *, CASE lower(trim(churn, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS gone
    FROM silver_subscribers
)"""

CHURN_RATES = _WITH_CUSTOMERS + union_for_each(
    """SELECT '#' AS attribute_name, #::VARCHAR AS attribute_value, count(*) AS customers,
        count(gone) AS labelled, count(*) FILTER (gone) AS churned, avg(gone::INT) AS churn_rate,
        coalesce(sum(monthlycharges) FILTER (gone), 0) AS churned_monthly
    FROM people GROUP BY #""",
    [*CATEGORICAL_COLUMNS, "issenior"],
)

CHURN_ASSOCIATION = _WITH_CUSTOMERS + union_for_each(
    """SELECT '#' AS attribute_name, coalesce(sum(yes + no), 0)::BIGINT AS labelled,
        count(*) AS value_count,
        CASE WHEN count(*) > 1 AND sum(yes) > 0 AND sum(no) > 0
             THEN sum((yes - due_yes) ** 2 / due_yes + (no - due_no) ** 2 / due_no)
        END AS chi_square,
        sqrt(chi_square / labelled) AS cramers_v
    FROM (
        SELECT yes, no, (yes + no) * sum(yes) OVER () / sum(yes + no) OVER () AS due_yes,
               (yes + no) * sum(no) OVER () / sum(yes + no) OVER () AS due_no
        FROM (SELECT count(*) FILTER (gone) AS yes, count(*) FILTER (NOT gone) AS no
              FROM people WHERE gone IS NOT NULL GROUP BY #)
    )""",
    CATEGORICAL_COLUMNS,
)

RETENTION_CURVES = f"""{_WITH_CUSTOMERS}
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS retention
FROM (
    SELECT contract, tenure,
           (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk,
           count(*) FILTER (gone) AS churned
    FROM people WHERE gone IS NOT NULL GROUP BY contract, tenure
)"""

FREQUENT_BUNDLES = f"""{_WITH_CUSTOMERS},
holdings AS (SELECT {expand_template("coalesce(# = 'Yes', false) AS #", SERVICE_COLUMNS)}, gone FROM people),
sets AS (
    SELECT {expand_template("#", SERVICE_COLUMNS)}, count(*) AS customers, count(*) FILTER (gone) AS churned
    FROM holdings GROUP BY CUBE ({expand_template("#", SERVICE_COLUMNS)})
)
SELECT concat_ws(',', {expand_template("CASE WHEN # THEN '#' END", SERVICE_COLUMNS)}) AS bundle,
    {expand_template("(# IS NOT NULL)::INT", SERVICE_COLUMNS, " + ")} AS bundle_size, customers, churned,
    customers / (SELECT count(*) FROM people)
        / {expand_template("CASE WHEN # THEN (SELECT avg(#::INT) FROM holdings) ELSE 1 END", SERVICE_COLUMNS, " / ")}
        AS lift
FROM sets
WHERE {expand_template("# IS NOT FALSE", SERVICE_COLUMNS, " AND ")}
  AND bundle_size > 0 AND customers * 100 >= (SELECT count(*) FROM people)"""

TOP_LOST_CUSTOMERS = f"""{_WITH_CUSTOMERS}
SELECT customerid, contract, internetservice,
    (row_number() OVER (
        PARTITION BY contract, internetservice ORDER BY totalcharges DESC, customerid
    ))::INT AS place,
    tenure, monthlycharges, totalcharges
FROM people WHERE gone
QUALIFY place <= 10"""

REVENUE_DECILES = f"""{_WITH_CUSTOMERS}
SELECT (10 * place // everyone + 1)::INT AS decile, count(*) AS customers,
       min(monthlycharges) AS min_charge, max(monthlycharges) AS max_charge,
       sum(monthlycharges) AS monthly_total, avg(gone::INT) AS churn_rate
FROM (
    SELECT *, row_number() OVER (ORDER BY monthlycharges DESC, customerid) - 1 AS place,
           count(*) OVER () AS everyone
    FROM people
)
GROUP BY decile"""

REVENUE_CUBE = f"""{_WITH_CUSTOMERS}
SELECT grouping(contract, internetservice, paymentmethod)::INT AS rolled_up,
       contract, internetservice, paymentmethod, count(*) AS customers,
       count(*) FILTER (gone) AS churned, sum(monthlycharges) AS monthly_total,
       sum(totalcharges) AS billed_total, avg(tenure) AS mean_tenure
FROM people
GROUP BY CUBE (contract, internetservice, paymentmethod) HAVING count(*) > 0"""
