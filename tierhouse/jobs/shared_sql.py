"""DuckDB SQL fragments shared by the jobs' SQL equivalents."""

from __future__ import annotations

from collections.abc import Iterable

from tierhouse.plans.subscribers import ADD_ON_COLUMNS, CATEGORICAL_COLUMNS, COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for every ``#`` in ``template`` and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def union_for_each(template: str, names: Iterable[str]) -> str:
    """Render the query template for each name and combine the queries with ``UNION ALL``."""
    return expand_template(template, names, "\nUNION ALL ")


def parse_int_sql(column: str) -> str:
    """Build SQL that truncates a decimal string toward zero to a 32-bit int, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*')
        THEN TRY_CAST(regexp_replace({column}, '^[\s\v]*([+-]?)(\d*).*$', '\10\2', 's') AS INTEGER)
        END"""


def parse_double_sql(column: str) -> str:
    """Build SQL that parses decimal or scientific notation as a finite double, or null if invalid."""
    pattern = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"
    value = f"TRY_CAST({column} AS DOUBLE)"
    is_decimal = f"regexp_full_match({column}, '{pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def csv_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into fields and strips their enclosing quotes."""
    return f"""list_transform(regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END)"""


def csv_lines_sql(table: str) -> str:
    """Build a query that explodes CSV files into non-blank lines; the header has ``row_no`` 0."""
    return rf"""
    SELECT file_id, line_no, line, {csv_fields_sql("line")} AS fields,
           row_number() OVER in_file - 1 AS row_no, first_value(line) OVER in_file AS header
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id,
                regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
            FROM {table}
        )
    )
    WHERE trim(line, ' ') <> ''
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)"""


def cleanse_sql(source: str) -> str:
    """Build a query that cleanses and deduplicates raw string records into silver rows."""
    return f"""
    SELECT *, coalesce(seniorcitizen = 1, false) AS issenior
    FROM (SELECT * REPLACE ({TRIM_EXPRS}, {NUMERIC_CASTS}) FROM {source})
    WHERE customerid IS NOT NULL AND tenure >= 0
      AND monthlycharges IS NOT NULL AND totalcharges IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY {expand_template("# NULLS LAST", COLUMNS)}) = 1
    """


def first_row_per_key_sql(key: str, attributes: Iterable[str], source: str) -> str:
    """Build a dimension query that keeps the first row per key, ordered by ``attributes``."""
    return f"""
    SELECT {key}, {expand_template("#", attributes)} FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {expand_template("# NULLS LAST", attributes)}) = 1
    """


TRIM_EXPRS = expand_template("trim(#, ' ') AS #", ["customerid", *CATEGORICAL_COLUMNS])
INT_CASTS = f"{parse_int_sql('seniorcitizen')} AS seniorcitizen, {parse_int_sql('tenure')} AS tenure"
DOUBLE_CASTS = expand_template(
    f"{parse_double_sql('#')} AS #", ["monthlycharges", "totalcharges"]
)
NUMERIC_CASTS = f"{INT_CASTS}, {DOUBLE_CASTS}"
REJECTION_REASON = f"""
    CASE WHEN customerid IS NULL THEN 'missing_customerid'
         WHEN {parse_int_sql("tenure")} IS NULL THEN 'missing_tenure'
         WHEN {parse_double_sql("monthlycharges")} IS NULL THEN 'missing_monthlycharges'
         WHEN {parse_double_sql("totalcharges")} IS NULL THEN 'missing_totalcharges'
         WHEN {parse_int_sql("tenure")} < 0 THEN 'negative_tenure' END"""

FACT_SELECT_LIST = "customerid, contract, internetservice, paymentmethod, tenure, monthlycharges, totalcharges"
CUSTOMER_SELECT_LIST = "customerid, gender, seniorcitizen, issenior, partner, dependents, phoneservice, multiplelines"
SERVICES_SELECT_LIST = f"internetservice, {expand_template('#', ADD_ON_COLUMNS)}"
HAS_PLAN = (
    "contract IS NOT NULL AND internetservice IS NOT NULL AND paymentmethod IS NOT NULL"
)

_FIELDS_BY_POSITION = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(COLUMNS, 1)
)
RAW_ROWS_WITH_FILE = f"""
    SELECT file_id, {_FIELDS_BY_POSITION} FROM ({csv_lines_sql("raw_extracts")}) WHERE row_no > 0"""
RAW_ROWS = f"SELECT * EXCLUDE (file_id) FROM ({RAW_ROWS_WITH_FILE})"

ORDERABLE_CHANGES = f"""
    SELECT DISTINCT * REPLACE ({TRIM_EXPRS}) FROM subscriber_changes
    WHERE customerid IS NOT NULL AND changed_at IS NOT NULL"""
VALID_CHANGES = f"""
    SELECT *, coalesce(seniorcitizen = 1, false) AS issenior FROM ({ORDERABLE_CHANGES})
    WHERE is_delete OR (tenure >= 0 AND NOT isnan(monthlycharges) AND NOT isnan(totalcharges))"""
IS_LATEST_CHANGE = """
    row_number() OVER (PARTITION BY customerid ORDER BY changed_at DESC, change_id DESC) = 1"""

FACTS_WITH_KEY_CHECKS = f"""
    SELECT change_id, {FACT_SELECT_LIST}, received_at,
        coalesce(customerid IN (SELECT customerid FROM silver_subscribers), false)
            AS has_customerid,
        coalesce(contract IN (SELECT contract FROM served_contracts), false) AS has_contract,
        coalesce(internetservice IN (SELECT internetservice FROM served_services), false)
            AS has_internetservice,
        coalesce(paymentmethod IN (SELECT paymentmethod FROM served_payments), false)
            AS has_paymentmethod
    FROM (SELECT DISTINCT * REPLACE ({TRIM_EXPRS}) FROM subscriber_changes WHERE NOT is_delete)"""
