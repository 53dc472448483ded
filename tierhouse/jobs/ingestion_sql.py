"""DuckDB SQL equivalents of the ingestion jobs."""

from tierhouse.jobs.shared_sql import (
    RAW_ROWS,
    RAW_ROWS_WITH_FILE,
    REJECTION_REASON,
    csv_fields_sql,
    csv_lines_sql,
    expand_template,
)
from tierhouse.plans.subscribers import COLUMNS

_RESELLER_LINES = csv_lines_sql("reseller_extracts")
_HEADER_NAMES = rf"""list_transform({csv_fields_sql("header")},
    lambda name: lower(regexp_replace(name, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')))"""

DELIVERED_ROWS = RAW_ROWS

ROWS_MATCHED_BY_HEADER = f"""
SELECT file_id, row_no, {expand_template("nullif(fields[list_position(names, '#')], '') AS #", COLUMNS)}
FROM (SELECT *, {_HEADER_NAMES} AS names FROM ({_RESELLER_LINES}))
WHERE row_no > 0"""

FILE_LOAD_STATUS = f"""
WITH sizes AS (
    SELECT file_id, count(*) AS data_lines FROM ({csv_lines_sql("raw_extracts")})
    WHERE row_no > 0 GROUP BY file_id
), originals AS (
    SELECT file_id, data_lines,
        first_value(file_id) OVER (PARTITION BY csv_text ORDER BY received_at, file_id) AS original
    FROM raw_extracts JOIN sizes USING (file_id)
)
SELECT file_id,
       CASE WHEN original IS NULL THEN 'empty' WHEN original = file_id THEN 'loaded'
            ELSE 'repeat' END AS status,
       original AS loaded_file_id,
       CASE WHEN original = file_id THEN data_lines ELSE 0 END AS bronze_rows
FROM raw_extracts LEFT JOIN originals USING (file_id)"""

INFERRED_TYPES = rf"""
WITH cells AS (
    SELECT file_id, row_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_no
    FROM ({_RESELLER_LINES})
), kinds AS (
    SELECT file_id, column_no, count(*) AS value_count,
        CASE WHEN bool_and(is_whole AND TRY_CAST(cell AS INT) IS NOT NULL) THEN 'int'
             WHEN bool_and(is_whole AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
             WHEN bool_and(is_decimal) THEN 'double'
             WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' END AS kind
    FROM (
        SELECT *, regexp_full_match(cell, '[+-]?\d+') AS is_whole,
            regexp_full_match(cell, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *') AS is_decimal
        FROM cells WHERE row_no > 0 AND cell <> ''
    )
    GROUP BY file_id, column_no
)
SELECT file_id, column_no::INT AS column_no, cell AS header_name,
       coalesce(kind, 'string') AS inferred_type, coalesce(value_count, 0) AS value_count
FROM cells LEFT JOIN kinds USING (file_id, column_no)
WHERE row_no = 0"""

HEADER_DIFFERENCES = f"""
WITH headers AS (
    SELECT file_id, coalesce({_HEADER_NAMES}, []) AS names, [{expand_template("'#'", COLUMNS)}] AS expected
    FROM reseller_extracts LEFT JOIN (FROM ({_RESELLER_LINES}) WHERE row_no = 0) USING (file_id)
), named AS (
    SELECT *, list_sort(list_distinct(list_filter(names, lambda n: n <> ''))) AS given FROM headers
)
SELECT file_id, len(names)::INT AS field_count,
    len(list_filter(names, lambda n: n = ''))::INT AS unnamed_count,
    coalesce(array_to_string(list_sort(list_filter(expected, lambda n: n NOT IN given)), ','), '')
        AS missing_names,
    coalesce(array_to_string(list_filter(given, lambda n: n NOT IN expected), ','), '')
        AS extra_names,
    coalesce(array_to_string(
        list_filter(given, lambda n: len(list_filter(names, lambda m: m = n)) > 1), ','), '')
        AS colliding_names,
    names = expected AS as_expected
FROM named"""

MALFORMED_LINES = f"""
SELECT file_id, line_no,
       CASE WHEN line = header THEN 'repeated_header' WHEN len(fields) < 21 THEN 'too_few'
            WHEN len(fields) > 21 THEN 'too_many' END AS problem,
       len(fields)::INT AS field_count, line AS line_text
FROM ({csv_lines_sql("raw_extracts")})
WHERE row_no > 0 AND problem IS NOT NULL"""

ROWS_PER_FILE_AND_VERDICT = f"""
SELECT file_id, coalesce({REJECTION_REASON}, 'accepted') AS verdict, count(*) AS row_count
FROM ({RAW_ROWS_WITH_FILE})
GROUP BY file_id, verdict"""
