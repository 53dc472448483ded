"""Parse and inspect CSV files stored as rows of ``file_id`` and ``csv_text``.

Unlike a directory scan, these operators track each file's header and line numbers. Large files are
split into blocks of lines and repartitioned so that they can be parsed in parallel. All other files
are parsed in their input partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.csv_text import (
    field_at,
    header_line,
    parse_header_names,
    narrowest_type,
    split_fields,
    split_lines,
)
from tierhouse.functions.names import first_matching_name
from tierhouse.functions.text import is_blank
from tierhouse.operators.reshape import with_computed_once

LINES_PER_BLOCK = 1_000
LARGE_FILE_BYTES = 256 << 10


def _numbered_lines(files: DataFrame, lines: Column, **file_cols: Column) -> DataFrame:
    """Explode ``lines`` into one row per line, with a 0-based ``line_index``.

    ``file_cols`` are computed once per file and may reference the array column ``lines``.
    """
    passthrough_cols = ["file_id", *file_cols]
    block_starts = F.sequence(
        F.lit(0), F.greatest(F.size("lines") - 1, F.lit(0)), F.lit(LINES_PER_BLOCK)
    )
    blocks = F.transform(
        block_starts, lambda start: F.slice("lines", start + 1, LINES_PER_BLOCK)
    )
    line_index = F.col("block_no").cast("bigint") * LINES_PER_BLOCK + F.col("offset")

    def explode_blocks(condition: Column) -> DataFrame:
        with_lines = (
            files.filter(condition).withColumn("lines", lines).withColumns(file_cols)
        )
        return with_lines.select(
            *passthrough_cols, F.posexplode(blocks).alias("block_no", "block")
        )

    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    return (
        explode_blocks(~is_large)
        .union(explode_blocks(is_large).repartition("file_id", "block_no"))
        .select(
            *passthrough_cols, "block_no", F.posexplode("block").alias("offset", "line")
        )
        .select(*passthrough_cols, line_index.alias("line_index"), "line")
    )


def _non_empty_lines() -> Column:
    """Return an array of the non-blank lines: the header followed by the data lines."""
    return F.filter(split_lines(F.col("csv_text")), lambda line: ~is_blank(line))


def _data_fields(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter(F.col("line_index") > 0).withColumnRenamed(
        "line_index", "row_no"
    )
    return with_computed_once(data_lines, {"fields": split_fields(F.col("line"))})


def _fields_to_columns(lines: DataFrame, col_names: Sequence[str]) -> DataFrame:
    values = [field_at(position).alias(name) for position, name in enumerate(col_names)]
    return lines.select("file_id", "row_no", *values)


def rows_by_position(files: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Parse data lines into rows with ``file_id`` and ``row_no``, mapping fields by position."""
    return _fields_to_columns(
        _data_fields(_numbered_lines(files, _non_empty_lines())), col_names
    )


def rows_by_name(files: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Parse data lines into rows with ``file_id`` and ``row_no``, mapping fields by header name.

    Each column uses the first matching field in its file's header, ignoring case and surrounding
    whitespace, and is null if there is no match. Unmatched fields are dropped.
    """
    expected_names = F.array(*[F.lit(name.lower()) for name in col_names])
    positions = F.transform(
        expected_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    with_headers = _with_header_names(files)
    lines = _data_fields(
        _numbered_lines(with_headers, _non_empty_lines(), positions=positions)
    )
    reordered_fields = F.transform(
        "positions", lambda position: F.get("fields", position)
    )
    return _fields_to_columns(lines.withColumn("fields", reordered_fields), col_names)


def malformed_lines(files: DataFrame, expected_field_count: int) -> DataFrame:
    """Return the data lines that repeat the header or have the wrong number of fields.

    ``line_no`` is 1-based and counts every line of the file, as a text editor does.
    """
    header = header_line(F.col("csv_text"))
    lines = _numbered_lines(
        files,
        split_lines(F.col("csv_text")),
        header=header,
        header_no=F.array_position("lines", header),
    )
    line = F.col("line")
    line_no = F.col("line_index") + 1
    field_count = F.col("field_count")
    error_type = first_matching_name(
        {
            "repeated_header": line == F.col("header"),
            "too_few": field_count < expected_field_count,
            "too_many": field_count > expected_field_count,
        }
    )
    return (
        lines.filter((line_no > F.col("header_no")) & ~is_blank(line))
        .withColumn("field_count", F.size(split_fields(line)))
        .filter((line == F.col("header")) | (field_count != expected_field_count))
        .select(
            "file_id",
            line_no.alias("line_no"),
            error_type.alias("problem"),
            field_count,
            line.alias("line_text"),
        )
    )


def _with_header_names(files: DataFrame) -> DataFrame:
    """Add the header names as the array column ``names``, empty for a file without a header."""
    names = F.coalesce(parse_header_names(header_line(F.col("csv_text"))), F.array())
    return with_computed_once(files, {"names": names})


def header_drift(files: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Report schema drift between each file's normalised header and the expected lower-case names."""
    names = F.col("names")
    expected_names = F.array(*map(F.lit, expected_cols))
    non_empty_names = F.array_remove(names, "")
    duplicate_names = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )

    def format_names(items: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(items)), ",")

    return _with_header_names(files).select(
        "file_id",
        F.size(names).alias("field_count"),
        (F.size(names) - F.size(non_empty_names)).alias("unnamed_count"),
        format_names(F.array_except(expected_names, names)).alias("missing_names"),
        format_names(F.array_except(non_empty_names, expected_names)).alias(
            "extra_names"
        ),
        format_names(F.array_remove(duplicate_names, "")).alias("colliding_names"),
        (names == expected_names).alias("as_expected"),
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file.

    The types are ``int``, ``bigint``, ``double``, ``boolean`` and ``string``. Empty fields are
    null and fit any type, while a single space-only field makes its column a string.
    """
    headers = split_fields(header_line(F.col("csv_text")))
    # Keep the header row, with null fields, so that header-only files still report their columns.
    fields = F.when(F.col("line_index") > 0, split_fields(F.col("line")))
    cells = (
        _numbered_lines(files, _non_empty_lines(), headers=headers)
        .withColumn("fields", fields)
        .select(
            "file_id",
            "fields",
            F.posexplode("headers").alias("position", "header_name"),
        )
        .withColumn("value", field_at(F.col("position")))
    )
    return cells.groupBy(
        "file_id", (F.col("position") + 1).alias("column_no"), "header_name"
    ).agg(
        narrowest_type(F.col("value")).alias("inferred_type"),
        F.count("value").alias("value_count"),
    )
