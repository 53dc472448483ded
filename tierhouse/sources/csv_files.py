"""Read directories of CSV files with headers, in batch or streaming mode.

Files are scanned as text lines so Spark can split large files across tasks, then parsed with the
same expressions used for CSV content stored in a column. Parsing is permissive and never rejects a
row: fields map to columns by position, whitespace is preserved, missing or empty fields become
null, and extra fields are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tierhouse.functions.csv_text import field_at, narrowest_type, split_fields
from tierhouse.functions.names import columns
from tierhouse.functions.text import is_blank
from tierhouse.operators.reshape import with_computed_once
from tierhouse.runtime import settings

LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the data rows of all CSV files under ``path``.

    If no schema is given, column names come from the first header read, and an extra pass infers
    the narrowest type for each column: int, bigint, double, boolean or string.
    """
    text_df = spark.read.options(**LINE_OPTIONS).text(path)
    return parse_lines(text_df, _infer_schema(text_df) if schema is None else schema)


@contextmanager
def balanced_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> Iterator[DataFrame]:
    """Like :func:`read_csv`, but with evenly sized partitions for actions run inside the context.

    By default, Spark adds a 4 MB open cost to each file. With many small files, this leaves large
    files unsplit, and writing the data back out produces many small files again.
    """
    with settings(spark, SMALL_FILE_SETTINGS):
        yield read_csv(spark, path, schema)


def parse_lines(
    text_df: DataFrame, schema: StructType, **metadata_cols: Column
) -> DataFrame:
    """Parse text read with ``LINE_OPTIONS`` as CSV, prepending any file metadata columns."""
    lines_df = _get_non_blank_lines(text_df, **metadata_cols).filter(
        ~F.col("is_header")
    )
    fields_df = with_computed_once(lines_df, {"fields": split_fields(F.col("line"))})
    typed_cols = [
        field_at(i).try_cast(field.dataType) for i, field in enumerate(schema)
    ]
    return fields_df.select(*metadata_cols, *typed_cols).toDF(
        *metadata_cols, *schema.names
    )


def _get_non_blank_lines(text_df: DataFrame, **metadata_cols: Column) -> DataFrame:
    """Return each non-blank ``line``, stripped of its line ending, with an ``is_header`` flag."""
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    may_be_header = (F.col("_metadata.file_block_start") == 0) & ~is_blank(line)
    is_header = _is_first_row_in_file(
        F.when(may_be_header, F.xxhash64("_metadata.file_path"))
    )
    flagged_df = text_df.withColumns(
        {**metadata_cols, "line": line, "is_header": is_header}
    )
    return flagged_df.filter(~is_blank(F.col("line"))).drop("value")


def _is_first_row_in_file(file_hash: Column) -> Column:
    """Flag the first row for each file hash, ignoring rows where the hash is null.

    A task reads a file's lines in order, but SQL expressions cannot access the previous row without
    a shuffle, so this uses an Arrow UDF. Only the hashes go to Python; the text stays in the JVM.
    """

    def flag_first_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_hash = None
        for batch in batches:
            is_first = batch.is_valid().to_numpy(zero_copy_only=False).copy()
            if len(hashes := batch.drop_null().to_numpy()):
                is_first[is_first] = np.append(
                    hashes[0] != prev_hash, hashes[1:] != hashes[:-1]
                )
                prev_hash = hashes[-1]
            yield pa.array(is_first)

    return F.arrow_udf(flag_first_rows, "boolean").asNondeterministic()(file_hash)


def _infer_schema(text_df: DataFrame) -> StructType:
    headers = (
        _get_non_blank_lines(text_df)
        .filter("is_header")
        .select(split_fields(F.col("line")))
        .take(1)
    )
    names = [name or f"_c{i}" for (fields,) in headers for i, name in enumerate(fields)]
    positional_fields = [StructField(f"_c{i}", StringType()) for i in range(len(names))]
    strings_df = parse_lines(text_df, StructType(positional_fields))
    (ddl_types,) = strings_df.agg(
        F.array(*map(narrowest_type, columns(strings_df.columns)))
    ).first()
    return StructType(list(map(StructField, names, map(DataType.fromDDL, ddl_types))))
