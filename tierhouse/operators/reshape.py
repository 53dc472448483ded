"""Reshaping helpers shared by reports, such as unions and unpivots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierhouse.functions.logic import all_of
from tierhouse.functions.names import column, columns
from tierhouse.functions.text import encode_tsv_line
from tierhouse.runtime import create_local_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union named DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_columns_of(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add the columns of ``reference_df`` that are missing from ``df``, as typed nulls."""
    missing = [field for field in reference_df.schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def with_computed_once(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but avoid re-evaluating expensive expressions on reuse.

    Spark inlines a projected expression into each filter and lambda that uses it. It never inlines
    the output of a generator, even one that yields a single row.
    """
    if not exprs:
        return df
    result_struct = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    computed_df = df.withColumn("_computed", F.explode(F.array(result_struct)))
    unpacked = {name: F.col("_computed")[name] for name in exprs}
    return computed_df.withColumns(unpacked).drop("_computed")


def text_columns(df: DataFrame) -> list[str]:
    """Return string column names, excluding collated columns, which may not compare exactly."""
    return [field.name for field in df.schema if field.dataType == StringType()]


def pack_text_columns(
    df: DataFrame, col_names: Sequence[str], output_col: str
) -> DataFrame:
    """Replace string columns needed only for comparison with one :func:`encode_tsv_line` column.

    Spark uses 16 bytes per row even for a string as short as ``No``, so packing many short strings
    into one makes them much cheaper to shuffle and sort.
    """
    return df.withColumn(output_col, encode_tsv_line(columns(col_names))).drop(
        *col_names
    )


def unpivot_columns(
    df: DataFrame, col_names: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and ``value`` rows, so one aggregation can cover all columns."""
    return df.unpivot(columns(keep), columns(col_names), "column_name", "value")


def fill_missing_labels(
    report_df: DataFrame,
    label_col: str,
    labels: Iterable[str],
    zero: Sequence[str] = (),
) -> DataFrame:
    """Add rows for labels missing from a grouped report; fill nulls in ``zero`` columns with 0."""
    labels_df = create_local_dataframe(
        report_df.sparkSession, [(label,) for label in labels], f"{label_col} string"
    )
    return labels_df.join(report_df, label_col, "left").fillna(0, list(zero))


def join_groups(df: DataFrame, groups_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add group-level columns to each row using a null-safe inner join on the keys."""
    aliases = {key: f"_group_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(groups_df.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )
