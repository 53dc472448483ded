"""Diff and merge two snapshots of a table that share a unique, non-null key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns, join_matching_names
from tierhouse.functions.text import split_tsv_line
from tierhouse.operators.reshape import text_columns, pack_text_columns


def _non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on the keys, with each side's other columns in a struct (null if absent)."""
    values = F.struct(*columns(_non_key_columns(old_df, keys)))
    old_rows = old_df.select(*columns(keys), values.alias("_old"))
    new_rows = new_df.select(*columns(keys), values.alias("_new"))
    return old_rows.join(new_rows, list(keys), "full")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys, with the columns that changed.

    String columns are packed into one TSV line for the join and unpacked only if the lines differ.
    """
    text_cols = [
        name
        for name in text_columns(old_df.drop(*keys))
        if name in text_columns(new_df)
    ]
    old_packed, new_packed = (
        pack_text_columns(df, text_cols, "_line") for df in (old_df, new_df)
    )
    before, after = F.col("_old"), F.col("_new")

    def unpack_if_changed(row: Column) -> Column:
        return split_tsv_line(F.when(before["_line"] != after["_line"], row["_line"]))

    def has_changed(name: str) -> Column:
        if name in text_cols:
            return F.get("_was", text_cols.index(name)) != F.get(
                "_now", text_cols.index(name)
            )
        return ~before[name].eqNullSafe(after[name])

    change_flags = {name: has_changed(name) for name in _non_key_columns(old_df, keys)}
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        _join_snapshots(old_packed, new_packed, keys)
        .filter(~before.eqNullSafe(after))
        .withColumns(
            {"_was": unpack_if_changed(before), "_now": unpack_if_changed(after)}
        )
        .select(
            *columns(keys),
            change_type.alias("difference"),
            F.when(change_type == "changed", join_matching_names(change_flags)).alias(
                "changed_columns"
            ),
        )
    )


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], action_col: str
) -> DataFrame:
    """Upsert the source into the target, inserting new keys and replacing matched rows in full.

    ``action_col`` is set to ``inserted``, ``updated``, ``unchanged`` (the source row was identical)
    or ``kept`` (the key was not in the source).
    """
    before, after = F.col("_old"), F.col("_new")
    action = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "kept")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    merged_df = _join_snapshots(target, source, keys).withColumn(
        "_row", F.coalesce(after, before)
    )
    flattened_df = merged_df.select(*columns(keys), "_row.*", action.alias(action_col))
    return flattened_df.select(*columns(target.columns), column(action_col))
