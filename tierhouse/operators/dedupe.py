"""Deterministic deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns

_RANK = "_place"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` below 1,000, Spark applies the group limit within each input partition before the
    shuffle, so even a hot key shuffles only a few rows per partition.
    """
    window = Window.partitionBy(*columns(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        column(rank_col) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Return the first row for each key, treating null as a regular key value.

    Rows are sorted by ``order_by``, with ties broken by all non-key columns in schema order,
    ascending with nulls last. The result does not depend on input order or partitioning.
    """
    key_names = {key.lower() for key in keys}
    tiebreakers = [
        column(name).asc_nulls_last()
        for name in df.columns
        if name.lower() not in key_names
    ]
    if not tiebreakers:
        return df.distinct()
    return top_per_group(df, keys, [*order_by, *tiebreakers], 1, _RANK).drop(_RANK)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``sequence`` columns. Tied rows must be identical."""
    newest_first = [column(name).desc_nulls_last() for name in sequence]
    return top_per_group(df, keys, newest_first, 1, _RANK).drop(_RANK)


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are identical.

    On rows with string columns, this is about twice as fast as ``dropDuplicates``.
    """
    return latest_per_key(df, keys, sequence=keys)


def count_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*columns(df.columns)).agg(F.count("*").alias(count_col))
