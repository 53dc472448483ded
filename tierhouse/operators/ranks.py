"""Exact quartiles and equal-frequency bands, computed without sorting the full table.

Both rank aggregated value counts rather than individual rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.functions.numbers import is_finite
from tierhouse.operators.dedupe import count_duplicates
from tierhouse.operators.lookups import Lookup, join_lookups
from tierhouse.operators.ordering import with_running_total
from tierhouse.runtime import collect_bounded, materialize

_ROWS = "_rows"


def _position_at(index: Column | int, num_buckets: int) -> Column:
    """Compute ``ceil(weight_total * index / num_buckets)`` using exact integer arithmetic."""
    return F.call_function(
        "div", F.col("weight_total") * index + (num_buckets - 1), F.lit(num_buckets)
    )


def quartiles(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``q1`` and ``q3`` per group of n values, at ranks ceil(n/4) and ceil(3n/4)."""
    value = column(value_col)
    counts_df = count_duplicates(df.select(column(group_col), value), _ROWS)
    ranked_df = with_running_total(counts_df, [group_col], [value], _ROWS)

    def get_quartile(index: int) -> Column:
        return F.max(F.when(F.col("weight_before") < _position_at(index, 4), value))

    return ranked_df.groupBy(column(group_col)).agg(
        get_quartile(1).alias("q1"), get_quartile(3).alias("q3")
    )


def find_outliers(
    df: DataFrame, group_col: str, value_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the rows more than ``iqr_multiplier`` IQRs below their group's Q1 or above its Q3.

    Adds ``q1``, ``q3`` and ``side`` (``low`` or ``high``). Only finite values are considered.
    """
    value = column(value_col)
    q1 = F.col("q1")
    q3 = F.col("q3")
    # Wrap the group in a struct to make the join key null-safe.
    finite_df = df.filter(is_finite(value)).withColumn(
        "_group", F.struct(column(group_col))
    )
    quartile_lookup = Lookup(
        "_group", materialize(quartiles(finite_df, "_group", value_col), "quartiles")
    )
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    joined_df = join_lookups(finite_df, [quartile_lookup], "inner").drop("_group")
    return joined_df.withColumn("side", side).filter(side.isNotNull())


def with_band(
    df: DataFrame, value_col: str, key: str, num_bands: int, output_col: str
) -> DataFrame:
    """Add a 1-based equal-frequency band, ordered by ``value_col`` descending, then by ``key``.

    Of n rows, the row at zero-based position i is in band ``floor(num_bands * i / n) + 1``. Only
    each band's first row is located; all other rows are assigned by comparison with those
    boundaries. ``key`` must be unique, and neither column may contain nulls.
    """
    value = column(value_col)
    band = F.lit(1)
    for boundary in _band_boundaries(
        df.select(value, column(key)), value_col, key, num_bands
    ):
        tied_at_or_after = (value == boundary[value_col]) & (
            column(key) >= boundary[key]
        )
        band += ((value < boundary[value_col]) | tied_at_or_after).cast("int")
    return df.withColumn(output_col, band)


def _band_boundaries(
    df: DataFrame, value_col: str, key: str, num_bands: int
) -> list[dict]:
    """Return the first row at or after each band's start position, excluding the first band."""
    value = column(value_col)
    rows_before = F.col("weight_before")
    counts_df = with_running_total(
        count_duplicates(df.select(value), _ROWS), [], [value.desc()], _ROWS
    )
    start_offsets = F.array(
        *[_position_at(index, num_bands) - rows_before for index in range(1, num_bands)]
    )
    offsets = F.filter(
        start_offsets, lambda offset: (offset >= 0) & (offset < F.col(_ROWS))
    )
    boundary_values_df = counts_df.select(value, offsets.alias("_offsets")).filter(
        F.size("_offsets") > 0
    )
    boundary_values = collect_bounded(
        boundary_values_df, num_bands, "values at which a band starts"
    )
    if not boundary_values.num_rows:
        return []

    # Use the key to break ties between rows that share a boundary value.
    candidates_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(boundary_values)), value_col
    )
    ranked_df = with_running_total(
        candidates_df.withColumn(_ROWS, F.lit(1)), [value_col], [column(key)], _ROWS
    )
    boundaries_df = ranked_df.withColumn("_offset", F.explode("_offsets")).filter(
        F.col("_offset") == rows_before
    )
    return collect_bounded(
        boundaries_df.select(value, column(key)), num_bands, "band starts"
    ).to_pylist()
