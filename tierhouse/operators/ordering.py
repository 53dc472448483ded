"""Skew-safe window operations that stay parallel when one key dominates the table.

A standard window sends all rows of a key to one task. These operators first range-partition the
rows into partitions of roughly equal size, splitting hot keys if necessary. One window then runs
within each partition, and a second combines a key's partitions using only their boundary rows.
Results do not depend on the partition boundaries. Where most keys have few rows, only hot keys use
this two-phase approach, and all others are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.operators.sketches import hot_key_hashes

_PARTITION_ID = "_slice"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Use the input partition ID as a tiebreaker so that even identical rows are spread out.
    tagged_df = df.withColumn(_PARTITION_ID, F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *columns(keys), *order_by, F.col(_PARTITION_ID)
    )
    return partitioned_df.withColumn(_PARTITION_ID, F.spark_partition_id())


def _partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*columns(keys), _PARTITION_ID)


def _boundary_window(keys: Sequence[str], is_boundary: Column) -> WindowSpec:
    """Build an ordered window over each key's boundary rows; other rows group by partition."""
    return Window.partitionBy(
        *columns(keys), F.when(~is_boundary, F.col(_PARTITION_ID))
    ).orderBy(_PARTITION_ID, "_position")


def _apply_with_hot_key_split(
    df: DataFrame,
    keys: Sequence[str],
    transform_regular_keys: Callable[[DataFrame], DataFrame],
    transform_hot_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform hot keys and regular keys separately, then union the results."""
    hot_hashes = hot_key_hashes(df, keys)
    if not hot_hashes:
        return transform_regular_keys(df)
    is_hot = F.xxhash64(*columns(keys)).isin(hot_hashes)
    return transform_regular_keys(df.filter(~is_hot)).union(
        transform_hot_keys(df.filter(is_hot))
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a skew-safe ``lead``: ``value`` from the key's next row, or null for its last row."""

    def transform_regular_keys(regular_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*columns(keys)).orderBy(*order_by)
        return regular_df.withColumn(output_col, F.lead(value).over(key_window))

    def transform_hot_keys(hot_df: DataFrame) -> DataFrame:
        local_window = _partition_window(keys).orderBy(*order_by)
        value_struct = F.struct(value.alias("value"))
        partial_df = _range_partition(hot_df, keys, order_by).withColumns(
            {
                "_position": F.row_number().over(local_window),
                "_next": F.lead(value_struct).over(local_window),
            }
        )
        boundary_window = _boundary_window(
            keys, (F.col("_position") == 1) | F.col("_next").isNull()
        )
        next_struct = F.coalesce("_next", F.lead(value_struct).over(boundary_window))
        return partial_df.select(
            *columns(df.columns), next_struct["value"].alias(output_col)
        )

    return _apply_with_hot_key_split(
        df, keys, transform_regular_keys, transform_hot_keys
    )


def run_starts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    state: Column,
    time_col: str,
    end_time_col: str,
) -> DataFrame:
    """Return each key's first row and the rows where ``state`` changes (null-safe comparison).

    Adds ``end_time_col``, the ``time_col`` of the key's next state change, or null if there is
    none. ``time_col`` must not contain nulls.
    """
    state_struct = F.struct(state.alias("state"))
    next_time = F.lead(column(time_col))

    def has_changed(window: WindowSpec) -> Column:
        return ~state_struct.eqNullSafe(F.lag(state_struct).over(window))

    def filter_starts(input_df: DataFrame, is_start: Column) -> DataFrame:
        return (
            input_df.withColumn("_starts", is_start).filter("_starts").drop("_starts")
        )

    def transform_regular_keys(regular_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*columns(keys)).orderBy(*order_by)
        return filter_starts(regular_df, has_changed(key_window)).withColumn(
            end_time_col, next_time.over(key_window)
        )

    def transform_hot_keys(hot_df: DataFrame) -> DataFrame:
        # Treat a partition's first row as a run start until compared with the previous partition.
        local_window = _partition_window(keys).orderBy(*order_by)
        position = F.col("_position")
        partial_df = filter_starts(
            _range_partition(hot_df, keys, order_by), has_changed(local_window)
        ).withColumns(
            {
                "_position": F.row_number().over(local_window),
                "_next": next_time.over(local_window),
            }
        )
        # The second row is also a boundary: it ends the previous run if the first row continues it.
        boundary_window = _boundary_window(
            keys, (position <= 2) | F.col("_next").isNull()
        )
        starts_df = filter_starts(
            partial_df, (position > 1) | has_changed(boundary_window)
        )
        end_time = F.coalesce("_next", next_time.over(boundary_window))
        return starts_df.select(*columns(df.columns), end_time.alias(end_time_col))

    return _apply_with_hot_key_split(
        df, keys, transform_regular_keys, transform_hot_keys
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight_col: str
) -> DataFrame:
    """Add ``weight_before`` (the sum over preceding rows) and ``weight_total`` for each key.

    With no keys, this ranks the whole table without moving it to a single partition. ``order_by``
    must not produce ties.
    """
    partition_window = _partition_window(keys)
    local_window = partition_window.orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = _range_partition(df, keys, order_by).withColumns(
        {
            "_position": F.row_number().over(local_window),
            "_before": F.sum(column(weight_col)).over(running_window)
            - column(weight_col),
            "_slice_weight": F.sum(column(weight_col)).over(partition_window),
        }
    )
    is_first = F.col("_position") == 1
    boundary_window = _boundary_window(keys, is_first)

    def sum_partition_weights(frame_end: int) -> Column:
        return F.sum("_slice_weight").over(
            boundary_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    offsets_df = partial_df.withColumns(
        {
            "_offset": F.when(
                is_first,
                sum_partition_weights(Window.currentRow) - F.col("_slice_weight"),
            ),
            "_total": F.when(
                is_first, sum_partition_weights(Window.unboundedFollowing)
            ),
        }
    )
    return offsets_df.select(
        *columns(df.columns),
        (F.max("_offset").over(partition_window) + F.col("_before")).alias(
            "weight_before"
        ),
        F.max("_total").over(partition_window).alias("weight_total"),
    )
