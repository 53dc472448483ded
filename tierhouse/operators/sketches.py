"""Single-pass approximate aggregates with fixed memory per task. Only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.operators.reshape import fill_missing_labels
from tierhouse.runtime import get_shuffle_partitions

# 2**15 registers give a standard error of 0.6%.
_HLL_BITS = 15
# Pre-aggregate sketches into this many groups so no task has to merge one from every partition.
_MERGE_GROUPS = 256
# Quantile summaries merge in a single step, so cap their number by coalescing the scan instead.
_MAX_SUMMARIES = 16_384
# A key is hot if it would fill half a shuffle partition and has at least this fraction of all rows.
# This bounds the number of hot keys; milder skew is left to adaptive query execution.
_MIN_HOT_SHARE = 0.001


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def _distinct_sketch(value: Column) -> Column:
    # Hash first to support all data types and count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)


def _merged_estimate(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def distinct_estimates(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("value_count"),
            _distinct_sketch(column(name)).alias("sketch"),
        )
        for name in column_names
    ]
    estimates_df = (
        _with_merge_group(df.select(*columns(column_names)))
        .groupBy("_merge_group")
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            _merged_estimate("sketch").alias("distinct_estimate"),
        )
    )
    return fill_missing_labels(
        estimates_df, "column_name", column_names, ["value_count", "distinct_estimate"]
    )


def quantile_estimates(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return approximate percentiles for each group and measure.

    Each estimate is an input value whose rank is within ``rank_error`` of the requested rank.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.percentile_approx(column(name).cast("double"), fractions, accuracy).alias(
                "values"
            ),
        )
        for name in measures
    ]
    percentile = F.array(*map(F.lit, percentiles))[F.col("position")]
    return (
        df.coalesce(_MAX_SUMMARIES)
        .groupBy(column(group_col))
        .agg(F.count("*").alias("row_count"), F.array(*summaries).alias("summaries"))
        .select(column(group_col), "row_count", F.inline("summaries"))
        .select("*", F.posexplode("values").alias("position", "estimate"))
        .select(
            column(group_col),
            "measure",
            percentile.alias("pct"),
            "row_count",
            "estimate",
        )
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return keys with at least ``min_share`` of the non-null-key rows, with estimated counts.

    Every qualifying key is returned, and no key below half the threshold is. The count error is
    less than a quarter of the threshold.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(16 / min_share)
    max_candidates = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", column(key), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    return (
        _with_merge_group(df.select(column(key)).filter(column(key).isNotNull()))
        .groupBy("_merge_group")
        .agg(F.count("*").alias("keyed_rows"), sketch.alias("sketch"))
        .groupBy(F.lit(True))
        .agg(F.sum("keyed_rows").alias("keyed_rows"), merged_sketch.alias("sketch"))
        .select("keyed_rows", F.inline(top_k))
        .filter(F.col("count") >= 0.75 * min_share * F.col("keyed_rows"))
        .select(F.col("item").alias(key), F.col("count").alias("row_estimate"))
    )


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key, using a single scan of the key columns.

    Null keys are included because they also shuffle to a single task.
    """
    min_share = max(0.5 / get_shuffle_partitions(df.sparkSession), _MIN_HOT_SHARE)
    hashes_df = df.select(F.xxhash64(*columns(keys)).alias("hash"))
    return [
        row["hash"] for row in heavy_hitters(hashes_df, "hash", min_share).collect()
    ]


def rolling_distinct(
    df: DataFrame, key: str, date_col: str, window_days: int
) -> DataFrame:
    """Estimate distinct keys for each input date and the ``window_days`` days ending on it."""
    daily_df = df.groupBy(column(date_col)).agg(
        _distinct_sketch(column(key)).alias("sketch")
    )
    day_offset = F.col("age")
    day_estimate = F.when(day_offset == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add(column(date_col), day_offset).alias(date_col))
        .agg(
            F.max(day_estimate).alias("day_estimate"),
            _merged_estimate("sketch").alias("window_estimate"),
        )
        .filter(F.col("day_estimate").isNotNull())
    )
