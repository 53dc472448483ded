"""Small, reproducible samples of a large table for manual inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tierhouse.functions.names import column, columns
from tierhouse.operators.dedupe import count_duplicates, top_per_group
from tierhouse.operators.reshape import join_groups


def preview(df: DataFrame, num_rows: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if no order is given.

    If the first sort column is a string or numeric, only that column is scanned in full. Its upper
    bound is then pushed down as a filter, so the full-row scan can skip nearly every row group.
    """
    if not order_by:
        return df.limit(num_rows)
    sort_key = column(order_by[0])
    if isinstance(df.select(sort_key).schema[0].dataType, (StringType, NumericType)):
        ((upper_bound,),) = (
            df.select(sort_key)
            .orderBy(sort_key)
            .limit(num_rows)
            .agg(F.max(sort_key))
            .collect()
        )
        df = df.filter(sort_key.isNull() | (sort_key <= upper_bound))
    return df.orderBy(*columns(order_by)).limit(num_rows)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, num_rows: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``num_rows`` rows per stratum (all rows if fewer) and add ``stratum_size``.

    Rows are selected by a hash of their unique key, so the sample is uniform and unaffected by
    input order or task retries.
    """
    hash_order = [F.xxhash64(F.lit(seed), column(key)), column(key)]
    sample_df = top_per_group(df, strata, hash_order, num_rows, "_draw").drop("_draw")
    sizes_df = count_duplicates(df.select(*columns(strata)), "stratum_size")
    return join_groups(sample_df, sizes_df, strata)
