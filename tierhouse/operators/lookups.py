"""Skew-safe joins between a fact table and dimension tables of any size.

A dimension is broadcast only if its joined columns fit within the broadcast threshold. Larger
dimensions use a shuffle join with salting: the fact rows of each hot key are spread across many
tasks, and only that key's dimension rows are replicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.operators.sketches import hot_key_hashes
from tierhouse.runtime import run_concurrently, can_broadcast, get_shuffle_partitions

MATCH = "_match"
_SALT = "_salt"
_MAX_SALTS = 4_096


@dataclass(frozen=True)
class Lookup:
    """A foreign key from a fact table to a dimension table.

    Attributes:
        column: The foreign key column in the fact table.
        dimension: The referenced dimension table.
        key: The dimension's join key, if its name differs from ``column``.
        unique_in_fact: True if ``column`` is unique in the fact table. Skips hot key detection.
    """

    column: str
    dimension: DataFrame
    key: str | None = None
    unique_in_fact: bool = False

    @cached_property
    def is_small(self) -> bool:
        """True if the dimension's keys are small enough to broadcast."""
        return can_broadcast(self.keys())

    def rows(self) -> DataFrame:
        """Return the dimension rows with a non-null join key, renaming the key to ``MATCH``."""
        renamed_df = self.dimension.withColumnRenamed(self.key or self.column, MATCH)
        return renamed_df.filter(F.col(MATCH).isNotNull())

    def keys(self) -> DataFrame:
        """Return the dimension's non-null join keys as ``MATCH``, including duplicates."""
        return self.rows().select(MATCH)

    def narrowed_to(self, fact_df: DataFrame) -> Lookup:
        """Prune a large dimension to a small fact table's keys, without shuffling the dimension."""
        if self.is_small or not can_broadcast(fact_df):
            return self
        fact_keys = F.broadcast(fact_df.select(column(self.column).alias(MATCH)))
        matched_keys = self.keys().join(fact_keys, MATCH, "left_semi").distinct()
        # The number of matched keys is bounded by the fact's row count, so they fit on the driver.
        local_df = fact_df.sparkSession.createDataFrame(
            matched_keys.toArrow(), matched_keys.schema
        )
        return replace(self, dimension=local_df, key=MATCH)


def join_lookups(
    fact_df: DataFrame,
    lookups: Sequence[Lookup],
    how: str,
    get_dim_df: Callable[[Lookup], DataFrame] = Lookup.rows,
) -> DataFrame:
    """Join the fact table to each lookup in turn, using an inner, left, semi or anti join.

    ``get_dim_df`` returns the right side of each join: the join key as ``MATCH``, which is dropped
    afterwards, and any columns to add.
    """
    dim_dfs = {lookup.column: get_dim_df(lookup) for lookup in lookups}
    shuffle_cols = {
        name for name, dim_df in dim_dfs.items() if not can_broadcast(dim_df)
    }
    skew_candidates = [
        lookup.column
        for lookup in lookups
        if lookup.column in shuffle_cols and not lookup.unique_in_fact
    ]
    hash_lists = run_concurrently(
        fact_df.sparkSession,
        lambda name: hot_key_hashes(fact_df, [name]),
        skew_candidates,
    )
    hot_hashes_by_col = dict(zip(skew_candidates, hash_lists, strict=True))
    for name, dim_df in dim_dfs.items():
        if hot_hashes := hot_hashes_by_col.get(name):
            fact_df = _salted_join(fact_df, name, dim_df, how, hot_hashes)
        else:
            right_df = dim_df if name in shuffle_cols else F.broadcast(dim_df)
            fact_df = fact_df.join(right_df, column(name) == F.col(MATCH), how).drop(
                MATCH
            )
    return fact_df


def _salted_join(
    fact_df: DataFrame, key_col: str, dim_df: DataFrame, how: str, hot_hashes: list[int]
) -> DataFrame:
    key = column(key_col)
    num_salts = min(4 * get_shuffle_partitions(fact_df.sparkSession), _MAX_SALTS)
    # Hashing the partition ID spreads identical rows across salts. Every salt matches the same
    # dimension rows, so the result does not depend on which salt a row gets.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), F.struct("*")), F.lit(num_salts)
    ).cast("int")
    salted_df = fact_df.withColumn(
        _SALT, F.when(F.xxhash64(key).isin(hot_hashes), salt).otherwise(0)
    )
    # Equal numbers of different types hash differently, so cast to the fact key's type first.
    is_hot = F.xxhash64(
        F.col(MATCH).try_cast(fact_df.select(key).schema[0].dataType)
    ).isin(hot_hashes)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = dim_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), max_salt))
    )
    join_condition = (key == F.col(MATCH)) & (F.col(_SALT) == F.col("_copy"))
    return salted_df.join(replicated_df, join_condition, how).drop(
        MATCH, _SALT, "_copy"
    )
