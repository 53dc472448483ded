"""Check the referential integrity of fact tables without join fan-out. Null keys never match."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.operators.lookups import MATCH, Lookup, join_lookups
from tierhouse.operators.quality import Rule, row_count
from tierhouse.operators.reshape import unpivot_columns, union_with_label


@dataclass(frozen=True)
class ForeignKeysExist(Rule):
    """Quality rule requiring every foreign key to exist in its dimension. Counts orphan rows."""

    kind = "resolves"
    lookups: tuple[Lookup, ...]

    @property
    def column(self) -> str:
        """The foreign key column names, comma-separated."""
        return ",".join(lookup.column for lookup in self.lookups)

    def observe(self, df: DataFrame) -> Column:
        keys = df.select(*[column(lookup.column) for lookup in self.lookups])
        return F.count("*") - row_count(drop_orphans(keys, self.lookups)).scalar()


def drop_orphans(fact: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Keep only the fact rows whose foreign keys all exist in their dimensions."""
    # Apply broadcast lookups first, so that the rows they filter out are never shuffled.
    ordered_lookups = sorted(lookups, key=lambda lookup: not lookup.is_small)
    return join_lookups(fact, ordered_lookups, "left_semi", Lookup.keys)


def _with_match_counts(
    fact: DataFrame, lookups: Sequence[Lookup]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return all fact rows and, per key column, an expression counting the matching dimension rows."""
    count_cols = {
        lookup.column: f"_matches_{index}" for index, lookup in enumerate(lookups)
    }

    def count_by_key(lookup: Lookup) -> DataFrame:
        return (
            lookup.keys()
            .groupBy(MATCH)
            .agg(F.count("*").alias(count_cols[lookup.column]))
        )

    joined = join_lookups(fact, lookups, "left", count_by_key)
    return joined, {
        key: F.zeroifnull(count_col) for key, count_col in count_cols.items()
    }


def with_unresolved_keys(
    fact: DataFrame, lookups: Sequence[Lookup], output_col: str
) -> DataFrame:
    """Add an array column listing the foreign key columns that have no match in their dimension."""
    joined, match_counts = _with_match_counts(fact, lookups)
    unresolved_keys = F.array(
        *[F.when(count == 0, key) for key, count in match_counts.items()]
    )
    return joined.select(
        *columns(fact.columns), F.array_compact(unresolved_keys).alias(output_col)
    )


def with_join_fanout(
    fact: DataFrame, lookups: Sequence[Lookup], output_col: str
) -> DataFrame:
    """Add the number of rows that each fact row would produce if inner-joined to the dimensions.

    Only per-key counts are joined, so the fan-out is never materialised.
    """
    joined, match_counts = _with_match_counts(fact, lookups)
    fanout = math.prod(match_counts.values(), start=F.lit(1).cast("bigint"))
    return joined.select(*columns(fact.columns), fanout.alias(output_col))


def orphan_keys(fact: DataFrame, lookups: Sequence[Lookup], time_col: str) -> DataFrame:
    """Return each key missing from its dimension, with its fact row count and earliest ``time_col``.

    Keys are aggregated before the anti join, so a hot key contributes only one row to it. All key
    columns must have the same type.
    """
    fact_keys = (
        unpivot_columns(fact, [lookup.column for lookup in lookups], keep=[time_col])
        .groupBy(
            F.col("column_name").alias("key_column"), F.col("value").alias("key_value")
        )
        .agg(
            F.count("*").alias("fact_rows"), F.min(column(time_col)).alias("first_seen")
        )
    )
    dimension_keys = union_with_label(
        {lookup.column: lookup.keys().toDF("key_value") for lookup in lookups},
        "key_column",
    )
    return fact_keys.join(dimension_keys, ["key_column", "key_value"], "left_anti")
