"""Derive customer traits, the categorical input features of the churn model.

A trait is a category value or a binned measure, such as ``contract=Monthly`` or
``tenure=6..12``. Binning keeps outliers such as a mistyped charge or tenure from skewing the model,
and null, NaN and unseen values need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.plans.subscribers import CATEGORICAL_COLUMNS, with_churned
from tierhouse.runtime import collect_bounded, materialize

# Bin edges for each measure: tenure in months, and the monthly charge.
BIN_EDGES = {
    "tenure": (3, 6, 12, 24, 36, 48, 60, 78),
    "monthlycharges": (30, 50, 70, 85, 100),
}
ATTRIBUTES = (*CATEGORICAL_COLUMNS, "seniorcitizen", *BIN_EDGES)


def attribute_value(attribute: str) -> Column:
    """Return the attribute's category value or bin label as a non-null string column."""
    value_sql = f"string({attribute})"
    if edges := BIN_EDGES.get(attribute):
        bounds = pairwise(("", *edges))
        when_clauses = " ".join(
            f"WHEN {attribute} < {high} THEN '{low}..{high}'" for low, high in bounds
        )
        is_number = f"{attribute} IS NOT NULL AND NOT isnan({attribute})"
        value_sql = f"CASE {when_clauses} WHEN {is_number} THEN '{edges[-1]}..' END"
    return F.expr(f"coalesce({value_sql}, '(unknown)')")


def _encode_traits(values: Iterable[Column]) -> Column:
    pairs = zip(ATTRIBUTES, values, strict=True)
    return F.array(
        *[F.concat(F.lit(f"{name}="), value) for name, value in pairs]
    ).alias("traits")


def with_traits(customers_df: DataFrame) -> DataFrame:
    """Add a ``traits`` array column with one trait per attribute."""
    return customers_df.select("*", _encode_traits(map(attribute_value, ATTRIBUTES)))


def build_training_profiles(
    customers_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build training profiles: labelled customers counted by ``traits``, ``label`` and ``keep``.

    The number of profiles, and therefore the training cost, plateaus as the table grows.
    They are materialised in scratch storage because training reads them many times.
    """
    values = [attribute_value(name).alias(name) for name in ATTRIBUTES]
    profiles_df = (
        with_churned(customers_df)
        .filter(F.col("churned").isNotNull())
        .groupBy(*keep, F.col("churned").cast("double").alias("label"), *values)
        .agg(F.count("*").alias("customers"))
    )
    materialized_df = materialize(profiles_df, "profiles")
    return materialized_df.select(
        *keep, _encode_traits(map(F.col, ATTRIBUTES)), "label", "customers"
    )


def collect_distinct_traits(profiles_df: DataFrame, max_traits: int) -> list[str]:
    """Return the sorted distinct traits. Raises if there are more than ``max_traits``."""
    traits_df = profiles_df.select(F.explode("traits").alias("trait")).distinct()
    return sorted(collect_bounded(traits_df, max_traits, "traits")["trait"].to_pylist())


def count_customers(profiles_df: DataFrame) -> int:
    """Return the total number of customers represented by the profiles."""
    return profiles_df.agg(F.sum("customers")).first()[0] or 0
