"""Score and explain a logistic churn model with a weight table and native column expressions.

This is about twice as fast as having Spark ML build a feature vector for every row.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.literals import json_literal
from tierhouse.learning.traits import ATTRIBUTES, attribute_value

# Spark map lookups are linear scans, so attribute values are hashed into buckets of about this size.
_VALUES_PER_MAP = 16


@dataclass(frozen=True)
class Scorecard:
    """An intercept and per-trait weights that sum to a customer's log-odds of churn."""

    intercept: float
    weights: Mapping[str, float]

    def weights_of(self, attribute: str) -> dict[str, float]:
        """Return the weights of one attribute, keyed by attribute value."""
        prefix = f"{attribute}="
        traits = [trait for trait in self.weights if trait.startswith(prefix)]
        return {trait.removeprefix(prefix): self.weights[trait] for trait in traits}


def _lookup_attribute_weights(
    cards: Sequence[Scorecard], card_index: Column | int
) -> dict[str, Column]:
    """Build a weight lookup expression per attribute. Unseen values get a weight of 0."""

    def lookup_weight(attribute: str) -> Column:
        weight_maps = [card.weights_of(attribute) for card in cards]
        num_buckets = 1 + max(map(len, weight_maps)) // _VALUES_PER_MAP
        buckets_by_card = [[{} for _ in range(num_buckets)] for _ in weight_maps]
        for buckets, weight_map in zip(buckets_by_card, weight_maps, strict=True):
            for level, weight in weight_map.items():
                buckets[zlib.crc32(level.encode()) % num_buckets][level] = weight
        value = attribute_value(attribute)
        bucket_index = (
            (F.crc32(value) % num_buckets).cast("int") if num_buckets > 1 else 0
        )
        bucket = json_literal(buckets_by_card, "array<array<map<string, double>>>")[
            card_index
        ][bucket_index]
        return F.zeroifnull(bucket[value])

    return {attribute: lookup_weight(attribute) for attribute in ATTRIBUTES}


def probability(cards: Sequence[Scorecard], card_index: Column | int = 0) -> Column:
    """Return each row's churn probability using the scorecard at the zero-based ``card_index``."""
    intercept = json_literal([card.intercept for card in cards], "array<double>")[
        card_index
    ]
    # Summing the lookups in one expression would generate a method too large for the JVM to compile.
    weights = F.array(*_lookup_attribute_weights(cards, card_index).values())
    log_odds = F.aggregate(weights, intercept, lambda acc, weight: acc + weight)
    return 1 / (1 + F.exp(-log_odds))


def with_reason_codes(
    customers_df: DataFrame, card: Scorecard, population_df: DataFrame, top_n: int
) -> DataFrame:
    """Return one row per customer and trait for the ``top_n`` traits that raise churn risk most.

    A trait's ``effect`` is its weight minus its attribute's mean weight in ``population_df``, i.e.
    its log-odds contribution relative to the average customer. Only traits with a positive effect
    are returned, ranked by ``reason_no``.
    """
    weights = _lookup_attribute_weights([card], 0)
    (mean_weights,) = population_df.agg(
        *[F.avg(weight).alias(name) for name, weight in weights.items()]
    ).collect()
    effects = [
        F.struct(
            (weight - (mean_weights[name] or 0.0)).alias("effect"),
            F.lit(name).alias("attribute_name"),
            attribute_value(name).alias("attribute_value"),
        )
        for name, weight in weights.items()
    ]
    top_effects = F.slice(F.reverse(F.array_sort(F.array(*effects))), 1, top_n)
    return (
        customers_df.select("*", F.posexplode(top_effects).alias("position", "reason"))
        .filter(F.col("reason.effect") > 0)
        .select(
            *customers_df.columns,
            (F.col("position") + 1).alias("reason_no"),
            "reason.*",
        )
    )
