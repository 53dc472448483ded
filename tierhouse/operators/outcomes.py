"""Analyze how a binary outcome, such as churn, relates to other attributes.

The outcome is a boolean column in which null means unknown. Each operator aggregates the table to
counts in one scan and computes its statistics from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns, join_matching_names
from tierhouse.operators.reshape import unpivot_columns, fill_missing_labels


def outcome_rates(
    df: DataFrame, attributes: Sequence[str], outcome_col: str, amount_col: str
) -> DataFrame:
    """Compute counts, the positive rate and the positive rows' total amount per attribute value."""
    string_df = df.withColumns(
        {name: column(name).cast("string") for name in attributes}
    )
    known_count = F.count(column(outcome_col))
    positive_count = F.count_if(column(outcome_col))
    return (
        unpivot_columns(string_df, attributes, keep=[outcome_col, amount_col])
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("row_count"),
            known_count.alias("known"),
            positive_count.alias("positive"),
            F.try_divide(positive_count, known_count).alias("rate"),
            F.sum(F.when(column(outcome_col), column(amount_col)).otherwise(0.0)).alias(
                "positive_amount"
            ),
        )
    )


def association(
    df: DataFrame, attributes: Sequence[str], outcome_col: str
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each attribute and the outcome.

    Both are null unless the attribute has at least two values and both outcomes occur.
    """
    labeled_df = df.filter(column(outcome_col).isNotNull())
    overall_rate = labeled_df.agg(F.avg(column(outcome_col).cast("int"))).scalar()
    contingency_df = (
        unpivot_columns(labeled_df, attributes, keep=[outcome_col])
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("known"),
            F.count_if(column(outcome_col)).alias("positive"),
        )
        .withColumn("rate", overall_rate)
    )
    # For a binary outcome, a value's two chi-square terms sum to squared deviation / variance.
    expected = F.col("known") * F.col("rate")
    chi_square_term = F.try_divide(
        (F.col("positive") - expected) ** 2, expected * (1 - F.col("rate"))
    )
    chi_square = F.when(F.count("*") > 1, F.sum(chi_square_term))
    report_df = contingency_df.groupBy("column_name").agg(
        F.sum("known").alias("known"),
        F.count("*").alias("value_count"),
        chi_square.alias("chi_square"),
        F.sqrt(chi_square / F.sum("known")).alias("cramers_v"),
    )
    return fill_missing_labels(
        report_df, "column_name", attributes, zero=["known", "value_count"]
    )


def survival_curves(
    df: DataFrame, group_col: str, duration_col: str, outcome_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate for each group and duration.

    ``duration_col`` holds whole periods, such as months. The windows process one row per duration.
    """
    counts_df = (
        df.filter(column(outcome_col).isNotNull())
        .groupBy(*columns([group_col, duration_col]))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(column(outcome_col)).alias("events"),
        )
    )
    window = Window.partitionBy(column(group_col))
    at_risk = F.sum("leaving").over(window.orderBy(column(duration_col).desc()))
    period_survival = 1 - F.col("events") / F.col("at_risk")
    at_risk_df = counts_df.select(
        *columns([group_col, duration_col]), at_risk.alias("at_risk"), "events"
    )
    return at_risk_df.withColumn(
        "survival",
        F.product(period_survival).over(window.orderBy(column(duration_col))),
    )


def frequent_itemsets(
    df: DataFrame,
    items: Sequence[str],
    outcome_col: str,
    min_support_pct: int,
    max_items: int = 12,
) -> DataFrame:
    """Find the sets of boolean ``items`` columns with at least ``min_support_pct`` percent support.

    ``lift`` is an itemset's support divided by its expected support under independence. Rows are
    first counted by their exact itemset, giving at most ``2 ** max_items`` groups, and only those
    counts are expanded to subsets. Raises ``ValueError`` for more than ``max_items`` items.
    """
    if len(items) > max_items:
        raise ValueError(
            f"At most {max_items} items; use pyspark.ml.fpm.FPGrowth for more"
        )
    item_bits = {name: 1 << position for position, name in enumerate(items)}
    row_mask = sum(
        (F.when(column(name), bit).otherwise(0) for name, bit in item_bits.items()),
        F.lit(0),
    )
    subset = F.col("subset")
    # Every row contains the empty itemset, so its count is the table's row count.
    counts_df = (
        df.groupBy(row_mask.alias("held"))
        .agg(
            F.count("*").alias("holders"),
            F.count_if(column(outcome_col)).alias("positive"),
        )
        .withColumn("subset", F.explode(F.sequence(F.lit(0), "held")))
        .filter(subset.bitwiseAND(F.col("held")) == subset)
        .groupBy(subset)
        .agg(F.sum("holders").alias("holders"), F.sum("positive").alias("positive"))
    )
    itemsets_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("sets"),
        F.map_from_entries(F.collect_list(F.struct(subset, "holders"))).alias(
            "holders_of"
        ),
    ).select("holders_of", F.inline("sets"))

    def get_support(bitmask: Column | int) -> Column:
        return F.col("holders_of")[bitmask] / F.col("holders_of")[0]

    contains_item = {
        name: subset.bitwiseAND(bit) > 0 for name, bit in item_bits.items()
    }
    expected_support = F.lit(1.0)
    for name, bit in item_bits.items():
        expected_support *= F.when(contains_item[name], get_support(bit)).otherwise(1.0)
    is_frequent = F.col("holders") * 100 >= F.col("holders_of")[0] * min_support_pct
    return itemsets_df.filter((subset > 0) & is_frequent).select(
        join_matching_names(contains_item).alias("items"),
        F.bit_count(subset).alias("item_count"),
        "holders",
        "positive",
        (get_support(subset) / expected_support).alias("lift"),
    )
