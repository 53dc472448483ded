"""Revenue and churn metrics for dashboards.

Customers whose churn label is neither yes nor no are unlabelled and excluded from churn rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.jobs.inputs import SILVER_INPUT_TABLE, read_input
from tierhouse.operators import outcomes
from tierhouse.operators.dedupe import top_per_group
from tierhouse.operators.ranks import with_band
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.subscribers import (
    CATEGORICAL_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    PLAN_COLUMNS,
    SERVICE_COLUMNS,
    with_churned,
)


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_churned(read_input(spark, data_dir, SILVER_INPUT_TABLE))


def churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lost monthly revenue for each value of each customer attribute."""
    attributes = [*CATEGORICAL_COLUMNS, "issenior"]
    rates_df = outcomes.outcome_rates(
        _read_customers(spark, data_dir), attributes, "churned", "monthlycharges"
    )
    return rates_df.withColumnsRenamed(
        {
            "column_name": "attribute_name",
            "value": "attribute_value",
            "row_count": "customers",
            "known": "labelled",
            "positive": "churned",
            "rate": "churn_rate",
            "positive_amount": "churned_monthly",
        }
    )


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's association with churn: chi-square and Cramer's V (0-1)."""
    association_df = outcomes.association(
        _read_customers(spark, data_dir), CATEGORICAL_COLUMNS, "churned"
    )
    return association_df.withColumnsRenamed(
        {"column_name": "attribute_name", "known": "labelled"}
    )


def tenure_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers retained beyond each month of tenure, per contract."""
    survival_df = outcomes.survival_curves(
        _read_customers(spark, data_dir), "contract", "tenure", "churned"
    )
    return survival_df.withColumnsRenamed(
        {"events": "churned", "survival": "retention"}
    )


def service_bundles(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find frequent itemsets of services, with the lift and churned customer count of each."""
    service_flags_df = _read_customers(spark, data_dir).withColumns(
        {name: F.col(name) == "Yes" for name in SERVICE_COLUMNS}
    )
    return outcomes.frequent_itemsets(
        service_flags_df, SERVICE_COLUMNS, "churned", min_percent
    ).withColumnsRenamed(
        {
            "items": "bundle",
            "item_count": "bundle_size",
            "holders": "customers",
            "positive": "churned",
        }
    )


def top_lost_customers(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top churned customers by total charges, per contract and internet service.

    Intended for targeting win-back offers.
    """
    group_columns = ["contract", "internetservice"]
    churned_df = _read_customers(spark, data_dir).filter("churned")
    ranked_df = top_per_group(
        churned_df, group_columns, [F.desc("totalcharges"), F.asc(KEY)], size
    )
    return ranked_df.select(KEY, *group_columns, "place", *MEASURE_COLUMNS)


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and churn by monthly charge decile, where decile 1 is the highest."""
    return (
        with_band(_read_customers(spark, data_dir), "monthlycharges", KEY, 10, "decile")
        .groupBy("decile")
        .agg(
            F.count("*").alias("customers"),
            F.min("monthlycharges").alias("min_charge"),
            F.max("monthlycharges").alias("max_charge"),
            F.sum("monthlycharges").alias("monthly_total"),
            F.avg(F.col("churned").cast("int")).alias("churn_rate"),
        )
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of customers, revenue and churn by contract, service and payment method.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values in the data. It
    is a bitmask of the rolled-up columns: 4 for contract, 2 for service and 1 for payment method.
    """
    # Pre-aggregate to the finest grain so the cube does not expand each customer row into eight.
    aggregated_df = (
        _read_customers(spark, data_dir)
        .groupBy(*PLAN_COLUMNS)
        .agg(
            F.count("*").alias("customers"),
            F.count_if("churned").alias("churned"),
            F.sum("monthlycharges").alias("monthly_total"),
            F.sum("totalcharges").alias("billed_total"),
            F.sum("tenure").alias("months"),
        )
    )
    cube_df = aggregated_df.cube(*PLAN_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[
            F.sum(name).alias(name)
            for name in ("customers", "churned", "monthly_total", "billed_total")
        ],
        (F.sum("months") / F.sum("customers")).alias("mean_tenure"),
    )
    summary_df = cube_df.select("rolled_up", *cube_df.drop("rolled_up").columns)
    return Lakehouse.scratch(spark).gold.save("revenue_cube", summary_df)
