"""Silver-to-gold jobs: dimensions, fact tables, full star schemas and key audits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    CHANGES_TABLE,
    SILVER_INPUT_TABLE,
    build_fact_lookups,
    input_path,
    read_input,
    build_serving_lookups,
)
from tierhouse.operators.cleanse import CleanseSpec, cleanse
from tierhouse.operators.dedupe import drop_copies
from tierhouse.operators.foreign_keys import drop_orphans, orphan_keys, with_join_fanout
from tierhouse.operators.profile import dependency_strength
from tierhouse.operators.quality import Between, load_or_empty
from tierhouse.operators.star import (
    Dimension,
    Grain,
    StarSchema,
    build_dimension,
    join_star,
    project_fact,
)
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.stages import load_gold
from tierhouse.plans.stars import write_dimensions, write_fact, write_surrogate_star
from tierhouse.plans.subscribers import (
    ADD_ON_COLUMNS,
    DIM_CONTRACT,
    DIM_CUSTOMER,
    DIM_PAYMENT,
    DIM_SERVICES,
    CHANGE_FEED,
    KEY,
    MEASURE_COLUMNS,
    PLAN_COLUMNS,
    SILVER_SCHEMA,
    STAR,
    SUBSCRIBERS,
    extract_fact_rows,
)

SURROGATE_STAR = StarSchema(
    STAR.fact,
    tuple(
        Dimension(
            dimension.role,
            f"{dimension.role}_key",
            dimension.columns,
            Grain.COMBINATION,
        )
        for dimension in (DIM_CONTRACT, DIM_SERVICES, DIM_PAYMENT)
    ),
    (KEY, *MEASURE_COLUMNS),
)

ORDER_LINES_SPEC = CleanseSpec(
    required=("l_quantity", "l_extendedprice"),
    checks={"negative_quantity": Between("l_quantity", low=0)},
)
# Dimension table -> (primary key, foreign key in the order lines fact table).
ORDER_JOIN_KEYS = {
    "orders": ("o_orderkey", "l_orderkey"),
    "part": ("p_partkey", "l_partkey"),
    "supplier": ("s_suppkey", "l_suppkey"),
}


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with household and phone attributes."""
    return build_dimension(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), DIM_CUSTOMER
    )


def dim_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contract, keeping its first billing option in sort order."""
    return build_dimension(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), DIM_CONTRACT
    )


def dim_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per internet service, keeping its first add-on combination in sort order."""
    return build_dimension(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), DIM_SERVICES
    )


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment methods."""
    return build_dimension(read_input(spark, data_dir, SILVER_INPUT_TABLE), DIM_PAYMENT)


def dim_contract_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of contract and billing option."""
    dimension = replace(DIM_CONTRACT, grain=Grain.COMBINATION)
    return build_dimension(read_input(spark, data_dir, SILVER_INPUT_TABLE), dimension)


def dim_services_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of internet service and add-ons."""
    dimension = replace(DIM_SERVICES, grain=Grain.COMBINATION)
    return build_dimension(read_input(spark, data_dir, SILVER_INPUT_TABLE), dimension)


def not_null_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer dimension directly from bronze, dropping rows with a null customer ID."""
    bronze_attributes = tuple(
        name for name in DIM_CUSTOMER.attributes if name != "issenior"
    )
    dimension = replace(DIM_CUSTOMER, attributes=bronze_attributes, grain=Grain.KEY)
    return build_dimension(read_input(spark, data_dir, BRONZE_INPUT_TABLE), dimension)


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each customer's four foreign keys and three measures, without validating the keys."""
    return project_fact(read_input(spark, data_dir, SILVER_INPUT_TABLE), STAR)


def gold_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the star schema; return the fact table joined to its four dimensions.

    If silver is empty or any customer has a null key, nothing is written and the result is empty.
    """
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.silver.register(
        SUBSCRIBERS.table, input_path(data_dir, SILVER_INPUT_TABLE)
    )
    attributes = [
        name for dimension in STAR.dimensions for name in dimension.attributes
    ]
    schema = StructType(
        [SILVER_SCHEMA[name] for name in (*STAR.fact_columns, *attributes)]
    )
    return load_or_empty(
        spark, lambda: join_star(load_gold(lakehouse, SUBSCRIBERS), STAR), schema
    )


def star_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema with a surrogate key per attribute combination, then join its tables.

    Unlike the natural-key schema, this preserves each customer's billing option and add-ons.
    """
    customers_df = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    tables = write_surrogate_star(
        Lakehouse.scratch(spark).gold, customers_df, SURROGATE_STAR
    )
    return join_star(tables, SURROGATE_STAR).select(
        KEY,
        *SURROGATE_STAR.foreign_keys,
        *PLAN_COLUMNS,
        *MEASURE_COLUMNS,
        "paperlessbilling",
        *ADD_ON_COLUMNS,
    )


def order_lines_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order lines star schema without quality gates and return its fact table.

    Both the fact table and the dimensions are large in this schema.
    """
    sources = {}
    for table, (primary_key, foreign_key) in ORDER_JOIN_KEYS.items():
        source_df = read_input(spark, data_dir, table)
        attributes = tuple(name for name in source_df.columns if name != primary_key)
        sources[
            Dimension(
                table, primary_key, attributes, Grain.SOURCE, fact_key=foreign_key
            )
        ] = source_df
    star = StarSchema(
        "fact_order_lines", tuple(sources), ("l_linenumber", *ORDER_LINES_SPEC.required)
    )
    gold = Lakehouse.scratch(spark).gold
    write_dimensions(gold, sources, star)
    return write_fact(
        gold, cleanse(read_input(spark, data_dir, "lineitem"), ORDER_LINES_SPEC), star
    )


def fk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated change feed facts whose four foreign keys all match their dimensions."""
    facts_df = extract_fact_rows(read_input(spark, data_dir, CHANGES_TABLE)).drop(
        "received_at"
    )
    return drop_copies(
        drop_orphans(facts_df, build_fact_lookups(spark, data_dir)),
        [CHANGE_FEED.change_id],
    )


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys in the change feed facts and when each was first received."""
    facts_df = drop_copies(
        extract_fact_rows(read_input(spark, data_dir, CHANGES_TABLE)),
        [CHANGE_FEED.change_id],
    )
    orphans_df = orphan_keys(
        facts_df, build_fact_lookups(spark, data_dir), "received_at"
    )
    return orphans_df.withColumnRenamed("first_seen", "first_received")


def star_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how join fan-out on duplicate serving table keys inflates row counts and revenue."""
    plan_totals_df = (
        read_input(spark, data_dir, SILVER_INPUT_TABLE)
        .groupBy(*PLAN_COLUMNS)
        .agg(F.count("*").alias("customers"), F.sum("monthlycharges").alias("monthly"))
    )
    customer_count = F.col("customers")
    monthly_revenue = F.col("monthly")
    multiplier = F.col("multiplier")
    joined_revenue = F.when(multiplier > 0, monthly_revenue * multiplier).otherwise(0.0)
    return (
        with_join_fanout(
            plan_totals_df, build_serving_lookups(spark, data_dir), "multiplier"
        )
        .groupBy("contract", "internetservice")
        .agg(
            F.sum(customer_count).alias("customers"),
            F.sum(F.when(multiplier == 0, customer_count).otherwise(0)).alias(
                "lost_customers"
            ),
            F.sum(customer_count * multiplier).alias("joined_rows"),
            F.sum(monthly_revenue).alias("true_monthly"),
            F.sum(joined_revenue).alias("joined_monthly"),
        )
    )


def dimension_dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit functional dependencies in the contract and services dimensions.

    Counts the customers whose attributes cannot be represented with only one row per key.
    """
    key_by_attribute = {
        name: dim.key for dim in (DIM_CONTRACT, DIM_SERVICES) for name in dim.attributes
    }
    report_df = dependency_strength(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), key_by_attribute
    )
    return report_df.withColumnsRenamed(
        {"row_count": "customers", "other_rows": "other_customers"}
    )
