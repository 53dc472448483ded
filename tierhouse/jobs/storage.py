"""Read, write and describe tables, by path and through the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    SERVING_TABLE_KEYS,
    SILVER_INPUT_TABLE,
    input_path,
    read_input,
)
from tierhouse.operators.star import build_dimension
from tierhouse.plans.inventory import describe_tables, list_tables
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.stars import write_star
from tierhouse.plans.subscribers import DIM_CUSTOMER, SILVER_SCHEMA, STAR, SUBSCRIBERS
from tierhouse.runtime import run_concurrently
from tierhouse.sources.snapshots import read_snapshot


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table by path."""
    return read_snapshot(spark, input_path(data_dir, SILVER_INPUT_TABLE))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the silver table in the catalog at its existing location and read it by name."""
    layer = Lakehouse.scratch(spark).silver
    layer.register(SUBSCRIBERS.table, input_path(data_dir, SILVER_INPUT_TABLE))
    return layer.read(SUBSCRIBERS.table)


def register_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze as an external table with an inferred schema and read it by name."""
    layer = Lakehouse.scratch(spark).bronze
    return layer.save(
        SUBSCRIBERS.table, read_input(spark, data_dir, BRONZE_INPUT_TABLE)
    )


def register_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with an explicit schema and comments, and read it by name."""
    dimension_df = build_dimension(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), DIM_CUSTOMER
    )
    layer = Lakehouse.scratch(spark).gold
    return layer.save(
        DIM_CUSTOMER.table, dimension_df, DIM_CUSTOMER.definition(SILVER_SCHEMA)
    )


def describe_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and report its columns, comments and key properties from the catalog."""
    gold = Lakehouse.scratch(spark).gold
    write_star(
        gold, read_input(spark, data_dir, SILVER_INPUT_TABLE), STAR, SILVER_SCHEMA
    )
    return describe_tables(gold, STAR.tables)


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input tables to their layers and list the tables in each layer's database."""
    lakehouse = Lakehouse.scratch(spark).create()
    layer_by_table = {
        BRONZE_INPUT_TABLE: lakehouse.bronze,
        SILVER_INPUT_TABLE: lakehouse.silver,
    } | dict.fromkeys(SERVING_TABLE_KEYS, lakehouse.gold)

    def write_table(table: str) -> None:
        layer_by_table[table].save(table, read_input(spark, data_dir, table))

    run_concurrently(spark, write_table, layer_by_table)
    return list_tables(lakehouse)
