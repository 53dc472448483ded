"""Report table and column metadata from the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.runtime import run_concurrently, create_local_dataframe
from tierhouse.sources.catalog import Layer


def list_tables(lake: Lakehouse) -> DataFrame:
    """List the tables in all four layers with their column and row counts.

    A layer with no tables produces one row with an empty table name.
    """
    layers = lake.layers
    entries = [
        (name, table)
        for name, layer in layers.items()
        for table in layer.tables() or [""]
    ]

    def get_table_stats(
        entry: tuple[str, str],
    ) -> tuple[str, str, int | None, int | None]:
        layer_name, table = entry
        if not table:
            return layer_name, table, None, None
        df = layers[layer_name].read(table)
        return layer_name, table, len(df.columns), df.count()

    schema = "layer string, table_name string, column_count int, row_count long"
    return create_local_dataframe(
        lake.spark, run_concurrently(lake.spark, get_table_stats, entries), schema
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column in a DataFrame."""
    rows = [
        (position, *name_and_type)
        for position, name_and_type in enumerate(df.dtypes, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "column_no int, column_name string, data_type string"
    )


def describe_tables(layer: Layer, tables: Iterable[str]) -> DataFrame:
    """List each table's columns with their type, comment and primary or foreign key property."""
    schema = (
        "table_name string, column_no int, column_name string, data_type string, "
        "column_comment string, property_name string, property_value string"
    )
    rows = [row for table in tables for row in _iter_column_metadata(layer, table)]
    return create_local_dataframe(layer.spark, rows, schema)


def _iter_column_metadata(layer: Layer, table: str) -> Iterator[tuple]:
    properties = layer.properties(table)
    for position, field in enumerate(layer.read(table).schema, start=1):
        column_info = (
            field.name,
            field.dataType.simpleString(),
            field.metadata.get("comment"),
        )
        yield (table, position, *column_info, *_get_key_property(field, properties))


def _get_key_property(
    field: StructField, properties: Mapping[str, str]
) -> tuple[str | None, str | None]:
    for name, value in properties.items():
        is_primary_key = name == "primary_key" and value == field.name
        if is_primary_key or field.metadata.get("comment") == f"FK -> {value}":
            return name, value
    return None, None
