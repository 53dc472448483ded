"""Read, write and incrementally refresh star schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierhouse.functions.logic import all_of
from tierhouse.functions.names import column, columns
from tierhouse.operators.changes import ChangeFeed, apply_latest_changes
from tierhouse.operators.cleanse import normalize_names
from tierhouse.operators.foreign_keys import ForeignKeysExist, drop_orphans
from tierhouse.operators.quality import QualityGate, Unique, enforce_gates
from tierhouse.operators.star import (
    Dimension,
    Grain,
    StarSchema,
    build_dimension,
    build_star,
    project_fact,
    surrogate_key,
)
from tierhouse.plans.merges import get_latest_applicable_changes
from tierhouse.runtime import run_concurrently, materialize
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Check, Layer
from tierhouse.sources.definitions import Buckets
from tierhouse.sources.snapshots import replace_snapshot


def read_dimensions(layer: Layer, star: StarSchema) -> dict[str, DataFrame]:
    """Return the dimension tables, keyed by name."""
    return {
        dimension.table: layer.open(dimension.table) for dimension in star.dimensions
    }


def read_star(layer: Layer, star: StarSchema) -> dict[str, DataFrame]:
    """Return the fact and dimension tables, keyed by name."""
    return {table: layer.open(table) for table in star.tables}


def write_dimensions(
    layer: Layer,
    source: DataFrame | Mapping[Dimension, DataFrame],
    star: StarSchema,
    schema: StructType | None = None,
    buckets: int | None = None,
) -> None:
    """Build and write the dimensions, from one wide table or a separate source per dimension.

    ``schema`` sets the column types and defaults to the source schema. The dimension for the fact
    table's unique key is bucketed; ``buckets`` defaults to a count derived from its source.
    """

    def write_dimension(dimension: Dimension) -> None:
        source_df = source[dimension] if isinstance(source, Mapping) else source
        definition = dimension.definition(schema or source_df.schema)
        if dimension.foreign_key == star.unique_key:
            bucket_spec = Buckets.suiting(source_df, [dimension.key], buckets)
            definition = replace(definition, buckets=bucket_spec)
        layer.save(dimension.table, build_dimension(source_df, dimension), definition)

    run_concurrently(layer.create().spark, write_dimension, star.dimensions)


def write_fact(
    layer: Layer,
    source: DataFrame,
    star: StarSchema,
    schema: StructType | None = None,
    buckets: int | None = None,
    check: Check | None = None,
) -> DataFrame:
    """Write the fact rows whose foreign keys all exist in the dimensions, if ``check`` passes.

    The fact table is bucketed by its unique key, like the corresponding dimension.
    """
    lookups = star.lookups(read_dimensions(layer, star))
    definition = star.fact_definition(schema or source.schema)
    if star.unique_key:
        bucket_spec = Buckets.suiting(source, [star.unique_key], buckets)
        definition = replace(definition, buckets=bucket_spec)
    fact_df = drop_orphans(project_fact(source, star), lookups)
    return layer.save(star.fact, fact_df, definition, check)


def write_star(
    layer: Layer, source: DataFrame, star: StarSchema, schema: StructType | None = None
) -> dict[str, DataFrame]:
    """Write a star schema without quality gates. Fact rows with a null foreign key are dropped."""
    write_dimensions(layer, source, star, schema)
    write_fact(layer, source, star, schema)
    return read_star(layer, star)


def export_star(source: DataFrame, star: StarSchema, root: str) -> dict[str, DataFrame]:
    """Export a star schema as plain Parquet with lowercase column names and no fact validation."""
    tables = build_star(source, star)

    def export_table(table: str) -> DataFrame:
        normalized_df = normalize_names(tables[table], lower=True)
        return replace_snapshot(normalized_df, filesystem.join(root, table))

    return dict(
        zip(
            tables,
            run_concurrently(source.sparkSession, export_table, tables),
            strict=True,
        )
    )


def write_surrogate_star(
    layer: Layer, source: DataFrame, star: StarSchema, seed: int = 0
) -> dict[str, DataFrame]:
    """Write a star schema with surrogate keys generated from each dimension's attributes.

    Raises :class:`QualityGateError` on duplicate dimension keys or orphaned fact rows.
    """
    keyed_df = source.withColumns(
        {dim.key: surrogate_key(dim.attributes, seed) for dim in star.dimensions}
    )
    write_dimensions(layer, keyed_df, star)
    layer.save(
        star.fact, project_fact(keyed_df, star), star.fact_definition(keyed_df.schema)
    )
    tables = read_star(layer, star)
    gates = [QualityGate(dim.table, (Unique((dim.key,)),)) for dim in star.dimensions]
    gates.append(
        QualityGate(star.fact, (ForeignKeysExist(tuple(star.lookups(tables))),))
    )
    run_concurrently(
        layer.spark, lambda gate: enforce_gates(tables[gate.name], gate), gates
    )
    return tables


def refresh_star(
    layer: Layer, star: StarSchema, changes: DataFrame, feed: ChangeFeed
) -> dict[str, DataFrame]:
    """Apply a change feed to a star schema and return the rows inserted into each dimension.

    The fact table has one row per feed key. Upserts with a null foreign key are ignored.
    Dimensions are updated first and their keys are never deleted, so referential integrity always
    holds and an interrupted refresh is safe to retry. The dimension for the feed key is also
    updated with each record's latest attributes. Late-arriving changes never overwrite newer ones.
    """
    cdc_columns = [*feed.sequence, feed.deleted]
    is_upsert = ~column(feed.deleted)
    dimension_columns = (
        name for dimension in star.dimensions for name in dimension.columns
    )
    required_columns = dict.fromkeys(
        [*star.fact_columns, *dimension_columns, *cdc_columns]
    )
    keys_not_null = all_of(key.isNotNull() for key in columns(star.foreign_keys))
    valid_df = changes.filter(~is_upsert | keys_not_null).select(
        *columns(required_columns)
    )
    latest_df = get_latest_applicable_changes(layer, star.fact, valid_df, feed)

    def refresh_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        table = dimension.table
        existing_keys_df = layer.open(table).select(column(dimension.key))
        incoming_df = build_dimension(latest_df.filter(is_upsert), dimension)
        inserts_df = materialize(
            incoming_df.join(existing_keys_df, dimension.key, "left_anti"), "added-keys"
        )
        layer.append(table, inserts_df)
        if (
            dimension.grain is Grain.SOURCE
            and dimension.key == feed.key
            and dimension.attributes
        ):
            upserts_df = changes.filter(is_upsert).select(
                *columns([*dimension.columns, *cdc_columns])
            )
            latest_upserts_df = get_latest_applicable_changes(
                layer, table, upserts_df, feed
            )
            layer.swap(
                table, apply_latest_changes(layer.read(table), latest_upserts_df, feed)
            )
        return table, inserts_df

    inserts_by_table = dict(
        run_concurrently(layer.spark, refresh_dimension, star.dimensions)
    )
    gate = QualityGate(
        star.fact,
        (ForeignKeysExist(tuple(star.lookups(read_dimensions(layer, star)))),),
    )
    fact_df = apply_latest_changes(layer.open(star.fact), latest_df, feed)
    layer.swap(
        star.fact, fact_df, check=lambda staged_df: enforce_gates(staged_df, gate)
    )
    return inserts_by_table
