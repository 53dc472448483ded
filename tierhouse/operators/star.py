"""Define a star schema and build its dimension and fact tables from a wide table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tierhouse.functions.names import column, columns
from tierhouse.operators.dedupe import first_per_key
from tierhouse.operators.lookups import Lookup, join_lookups
from tierhouse.operators.quality import QualityGate
from tierhouse.sources.definitions import TableDefinition


class Grain(Enum):
    """What one row of a dimension represents."""

    SOURCE = "source"
    """One source row. The source is already unique in the key, so nothing is shuffled."""

    KEY = "key"
    """One key value, with the attributes of a single source row that has it."""

    COMBINATION = "combination"
    """One distinct combination of key and attributes, so a natural key may repeat."""


@dataclass(frozen=True)
class Dimension:
    """Specification of the dimension table ``dim_<role>``.

    Attributes:
        role: The entity the dimension describes; also names the fact's ``fk_<role>`` property.
        key: The key column.
        attributes: The non-key columns, in order.
        grain: The row granularity, which determines how source rows are deduplicated.
        key_required: Whether null keys fail the quality gate and are excluded from the table.
        fact_key: The foreign key column in the fact table, if its name differs from ``key``.
    """

    role: str
    key: str
    attributes: tuple[str, ...] = ()
    grain: Grain = Grain.KEY
    key_required: bool = False
    fact_key: str | None = None

    @property
    def table(self) -> str:
        """The dimension table name."""
        return f"dim_{self.role}"

    @property
    def columns(self) -> tuple[str, ...]:
        """The key column followed by the attribute columns."""
        return (self.key, *self.attributes)

    @property
    def foreign_key(self) -> str:
        """The fact table column that references this dimension."""
        return self.fact_key or self.key

    @property
    def gate(self) -> QualityGate:
        """The quality gate for the dimension's source data."""
        return QualityGate.requiring(
            self.table, [self.key] if self.key_required else []
        )

    def definition(self, source_schema: StructType) -> TableDefinition:
        """Return the table definition, with a key column comment and a ``primary_key`` property."""
        schema = _build_schema(self.columns, source_schema, {self.key: "PK"})
        return TableDefinition(schema, {"primary_key": self.key})


@dataclass(frozen=True)
class StarSchema:
    """A star schema whose fact table has one foreign key per dimension, followed by its measures.

    Attributes:
        fact: The fact table name.
        dimensions: The dimensions, in foreign key column order.
        measures: The fact table's non-key columns.
        unique_key: The foreign key that is unique in the fact table, if any.
    """

    fact: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    unique_key: str | None = None

    @property
    def tables(self) -> tuple[str, ...]:
        """All table names in load order: dimensions first, then the fact table."""
        return (*(dim.table for dim in self.dimensions), self.fact)

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        """The fact table's foreign key columns."""
        return tuple(dim.foreign_key for dim in self.dimensions)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        """The fact table's columns, in order."""
        return (*self.foreign_keys, *self.measures)

    @property
    def fact_gate(self) -> QualityGate:
        """The quality gate requiring a non-empty fact table with no null foreign keys."""
        return QualityGate.requiring(self.fact, self.foreign_keys)

    @property
    def gates(self) -> tuple[QualityGate, ...]:
        """All quality gates. A source passes them if and only if its derived tables do."""
        return (*(dim.gate for dim in self.dimensions), self.fact_gate)

    def fact_definition(self, source_schema: StructType) -> TableDefinition:
        """Return the fact definition, with a comment and ``fk_<role>`` property per foreign key."""
        targets = {dim: f"{dim.table}.{dim.key}" for dim in self.dimensions}
        comments = {
            dim.foreign_key: f"FK -> {target}" for dim, target in targets.items()
        }
        properties = {f"fk_{dim.role}": target for dim, target in targets.items()}
        return TableDefinition(
            _build_schema(self.fact_columns, source_schema, comments), properties
        )

    def definitions(self, source_schema: StructType) -> dict[str, TableDefinition]:
        """Return all table definitions, keyed by table name."""
        dim_definitions = {
            dim.table: dim.definition(source_schema) for dim in self.dimensions
        }
        return dim_definitions | {self.fact: self.fact_definition(source_schema)}

    def lookups(self, tables: Mapping[str, DataFrame]) -> list[Lookup]:
        """Return a lookup from each foreign key to its dimension in ``tables``."""
        return [
            Lookup(
                key, tables[dim.table], dim.key, unique_in_fact=key == self.unique_key
            )
            for key, dim in zip(self.foreign_keys, self.dimensions, strict=True)
        ]

    def with_combination_dimensions(self) -> StarSchema:
        """Return a copy with every ``KEY`` grain dimension changed to ``COMBINATION`` grain."""
        dimensions = tuple(
            replace(dim, grain=Grain.COMBINATION) if dim.grain is Grain.KEY else dim
            for dim in self.dimensions
        )
        return replace(self, dimensions=dimensions)

    def without_attributes(self) -> StarSchema:
        """Return a copy whose dimensions contain only their key columns."""
        dimensions = tuple(replace(dim, attributes=()) for dim in self.dimensions)
        return replace(self, dimensions=dimensions)


def _build_schema(
    column_names: Sequence[str], source_schema: StructType, comments: Mapping[str, str]
) -> StructType:
    data_types = {field.name.lower(): field.dataType for field in source_schema}
    metadata = {name: {"comment": comment} for name, comment in comments.items()}
    fields = [
        StructField(name, data_types[name.lower()], True, metadata.get(name))
        for name in column_names
    ]
    return StructType(fields)


def build_dimension(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table at its configured grain.

    Identical rows are deduplicated before the shuffle, so low-cardinality keys do not cause skew.
    """
    dim_df = source_df.select(*columns(dimension.columns))
    if dimension.key_required:
        dim_df = dim_df.filter(column(dimension.key).isNotNull())
    if dimension.grain is Grain.SOURCE:
        return dim_df
    if dimension.grain is Grain.COMBINATION:
        return dim_df.distinct()
    return first_per_key(dim_df.distinct(), [dimension.key])


def project_fact(source_df: DataFrame, star: StarSchema) -> DataFrame:
    """Select the fact table's foreign keys and measures from the source."""
    return source_df.select(*columns(star.fact_columns))


def build_star(source_df: DataFrame, star: StarSchema) -> dict[str, DataFrame]:
    """Build all star schema tables, keyed by name. The fact table is not validated."""
    dim_tables = {dim.table: build_dimension(source_df, dim) for dim in star.dimensions}
    return dim_tables | {star.fact: project_fact(source_df, star)}


def join_star(tables: Mapping[str, DataFrame], star: StarSchema) -> DataFrame:
    """Inner join the fact table to all its dimensions. Dimension keys must be unique."""
    return join_lookups(tables[star.fact], star.lookups(tables), "inner")


def surrogate_key(column_names: Sequence[str], seed: int = 0) -> Column:
    """Return a null-safe 64-bit surrogate key for the given columns.

    The key is a hash, so it is stable across loads and can be added to the fact table without a
    join. Validate that it is unique in the dimension, and change the seed if a collision occurs.
    """
    key_cols = columns(column_names)
    # xxhash64 skips nulls, so hash the null indicators too to distinguish their positions.
    return F.xxhash64(F.lit(seed), *key_cols, *[col.isNull() for col in key_cols])
