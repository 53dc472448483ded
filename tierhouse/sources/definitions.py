"""Catalog table definitions and schema validation."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tierhouse.functions.names import column, columns, quoted, sql_string
from tierhouse.runtime import estimate_size_bytes, get_shuffle_partitions

_MAX_BUCKETS = 1 << 16
_BUCKET_BYTES = 128 << 20
# Small tables still get one bucket per core, provided each bucket is at least this large.
_MIN_BUCKET_BYTES = 512 << 10
# Spark reports an estimate above this threshold when the size is unknown.
_UNKNOWN_BYTES = 1 << 55


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's column names or types do not match the declared table schema."""


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing for a table. Tables with the same spec can be joined without a shuffle."""

    keys: tuple[str, ...]
    count: int

    @classmethod
    def suiting(
        cls, source_df: DataFrame, keys: Sequence[str], count: int | None = None
    ) -> Buckets:
        """Create a spec with ``count`` buckets, or derive the count from the source's size."""
        if count:
            return cls(tuple(keys), count)
        size = estimate_size_bytes(source_df)
        if size > _UNKNOWN_BYTES:
            return cls(tuple(keys), get_shuffle_partitions(source_df.sparkSession))
        return cls.for_bytes(source_df.sparkSession, size, keys)

    @classmethod
    def for_bytes(cls, spark: SparkSession, size: int, keys: Sequence[str]) -> Buckets:
        """Choose a power-of-two bucket count, with at most 128 MB each for tables up to 8 TB."""
        usable_cores = min(
            spark.sparkContext.defaultParallelism, size // _MIN_BUCKET_BYTES
        )
        min_buckets = max(size // _BUCKET_BYTES + 1, usable_cores)
        return cls(tuple(keys), min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS))


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema (including column comments), properties and storage layout."""

    schema: StructType
    properties: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    buckets: Buckets | None = None

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        """Deserialize a definition produced by :meth:`to_json`."""
        schema, properties, file_format, partition_by, buckets = json.loads(text)
        bucket_spec = buckets and Buckets(tuple(buckets[0]), buckets[1])
        layout = (file_format, tuple(partition_by), bucket_spec)
        return cls(StructType.fromJson(schema), properties, *layout)

    def to_json(self) -> str:
        """Serialize the definition to JSON for storage alongside the table's data files."""
        buckets = self.buckets and (self.buckets.keys, self.buckets.count)
        layout = (self.file_format, self.partition_by, buckets)
        return json.dumps([self.schema.jsonValue(), dict(self.properties), *layout])

    def with_columns_of(self, df: DataFrame) -> TableDefinition:
        """Return a copy with any new columns from ``df`` appended to the schema."""
        existing_names = {name.lower() for name in self.schema.names}
        new_fields = [f for f in df.schema if f.name.lower() not in existing_names]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and, if bucketed, repartition to one partition per bucket.

        Data that is already partitioned this way is not shuffled.
        """
        conformed_df = conform_to_schema(df, self.schema)
        if self.buckets is None:
            return conformed_df
        return conformed_df.repartition(self.buckets.count, *columns(self.buckets.keys))

    def sql(self) -> str:
        """Build the ``CREATE TABLE`` clauses between the table name and the location."""
        clauses = [
            f"({schema_to_ddl(self.schema)}) USING {quoted(self.file_format.lower())}"
        ]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if self.buckets:
            keys = ", ".join(map(quoted, self.buckets.keys))
            clauses.append(f"CLUSTERED BY ({keys}) INTO {self.buckets.count} BUCKETS")
        if self.properties:
            pairs = (
                " = ".join(map(sql_string, pair))
                for pair in sorted(self.properties.items())
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        return " ".join(clauses)


def schema_to_ddl(schema: StructType) -> str:
    """Render the schema as DDL, including column comments.

    All columns are nullable because file sources cannot enforce ``NOT NULL``.
    """

    def field_to_ddl(struct_field: StructField) -> str:
        comment = struct_field.metadata.get("comment")
        ddl = f"{quoted(struct_field.name)} {struct_field.dataType.simpleString()}"
        return f"{ddl} COMMENT {sql_string(comment)}" if comment else ddl

    return ", ".join(map(field_to_ddl, schema))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match the schema's column order and casing, raising on any name or type mismatch."""

    def get_column_signatures(struct: StructType) -> set[str]:
        return {f"{f.name.lower()} {f.dataType.simpleString()}" for f in struct}

    declared = get_column_signatures(schema)
    actual = get_column_signatures(df.schema)
    if declared != actual:
        raise SchemaMismatch(
            f"Declared but not in the data: {sorted(declared - actual)}; "
            f"in the data but not declared: {sorted(actual - declared)}"
        )
    if df.columns == schema.names:
        return df
    return df.select(*[column(name).alias(name) for name in schema.names])
