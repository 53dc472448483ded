"""Publish all tables of a star schema atomically, so readers never see mixed or partial releases."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tierhouse.functions.names import quoted
from tierhouse.operators.cleanse import require
from tierhouse.operators.foreign_keys import ForeignKeysExist
from tierhouse.operators.quality import NotEmpty, enforce_gates
from tierhouse.operators.star import StarSchema, build_star
from tierhouse.runtime import run_concurrently, create_local_dataframe
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import TableDefinition, conform_to_schema
from tierhouse.sources.snapshots import write_snapshot

_RELEASE_FIELD = StructField("release", IntegerType())
_POINTER_SCHEMA = StructType([_RELEASE_FIELD, StructField("dropped_rows", LongType())])


class Release(NamedTuple):
    """A release number and the count of source rows dropped from its fact table for null keys."""

    number: int = 0
    dropped_rows: int = 0


@dataclass(frozen=True)
class StarReleases:
    """Versioned releases of a star schema. Readers see the latest published release.

    Each table ``t`` is stored as ``t_releases``, partitioned by release. ``t`` itself is a view
    over the latest release listed in the pointer table ``published_releases``. Publishing appends a
    single file to that table and is therefore atomic. An earlier failure leaves only unpublished
    partitions, which the next attempt overwrites.
    """

    layer: Layer
    star: StarSchema
    types: StructType
    pointer: str = "published_releases"

    def open(self) -> StarReleases:
        """Register any missing tables and views. The views are empty until the first release."""
        self.layer.open(self.pointer, TableDefinition(_POINTER_SCHEMA))
        for table, definition in self.star.definitions(self.types).items():
            if not self.layer.has(_releases_table_name(table)):
                self._register(table, definition)
        return self

    def current(self) -> Release:
        """Return the latest published release, or release 0 if there is none."""
        self.layer.refresh(self.pointer)
        return Release(
            *self.layer.read(self.pointer).orderBy(F.desc(_RELEASE_FIELD.name)).first()
            or ()
        )

    def read(self, release_number: int) -> dict[str, DataFrame]:
        """Return the tables pinned to one release, unaffected by releases published later."""
        release_filter = F.col(_RELEASE_FIELD.name) == release_number
        return {
            table: self.layer.read(_releases_table_name(table))
            .filter(release_filter)
            .drop(_RELEASE_FIELD.name)
            for table in self.star.tables
        }

    def stage(self, source: DataFrame) -> Release:
        """Write and validate the next release without publishing it.

        Dimensions are built from all source rows. Only the fact table drops rows with a null key.
        """
        layer = self.layer
        star = self.star
        release_number = self.current().number + 1
        tables = build_star(source, star)
        definitions = star.definitions(self.types)
        tables[star.fact] = require(tables[star.fact], star.foreign_keys)

        def write_partition(table: str) -> None:
            releases_table = _releases_table_name(table)
            path = filesystem.join(
                layer.folder_of(releases_table),
                f"{_RELEASE_FIELD.name}={release_number}",
            )
            write_snapshot(
                conform_to_schema(tables[table], definitions[table].schema), path
            )
            layer.add_partitions(releases_table, _RELEASE_FIELD.name, [release_number])
            # The session may have a stale file listing from a rejected attempt at this release.
            layer.refresh(releases_table)

        run_concurrently(layer.spark, write_partition, tables)
        staged = self.read(release_number)
        gate = star.fact_gate.plus(ForeignKeysExist(tuple(star.lookups(staged))))
        return Release(
            release_number,
            source.count() - enforce_gates(staged[star.fact], gate)[NotEmpty()],
        )

    def publish(self, release: Release) -> None:
        """Switch all readers to a release returned by :meth:`stage`."""
        pointer_df = create_local_dataframe(
            self.layer.spark, [release], _POINTER_SCHEMA
        )
        self.layer.append(self.pointer, pointer_df)

    def _register(self, table: str, definition: TableDefinition) -> None:
        layer = self.layer
        releases_table = _releases_table_name(table)
        schema = definition.schema
        partitioned_definition = replace(
            definition,
            schema=StructType([*schema, _RELEASE_FIELD]),
            partition_by=(_RELEASE_FIELD.name,),
        )
        layer.register(
            releases_table, layer.folder_of(releases_table), partitioned_definition
        )
        layer.recover_partitions(releases_table)
        release_col = quoted(_RELEASE_FIELD.name)
        layer.define_view(
            table,
            f"SELECT {', '.join(map(quoted, schema.names))} FROM {layer.name_of(releases_table)} "
            f"WHERE {release_col} = (SELECT max({release_col}) FROM {layer.name_of(self.pointer)})",
        )


def _releases_table_name(table: str) -> str:
    return f"{table}_releases"
