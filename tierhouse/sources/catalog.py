"""Lakehouse layers, each a catalog database with its external tables under one root directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.names import quoted, sql_string
from tierhouse.sources import filesystem
from tierhouse.sources.definitions import Buckets, TableDefinition, conform_to_schema
from tierhouse.sources.snapshots import unique_attempt_option, read_snapshot
from tierhouse.sources.versions import Versions

Check = Callable[[DataFrame], object]

_DEFINITION_FILE = "_DEFINITION"


@dataclass(frozen=True)
class Layer:
    """A database and its root directory. Tables are external, so their files outlive the catalog.

    A layer supports one writer at a time. Table names are always fully qualified, so the session's
    current database is neither used nor changed.
    """

    spark: SparkSession
    database: str
    folder: str

    def create(self) -> Layer:
        """Create the database at ``folder`` if it does not exist."""
        if not self.spark.catalog.databaseExists(self.database):
            name = quoted(self.database)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} {self._at(self.folder)}"
            )
        return self

    def is_at_its_folder(self) -> bool:
        """Return False if the database location is not ``folder``, e.g. another lakehouse owns it."""
        metadata = dict(
            self.spark.sql(f"DESCRIBE DATABASE {quoted(self.database)}").collect()
        )
        return metadata["Location"] == filesystem.qualify_path(self.spark, self.folder)

    def name_of(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def folder_of(self, table: str) -> str:
        """Return the table's root directory."""
        return filesystem.join(self.folder, table)

    def versions(self, table: str) -> Versions:
        """Return the table's version store."""
        return Versions(self.spark, self.folder_of(table))

    def has(self, table: str) -> bool:
        """Return True if the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def tables(self) -> list[str]:
        """List the database's table and view names, excluding temporary views."""
        rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties, which record its primary and foreign keys."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(table)}").collect()
        )

    def read(self, table: str) -> DataFrame:
        """Read the table by its catalog name."""
        return self.spark.table(self.name_of(table))

    def is_stored(self, table: str) -> bool:
        """Return True if the table is in the catalog or has a version from an earlier session."""
        return self.has(table) or self.versions(table).current() > 0

    def definition(self, table: str) -> TableDefinition:
        """Return the table's schema, properties and storage layout from the catalog."""
        schema = self.open(table).schema
        metadata = self._details(table)
        quoted_keys = metadata.get("Bucket Columns", "")
        bucket_keys = tuple(
            key.replace("``", "`")
            for key in re.findall(r"`((?:[^`]|``)*)`", quoted_keys)
        )
        bucket_spec = (
            Buckets(bucket_keys, int(metadata["Num Buckets"])) if bucket_keys else None
        )
        layout = (
            metadata["Provider"],
            self._partition_columns(table, metadata),
            bucket_spec,
        )
        return TableDefinition(schema, self.properties(table), *layout)

    def open(self, table: str, definition: TableDefinition | None = None) -> DataFrame:
        """Read a table by name, first restoring its catalog entry if it is missing."""
        if not self.has(table):
            self.restore(table, definition)
        return self.read(table)

    def restore(self, table: str, definition: TableDefinition | None = None) -> None:
        """Register the table's current version, using the definition saved with it.

        A session without a metastore starts with an empty catalog; this lets it resume from data
        written by an earlier session. For a directory with no saved definition, pass ``definition``
        or the schema is inferred from its Parquet files.
        """
        path = self.versions(table).current_path()
        definition_json = filesystem.read_text(
            self.spark, filesystem.join(path, _DEFINITION_FILE)
        )
        definition = (
            TableDefinition.from_json(definition_json)
            if definition_json
            else definition
        )
        self.register(table, path, definition)
        if definition_json and definition.partition_by:
            self.recover_partitions(table)

    def declare(self, table: str, definition: TableDefinition) -> None:
        """Register a table for appends, keeping existing data, and persist its definition."""
        self._record(self.versions(table).current_path(), definition)
        self.restore(table)

    def register(
        self, table: str, path: str, definition: TableDefinition | None = None
    ) -> None:
        """Register an external table at ``path``, replacing any existing definition.

        A refresh alone would pick up new rows but keep the old columns, comments and properties.
        Without a definition, the schema is inferred from the Parquet files. The directory is
        created if missing. Partitions are not visible until they are added or recovered.
        """
        definition = definition or TableDefinition(
            read_snapshot(self.spark, path).schema
        )
        name = self.name_of(table)
        if self.has(table):
            self._refuse_unless_external(table)
            self.spark.sql(f"DROP TABLE {name}")
        if not filesystem.exists(self.spark, path):
            filesystem.make_dirs(self.spark, path)
        self.create().spark.sql(
            f"CREATE TABLE {name} {definition.sql()} {self._at(path)}"
        )
        self.refresh(table)

    def save(
        self,
        table: str,
        df: DataFrame,
        definition: TableDefinition | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Replace the table's data and definition, and return the updated table.

        The data is written as a new version, read back and passed to ``check`` before the catalog
        entry is switched to it. If the write fails or the check raises, the table is unchanged.
        Previous versions are retained for in-flight queries.
        """
        definition = definition or TableDefinition(df.schema)
        return self._replace(table, definition.arrange(df), definition, check)

    def swap(self, table: str, df: DataFrame, check: Check | None = None) -> DataFrame:
        """Like :meth:`save`, for a DataFrame produced by joining with the target table on its key.

        The table keeps its comments, properties and bucketing, and any new columns are added. The
        join already leaves each bucket in one task, so no further shuffle is needed.
        """
        current_definition = (
            self.definition(table)
            if self.is_stored(table)
            else TableDefinition(df.schema)
        )
        definition = current_definition.with_columns_of(df)
        return self._replace(
            table, conform_to_schema(df, definition.schema), definition, check
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table without rewriting existing files."""
        option = " = ".join(map(sql_string, unique_attempt_option()))
        insert_sql = f"INSERT INTO {self.name_of(table)} WITH ({option}) TABLE {{rows}}"
        # A streaming micro-batch runs in a cloned session, which has its own cache.
        df.sparkSession.catalog.refreshTable(self.name_of(table))
        df.sparkSession.sql(insert_sql, rows=self.definition(table).arrange(df))
        self.refresh(table)

    def point_at(self, table: str, path: str, definition: TableDefinition) -> None:
        """Set the table location; atomic if it is unpartitioned and its definition is unchanged."""
        can_alter_location = self.has(table) and not definition.partition_by
        if can_alter_location and self.definition(table).sql() == definition.sql():
            self.spark.sql(f"ALTER TABLE {self.name_of(table)} SET {self._at(path)}")
            self.refresh(table)
        else:
            self.register(table, path, definition)

    def add_partitions(
        self, table: str, partition_column: str, values: Iterable[object]
    ) -> None:
        """Add partitions to a registered table. Existing partitions keep their current version."""
        # Spark's built-in catalog resets an existing partition's location even with IF NOT EXISTS.
        existing_partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.name_of(table)}"
        ).collect()
        new_values = set(map(str, values)) - {
            unquote(row[0].split("=")[1]) for row in existing_partitions
        }
        partition_specs = " ".join(
            f"PARTITION ({quoted(partition_column)} = {sql_string(value)})"
            for value in new_values
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {partition_specs}"
            )
            self.refresh(table)

    def recover_partitions(self, table: str) -> None:
        """Register all partitions found under the table location, each at its current version."""
        self.spark.catalog.recoverPartitions(self.name_of(table))
        metadata = self._details(table)
        depth = len(self._partition_columns(table, metadata))
        for partition in Versions.below(self.spark, metadata["Location"], depth):
            self.switch_partition(table, partition, depth)

    def switch_partition(self, table: str, partition: Versions, depth: int) -> None:
        """Set the location of a partition, ``depth`` directories deep, to its current version."""
        key_value_pairs = (
            segment.split("=") for segment in partition.folder.split("/")[-depth:]
        )
        spec = ", ".join(
            f"{quoted(unquote(name))} = {sql_string(unquote(value))}"
            for name, value in key_value_pairs
        )
        location = self._at(partition.current_path())
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} PARTITION ({spec}) SET {location}"
        )
        self.refresh(table)

    def define_view(self, view: str, query: str) -> None:
        """Create or replace a permanent view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}")

    def refresh(self, table: str) -> None:
        """Invalidate this session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.name_of(table))

    def _details(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name_of(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in rows}

    def _partition_columns(
        self, table: str, metadata: dict[str, str]
    ) -> tuple[str, ...]:
        if "# Partition Information" not in metadata:
            return ()
        columns = self.spark.catalog.listColumns(self.name_of(table))
        return tuple(column.name for column in columns if column.isPartition)

    def _refuse_unless_external(self, table: str) -> None:
        """Raise for a managed table or view, which the layer does not own and must not replace."""
        if self.has(table) and self._details(table)["Type"] != "EXTERNAL":
            raise ValueError(
                f"{self.name_of(table)} exists and is not an external table"
            )

    def _replace(
        self,
        table: str,
        df: DataFrame,
        definition: TableDefinition,
        check: Check | None,
    ) -> DataFrame:
        self.create()._refuse_unless_external(table)
        writer = df.write.format(definition.file_format.lower())
        if definition.partition_by:
            writer.partitionBy(*definition.partition_by)
        if bucket_spec := definition.buckets:
            writer.bucketBy(bucket_spec.count, *bucket_spec.keys)
        # Spark only reads and writes bucketed data through the catalog, so use a staging table.
        staging_table = f"{table}_draft_{uuid.uuid4().hex[:8]}"
        with self.versions(table).draft() as version_path:
            writer.saveAsTable(
                self.name_of(staging_table),
                path=filesystem.qualify_path(self.spark, version_path),
            )
            try:
                if check is not None:
                    check(self.read(staging_table))
            finally:
                self.spark.sql(f"DROP TABLE {self.name_of(staging_table)}")
            self._record(version_path, definition)
        self.point_at(table, version_path, definition)
        if definition.partition_by:
            self.recover_partitions(table)
        return self.read(table)

    def _record(self, version_path: str, definition: TableDefinition) -> None:
        definition_path = filesystem.join(version_path, _DEFINITION_FILE)
        filesystem.write_text(self.spark, definition_path, definition.to_json())

    def _at(self, path: str) -> str:
        return f"LOCATION {sql_string(filesystem.qualify_path(self.spark, path))}"
