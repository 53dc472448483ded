"""Incrementally ingest files into bronze, using a ledger to skip those already processed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierhouse.functions.csv_text import has_data_line
from tierhouse.operators.dedupe import first_per_key
from tierhouse.operators.extracts import rows_by_position
from tierhouse.operators.lookups import Lookup, join_lookups
from tierhouse.runtime import create_local_dataframe, materialize
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import TableDefinition
from tierhouse.sources.snapshots import replace_snapshot, write_snapshot

_LOAD_COLUMN = "load_no"
_LEDGER_SCHEMA = "file_id long, digest binary, status string, loaded_file_id long"


@dataclass(frozen=True)
class FileLedger:
    """An incrementally loaded bronze table and its ledger of processed files.

    Each numbered load writes one table partition and one ledger partition, and takes effect when
    the ledger partition is committed. An interrupted load is retried under the same number, so no
    file is lost or duplicated and earlier loads are never modified.
    """

    layer: Layer
    table: str
    names: Sequence[str]

    def entries(self) -> DataFrame:
        """Return each processed file's ``status`` and the ID of the loaded file with its content.

        The status is ``loaded``, ``repeat`` (a duplicate of an earlier file) or ``empty``.
        """
        paths = [self._ledger_folder(load_no) for load_no in self._committed_loads()]
        if not paths:
            return create_local_dataframe(self.layer.spark, [], _LEDGER_SCHEMA)
        return self.layer.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def rows(self) -> DataFrame:
        """Return the bronze rows from all committed loads, with ``file_id`` and ``load_no``."""
        string_fields = [StructField(name, StringType()) for name in self.names]
        schema = (
            StructType(string_fields)
            .add("file_id", "long")
            .add(_LOAD_COLUMN, "integer")
        )
        self.layer.open(
            self.table, TableDefinition(schema, partition_by=(_LOAD_COLUMN,))
        )
        self.layer.add_partitions(self.table, _LOAD_COLUMN, self._committed_loads())
        return self.layer.read(self.table)

    def append_new(self, files_df: DataFrame) -> DataFrame:
        """Load new files from ``(file_id, received_at, csv_text)`` rows; return all bronze rows."""
        ledger_df = self.entries()
        new_files_df = files_df.join(
            ledger_df.select("file_id"), "file_id", "left_anti"
        )
        ((min_id, max_id),) = new_files_df.agg(
            F.min("file_id"), F.max("file_id")
        ).collect()
        if min_id is None:
            return self.rows()

        # The ID range filter is pushed down, so the scan skips the contents of most earlier files.
        candidates_df = files_df.filter(F.col("file_id").between(min_id, max_id))
        load_no = max(self._committed_loads(), default=0) + 1
        fingerprints_df = materialize(
            _fingerprints(candidates_df, ledger_df), "fingerprints"
        )
        entries_df = replace_snapshot(
            _new_entries(fingerprints_df, ledger_df), self._ledger_folder(load_no)
        )
        to_load_df = entries_df.filter(F.col("status") == "loaded").select("file_id")
        parsed_df = rows_by_position(
            candidates_df.join(to_load_df, "file_id", "left_semi"), self.names
        )
        partition_path = filesystem.join(
            self.layer.folder_of(self.table), f"{_LOAD_COLUMN}={load_no}"
        )
        write_snapshot(parsed_df.drop("row_no"), partition_path)
        filesystem.commit(self.layer.spark, self._ledger_folder(load_no))
        return self.rows()

    def _committed_loads(self) -> list[int]:
        spark = self.layer.spark
        loads = filesystem.folder_numbers(spark, self._ledger_root, f"{_LOAD_COLUMN}=")
        last_is_uncommitted = loads and not filesystem.is_committed(
            spark, self._ledger_folder(loads[-1])
        )
        return loads[:-1] if last_is_uncommitted else loads

    @property
    def _ledger_root(self) -> str:
        return self.layer.folder_of(f"{self.table}_ledger")

    def _ledger_folder(self, load_no: int) -> str:
        return filesystem.join(self._ledger_root, f"{_LOAD_COLUMN}={load_no}")


def _fingerprints(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return a content hash for each unprocessed file, or null if the file has no data rows."""
    csv_text = F.col("csv_text")
    digest = F.when(has_data_line(csv_text), F.unhex(F.sha2(csv_text, 256)))
    hashed_df = files_df.select("file_id", "received_at", digest.alias("digest"))
    return hashed_df.join(ledger_df.select("file_id"), "file_id", "left_anti")


def _new_entries(fingerprints_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Build ledger entries for new files, detecting duplicates by content hash.

    The original is the file that was already loaded, if any, or otherwise the earliest received.
    """
    loaded_df = ledger_df.filter(F.col("status") == "loaded").select(
        "file_id", "digest"
    )
    candidates_df = fingerprints_df.unionByName(loaded_df, allowMissingColumns=True)
    originals_df = first_per_key(
        candidates_df, ["digest"], [F.col("received_at").asc_nulls_first()]
    )
    status = (
        F.when(F.col("digest").isNull(), "empty")
        .when(F.col("file_id") == F.col("loaded_file_id"), "loaded")
        .otherwise("repeat")
    )
    lookup = Lookup(
        "digest",
        originals_df.select("digest", F.col("file_id").alias("loaded_file_id")),
    )
    joined_df = join_lookups(fingerprints_df, [lookup], "left")
    return joined_df.select(
        "file_id", "digest", status.alias("status"), "loaded_file_id"
    )
