"""A keyed merge-on-read table that applies CDC batches at a cost proportional to batch size."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.names import column, columns, quoted
from tierhouse.operators.changes import ChangeFeed
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import Buckets, TableDefinition

# Both tables are bucketed identically, so neither the window nor the join needs a shuffle.
_LATEST_STATES_SQL = """
    SELECT state.* FROM (
        SELECT if(new.place > old.place OR old.state IS NULL, new.state, old.state) AS state
        FROM (SELECT {boxed} FROM {base}) AS old
        FULL JOIN (
            SELECT {boxed} FROM (
                SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {newest_first}) AS _age
                FROM {pending}
            )
            WHERE _age = 1
        ) AS new USING (id)
    )
"""
# For up to this many keys, use an IN filter so the scans can prune buckets.
_MAX_FILTER_KEYS = 1_000


@dataclass(frozen=True)
class LiveTable:
    """A view ``<table>`` that merges a large ``<table>_base`` with a small ``<table>_pending``.

    Parquet files are immutable, and rewriting a large table for every batch is too slow. Instead,
    batches are appended and the view returns the latest state of each key. Every state includes
    its feed sequence and deletes are kept as tombstones, so a late or replayed change cannot
    overwrite a newer one or restore a deleted record. The base table is rewritten, with a
    recalculated bucket count, once pending changes exceed both ``compact_share`` of its size
    and ``compact_bytes``.
    """

    layer: Layer
    table: str
    feed: ChangeFeed
    compact_share: float = 0.2
    compact_bytes: int = 64 << 20

    def open(self, initial_df: DataFrame, change_schema: StructType) -> LiveTable:
        """Restore the stored table, or initialize it from a snapshot that predates all changes."""
        layer, feed = self.layer, self.feed
        if layer.versions(self._base).current():
            layer.restore(self._base)
        else:
            sequence_types = {
                name: change_schema[name].dataType for name in feed.sequence
            }
            null_sequence = {
                name: F.lit(None).cast(dtype) for name, dtype in sequence_types.items()
            }
            states_df = initial_df.withColumns(
                {**null_sequence, feed.deleted: F.lit(False)}
            )
            self._store_base(states_df, Buckets.suiting(initial_df, [feed.key]))
        self._point_at_pending()
        select_list = ", ".join(map(quoted, initial_df.columns))
        layer.define_view(
            self.table,
            f"SELECT {select_list} FROM ({self._states()}) WHERE NOT {quoted(feed.deleted)}",
        )
        return self

    def read(self) -> DataFrame:
        """Return the current records, excluding deleted ones."""
        return self.layer.read(self.table)

    def pending(self) -> DataFrame:
        """Return the states appended since the base table was last written."""
        return self.layer.read(self._pending)

    def states_of(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest stored state for each key in ``changes_df``, including tombstones."""
        spark, key = self.layer.spark, self.feed.key
        keys_df = self.feed.placeable(changes_df).select(column(key))
        key_values = keys_df.limit(_MAX_FILTER_KEYS + 1).toArrow()[key].to_pylist()

        def read_matching_rows(table: str) -> DataFrame:
            if len(key_values) <= _MAX_FILTER_KEYS:
                return self.layer.read(table).filter(column(key).isin(key_values))
            return self.layer.read(table).join(keys_df, key, "left_semi")

        inputs = {
            "base": read_matching_rows(self._base),
            "pending": read_matching_rows(self._pending),
        }
        return spark.sql(self._states("{base}", "{pending}"), **inputs)

    def apply(self, changes_df: DataFrame) -> None:
        """Apply a batch of upserts and deletes. The batch must include all table columns."""
        self.append(self.feed.latest(changes_df))
        self.compact_if_due()

    def append(self, states_df: DataFrame) -> None:
        """Append states to the pending table. The input must have at most one row per key."""
        self.layer.append(
            self._pending, states_df.select(*columns(self.pending().columns))
        )

    def compact_if_due(self) -> None:
        """Merge pending changes into a new base table if they exceed both size thresholds.

        The view returns the same rows throughout compaction.
        """
        spark = self.layer.spark
        pending_bytes = filesystem.get_size_bytes(spark, self._pending_folder())
        if pending_bytes > self.compact_bytes:
            base_bytes = filesystem.get_size_bytes(
                spark, self.layer.versions(self._base).current_path()
            )
            if pending_bytes > self.compact_share * base_bytes:
                bucket_spec = Buckets.for_bytes(
                    spark, base_bytes + pending_bytes, [self.feed.key]
                )
                self._store_base(spark.sql(self._states()), bucket_spec)
                self._point_at_pending()

    @property
    def _base(self) -> str:
        return f"{self.table}_base"

    @property
    def _pending(self) -> str:
        return f"{self.table}_pending"

    def _store_base(self, states_df: DataFrame, bucket_spec: Buckets) -> None:
        # Set a minimum bucket count: batches share it and may be large while the base is small.
        parallelism = self.layer.spark.sparkContext.defaultParallelism
        bucket_spec = replace(bucket_spec, count=max(bucket_spec.count, parallelism))
        self.layer.save(
            self._base,
            states_df,
            TableDefinition(states_df.schema, buckets=bucket_spec),
        )

    def _pending_folder(self) -> str:
        """Return the pending directory for the current base version.

        Each version has its own directory, so committing a new base also clears pending changes.
        """
        version = self.layer.versions(self._base).current()
        return filesystem.join(self.layer.folder_of(self._pending), f"after-v{version}")

    def _point_at_pending(self) -> None:
        pending_dir = self._pending_folder()
        filesystem.make_dirs(self.layer.spark, pending_dir)
        self.layer.point_at(
            self._pending, pending_dir, self.layer.definition(self._base)
        )

    def _states(self, base_table: str = "", pending_table: str = "") -> str:
        key = quoted(self.feed.key)
        sequence = list(map(quoted, self.feed.sequence))
        column_list = ", ".join(map(quoted, self.layer.read(self._base).columns))
        return _LATEST_STATES_SQL.format(
            boxed=f"{key} AS id, struct({', '.join(sequence)}) AS place, struct({column_list}) AS state",
            base=base_table or self.layer.name_of(self._base),
            pending=pending_table or self.layer.name_of(self._pending),
            key=key,
            newest_first=", ".join(f"{name} DESC" for name in sequence),
        )
