"""An event log that stores each event exactly once, despite duplicate or late delivery."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tierhouse.functions.names import column
from tierhouse.operators.dedupe import drop_copies
from tierhouse.runtime import collect_bounded
from tierhouse.sources.catalog import Layer
from tierhouse.sources.definitions import TableDefinition

Period = Literal["day", "week", "month"]

# For up to this many periods, avoid a shuffle by letting every task write a file per partition.
_FEW_PERIODS = 4


@dataclass(frozen=True)
class EventLog:
    """An append-only, deduplicated table partitioned by event time.

    Events with the same ``key`` are duplicates and must have the same non-null ``time``, so a load
    only deduplicates against keys in the partitions it touches. The table itself serves as the
    deduplication state: there is no growing state store and no watermark that drops late events.
    Loads are idempotent, so an interrupted load is completed by rerunning it.

    Attributes:
        layer: The layer that stores the table.
        table: The table name.
        key: The column that uniquely identifies an event.
        time: The event time column, which determines the partition.
        partition: The name of the derived date partition column.
        period: The partition granularity. It should cover at least the time span of a typical load.
        max_periods_per_load: The maximum partitions a load may touch. Exceeding it raises an error.
    """

    layer: Layer
    table: str
    key: str
    time: str
    partition: str = "period_start"
    period: Period = "day"
    max_periods_per_load: int = 100_000

    def open(self, schema: StructType) -> EventLog:
        """Register the table for the given event schema, including any existing data."""
        table_schema = StructType([*schema, StructField(self.partition, DateType())])
        self.layer.declare(
            self.table, TableDefinition(table_schema, partition_by=(self.partition,))
        )
        return self

    def read(self, periods: Sequence[datetime.date] | None = None) -> DataFrame:
        """Read the events with their partition column, optionally filtered to ``periods``."""
        df = self.layer.read(self.table)
        return (
            df if periods is None else df.filter(column(self.partition).isin(*periods))
        )

    def append(self, events_df: DataFrame) -> list[datetime.date]:
        """Append events not already in the log and return all periods present in the input."""
        batch_df = events_df.withColumn(self.partition, self._period_start())
        key = column(self.key)
        key_ranges_df = batch_df.groupBy(column(self.partition)).agg(
            F.min(key), F.max(key)
        )
        key_ranges = collect_bounded(
            key_ranges_df, self.max_periods_per_load, "periods in one load"
        )
        periods, min_keys, max_keys = (
            values.to_pylist() for values in key_ranges.columns
        )
        if None in periods:
            raise ValueError(f"{self.time} is null in some events")
        if not periods:
            return []

        # Also deduplicate against files from any load that failed before updating the catalog.
        self.layer.add_partitions(self.table, self.partition, periods)
        existing_df = (
            self.read(periods)
            .filter(key.between(min(min_keys), max(max_keys)))
            .select(key)
        )
        new_df = drop_copies(batch_df, [self.key]).join(
            existing_df, self.key, "left_anti"
        )
        if len(periods) > _FEW_PERIODS:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            new_df = new_df.hint("rebalance", column(self.partition))
        self.layer.append(self.table, new_df)
        return periods

    def _period_start(self) -> Column:
        event_date = column(self.time).cast("date")
        return event_date if self.period == "day" else F.trunc(event_date, self.period)
