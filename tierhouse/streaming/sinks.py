"""Streaming sinks that keep tables up to date from the subscriber change feed.

Each sink opens its tables on construction, processes one micro-batch at a time through ``load`` and
exposes its result through ``read``. Loading is idempotent and order-independent, so the result is
unaffected by duplicate delivery, late-arriving changes, batch boundaries or replay after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tierhouse.functions.logic import any_of
from tierhouse.functions.numbers import is_missing, sum_non_missing
from tierhouse.learning.churn_model import ChurnModel
from tierhouse.operators.cleanse import trim_columns
from tierhouse.operators.foreign_keys import with_unresolved_keys
from tierhouse.operators.lookups import Lookup
from tierhouse.operators.reshape import union_with_label
from tierhouse.plans.event_log import EventLog, Period
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.live_table import LiveTable
from tierhouse.plans.subscribers import (
    CHANGE_SCHEMA,
    CLEANSE_SPEC,
    CHANGE_FEED,
    KEY,
    MEASURE_COLUMNS,
    TENURE_BOUND,
    extract_fact_rows,
    get_valid_changes,
)
from tierhouse.runtime import cached, run_concurrently, create_local_dataframe
from tierhouse.sources.catalog import Layer
from tierhouse.sources.snapshots import read_snapshot
from tierhouse.streaming.feeds import read_parquet_stream, build_foreach_batch_writer

_RECEIVED_IN_COLUMN = "received_in"


class ChangeSink(ABC):
    """Base class for change stream sinks. ``name`` identifies the sink's table and checkpoint."""

    name: ClassVar[str]

    def __init__(self, lake: Lakehouse) -> None:
        self.lake = lake

    @abstractmethod
    def load(self, changes: DataFrame) -> None:
        """Process one micro-batch of changes."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def stream_from(self, source_dir: str) -> DataStreamWriter:
        """Build a stream writer that loads change files from ``source_dir`` into this sink."""
        stream_df = read_parquet_stream(self.lake.spark, source_dir, CHANGE_SCHEMA)
        return build_foreach_batch_writer(
            stream_df, self.load, self.lake.checkpoint_of(self.name)
        )

    def _no_changes(self) -> DataFrame:
        return create_local_dataframe(self.lake.spark, [], CHANGE_SCHEMA)


def _create_log_by_receipt_time(
    layer: Layer, table: str, template_df: DataFrame, period: Period
) -> EventLog:
    """Open a log partitioned by first receipt time, so even late batches touch few partitions."""
    log = EventLog(
        layer, table, CHANGE_FEED.change_id, "received_at", _RECEIVED_IN_COLUMN, period
    )
    return log.open(template_df.schema)


class ChangeLogSink(ChangeSink):
    """Stores every raw change exactly once."""

    name = "change_log"

    def __init__(self, lake: Lakehouse, period: Period = "day") -> None:
        super().__init__(lake)
        self._log = _create_log_by_receipt_time(
            lake.bronze, self.name, self._no_changes(), period
        )

    def load(self, changes: DataFrame) -> None:
        self._log.append(changes)

    def read(self) -> DataFrame:
        return self._log.read().drop(_RECEIVED_IN_COLUMN)


class LiveSilverSink(ChangeSink):
    """Applies valid changes to the silver customer table, which is seeded from ``initial_df``."""

    name = "live_subscribers"

    def __init__(self, lake: Lakehouse, initial_df: DataFrame) -> None:
        super().__init__(lake)
        self._table = LiveTable(lake.silver, self.name, CHANGE_FEED).open(
            initial_df, CHANGE_SCHEMA
        )

    def load(self, changes: DataFrame) -> None:
        self._table.apply(get_valid_changes(changes))

    def read(self) -> DataFrame:
        return self._table.read()


class ContractTotalsSink(ChangeSink):
    """Incrementally aggregates active customer counts and monthly revenue per contract.

    Each batch looks up state only for the customers it contains. New states are stored with the
    previous plan and the aggregate version they must be applied to, so the next version adds only
    those deltas. A replayed batch produces no new state and is not double-counted. The aggregate
    stores customer counts per contract and price to avoid accumulating rounding errors.
    """

    name = "contract_totals"
    _TALLY = "contract_price_tally"
    _PLAN = ("contract", "monthlycharges")

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake)
        empty_df = self._no_changes().select(KEY, *self._PLAN)
        tracking_columns = {
            "replaced": F.struct(*self._PLAN),
            "tally_version": F.lit(0),
        }
        self._states = LiveTable(lake.silver, "customer_contracts", CHANGE_FEED)
        self._states.open(empty_df.withColumns(tracking_columns), CHANGE_SCHEMA)

    def load(self, changes: DataFrame) -> None:
        version = self.lake.silver.versions(self._TALLY).current()
        new_states_df = self._newer_states(trim_columns(changes, [KEY, "contract"]))
        self._states.append(new_states_df.withColumn("tally_version", F.lit(version)))

        delta_expr = F.stack(
            F.lit(2), self._active_plan(), F.lit(1), F.col("replaced"), F.lit(-1)
        )
        deltas_df = (
            self._states.pending()
            .filter(F.col("tally_version") == version)
            .select(delta_expr.alias("plan", "customers"))
            .filter(F.col("plan").isNotNull())
            .select("plan.*", "customers")
        )
        grouped_by_plan = self._tally().union(deltas_df).groupBy(*self._PLAN)
        counts_df = grouped_by_plan.agg(F.sum("customers").alias("customers")).filter(
            F.col("customers") > 0
        )
        self.lake.silver.save(self._TALLY, counts_df)
        self.lake.gold.save(self.name, self._totals())
        self._states.compact_if_due()

    def read(self) -> DataFrame:
        gold = self.lake.gold
        return gold.open(self.name) if gold.is_stored(self.name) else self._totals()

    def _active_plan(self) -> Column:
        return F.when(~F.col(CHANGE_FEED.deleted), F.struct(*self._PLAN))

    def _newer_states(self, changes: DataFrame) -> DataFrame:
        sequence_key = F.struct(*CHANGE_FEED.sequence)
        stored_df = self._states.states_of(changes)
        previous_df = stored_df.select(
            KEY, sequence_key.alias("reached"), self._active_plan().alias("replaced")
        )
        joined_df = CHANGE_FEED.latest(changes).join(previous_df, KEY, "left")
        return joined_df.filter(
            F.col("reached").isNull() | (sequence_key > F.col("reached"))
        )

    def _tally(self) -> DataFrame:
        # Read by path because a crash during a save can leave the catalog one version behind.
        versions = self.lake.silver.versions(self._TALLY)
        if versions.current():
            return read_snapshot(self.lake.spark, versions.current_path())
        return (
            self._no_changes().groupBy(*self._PLAN).agg(F.count("*").alias("customers"))
        )

    def _totals(self) -> DataFrame:
        revenue = sum_non_missing(F.col("monthlycharges") * F.col("customers"))
        agg_exprs = F.sum("customers").alias("customers"), revenue.alias(
            "monthly_total"
        )
        return self._tally().groupBy("contract").agg(*agg_exprs)


class DailyQualitySink(ChangeSink):
    """Counts changes with null keys, invalid measures or late arrival per change date.

    Quality check results are logged once per change. Each batch recomputes counts only for the
    receipt-time partitions it touches, and the report sums the counts across all partitions.
    """

    name = "daily_gate"
    _FINDINGS = ("null_ids", "bad_measures", "late_changes")

    def __init__(self, lake: Lakehouse, period: Period = "day") -> None:
        super().__init__(lake)
        empty_df = self._findings(self._no_changes())
        self._log = _create_log_by_receipt_time(
            lake.silver, "change_findings", empty_df, period
        )

    def load(self, changes: DataFrame) -> None:
        affected_partitions = self._log.append(self._findings(changes))
        unaffected_counts_df = self._counts().filter(
            ~F.col(_RECEIVED_IN_COLUMN).isin(*affected_partitions)
        )
        counts_df = unaffected_counts_df.unionByName(
            self._count(self._log.read(affected_partitions))
        )
        self.lake.gold.save(self.name, self._report(counts_df))

    def read(self) -> DataFrame:
        return self._stored_report().drop("by_receipt")

    def _stored_report(self) -> DataFrame:
        gold = self.lake.gold
        if gold.is_stored(self.name):
            return gold.open(self.name)
        return self._report(self._count(self._log.read([])))

    def _counts(self) -> DataFrame:
        return self._stored_report().select("change_date", F.inline("by_receipt"))

    @staticmethod
    def _findings(changes: DataFrame) -> DataFrame:
        event_time = F.col(CHANGE_FEED.time)
        received_at = F.col("received_at")
        has_invalid_measure = any_of(
            [
                *(is_missing(F.col(name)) for name in MEASURE_COLUMNS),
                TENURE_BOUND.broken(),
            ]
        )
        return changes.select(
            CHANGE_FEED.change_id,
            received_at,
            F.coalesce(event_time, received_at).cast("date").alias("change_date"),
            F.col(KEY).isNull().alias("null_ids"),
            (~F.col(CHANGE_FEED.deleted) & has_invalid_measure).alias("bad_measures"),
            (received_at > event_time + F.expr("INTERVAL 1 HOUR")).alias(
                "late_changes"
            ),
        )

    def _count(self, findings_df: DataFrame) -> DataFrame:
        violation_counts = [F.count_if(name).alias(name) for name in self._FINDINGS]
        grouped_by_period = findings_df.groupBy("change_date", _RECEIVED_IN_COLUMN)
        return grouped_by_period.agg(F.count("*").alias("changes"), *violation_counts)

    def _report(self, counts_df: DataFrame) -> DataFrame:
        """Aggregate to one row per day, keeping counts per receipt period for the next batch."""
        count_columns = ("changes", *self._FINDINGS)
        return counts_df.groupBy("change_date").agg(
            *[F.sum(name).alias(name) for name in count_columns],
            (F.sum("null_ids") + F.sum("bad_measures") == 0).alias("passed"),
            F.collect_list(F.struct(_RECEIVED_IN_COLUMN, *count_columns)).alias(
                "by_receipt"
            ),
        )


class FactRoutingSink(ChangeSink):
    """Writes fact rows whose foreign keys all resolve to the fact table; quarantines the rest."""

    name = "fact_changes"

    def __init__(
        self, lake: Lakehouse, lookups: Sequence[Lookup], period: Period = "day"
    ) -> None:
        super().__init__(lake)
        self._lookups = lookups
        empty_df = extract_fact_rows(self._no_changes()).withColumn(
            "unresolved_keys", F.lit("")
        )
        self._logs = {
            "fact": _create_log_by_receipt_time(lake.gold, self.name, empty_df, period),
            "quarantine": _create_log_by_receipt_time(
                lake.gold, f"{self.name}_quarantine", empty_df, period
            ),
        }

    def load(self, changes: DataFrame) -> None:
        facts_df = extract_fact_rows(changes)
        lookups = [lookup.narrowed_to(facts_df) for lookup in self._lookups]
        flagged_df = with_unresolved_keys(facts_df, lookups, "unresolved_keys")
        output_df = flagged_df.withColumn(
            "unresolved_keys", F.array_join("unresolved_keys", ",")
        )
        is_resolved = F.col("unresolved_keys") == ""
        with cached(output_df) as cached_df:
            dfs_by_route = {
                "fact": cached_df.filter(is_resolved),
                "quarantine": cached_df.filter(~is_resolved),
            }
            run_concurrently(
                self.lake.spark,
                lambda route: self._logs[route].append(dfs_by_route[route]),
                dfs_by_route,
            )

    def read(self) -> DataFrame:
        routed_df = union_with_label(
            {route: log.read() for route, log in self._logs.items()}, "route"
        )
        fact_columns = routed_df.drop(
            "route", "received_at", _RECEIVED_IN_COLUMN
        ).columns
        return routed_df.select(*fact_columns, "route")


class ChurnScoringSink(ChangeSink):
    """Scores the churn probability of the customer record in each non-delete change."""

    name = "change_scores"

    def __init__(
        self, lake: Lakehouse, model: ChurnModel, period: Period = "day"
    ) -> None:
        super().__init__(lake)
        self._model = model
        self._log = _create_log_by_receipt_time(
            lake.gold, self.name, self._scores(self._no_changes()), period
        )

    def load(self, changes: DataFrame) -> None:
        self._log.append(self._scores(changes))

    def read(self) -> DataFrame:
        return self._log.read().drop("received_at", _RECEIVED_IN_COLUMN)

    def _scores(self, changes: DataFrame) -> DataFrame:
        customers_df = trim_columns(
            changes.filter(~F.col(CHANGE_FEED.deleted)), CLEANSE_SPEC.trim
        )
        return self._model.score(customers_df).select(
            CHANGE_FEED.change_id, KEY, "probability", "received_at"
        )
