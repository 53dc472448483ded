"""Apply and summarise a change data capture (CDC) feed of keyed upserts and deletes.

Results depend only on the feed's sequence columns, not on arrival order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns, first_matching_name
from tierhouse.functions.numbers import sum_non_missing
from tierhouse.operators.dedupe import latest_per_key
from tierhouse.operators.ordering import run_starts, with_lead
from tierhouse.operators.reshape import join_groups


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a CDC feed.

    Attributes:
        key: Primary key of the changed record.
        time: Event time of the change.
        change_id: Identifies the change and breaks event-time ties. Equal ids mark duplicates.
        deleted: True if the change deletes the record.
    """

    key: str
    time: str
    change_id: str
    deleted: str

    @property
    def sequence(self) -> tuple[str, str]:
        """The columns used to order a record's changes."""
        return self.time, self.change_id

    def placeable(self, changes: DataFrame) -> DataFrame:
        """Return the changes with a non-null key and event time."""
        return changes.filter(
            column(self.key).isNotNull() & column(self.time).isNotNull()
        )

    def latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        return latest_per_key(self.placeable(changes), [self.key], self.sequence)


def apply_latest_changes(
    target: DataFrame, latest: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Apply the latest upserts and deletes to the target.

    The changes must be newer than the target and contain all of its columns. A single join scans
    each side once and does not shuffle the target if it is bucketed by the key.
    """
    row = F.struct(*columns(target.columns))
    updates = latest.select(
        column(feed.key), row.alias("_new"), column(feed.deleted).alias("_gone")
    )
    joined = target.select(column(feed.key), row.alias("_old")).join(
        updates, feed.key, "full"
    )
    active_rows = joined.filter(~F.col("_gone").eqNullSafe(True))
    return active_rows.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")


def merge_latest_changes(
    stored: DataFrame, incoming: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Keep the newer of the stored and incoming change per key, preferring the incoming on ties."""
    sequence_key = F.struct(*columns(feed.sequence))

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        row = F.struct(*columns(incoming.columns))
        return df.select(
            column(feed.key), sequence_key.alias(f"{alias}_place"), row.alias(alias)
        )

    joined = prepare_join_side(stored, "_old").join(
        prepare_join_side(incoming, "_new"), feed.key, "full"
    )
    keep_stored = F.col("_new").isNull() | (F.col("_old_place") > F.col("_new_place"))
    latest_row = F.when(keep_stored, F.col("_old")).otherwise(F.col("_new"))
    return joined.select(latest_row.alias("_row")).select("_row.*")


def build_scd2_history(
    changes: DataFrame, feed: ChangeFeed, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each record.

    A version ends when a change modifies any of ``tracked_cols`` or deletes the record.
    """
    projected = feed.placeable(changes).select(
        *columns([feed.key, *feed.sequence, feed.deleted, *tracked_cols])
    )
    # A duplicate change has the same state as the previous row, so it never starts a new version.
    state = F.when(~column(feed.deleted), F.struct(*columns(tracked_cols)))
    versions = run_starts(
        projected, [feed.key], columns(feed.sequence), state, feed.time, "valid_to"
    )
    return versions.filter(~column(feed.deleted)).select(
        *columns([feed.change_id, feed.key, *tracked_cols]),
        column(feed.time).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def count_transitions(
    changes: DataFrame, feed: ChangeFeed, state_col: str
) -> DataFrame:
    """Count transitions in ``state_col`` between consecutive changes to the same record.

    Self-transitions and deletes are included. Deletes have ``deleted`` set and a null ``to_value``.
    """
    lead_cols = columns([feed.change_id, feed.deleted, state_col])
    projected = feed.placeable(changes).select(
        column(feed.key), column(feed.time), *lead_cols
    )
    with_next = with_lead(
        projected, [feed.key], columns(feed.sequence), F.struct(*lead_cols), "following"
    )
    next_change = F.col("following")
    # Duplicates sort next to each other, so only the last one is followed by a different change id.
    is_transition = ~column(feed.deleted) & (
        next_change[feed.change_id] != column(feed.change_id)
    )
    transitions = (
        with_next.filter(is_transition)
        .groupBy(
            column(state_col).alias("from_value"),
            F.when(~next_change[feed.deleted], next_change[state_col]).alias(
                "to_value"
            ),
            next_change[feed.deleted].alias("deleted"),
        )
        .agg(F.count("*").alias("moves"))
    )
    outgoing_totals = transitions.groupBy("from_value").agg(
        F.sum("moves").alias("departures")
    )
    share = F.col("moves") / F.col("departures")
    return join_groups(transitions, outgoing_totals, ["from_value"]).select(
        *transitions.columns, share.alias("move_share")
    )


def _month(feed: ChangeFeed) -> Column:
    return F.trunc(column(feed.time).cast("date"), "month")


def _month_end_states(
    snapshot: DataFrame, changes: DataFrame, feed: ChangeFeed, value_cols: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return each record's initial and month-end states, and a window ordering them by ``since``.

    Keeping one change per month bounds each window by the number of months, even for hot keys.
    """
    state_cols = columns([feed.key, *value_cols])
    with_month = feed.placeable(changes).select(
        *state_cols,
        *columns([feed.deleted, *feed.sequence]),
        _month(feed).alias("since"),
    )
    monthly_states = latest_per_key(
        with_month, [feed.key, "since"], feed.sequence
    ).drop(*feed.sequence)
    initial_states = snapshot.select(*state_cols, F.lit(False).alias(feed.deleted))
    window = Window.partitionBy(column(feed.key)).orderBy(
        F.col("since").asc_nulls_first()
    )
    return monthly_states.unionByName(initial_states, allowMissingColumns=True), window


def month_end_totals(
    snapshot: DataFrame,
    changes: DataFrame,
    feed: ChangeFeed,
    group_col: str,
    amount_col: str,
) -> DataFrame:
    """Compute the record count and total amount per group at the end of each month with changes.

    ``snapshot`` is the table before any changes. Records are aggregated by validity period first,
    so only the aggregates are exploded across the months they span.
    """
    states, window = _month_end_states(snapshot, changes, feed, [group_col, amount_col])
    periods = (
        states.withColumn("until", F.lead("since").over(window))
        .filter(~column(feed.deleted))
        .groupBy(column(group_col), "since", "until")
        .agg(
            F.count("*").alias("records"),
            sum_non_missing(column(amount_col)).alias("total"),
        )
    )
    months = feed.placeable(changes).agg(F.collect_set(_month(feed))).scalar()
    month_start = F.col("month_start")
    valid_from = F.col("since")
    valid_to = F.col("until")
    return (
        periods.withColumn("months", months)
        .withColumn("month_start", F.explode("months"))
        .filter(
            (valid_from.isNull() | (valid_from <= month_start))
            & (valid_to.isNull() | (month_start < valid_to))
        )
        .groupBy(month_start, column(group_col))
        .agg(F.sum("records").alias("records"), F.sum("total").alias("total"))
    )


def monthly_movements(
    snapshot: DataFrame, changes: DataFrame, feed: ChangeFeed, amount_col: str
) -> DataFrame:
    """Break down the month-over-month change in the total of ``amount_col``.

    Returns the record count and net ``change`` per month and ``movement`` (``gained``, ``lost``,
    ``raised`` or ``lowered``). Null and NaN amounts are treated as 0.
    """
    states, window = _month_end_states(snapshot, changes, feed, [amount_col])
    amount_or_zero = F.coalesce(F.nanvl(column(amount_col), F.lit(0.0)), F.lit(0.0))
    before, after = F.col("before"), F.col("after")
    movement = first_matching_name(
        {
            "gained": before.isNull() & after.isNotNull(),
            "lost": before.isNotNull() & after.isNull(),
            "raised": after > before,
            "lowered": after < before,
        }
    )
    return (
        states.withColumn("after", F.when(~column(feed.deleted), amount_or_zero))
        .withColumn("before", F.lag(after).over(window))
        .filter(F.col("since").isNotNull() & ~before.eqNullSafe(after))
        .groupBy(F.col("since").alias("month_start"), movement.alias("movement"))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.zeroifnull(after) - F.zeroifnull(before)).alias("change"),
        )
    )
