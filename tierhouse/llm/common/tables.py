"""DataFrame helpers for materialization, bounded sampling, lookup joins and row replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.dedupe import drop_copies
from tierhouse.operators.lookups import Lookup, join_lookups
from tierhouse.runtime import materialize, settings

# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_and_free_shuffle(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files it no longer needs."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by taking those with the smallest hashes.

    The sample depends only on row content. Only the hashes and the sampled rows are shuffled.
    """
    hashed = df.select(
        F.xxhash64(F.struct("*")).alias("rank"), F.struct("*").alias("row")
    )
    smallest_hashes = hashed.select("rank").distinct().orderBy("rank").limit(max_rows)
    threshold = F.lit(smallest_hashes.agg(F.max("rank")).first()[0])
    return drop_copies(hashed.filter(F.col("rank") <= threshold), ["rank"]).select(
        "row.*"
    )


def join_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join wide text rows to a materialized numeric lookup table with unique join keys.

    The lookup table is broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows, which avoids
    shuffling the text. Larger tables use a shuffle join with hot keys salted.
    """
    if narrow_df.count() <= MAX_BROADCAST_ROWS:
        return wide_df.join(F.broadcast(narrow_df), key, how)
    return join_lookups(wide_df, [Lookup(key, narrow_df)], how)


def replicate_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate each row according to a ``(key, copies)`` table, defaulting to one copy.

    A count of zero drops the row. If a key has multiple counts, the smallest is used.
    """
    min_counts = copy_counts.groupBy("key").agg(F.min("copies").alias("n"))
    overrides = materialize_and_free_shuffle(
        min_counts.filter(F.col("n") != 1), "verdicts"
    )
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    joined = join_narrow(keyed, overrides, "key", "left")
    copies = F.array_repeat(F.lit(0), F.coalesce(F.col("n").cast("int"), F.lit(1)))
    return joined.select("row", F.explode(copies)).select("row.*")
