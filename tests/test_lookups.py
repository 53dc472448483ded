"""Tests for fact-to-dimension joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    executed_plan,
    largest_partition_share,
    count_shuffles,
)
from tierhouse.jobs.inputs import BRONZE_INPUT_TABLE, SILVER_INPUT_TABLE, read_input
from tierhouse.operators.foreign_keys import (
    drop_orphans,
    with_join_fanout,
    with_unresolved_keys,
)
from tierhouse.operators.lookups import Lookup, join_lookups
from tierhouse.runtime import estimate_size_bytes, settings


@pytest.fixture
def skewed_fact(spark):
    """Return a fact table with key 7 in a third of its rows and a null key in a sixth."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id"))
    return spark.range(12_000, numPartitions=24).select(key.alias("k"))


@pytest.fixture
def dimension(spark):
    df = spark.range(6_000).union(spark.range(5, 9))
    return df.select(
        F.col("id").cast("int").alias("k"), (F.col("id") * 2).alias("double")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_fact, dimension, as_if_large, how):
    joined = join_lookups(skewed_fact, [Lookup("k", dimension)], how)
    assert collect_multiset(joined) == collect_multiset(
        skewed_fact.join(dimension, "k", how)
    )
    assert "BroadcastHashJoin" not in executed_plan(joined)


def test_hot_and_null_keys_are_spread_across_partitions(
    skewed_fact, dimension, as_if_large
):
    deduped_dim = dimension.distinct()
    assert largest_partition_share(skewed_fact.join(deduped_dim, "k", "left")) > 0.35
    assert (
        largest_partition_share(
            join_lookups(skewed_fact, [Lookup("k", deduped_dim)], "left")
        )
        < 0.25
    )


def test_fact_without_hot_keys_is_not_salted(spark, dimension, as_if_large):
    uniform_fact = spark.range(12_000).toDF("k")
    assert "_salt" not in executed_plan(
        drop_orphans(uniform_fact, [Lookup("k", dimension)])
    )


def test_small_dimension_is_broadcast_without_shuffling_fact(skewed_fact, dimension):
    plan = executed_plan(drop_orphans(skewed_fact, [Lookup("k", dimension)]))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_join_keys_are_broadcast_when_full_dimension_exceeds_threshold(spark, data_dir):
    customers = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    fact = read_input(spark, data_dir, BRONZE_INPUT_TABLE)
    lookups = [Lookup("customerid", customers)]
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(customers) // 2)
    }
    with settings(spark, conf):
        assert count_shuffles(executed_plan(drop_orphans(fact, lookups))) == 0
        assert "Broadcast" not in executed_plan(join_lookups(fact, lookups, "left"))


def test_large_dimension_is_pruned_to_keys_of_small_fact(spark, frame, dimension):
    fact = frame([(7,), (-1,), (None,)], "k long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        assert not Lookup("k", dimension).is_small
        pruned_lookup = Lookup("k", dimension).narrowed_to(fact)
        assert pruned_lookup.is_small
        assert collect_multiset(drop_orphans(fact, [pruned_lookup])) == {(7,): 1}


def test_duplicate_keys_do_not_fan_out_and_null_keys_never_match(frame):
    fact = frame(
        [("a", "x"), ("a", "x"), ("a", None), ("b", "y")], "one string, two string"
    )
    lookups = [
        Lookup("one", frame([("a",)] * 3, "one string")),
        Lookup("two", frame([("x",), ("x",), (None,)], "code string"), key="code"),
    ]
    assert collect_multiset(drop_orphans(fact, lookups)) == {("a", "x"): 2}
    assert collect_multiset(with_join_fanout(fact, lookups, "m").select("m")) == {
        (6,): 2,
        (0,): 2,
    }
    unresolved = Counter(
        tuple(row.keys) for row in with_unresolved_keys(fact, lookups, "keys").collect()
    )
    assert unresolved == {(): 2, ("two",): 1, ("one", "two"): 1}
