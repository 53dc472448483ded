"""Tests comparing skew-safe ordering operators with window functions and plain Python."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_multiset, largest_partition_share
from tierhouse.operators.ordering import run_starts, with_lead, with_running_total
from tierhouse.operators.ranks import find_outliers, with_band
from tierhouse.runtime import settings

ORDER_COLUMN = "t"


def window_by_key():
    return Window.partitionBy("k").orderBy(ORDER_COLUMN)


@pytest.fixture(
    params=[(1, 8), (2, 8), (3, 60)], ids=["steady", "changing", "tiny slices"]
)
def events(request, spark, frame, as_if_large):
    """Yield events where one hot key holds half the rows and spans several range partitions."""
    num_states, num_partitions = request.param
    rng = random.Random(num_states)
    rows = [
        (
            rng.choice(["hot"] * 20 + [None, *"abcdefghijklmnopqrs"]),
            t,
            rng.choice([None, 1, 2][:num_states]),
        )
        for t in range(400)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        yield frame(rng.sample(rows, len(rows)), "k string, t int, state int")


def test_with_lead_matches_window_lead(events):
    actual = with_lead(events, ["k"], [F.col(ORDER_COLUMN)], F.col("state"), "next")
    assert collect_multiset(actual) == collect_multiset(
        events.withColumn("next", F.lead("state").over(window_by_key()))
    )


def test_run_starts_match_window_functions_despite_duplicates(events):
    state = F.struct("state")
    expected = (
        events.withColumn(
            "starts", ~state.eqNullSafe(F.lag(state).over(window_by_key()))
        )
        .filter("starts")
        .select(*events.columns, F.lead(ORDER_COLUMN).over(window_by_key()))
    )
    actual = run_starts(
        events.union(events),
        ["k"],
        [F.col(ORDER_COLUMN)],
        F.col("state"),
        ORDER_COLUMN,
        "until",
    )
    assert collect_multiset(actual) == collect_multiset(expected)


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_match_window_sum(events, keys):
    window = Window.partitionBy(*keys)
    preceding_total = F.sum("t").over(window.orderBy(F.desc(ORDER_COLUMN))) - F.col("t")
    expected = events.select("*", preceding_total, F.sum("t").over(window))
    assert collect_multiset(
        with_running_total(events, keys, [F.desc(ORDER_COLUMN)], "t")
    ) == collect_multiset(expected)


@pytest.mark.parametrize("moment", ["id", "0"], ids=["one key", "one row repeated"])
def test_single_hot_key_is_spread_across_partitions(spark, as_if_large, moment):
    df = spark.range(20_000, numPartitions=64).selectExpr(
        "'hot' AS k", f"{moment} AS t"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result = with_lead(df, ["k"], [F.col(ORDER_COLUMN)], F.col("t"), "next")
        assert largest_partition_share(result) < 0.2
        assert result.filter(F.col("next").isNull()).count() == 1


@pytest.mark.parametrize(
    ("size", "levels"), [(0, 1), (1, 1), (3, 2), (10, 10), (257, 1), (257, 9)]
)
def test_quantile_bands_match_full_sort(frame, as_if_large, size, levels):
    rng = random.Random(size)
    rows = [(f"c{i}", float(rng.randrange(levels))) for i in range(size)]
    ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
    banded = with_band(frame(rows, "id string, x double"), "x", "id", 10, "band")
    expected = {
        row[0]: 10 * position // size + 1 for position, row in enumerate(ranked)
    }
    assert dict(banded.select("id", "band").collect()) == expected


def test_outliers_exclude_boundary_and_non_finite_values(frame):
    amounts = [-0.1, 0.0, 3.0, 3.0, 4.0, 5.0, 5.0, 8.0, 8.1, math.inf, math.nan, None]
    outliers = find_outliers(
        frame([(None, x) for x in amounts], "g string, x double"), "g", "x"
    )
    assert collect_multiset(outliers) == {
        (None, -0.1, 3.0, 5.0, "low"): 1,
        (None, 8.1, 3.0, 5.0, "high"): 1,
    }
