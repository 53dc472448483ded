"""Tests for approximate aggregations and sampling, checked against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset
from tierhouse.jobs import profiles
from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    CHANGES_TABLE,
    SILVER_INPUT_TABLE,
    input_path,
    read_input,
)
from tierhouse.operators.sampling import preview, stratified_sample
from tierhouse.operators.sketches import heavy_hitters
from tierhouse.plans.subscribers import COLUMNS


def read_rows(data_dir, table):
    return pq.read_table(input_path(data_dir, table)).to_pylist()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates_are_within_five_percent(spark, any_data_dir):
    bronze_rows = read_rows(any_data_dir, BRONZE_INPUT_TABLE)
    report = profiles.approx_distinct_profile(spark, any_data_dir).collect()
    assert sorted(row.column_name for row in report) == sorted(COLUMNS)
    for name, value_count, estimate in report:
        non_null_values = [row[name] for row in bronze_rows if row[name] is not None]
        assert value_count == len(non_null_values)
        assert is_close(estimate, len(set(non_null_values)))


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark, any_data_dir):
    rows_by_contract = defaultdict(list)
    for row in read_rows(any_data_dir, SILVER_INPUT_TABLE):
        rows_by_contract[row["contract"]].append(row)
    report = profiles.approx_measure_quantiles(spark, any_data_dir).collect()
    assert len(report) == 15 * len(rows_by_contract)
    for contract, measure, pct, customer_count, estimate in report:
        sorted_values = sorted(row[measure] for row in rows_by_contract[contract])
        assert customer_count == len(sorted_values)
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (pct / 100 + 0.002) * customer_count + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (pct / 100 - 0.002) * customer_count - 1
        )


def assert_heavy_hitters(estimates, exact_counts, min_share=0.002):
    total = exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= min_share * total
    } <= estimates.keys()
    assert all(exact_counts[key] >= min_share / 2 * total for key in estimates)
    assert all(
        abs(estimates[key] - exact_counts[key]) <= min_share / 4 * total
        for key in estimates
    )


def test_detects_heavy_hitter_customer_ids(spark, any_data_dir):
    report = profiles.approx_heavy_keys(spark, any_data_dir).collect()
    for table in (BRONZE_INPUT_TABLE, CHANGES_TABLE):
        customer_ids = (row["customerid"] for row in read_rows(any_data_dir, table))
        estimates = {
            row.customerid: row.row_estimate
            for row in report
            if row.table_name == table
        }
        assert_heavy_hitters(
            estimates,
            Counter(key.strip(" ") for key in customer_ids if key is not None),
        )


def test_heavy_hitters_distinguishes_keys_near_threshold_at_high_cardinality(spark):
    row_id = F.col("id")
    key = F.when(row_id < 100_000, row_id % 100).when(
        row_id < 199_800, 100 + row_id % 200
    )
    df = spark.range(500_000, numPartitions=7).select(
        key.otherwise(row_id).cast("string").alias("k")
    )
    exact_counts = Counter(df.toArrow()["k"].to_pylist())
    assert (exact_counts["0"], exact_counts["100"]) == (1_000, 499)
    assert_heavy_hitters(
        dict(heavy_hitters(df.repartition(5), "k", 0.002).collect()), exact_counts
    )


def test_rolling_estimates_are_within_five_percent(spark, any_data_dir):
    ids_by_day = defaultdict(set)
    for row in read_rows(any_data_dir, CHANGES_TABLE):
        if row["customerid"] is not None and row["changed_at"] is not None:
            ids_by_day[row["changed_at"].date()].add(row["customerid"].strip(" "))
    report = profiles.approx_rolling_customers(spark, any_data_dir).collect()
    assert sorted(row.change_date for row in report) == sorted(ids_by_day)
    for day, day_estimate, window_estimate in report:
        window_ids = set().union(
            *(ids_by_day.get(day - timedelta(offset), ()) for offset in range(30))
        )
        assert is_close(day_estimate, len(ids_by_day[day]))
        assert is_close(window_estimate, len(window_ids))


def test_review_sample_draws_uniformly_from_each_stratum(spark, any_data_dir):
    strata = defaultdict(dict)
    sampled_ids = defaultdict(set)
    for row in read_rows(any_data_dir, SILVER_INPUT_TABLE):
        strata[row["contract"], row["internetservice"]][row["customerid"]] = row
    for row in profiles.review_sample(spark, any_data_dir).toArrow().to_pylist():
        stratum = row["contract"], row["internetservice"]
        assert row.pop("stratum_size") == len(strata[stratum])
        assert row == strata[stratum][row["customerid"]]
        sampled_ids[stratum].add(row["customerid"])
    for stratum, members in strata.items():
        assert len(sampled_ids[stratum]) == min(100, len(members))
        if len(members) > 100:
            assert (
                25
                <= len(
                    sampled_ids[stratum].intersection(
                        sorted(members)[: len(members) // 2]
                    )
                )
                <= 75
            )


def test_stratified_sample_depends_on_seed_but_not_input_order(spark, data_dir):
    def collect_sample(df, seed=0):
        return collect_multiset(
            stratified_sample(df, ["contract"], "customerid", 10, seed)
        )

    customers_df = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    assert (
        collect_sample(customers_df)
        == collect_sample(customers_df.repartition(5, "tenure"))
        != collect_sample(customers_df, 1)
    )


@pytest.mark.parametrize("size", [0, 1, 3, 9])
def test_preview_returns_first_rows_in_sort_order(frame, size):
    df = frame(
        [("b", 1), ("a", 2), (None, 3), ("a", 1), ("c", 0)], "name string, n int"
    )
    assert preview(df, size, df.columns).collect() == df.sort(*df.columns).take(size)
    assert preview(df, size).count() == min(size, 5)
