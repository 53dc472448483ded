"""Tests for physical plan properties that determine performance at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, executed_plan, count_shuffles
from tests.test_jobs_match_sql import SQL_BY_JOB
from tierhouse.jobs.inputs import (
    BRONZE_INPUT_TABLE,
    CHANGES_TABLE,
    EXTRACTS_TABLE,
    SILVER_INPUT_TABLE,
    input_path,
    read_input,
)
from tierhouse.jobs.registry import get_all_jobs
from tierhouse.operators.changes import apply_latest_changes, build_scd2_history
from tierhouse.operators.cleanse import cleanse
from tierhouse.operators.dedupe import drop_copies
from tierhouse.operators.extracts import rows_by_name
from tierhouse.operators.foreign_keys import drop_orphans
from tierhouse.operators.lookups import join_lookups
from tierhouse.operators.profile import normalize_spellings
from tierhouse.operators.quality import validate
from tierhouse.plans.live_table import LiveTable
from tierhouse.plans.merges import apply_changes, get_latest_applicable_changes
from tierhouse.plans.stages import load_gold, load_silver
from tierhouse.plans.subscribers import (
    CLEANSE_SPEC,
    CHANGE_FEED,
    PLAN_COLUMNS,
    STAR,
    SUBSCRIBERS,
    get_valid_changes,
)
from tierhouse.runtime import settings
from tierhouse.sources import definitions


@pytest.mark.parametrize(
    ("dedupe", "how"), [(cleanse, CLEANSE_SPEC), (drop_copies, CLEANSE_SPEC.key)]
)
def test_partial_deduplication_precedes_single_shuffle(spark, data_dir, dedupe, how):
    plan = executed_plan(dedupe(read_input(spark, data_dir, BRONZE_INPUT_TABLE), how))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_star_schema_quality_gates_share_one_column_pruned_scan(spark, data_dir):
    plan = executed_plan(
        validate(read_input(spark, data_dir, SILVER_INPUT_TABLE), *STAR.gates)
    )
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert {name.split("#")[0] for name in scanned_columns.split(",")} == set(
        STAR.foreign_keys
    )


def test_bucketed_fact_joins_customer_dimension_without_shuffle(
    spark, lake, data_dir, as_if_large
):
    lake.bronze.register(SUBSCRIBERS.table, input_path(data_dir, BRONZE_INPUT_TABLE))
    silver = load_silver(lake, replace(SUBSCRIBERS, buckets=4))
    tables = load_gold(lake, SUBSCRIBERS, gated=False)
    assert len(silver.inputFiles()) == len(tables[STAR.fact].inputFiles()) == 4
    customer_lookups = STAR.lookups(tables)[:1]
    assert count_shuffles(executed_plan(drop_orphans(silver, customer_lookups))) == 0
    joined = join_lookups(tables[STAR.fact], customer_lookups, "inner")
    assert count_shuffles(executed_plan(joined)) == 0
    assert joined.count() == silver.dropna(subset=list(STAR.foreign_keys)).count()


def test_merge_preserves_target_bucketing_for_next_merge(
    spark, lake, data_dir, as_if_large
):
    table = SUBSCRIBERS.table
    changes = get_valid_changes(read_input(spark, data_dir, CHANGES_TABLE))
    lake.bronze.register(table, input_path(data_dir, BRONZE_INPUT_TABLE))
    load_silver(lake, replace(SUBSCRIBERS, buckets=4))
    merged = apply_changes(lake.silver, table, changes, CHANGE_FEED)
    assert len(merged.inputFiles()) == 4
    latest_changes = get_latest_applicable_changes(
        lake.silver, table, changes, CHANGE_FEED
    )
    plan = executed_plan(apply_latest_changes(merged, latest_changes, CHANGE_FEED))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 0)


def test_live_table_reads_avoid_shuffle_and_lookups_prune_buckets(
    spark, lake, data_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(definitions, "_BUCKET_BYTES", 40_000)
    changes = get_valid_changes(read_input(spark, data_dir, CHANGES_TABLE))
    initial_snapshot = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    table = LiveTable(lake.silver, "t", CHANGE_FEED).open(
        initial_snapshot, changes.schema
    )
    table.apply(changes)
    plan = executed_plan(table.read())
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 0)
    plan = executed_plan(table.states_of(changes.limit(1)))
    assert plan.count("SelectedBucketsCount: 1 out of") == 2
    plan = executed_plan(table.states_of(changes))
    assert plan.count("Bucketed: true") == 2


def test_scd2_history_shuffles_only_hot_keys_more_than_once(
    spark, data_dir, as_if_large
):
    changes = read_input(spark, data_dir, CHANGES_TABLE)
    regular_plan, hot_key_plan = executed_plan(
        build_scd2_history(changes, CHANGE_FEED, PLAN_COLUMNS)
    ).split("FileScan")[:2]
    assert (count_shuffles(regular_plan), "rangepartitioning" in hot_key_plan) == (
        1,
        True,
    )


@pytest.mark.parametrize(("threshold", "shuffled"), [("10m", 0), ("10k", 1)])
def test_normalize_spellings_shuffles_only_high_cardinality_columns(
    frame, threshold, shuffled
):
    rows = [
        (note + str(n), answer)
        for n in range(3_000)
        for note, answer in ["nY", "nY", "Ny"]
    ]
    input_df = frame(rows, "note string, answer string")
    with settings(
        input_df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        plan = executed_plan(normalize_spellings(input_df, ["note", "answer"]))
    assert plan.count("SortMergeJoin") == shuffled
    assert plan.count("BroadcastHashJoin") == 2 - shuffled


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("range_filter", "GreaterThanOrEqual(tenure,0)"),
        ("negative_charges_audit", "Or(LessThan("),
        ("preview_rows", "LessThanOrEqual(customerid,"),
    ],
)
def test_range_predicates_are_pushed_down(spark, data_dir, name, pushed):
    assert pushed in executed_plan(get_all_jobs()[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("dim_customer", 0),
        ("preview_rows", 0),
        ("csv_header_drift", 0),
        ("negative_tenure_audit", 0),
        ("dedup_order_lines", 1),
        ("top_lost_customers", 1),
        ("churn_by_attribute", 1),
        ("revenue_deciles", 1),
        ("row_reconciliation", 2),
        ("approx_rolling_customers", 2),
    ],
)
def test_jobs_scan_once_and_stay_in_the_jvm(spark, data_dir, name, most_shuffles):
    plan = executed_plan(get_all_jobs()[name](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_only_large_csv_files_are_shuffled(spark, data_dir, as_if_large):
    files = read_input(spark, data_dir, EXTRACTS_TABLE)
    large_files = files.withColumn("csv_text", F.repeat("csv_text", 4))
    plans = [executed_plan(rows_by_name(df, ["tenure"])) for df in (files, large_files)]
    assert [count_shuffles(plan) for plan in plans] == [0, 1]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_python_udf_runs_only_on_distinct_spellings(spark, data_dir):
    plan = executed_plan(get_all_jobs()["category_spellings"](spark, data_dir))
    udf_inputs = re.findall(r"ArrowEvalPython .*\n(.*)", plan)
    assert udf_inputs
    assert all("HashAggregate" in line for line in udf_inputs)


@pytest.mark.parametrize(
    "name",
    [
        "fk_join",
        "fk_orphans",
        "star_fanout_audit",
        "order_lines_star",
        "lenient_star_run",
        "gold_incremental_refresh",
        "stream_fact_references",
        "bronze_append_new_files",
        "duplicate_conflicts",
        "plan_history",
        "contract_transitions",
        "charge_outliers",
        "revenue_deciles",
    ],
)
def test_large_table_plans_match_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, awkward_dir), SQL_BY_JOB[name], awkward_dir
    )
