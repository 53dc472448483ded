"""Tests for writing, refreshing and releasing star schemas."""

import pytest
from pyspark.sql import functions as F

from tests.builders import change, customer, make_delete_change
from tests.support import (
    Crash,
    collect_multiset,
    crash,
    read_data_files,
    executed_plan,
    values,
    with_empty_catalog,
)
from tierhouse.jobs.inputs import BRONZE_INPUT_TABLE, SILVER_INPUT_TABLE, read_input
from tierhouse.jobs.runs import gold_atomic_switch
from tierhouse.jobs.stars import SURROGATE_STAR, star_surrogate_keys
from tierhouse.jobs.storage import describe_star
from tierhouse.operators.cleanse import cleanse
from tierhouse.operators.quality import QualityGateError
from tierhouse.plans import stars
from tierhouse.plans.merges import apply_changes
from tierhouse.plans.releases import StarReleases
from tierhouse.plans.stages import load_fact, load_gold
from tierhouse.plans.subscribers import (
    CHANGE_SCHEMA,
    CLEANSE_SPEC,
    DIM_CUSTOMER,
    CHANGE_FEED,
    PLAN_COLUMNS,
    SILVER_SCHEMA,
    STAR,
    SUBSCRIBERS,
    build_labelled_fact,
    get_valid_changes,
)
from tierhouse.sources.catalog import Layer


@pytest.fixture
def silver(frame):
    return lambda *customers: frame(customers, SILVER_SCHEMA)


def test_null_key_fails_strict_load_and_preserves_previous_star(lake, silver):
    lake.silver.save(
        SUBSCRIBERS.table, silver(customer("A"), customer("", contract=""))
    )
    load_gold(lake, SUBSCRIBERS)
    original_files = read_data_files(lake.gold.folder)
    lake.silver.save(
        SUBSCRIBERS.table, silver(customer("B"), customer("C", paymentmethod=None))
    )
    with pytest.raises(QualityGateError, match="paymentmethod"):
        load_gold(lake, SUBSCRIBERS)
    assert original_files
    assert read_data_files(lake.gold.folder) == original_files
    assert values(lake.gold.read(STAR.fact), "customerid") == ["", "A"]


def test_null_key_fact_is_dropped_by_lenient_write_and_kept_by_export(
    lake, silver, tmp_path
):
    customers_df = silver(customer("A"), customer("B", contract=None))
    lenient_tables = stars.write_star(lake.gold, customers_df, STAR)
    assert values(lenient_tables[STAR.fact], "customerid") == ["A"]
    assert values(lenient_tables["dim_customer"], "customerid") == ["A", "B"]
    assert values(lenient_tables["dim_contract"], "contract") == [None, "Monthly"]
    exported_tables = stars.export_star(customers_df, STAR, str(tmp_path))
    assert values(exported_tables[STAR.fact], "customerid") == ["A", "B"]


def test_adds_churn_label_to_existing_fact_table(lake, silver):
    customers_df = silver(
        customer("A", churn=" YES"), customer("B"), customer("C", churn="Pending")
    )
    stars.write_star(lake.gold, customers_df, STAR)
    lake.gold.save(STAR.fact, build_labelled_fact(customers_df))
    assert values(lake.gold.read(STAR.fact), "churned") == [None, False, True]


def test_catalog_describes_primary_and_foreign_keys(spark, data_dir):
    column_metadata = {
        (row.table_name, row.column_no): row[2:]
        for row in describe_star(spark, data_dir).collect()
    }
    assert len(column_metadata) == 25
    assert column_metadata["dim_customer", 1] == (
        "customerid",
        "string",
        "PK",
        "primary_key",
        "customerid",
    )
    assert column_metadata["dim_customer", 4] == (
        "issenior",
        "boolean",
        None,
        None,
        None,
    )
    target = "dim_services.internetservice"
    assert column_metadata["fact_churn", 3] == (
        "internetservice",
        "string",
        f"FK -> {target}",
        "fk_services",
        target,
    )
    assert sum(row[3] is not None for row in column_metadata.values()) == 8


def test_surrogate_key_joins_preserve_customer_attributes(spark, any_data_dir):
    joined_df = star_surrogate_keys(spark, any_data_dir)
    attributes_df = joined_df.drop(*SURROGATE_STAR.foreign_keys)
    assert collect_multiset(attributes_df) == collect_multiset(
        read_input(spark, any_data_dir, SILVER_INPUT_TABLE).select(
            attributes_df.columns
        )
    )
    for dimension in SURROGATE_STAR.dimensions:
        dim_rows = set(collect_multiset(joined_df.select(*dimension.columns)))
        assert (
            len(dim_rows)
            == len({row[0] for row in dim_rows})
            == len({row[1:] for row in dim_rows})
        )


def test_surrogate_key_collision_fails_quality_gate(lake, silver, monkeypatch):
    monkeypatch.setattr(stars, "surrogate_key", lambda *_: F.lit(1).cast("long"))
    with pytest.raises(QualityGateError, match=r"unique\(contract_key\)"):
        stars.write_surrogate_star(
            lake.gold, silver(customer("A"), customer("B", contract="")), SURROGATE_STAR
        )


def test_interrupted_refresh_can_be_retried(lake, silver, frame, monkeypatch):
    stars.write_star(lake.gold, silver(customer("A"), customer("B")), STAR)
    rows = [
        change(1, "C", 1, contract="Prepaid"),
        make_delete_change(2, "B", 1),
        change(3, "C", 2, contract=None),
    ]
    changes_df = get_valid_changes(frame(rows, CHANGE_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Layer, "swap", crash)
        stars.refresh_star(lake.gold, STAR, changes_df, CHANGE_FEED)
    assert values(lake.gold.read(STAR.fact), "customerid") == ["A", "B"]

    stars.refresh_star(lake.gold, STAR, changes_df, CHANGE_FEED)
    assert values(lake.gold.read(STAR.fact), "customerid") == ["A", "C"]
    assert values(lake.gold.read("dim_customer"), "customerid") == ["A", "B", "C"]
    assert values(lake.gold.read("dim_contract"), "contract") == ["Monthly", "Prepaid"]
    assert (
        lake.gold.properties(STAR.fact)
        == STAR.fact_definition(SILVER_SCHEMA).properties
    )


def test_gold_stays_in_sync_with_silver_and_ignores_stale_changes(lake, silver, frame):
    customers_df = lake.silver.save(SUBSCRIBERS.table, silver(*map(customer, "ABC")))
    stars.write_star(lake.gold, customers_df, STAR)
    newer_changes = [
        change(5, "A", 5, partner="Yes", tenure=9),
        make_delete_change(6, "B", 5),
        change(7, "C", 5, gender="Male", contract=None),
    ]
    older_changes = [change(1, "A", 1, tenure=1), change(2, "B", 1), change(3, "D", 1)]
    for rows in (newer_changes, older_changes):
        lake = with_empty_catalog(lake)
        changes_df = get_valid_changes(frame(rows, CHANGE_SCHEMA))
        customers_df = apply_changes(
            lake.silver, SUBSCRIBERS.table, changes_df, CHANGE_FEED
        )
        stars.refresh_star(lake.gold, STAR, changes_df, CHANGE_FEED)

    for df in (customers_df, lake.gold.read(STAR.fact)):
        assert dict(df.select("customerid", "tenure").collect()) == {
            "A": 9,
            "C": 5,
            "D": 5,
        }
    assert collect_multiset(
        customers_df.select(*DIM_CUSTOMER.columns)
    ) < collect_multiset(lake.gold.read("dim_customer"))
    assert values(lake.gold.read("dim_customer"), "customerid") == ["A", "B", "C", "D"]


def test_empty_fact_from_stale_dimensions_does_not_overwrite_existing_table(
    lake, silver
):
    stars.write_star(lake.gold, silver(customer("A")), STAR)
    lake.silver.save(SUBSCRIBERS.table, silver(customer("B")))
    with pytest.raises(QualityGateError, match="not_empty"):
        load_fact(lake, SUBSCRIBERS)
    assert values(lake.gold.read(STAR.fact), "customerid") == ["A"]


def _read_published_keys(gold):
    """Return the customer and contract keys visible in the dimension and fact tables."""
    key_columns = [
        ("dim_customer", "customerid"),
        ("dim_contract", "contract"),
        (STAR.fact, "contract"),
    ]
    return [values(gold.read(table), name) for table, name in key_columns]


def test_releases_are_published_atomically(lake, silver, monkeypatch):
    old_keys = [["A"], ["Monthly"], ["Monthly"]]
    new_keys = [["B"], ["Prepaid"], ["Prepaid"]]
    releases = StarReleases(lake.gold, STAR, SILVER_SCHEMA).open()
    assert _read_published_keys(lake.gold) == [[], [], []]
    releases.publish(releases.stage(silver(customer("A"))))
    pinned_tables = releases.read(releases.current().number)

    with pytest.raises(QualityGateError):
        releases.stage(silver(customer("X", contract=None)))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Layer, "add_partitions", crash)
        releases.stage(silver(customer("Y")))
    assert _read_published_keys(lake.gold) == old_keys

    gold = with_empty_catalog(lake).gold
    restarted_releases = StarReleases(gold, STAR, SILVER_SCHEMA).open()
    staged_release = restarted_releases.stage(silver(customer("B", contract="Prepaid")))
    assert _read_published_keys(gold) == old_keys
    restarted_releases.publish(staged_release)
    assert _read_published_keys(gold) == new_keys
    assert values(pinned_tables[STAR.fact], "customerid") == ["A"]
    assert "PartitionFilters: [isnotnull(release" in executed_plan(gold.read(STAR.fact))


def test_rejected_release_can_be_restaged_in_same_session(lake, silver):
    releases = StarReleases(lake.gold, STAR, SILVER_SCHEMA).open()
    with pytest.raises(QualityGateError):
        releases.stage(silver(customer("X", contract=None)))
    releases.publish(releases.stage(silver(customer("A"))))
    assert _read_published_keys(lake.gold) == [["A"], ["Monthly"], ["Monthly"]]


def test_gold_atomic_switch_serves_previous_release_until_publish(
    spark, data_dir, empty_dir
):
    report = gold_atomic_switch(spark, data_dir).collect()
    state_by_phase = {
        phase: {row[1:4] for row in report if row.moment == phase}
        for phase in ("before", "while_staged", "after")
    }
    assert state_by_phase["before"] == state_by_phase["while_staged"]
    assert (
        1,
        STAR.fact,
        read_input(spark, data_dir, SILVER_INPUT_TABLE).count(),
    ) in state_by_phase["before"]
    assert {row[:2] for row in state_by_phase["after"]} == {
        (2, table) for table in STAR.tables
    }
    extract_df = cleanse(read_input(spark, data_dir, BRONZE_INPUT_TABLE), CLEANSE_SPEC)
    customer_count = extract_df.count()
    resolved_count = extract_df.dropna(subset=list(PLAN_COLUMNS)).count()
    counts_after = {row.table_name: row[3:] for row in report if row.moment == "after"}
    assert resolved_count < customer_count
    assert counts_after["dim_customer"] == (customer_count, 0)
    assert counts_after[STAR.fact] == (resolved_count, customer_count - resolved_count)
    assert set(values(gold_atomic_switch(spark, empty_dir), "release")) == {0}
