"""Tests that each job expressible in SQL matches its DuckDB reference query on the same tables."""

import pytest

from tests.support import assert_matches_sql
from tierhouse.jobs import (
    audits_sql,
    cleansing_sql,
    increments_sql,
    ingestion_sql,
    profiles_sql,
    reports_sql,
    runs_sql,
    stars_sql,
    storage_sql,
    streams_sql,
)
from tierhouse.jobs.registry import get_all_jobs

SQL_BY_JOB = {
    "bronze_ingest": ingestion_sql.DELIVERED_ROWS,
    "bronze_union_by_name": ingestion_sql.ROWS_MATCHED_BY_HEADER,
    "bronze_append_new_files": ingestion_sql.FILE_LOAD_STATUS,
    "csv_infer_types": ingestion_sql.INFERRED_TYPES,
    "csv_header_drift": ingestion_sql.HEADER_DIFFERENCES,
    "delivery_quality": ingestion_sql.ROWS_PER_FILE_AND_VERDICT,
    "csv_malformed_lines": ingestion_sql.MALFORMED_LINES,
    "silver_cleanse": cleansing_sql.CLEANSED_CUSTOMERS,
    "silver_quarantine": cleansing_sql.REJECTED_ROWS,
    "unify_spellings": cleansing_sql.STANDARDIZED_CUSTOMERS,
    "trim_strings": cleansing_sql.TRIMMED_ROWS,
    "blank_to_null": cleansing_sql.BLANK_TOTALS_AS_NULL,
    "cast_int": cleansing_sql.ROWS_WITH_INTS,
    "cast_double": cleansing_sql.ROWS_WITH_DOUBLES,
    "drop_missing": cleansing_sql.COMPLETE_CHANGES,
    "range_filter": cleansing_sql.CHANGES_IN_RANGE,
    "derive_flag": cleansing_sql.FLAGGED_CHANGES,
    "dedup_by_key": cleansing_sql.FIRST_ROW_PER_CUSTOMER,
    "distinct_rows": cleansing_sql.DISTINCT_ROWS,
    "dedup_order_lines": cleansing_sql.LAST_SHIPPED_LINES,
    "dim_customer": stars_sql.CUSTOMER_DIMENSION,
    "dim_contract": stars_sql.CONTRACT_DIMENSION,
    "dim_services": stars_sql.SERVICES_DIMENSION,
    "dim_payment": stars_sql.PAYMENT_DIMENSION,
    "dim_contract_combinations": stars_sql.CONTRACT_COMBINATIONS,
    "dim_services_combinations": stars_sql.SERVICES_COMBINATIONS,
    "not_null_key_filter": stars_sql.BRONZE_CUSTOMER_DIMENSION,
    "fact_projection": stars_sql.UNCHECKED_FACT,
    "gold_star_strict": stars_sql.JOINED_STAR,
    "order_lines_star": stars_sql.ORDER_LINES_FACT,
    "fk_join": stars_sql.RESOLVED_FACTS,
    "fk_orphans": stars_sql.ORPHAN_KEYS,
    "star_fanout_audit": stars_sql.JOIN_FANOUT,
    "dimension_dependency_audit": stars_sql.KEY_DEPENDENCIES,
    "lenient_star_run": runs_sql.LENIENT_STAR,
    "files_only_star_run": runs_sql.COMBINATION_STAR,
    "guarded_gold_refresh": runs_sql.REFRESH_ATTEMPTS,
    "parquet_scan": storage_sql.SILVER_ROWS,
    "table_scan": storage_sql.SILVER_ROWS,
    "register_inferred": storage_sql.BRONZE_ROWS,
    "register_declared": stars_sql.CUSTOMER_DIMENSION,
    "catalog_inventory": storage_sql.TABLE_SIZES,
    "row_count": audits_sql.BRONZE_ROW_COUNT,
    "distinct_count": audits_sql.DISTINCT_CUSTOMER_COUNT,
    "check_not_empty": audits_sql.NOT_EMPTY_VERDICT,
    "null_counts": audits_sql.NULL_COUNTS,
    "layer_gate_report": audits_sql.GATE_FINDINGS,
    "key_uniqueness": audits_sql.KEY_COUNTS,
    "negative_tenure_audit": audits_sql.NEGATIVE_TENURE_ROWS,
    "negative_charges_audit": audits_sql.NEGATIVE_CHARGE_ROWS,
    "row_reconciliation": audits_sql.ROWS_PER_STEP,
    "cast_losses": audits_sql.CONVERSION_COUNTS,
    "rule_table_audit": audits_sql.RULE_VERDICTS,
    "charge_outliers": audits_sql.CHARGE_OUTLIERS,
    "silver_audit_report": audits_sql.SILVER_AUDIT_COUNTS,
    "preview_rows": profiles_sql.FIRST_CUSTOMERS,
    "value_counts": profiles_sql.VALUE_COUNTS,
    "column_profile": profiles_sql.COLUMN_PROFILE,
    "duplicate_conflicts": profiles_sql.DUPLICATE_CONFLICTS,
    "category_spellings": profiles_sql.VARIANT_SPELLINGS,
    "distribution_drift": profiles_sql.VALUE_DRIFT,
    "snapshot_diff": increments_sql.SNAPSHOT_DIFFERENCES,
    "silver_upsert": increments_sql.MERGED_SILVER,
    "silver_apply_changes": increments_sql.SILVER_AFTER_CHANGES,
    "gold_incremental_refresh": increments_sql.REFRESHED_FACT,
    "plan_history": increments_sql.PLAN_VERSIONS,
    "contract_transitions": increments_sql.CONTRACT_MOVES,
    "month_end_totals": increments_sql.MONTH_END_TOTALS,
    "monthly_revenue_bridge": increments_sql.REVENUE_MOVEMENTS,
    "late_changes_backfill": increments_sql.ROWS_PER_STORED_DAY,
    "stream_bronze_ingest": streams_sql.DELIVERED_ROWS_WITH_FILE,
    "stream_dedup_changes": streams_sql.DISTINCT_CHANGES,
    "stream_silver_upsert": streams_sql.CURRENT_SILVER,
    "stream_daily_gate": streams_sql.DAILY_FINDINGS,
    "stream_fact_references": streams_sql.ROUTED_FACTS,
    "stream_contract_totals": streams_sql.CONTRACT_TOTALS,
    "churn_by_attribute": reports_sql.CHURN_RATES,
    "churn_drivers": reports_sql.CHURN_ASSOCIATION,
    "tenure_retention": reports_sql.RETENTION_CURVES,
    "service_bundles": reports_sql.FREQUENT_BUNDLES,
    "top_lost_customers": reports_sql.TOP_LOST_CUSTOMERS,
    "revenue_deciles": reports_sql.REVENUE_DECILES,
    "revenue_cube": reports_sql.REVENUE_CUBE,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, any_data_dir, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, any_data_dir), SQL_BY_JOB[name], any_data_dir
    )
