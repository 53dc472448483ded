"""End-to-end pipeline runs from raw files to a star schema, and safe refreshes of live tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.logic import any_of
from tierhouse.jobs.inputs import (
    ARCHIVES_TABLE,
    BRONZE_INPUT_TABLE,
    SILVER_INPUT_TABLE,
    input_path,
    create_lakehouse_with_extracts,
    read_input,
)
from tierhouse.operators.cleanse import cleanse
from tierhouse.operators.quality import QualityGateError, row_count
from tierhouse.operators.reshape import union_with_label
from tierhouse.plans import stages
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.medallion import STEPS, MedallionPipeline, get_stage_steps
from tierhouse.plans.releases import Release, StarReleases
from tierhouse.plans.stars import read_star
from tierhouse.plans.subscribers import (
    CLEANSE_SPEC,
    PLAN_COLUMNS,
    SILVER_SCHEMA,
    STAR,
    SUBSCRIBERS,
)
from tierhouse.runtime import create_local_dataframe, materialize

logger = logging.getLogger(__name__)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source archives through all four stages and return a summary of each dataset."""
    pipeline = MedallionPipeline(Lakehouse.scratch(spark), SUBSCRIBERS)
    result = pipeline.run(read_input(spark, data_dir, ARCHIVES_TABLE))
    return pipeline.report(result, "monthlycharges").withColumnRenamed(
        "total", "monthly_total"
    )


def medallion_restart(
    spark: SparkSession, data_dir: str, stop_before: str = "fact"
) -> DataFrame:
    """Run up to ``stop_before``, resume from persisted state only, and return the fact table.

    The result is empty if either run fails a quality gate.
    """
    lakehouse = Lakehouse.scratch(spark)
    archives_df = read_input(spark, data_dir, ARCHIVES_TABLE)
    MedallionPipeline(lakehouse, SUBSCRIBERS).run(
        archives_df, STEPS[: STEPS.index(stop_before)]
    )
    if MedallionPipeline(lakehouse, SUBSCRIBERS).resume(archives_df).failure:
        return create_local_dataframe(
            spark, [], STAR.fact_definition(SILVER_SCHEMA).schema
        )
    return lakehouse.gold.read(STAR.fact)


def medallion_reload(
    spark: SparkSession, data_dir: str, second_delivery_from: str = "2024-04-01"
) -> DataFrame:
    """Load the same lakehouse three times and report the data visible to readers after each run.

    The archives are split into two batches, and the second overwrites the first. A third run
    retries the archives that landed no files; it fails again and preserves the last good data.
    """
    lakehouse = Lakehouse.scratch(spark)
    archives_df = read_input(spark, data_dir, ARCHIVES_TABLE)
    pipeline = MedallionPipeline(lakehouse, SUBSCRIBERS)
    report_rows = []
    retry_df = archives_df

    def run_batch(run_number: int, batch_df: DataFrame) -> None:
        report_df = pipeline.report(
            pipeline.run(batch_df), "monthlycharges", with_older=True
        )
        report_rows.extend(
            (run_number, *row) for row in report_df.drop("stage").collect()
        )

    is_first_batch = F.col("received_at") < second_delivery_from
    for run_number, batch_filter in enumerate(
        [is_first_batch, ~is_first_batch], start=1
    ):
        run_batch(run_number, archives_df.filter(batch_filter))
        if (manifest_df := stages.read_landed_manifest(lakehouse)) is not None:
            retry_df = retry_df.join(manifest_df, "archive_id", "left_anti")
    run_batch(3, retry_df)
    schema = "run_no int, dataset string, status string, stored_count long, monthly_total double"
    return create_local_dataframe(spark, report_rows, schema)


def _union_star_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return union_with_label({STAR.fact: tables[STAR.fact]} | tables)


def lenient_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into star schema catalog tables without quality gates; return their union.

    Customers with a null contract, service or payment method are excluded from the fact table.
    """
    lakehouse = create_lakehouse_with_extracts(spark, data_dir)
    MedallionPipeline(lakehouse, SUBSCRIBERS, gated=False).run(
        steps=STEPS[STEPS.index("bronze") :]
    )
    return _union_star_tables(read_star(lakehouse.gold, STAR))


def files_only_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into a star schema of plain Parquet directories; return the tables' union."""
    return _union_star_tables(
        stages.load_files_only(
            create_lakehouse_with_extracts(spark, data_dir), SUBSCRIBERS
        )
    )


def guarded_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the existing silver table, then try to rebuild it from the new extract.

    Returns one row per attempt. An attempt that fails the quality gate leaves gold unchanged.
    """
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.silver.register(
        SUBSCRIBERS.table, input_path(data_dir, SILVER_INPUT_TABLE)
    )
    initial_metrics = _try_load_gold(lakehouse)
    lakehouse.silver.save(
        SUBSCRIBERS.table,
        cleanse(read_input(spark, data_dir, BRONZE_INPUT_TABLE), CLEANSE_SPEC),
    )
    refresh_metrics = _try_load_gold(lakehouse)
    schema = (
        "attempt int, input_rows long, null_key_rows long, passed boolean, "
        "stored_fact_rows long, stored_monthly_total double"
    )
    return create_local_dataframe(
        spark, [(1, *initial_metrics), (2, *refresh_metrics)], schema
    )


def _try_load_gold(lakehouse: Lakehouse) -> tuple:
    has_null_key = any_of(F.col(name).isNull() for name in PLAN_COLUMNS)
    silver_df = lakehouse.silver.read(SUBSCRIBERS.table)
    (input_metrics,) = silver_df.agg(F.count("*"), F.count_if(has_null_key)).collect()
    result = MedallionPipeline(lakehouse, SUBSCRIBERS).run(
        steps=get_stage_steps("gold")
    )
    fact_metrics = (None, None)
    if lakehouse.gold.has(STAR.fact):
        (fact_metrics,) = (
            lakehouse.gold.read(STAR.fact)
            .agg(F.count("*"), F.sum("monthlycharges"))
            .collect()
        )
    return (*input_metrics, result.failure is None, *fact_metrics)


def gold_atomic_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from silver, then atomically replace all five tables from the new extract.

    Reports the release number and row count visible to readers of each table: after the first
    release, while the second is staged but unpublished, and after the switch. The dimensions cover
    every customer; ``dropped_rows`` counts the fact rows excluded because of a null key. A release
    that fails its quality gate is not published.
    """
    releases = StarReleases(Lakehouse.scratch(spark).gold, STAR, SILVER_SCHEMA).open()
    if first_release := _try_stage_release(
        releases, read_input(spark, data_dir, SILVER_INPUT_TABLE)
    ):
        releases.publish(first_release)
    report_rows = _get_published_counts(releases, "before")

    cleansed_df = materialize(
        cleanse(read_input(spark, data_dir, BRONZE_INPUT_TABLE), CLEANSE_SPEC), "silver"
    )
    second_release = _try_stage_release(releases, cleansed_df)
    report_rows += _get_published_counts(releases, "while_staged")
    if second_release:
        releases.publish(second_release)
    report_rows += _get_published_counts(releases, "after")
    schema = "moment string, release int, table_name string, row_count long, dropped_rows long"
    return create_local_dataframe(spark, report_rows, schema)


def _try_stage_release(
    releases: StarReleases, customers_df: DataFrame
) -> Release | None:
    try:
        return releases.stage(customers_df)
    except QualityGateError as exc:
        logger.warning("Release refused: %s", exc)
        return None


def _get_published_counts(releases: StarReleases, phase: str) -> list[tuple]:
    release_number, dropped_count = releases.current()
    counts_df = union_with_label(
        {table: row_count(releases.layer.read(table)) for table in STAR.tables}
    )
    return [
        (
            phase,
            release_number,
            table,
            count,
            dropped_count if table == STAR.fact else 0,
        )
        for table, count in counts_df.collect()
    ]
