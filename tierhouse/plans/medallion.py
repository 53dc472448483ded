"""Run pipeline stages in order, stop at the first failure, and resume interrupted runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.operators.quality import QualityGateError
from tierhouse.operators.reshape import union_all
from tierhouse.plans import stages
from tierhouse.plans.lakehouse import Lakehouse, LoadSpec
from tierhouse.runtime import create_local_dataframe
from tierhouse.sources import filesystem

logger = logging.getLogger(__name__)

STEP_TO_STAGE = {
    "landing": "landing",
    "bronze": "bronze",
    "silver": "silver",
    "dimensions": "gold",
    "fact": "gold",
}
STEPS = tuple(STEP_TO_STAGE)
STAGES = tuple(dict.fromkeys(STEP_TO_STAGE.values()))

_REPORT_SCHEMA = (
    "dataset string, stage string, status string, stored_count long, total double"
)


def get_stage_steps(stage: str) -> list[str]:
    """Return the steps that make up a stage."""
    return [step for step in STEPS if STEP_TO_STAGE[step] == stage]


@dataclass(frozen=True)
class RunResult:
    """A run's completed steps and its quality gate failure, if any."""

    finished: tuple[str, ...]
    failed_stage: str | None = None
    failure: QualityGateError | None = None

    def status(self, stage: str) -> str:
        """Return ``ok`` if the stage completed, ``failed`` if a gate failed, else ``skipped``."""
        if stage == self.failed_stage:
            return "failed"
        return "ok" if set(get_stage_steps(stage)) <= set(self.finished) else "skipped"


@dataclass(frozen=True)
class MedallionPipeline:
    """A resumable pipeline that loads one dataset into a lakehouse.

    A progress file under the lakehouse root tracks completed steps. Before a step writes anything,
    it and all downstream steps are removed from the file. The step is recorded again only after
    its tables are written and validated, so partial output is never treated as complete.

    Attributes:
        gated: If False, quality gates are not enforced and orphaned fact rows are dropped.
        accumulate: If True, each batch is appended to earlier batches instead of replacing them.
    """

    lake: Lakehouse
    spec: LoadSpec
    gated: bool = True
    accumulate: bool = False

    def run(
        self, archives_df: DataFrame | None = None, steps: Sequence[str] = STEPS
    ) -> RunResult:
        """Run the given steps (all by default). ``archives_df`` is required only for landing."""
        unknown_steps = set(steps) - set(STEPS)
        if unknown_steps:
            raise ValueError(
                f"Unknown steps {sorted(unknown_steps)}; the steps are {STEPS}"
            )
        if archives_df is None and "landing" in steps:
            raise ValueError("Landing needs archives")
        self.lake.create()
        finished = self.finished_steps()
        self._restore_catalog(finished)
        for step, action in self._actions(archives_df).items():
            if step not in steps:
                continue
            stage = STEP_TO_STAGE[step]
            upstream_steps = STEPS[: STEPS.index(step)]
            finished = self._record(
                [name for name in finished if name in upstream_steps]
            )
            logger.info("Stage %s: starting step %s", stage, step)
            try:
                action()
            except QualityGateError as gate_error:
                logger.error("Stage %s failed: %s", stage, gate_error)
                return RunResult(finished, stage, gate_error)
            except Exception as error:
                error.add_note(
                    f"The run stopped in stage {stage}; it can be resumed from there."
                )
                raise
            finished = self._record([*finished, step])
        return RunResult(finished)

    def resume(self, archives_df: DataFrame | None = None) -> RunResult:
        """Resume the last run from persisted state, even in a session with an empty catalog."""
        return self.run(archives_df, self.remaining_steps())

    def remaining_steps(self) -> tuple[str, ...]:
        """Return the first incomplete step and all downstream steps."""
        finished = self.finished_steps()
        return tuple(dropwhile(lambda step: step in finished, STEPS))

    def finished_steps(self) -> tuple[str, ...]:
        """Return the steps whose output is fully written and up to date with their input."""
        recorded_steps = (
            filesystem.read_text(self.lake.spark, self._progress_file) or ""
        ).split()
        return tuple(step for step in STEPS if step in recorded_steps)

    def report(
        self, result: RunResult, measure_col: str, with_older: bool = False
    ) -> DataFrame:
        """Return each dataset's stage status, stored count and ``total`` of ``measure_col``.

        The total is computed only for the silver and fact tables. Metrics are null for failed or
        skipped stages, unless ``with_older`` is set to report on data from an earlier run.
        """
        lake, star = self.lake, self.spec.star
        dataset_to_stage = {"raw": "landing", "bronze": "bronze", "silver": "silver"}
        dataset_to_stage |= dict.fromkeys(star.tables, "gold")

        def summarize(dataset: str, stage: str) -> DataFrame:
            status = result.status(stage)
            stored_df = self._stored(dataset) if status == "ok" or with_older else None
            if stored_df is None:
                return create_local_dataframe(
                    lake.spark, [(dataset, stage, status, None, None)], _REPORT_SCHEMA
                )
            total = (
                F.sum(column(measure_col))
                if dataset in ("silver", star.fact)
                else F.lit(None)
            )
            return stored_df.agg(
                F.lit(dataset).alias("dataset"),
                F.lit(stage).alias("stage"),
                F.lit(status).alias("status"),
                F.count("*").alias("stored_count"),
                total.cast("double").alias("total"),
            )

        return union_all(
            summarize(dataset, stage) for dataset, stage in dataset_to_stage.items()
        )

    def _stored(self, dataset: str) -> DataFrame | None:
        if dataset == "raw":
            return stages.read_landed_manifest(self.lake)
        layer, table = self.lake.gold, dataset
        if dataset not in self.spec.star.tables:
            layer = self.lake.layers[dataset]
            table = self.spec.table
        return layer.open(table) if layer.is_stored(table) else None

    def _actions(
        self, archives_df: DataFrame | None
    ) -> dict[str, Callable[[], object]]:
        load_args = (self.lake, self.spec, self.gated)
        return {
            "landing": lambda: stages.land(
                self.lake, archives_df, self.gated, self.accumulate
            ),
            "bronze": lambda: stages.load_bronze(*load_args),
            "silver": lambda: stages.load_silver(*load_args),
            "dimensions": lambda: stages.load_dimensions(*load_args),
            "fact": lambda: stages.load_fact(*load_args),
        }

    def _restore_catalog(self, finished: Sequence[str]) -> None:
        """Register any tables from completed steps that are missing from the catalog."""
        star = self.spec.star
        for layer_name in {"bronze", "silver"}.intersection(finished):
            self.lake.layers[layer_name].open(self.spec.table)
        for table, definition in star.definitions(self.spec.silver_schema).items():
            if ("fact" if table == star.fact else "dimensions") in finished:
                self.lake.gold.open(table, definition)

    @property
    def _progress_file(self) -> str:
        return filesystem.join(self.lake.root, "progress", f"{self.spec.table}.txt")

    def _record(self, finished: Sequence[str]) -> tuple[str, ...]:
        filesystem.write_text(self.lake.spark, self._progress_file, "\n".join(finished))
        return tuple(finished)
