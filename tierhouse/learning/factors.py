"""Interpretable models fitted to convergence: logistic regression and Cox proportional hazards.

Both pre-aggregate the input into row counts grouped by the model columns. Each Newton step is then
an aggregation over those counts, and only the derivatives are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.literals import json_literal
from tierhouse.functions.names import column, columns
from tierhouse.learning.design import DEFAULT_FIT_LIMITS, DesignMatrixSpec, FitLimits
from tierhouse.learning.newton import Derivatives, minimize
from tierhouse.runtime import (
    cached,
    collect_bounded,
    create_local_dataframe,
    materialize,
)

INTERCEPT = "intercept"

_REPORT_SCHEMA = "term string, row_count long, weight double"


def _aggregate_training_rows(
    df: DataFrame, group_cols: Sequence[str], outcome: str
) -> DataFrame:
    labelled_df = df.filter(column(outcome).isNotNull())
    count_exprs = F.count("*").alias("rows"), F.count_if(column(outcome)).alias(
        "events"
    )
    return materialize(
        labelled_df.groupBy(*columns(group_cols)).agg(*count_exprs), "model-rows"
    )


def _report(df: DataFrame, design: DesignMatrixSpec, weights: np.ndarray) -> DataFrame:
    term_weights = zip(design.terms, weights.tolist(), strict=True)
    rows = [(term.name, term.support, weight) for term, weight in term_weights]
    return create_local_dataframe(df.sparkSession, rows, _REPORT_SCHEMA)


def fit_logistic(
    df: DataFrame,
    outcome: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    ridge: float,
    limits: FitLimits = DEFAULT_FIT_LIMITS,
) -> DataFrame:
    """Fit a logistic regression and return each term's row count and log-odds weight.

    Minimises the mean logistic loss plus ``ridge`` times the squared weights, excluding the
    intercept. Numeric columns must be finite doubles and are not rescaled. Rows where the boolean
    ``outcome`` is null are dropped. Returns an empty DataFrame unless both classes are present.
    """
    numeric = [INTERCEPT, *numeric]
    with_intercept_df = df.withColumn(INTERCEPT, F.lit(1.0))
    counts_df = _aggregate_training_rows(
        with_intercept_df, [*numeric, *categorical], outcome
    )
    ((num_rows, num_events),) = counts_df.agg(F.sum("rows"), F.sum("events")).collect()
    if not num_events or num_events == num_rows:
        return create_local_dataframe(df.sparkSession, [], _REPORT_SCHEMA)
    design = DesignMatrixSpec.of(counts_df, numeric, categorical, "rows", limits)
    penalty = np.array(
        [0.0 if term.column == INTERCEPT else ridge for term in design.terms]
    )
    with cached(design.encode(counts_df, ["rows", "events"])) as encoded_df:

        def compute_derivatives(weights: np.ndarray) -> Derivatives:
            margins_df = design.with_margin(encoded_df, weights)
            return design.derivatives(_logistic_loss(margins_df), 1 / num_rows)

        return _report(df, design, minimize(compute_derivatives, penalty))


def _logistic_loss(margins_df: DataFrame) -> DataFrame:
    return margins_df.selectExpr("*", "1 / (1 + exp(-margin)) AS chance").selectExpr(
        "*",
        "rows * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - events * margin AS loss",
        "rows * chance - events AS slope",
        "rows * chance * (1 - chance) AS curvature",
    )


def fit_hazards(
    df: DataFrame,
    outcome: str,
    duration: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    ridge: float,
    limits: FitLimits = DEFAULT_FIT_LIMITS,
) -> DataFrame:
    """Fit a Cox model and return each term's row count and log hazard ratio.

    A true outcome is an event at the row's integer ``duration``; a false one is censored at that
    time. Ties use Breslow's method. Minimises the negative log partial likelihood per row plus
    ``ridge`` times the squared weights. Returns an empty DataFrame if there are no events.
    """
    spark = df.sparkSession
    counts_df = _aggregate_training_rows(
        df, [duration, *numeric, *categorical], outcome
    )
    timeline_df = counts_df.groupBy(column(duration)).agg(
        F.sum("rows"), F.sum("events")
    )
    timeline_table = collect_bounded(
        timeline_df, limits.max_durations, "durations"
    ).sort_by(duration)
    times, row_counts, event_counts = (
        values.to_numpy() for values in timeline_table.columns
    )
    if not event_counts.any():
        return create_local_dataframe(spark, [], _REPORT_SCHEMA)
    design = DesignMatrixSpec.of(counts_df, numeric, categorical, "rows", limits)
    penalty = np.full(len(design.terms), ridge)
    time_index_df = create_local_dataframe(
        spark, list(enumerate(times.tolist())), "time_no int, _time long"
    )
    indexed_df = counts_df.join(time_index_df, column(duration) == F.col("_time"))
    with cached(design.encode(indexed_df, ["time_no", "rows", "events"])) as encoded_df:

        def compute_derivatives(weights: np.ndarray) -> Derivatives | None:
            margins_df = design.with_margin(encoded_df, weights)
            return _partial_likelihood(
                design, margins_df, event_counts, 1 / row_counts.sum()
            )

        return _report(df, design, minimize(compute_derivatives, penalty))


def _partial_likelihood(
    design: DesignMatrixSpec,
    margins_df: DataFrame,
    event_counts: np.ndarray,
    scale: float,
) -> Derivatives | None:
    """Compute the Cox loss and its derivatives, or return None on overflow or underflow.

    Runs two aggregations: the risk set sums, then the derivatives given the cumulative hazard.
    """
    risks_df = margins_df.selectExpr("*", "rows * exp(margin) AS risk")
    risk_by_time, terms_by_time = design.sums_by(
        risks_df, "time_no", len(event_counts), "risk"
    )
    risk_set_sums = np.where(event_counts > 0, _reverse_cumsum(risk_by_time), 1.0)
    if not (
        np.isfinite(np.append(risk_set_sums, terms_by_time.values)).all()
        and risk_set_sums.all()
    ):
        return None

    cum_hazard = json_literal(
        np.cumsum(event_counts / risk_set_sums).tolist(), "array<double>"
    )[F.col("time_no")]
    expected_events_df = risks_df.withColumn("curvature", F.col("risk") * cum_hazard)
    loss_df = expected_events_df.selectExpr(
        "*", "-events * margin AS loss", "curvature - events AS slope"
    )
    totals = design.derivatives(loss_df, scale)

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        # For each event, subtract the outer product of its risk set's mean term vector.
        means = _reverse_cumsum(terms_by_time.times(direction)) / risk_set_sums
        centring = terms_by_time.transposed().times(
            np.cumsum(event_counts * means / risk_set_sums)
        )
        return totals.curvature(direction) - scale * centring

    return replace(
        totals,
        loss=totals.loss + scale * event_counts @ np.log(risk_set_sums),
        curvature=apply_hessian,
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]
