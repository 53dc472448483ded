"""ML jobs on silver customers: churn prediction and explanation, pricing and segmentation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import is_finite
from tierhouse.jobs.inputs import SILVER_INPUT_TABLE, read_input
from tierhouse.learning.churn_model import ChurnModel
from tierhouse.learning.factors import fit_hazards, fit_logistic
from tierhouse.learning.pricing import with_expected_price
from tierhouse.learning.scorecard import with_reason_codes
from tierhouse.learning.scoring import save_model, train_and_score
from tierhouse.learning.segments import with_segment
from tierhouse.learning.traits import build_training_profiles
from tierhouse.learning.validation import (
    cross_validate,
    evaluate_predictions,
    select_model,
)
from tierhouse.operators.ranks import with_band
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.plans.subscribers import (
    KEY,
    MEASURE_COLUMNS,
    PLAN_COLUMNS,
    SERVICE_COLUMNS,
    with_churned,
)
from tierhouse.runtime import materialize

logger = logging.getLogger(__name__)

RIDGE_PENALTY = 0.0005


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model, then write each customer's churn probability to gold."""
    return train_and_score(
        Lakehouse.scratch(spark).gold, read_input(spark, data_dir, SILVER_INPUT_TABLE)
    )


def _compute_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = cross_validate(read_input(spark, data_dir, SILVER_INPUT_TABLE))
    return scores.select(KEY, F.col("churned").cast("int"), "fold", "probability")


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold churn score for each labelled customer.

    The ROC AUC of each fold is logged and written to ``churn_fold_quality``.
    """
    gold = Lakehouse.scratch(spark).gold
    scores = gold.save(
        "churn_held_out_scores", _compute_out_of_fold_scores(spark, data_dir)
    )
    fold_metrics = evaluate_predictions(scores, ["fold"], F.col("churned"), F.lit(1))
    for row in sorted(gold.save("churn_fold_quality", fold_metrics).collect()):
        logger.info(
            "Fold %d: %d customers, area under ROC %s", row.fold, row.customers, row.auc
        )
    return scores


def churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn rates by out-of-fold score decile, highest risk first.

    ``lift`` is the ratio of a decile's churn rate to the overall rate (random targeting).
    """
    scores = materialize(
        _compute_out_of_fold_scores(spark, data_dir), "held-out-scores"
    )
    deciles = (
        with_band(scores, "probability", KEY, 10, "decile")
        .groupBy("decile")
        .agg(
            F.count("*").alias("customers"),
            F.avg("probability").alias("predicted_rate"),
            F.avg("churned").alias("churn_rate"),
        )
    )
    overall_rate = scores.agg(F.avg("churned")).scalar()
    return deciles.withColumn("lift", F.try_divide("churn_rate", overall_rate))


def churn_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers on held-out customers, save the best and return each one's metrics."""
    best_model, comparison = select_model(
        read_input(spark, data_dir, SILVER_INPUT_TABLE)
    )
    save_model(Lakehouse.scratch(spark).gold, best_model)
    return comparison


def churn_reasons(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5, reasons: int = 3
) -> DataFrame:
    """Return the top churn risk factors for each customer scoring at least ``min_probability``."""
    customers = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    model = ChurnModel.train(build_training_profiles(customers))
    at_risk = model.score(customers).filter(F.col("probability") >= min_probability)
    reason_codes = with_reason_codes(at_risk, model.scorecard, customers, reasons)
    return reason_codes.select(
        KEY, "probability", "reason_no", "attribute_name", "attribute_value", "effect"
    )


def _read_factor_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers with a finite monthly charge and scale the charge to units of 100."""
    charge = F.col("monthlycharges")
    return (
        with_churned(read_input(spark, data_dir, SILVER_INPUT_TABLE))
        .filter(is_finite(charge))
        .withColumns(
            {
                "monthlycharges": charge / 100,
                "issenior": F.col("issenior").cast("double"),
            }
        )
    )


def churn_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of churn on tenure, monthly charge, senior status and plan.

    Coefficients are in log-odds: per year for tenure and per 100 for the monthly charge.
    """
    coefficients = fit_logistic(
        _read_factor_inputs(spark, data_dir).withColumn("tenure", F.col("tenure") / 12),
        outcome="churned",
        numeric=["tenure", "monthlycharges", "issenior"],
        categorical=PLAN_COLUMNS,
        ridge=RIDGE_PENALTY,
    )
    return coefficients.withColumnRenamed("row_count", "customers")


def churn_hazard_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a churn hazard model on monthly charge, senior status, contract and internet service.

    Coefficients are log hazard ratios. Active customers are right-censored at their tenure.
    """
    coefficients = fit_hazards(
        _read_factor_inputs(spark, data_dir),
        outcome="churned",
        duration="tenure",
        numeric=["monthlycharges", "issenior"],
        categorical=["contract", "internetservice"],
        ridge=RIDGE_PENALTY,
    )
    return coefficients.withColumnRenamed("row_count", "customers")


def expected_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's expected charge for their contract and services, and the excess paid."""
    feature_columns = ["contract", "internetservice", *SERVICE_COLUMNS]
    customers = read_input(spark, data_dir, SILVER_INPUT_TABLE)
    predictions = with_expected_price(
        customers, feature_columns, "monthlycharges", "expected_charge"
    )
    residual = F.col("monthlycharges") - F.col("expected_charge")
    return predictions.select(
        KEY, "monthlycharges", "expected_charge", residual.alias("excess")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster customers by tenure and charges, returning each one's segment and its centroid."""
    centroid = F.col("centre")
    return with_segment(
        read_input(spark, data_dir, SILVER_INPUT_TABLE), MEASURE_COLUMNS, segments
    ).select(
        KEY,
        "segment",
        centroid[0].alias("centre_tenure"),
        centroid[1].alias("centre_monthly"),
        centroid[2].alias("centre_total"),
    )
