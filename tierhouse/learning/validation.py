"""Evaluate churn models on held-out customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    NaiveBayes,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.learning import scorecard
from tierhouse.learning.churn_model import ChurnModel, build_ridge_classifier
from tierhouse.learning.traits import count_customers, build_training_profiles
from tierhouse.operators.ordering import with_running_total
from tierhouse.operators.reshape import union_with_label
from tierhouse.plans.subscribers import KEY, with_churned
from tierhouse.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    materialize,
)

FOLDS = 5
_MIN_PROBABILITY = 1e-15


class _PredictionMetrics(NamedTuple):
    auc: float | None = None
    log_loss: float | None = None


def with_fold(customers: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned deterministically by hashing the customer id."""
    return customers.withColumn(
        "fold", (F.pmod(F.xxhash64(KEY), F.lit(folds)) + 1).cast("int")
    )


def evaluate_predictions(
    predictions: DataFrame, group_cols: Sequence[str], label: Column, weight: Column
) -> DataFrame:
    """Compute the ``customers`` count, ROC AUC and mean log loss for each group.

    ``label`` must be 1 or 0. Ties get half credit, and AUC is null unless both classes are present.
    """
    probability = F.col("probability")
    likelihood = F.when(label == 1, probability).otherwise(1 - probability)
    score_totals = predictions.groupBy(*group_cols, probability).agg(
        F.sum(weight * label.cast("double")).alias("positive"),
        F.sum(weight * (1 - label.cast("double"))).alias("negative"),
        F.sum(weight * -F.log(F.greatest(likelihood, F.lit(_MIN_PROBABILITY)))).alias(
            "loss"
        ),
    )
    ranked = with_running_total(
        materialize(score_totals, "probabilities"),
        group_cols,
        [probability],
        "negative",
    )
    negatives_below = F.col("weight_before") + F.col("negative") / 2
    positive = F.sum("positive")
    negative = F.sum("negative")
    return (
        ranked.withColumn("wins", F.col("positive") * negatives_below)
        .groupBy(*group_cols)
        .agg(
            (positive + negative).cast("bigint").alias("customers"),
            F.try_divide(F.sum("wins"), positive * negative).alias("auc"),
            (F.sum("loss") / (positive + negative)).alias("log_loss"),
        )
    )


def cross_validate(customers: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return the labelled customers with their out-of-fold churn probabilities."""
    customers_with_fold = with_fold(customers, folds)
    labelled = with_churned(customers_with_fold).filter(F.col("churned").isNotNull())
    profiles = build_training_profiles(customers_with_fold, keep=["fold"])

    def train_excluding_fold(fold: int) -> scorecard.Scorecard:
        return ChurnModel.train(profiles.filter(F.col("fold") != fold)).scorecard

    scorecards = run_concurrently(
        customers.sparkSession, train_excluding_fold, range(1, folds + 1)
    )
    return labelled.withColumn(
        "probability", scorecard.probability(scorecards, F.col("fold") - 1)
    )


def default_candidates(num_customers: int) -> dict[str, ProbabilisticClassifier]:
    """Return the classifiers that :func:`select_model` compares by default."""
    ridge_classifiers = {
        f"logistic_doubt_{penalty}": build_ridge_classifier(num_customers, penalty)
        for penalty in (3, 30, 300)
    }
    return ridge_classifiers | {
        "naive_bayes": NaiveBayes(),
        "decision_tree_depth_6": DecisionTreeClassifier(
            maxDepth=6, minInstancesPerNode=20, seed=0
        ),
        "random_forest_20_trees": RandomForestClassifier(
            numTrees=20, maxDepth=6, minInstancesPerNode=10, seed=0
        ),
    }


def select_model(
    customers: DataFrame,
    candidates: Mapping[str, ProbabilisticClassifier] | None = None,
) -> tuple[ChurnModel, DataFrame]:
    """Return the best classifier, refitted on all labelled customers, and a comparison report.

    Folds 1-3 are the training set and fold 4 is the validation set. Selection uses the lowest
    validation log loss, which rewards both ranking and calibration. Fold 5 is the test set. It is
    not used for selection, so its metrics are an unbiased estimate.
    """
    spark = customers.sparkSession
    validation_fold = FOLDS - 1
    test_fold = FOLDS
    profiles = build_training_profiles(with_fold(customers), keep=["fold"])
    train_df = profiles.filter(F.col("fold") < validation_fold)
    candidates = candidates or default_candidates(count_customers(train_df))
    holdout_df = profiles.filter(F.col("fold") >= validation_fold)
    models = zip(
        candidates, ChurnModel.train_each(train_df, candidates.values()), strict=True
    )
    scores = union_with_label(
        {name: model.score_profiles(holdout_df) for name, model in models}, "candidate"
    )
    metrics_df = evaluate_predictions(
        scores, ["candidate", "fold"], F.col("label"), F.col("customers")
    )
    rows = collect_bounded(metrics_df, 2 * len(candidates), "evaluations").to_pylist()
    metrics = {
        (name, fold): _PredictionMetrics()
        for name in candidates
        for fold in (validation_fold, test_fold)
    }
    for row in rows:
        metrics[row["candidate"], row["fold"]] = _PredictionMetrics(
            row["auc"], row["log_loss"]
        )

    best_name = min(
        candidates, key=lambda name: metrics[name, validation_fold].log_loss or 0.0
    )
    best_model = ChurnModel.train(profiles, candidates[best_name])
    report = [
        (
            name,
            *metrics[name, validation_fold],
            *metrics[name, test_fold],
            name == best_name,
        )
        for name in candidates
    ]
    schema = (
        "candidate string, validation_auc double, validation_log_loss double, "
        "test_auc double, test_log_loss double, selected boolean"
    )
    return best_model, create_local_dataframe(spark, report, schema)
