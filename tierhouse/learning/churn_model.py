"""Train, save and apply a Spark ML classifier that predicts churn from a customer's traits."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassifier,
)
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.learning.design import DEFAULT_FIT_LIMITS
from tierhouse.learning.scorecard import Scorecard, probability
from tierhouse.learning.traits import (
    collect_distinct_traits,
    count_customers,
    with_traits,
)
from tierhouse.runtime import cached, run_concurrently

# A profile takes under 10 bytes on disk, but over 1 kB in memory when training a tree model.
PROFILES_PER_TASK = 50_000


def build_ridge_classifier(
    num_customers: int, prior_precision: float = 30.0
) -> LogisticRegression:
    """Build a ridge logistic regression, which is well calibrated, fast to fit and interpretable.

    Every weight has a prior variance of ``1 / prior_precision``, regardless of ``num_customers``.
    A trait's weight therefore grows with the evidence for it, and stays near 0 for one-off values.
    """
    return LogisticRegression(
        regParam=prior_precision / (num_customers + 1), standardization=False, tol=1e-4
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted pipeline that predicts churn probability from traits."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, profiles_df: DataFrame, classifier: ProbabilisticClassifier | None = None
    ) -> ChurnModel:
        """Fit a classifier on the output of ``traits.build_training_profiles``."""
        classifier = classifier or build_ridge_classifier(count_customers(profiles_df))
        (model,) = cls.train_each(profiles_df, [classifier])
        return model

    @classmethod
    def train_each(
        cls,
        profiles_df: DataFrame,
        classifiers: Iterable[ProbabilisticClassifier],
        max_traits: int = DEFAULT_FIT_LIMITS.max_terms,
        profiles_per_task: int = PROFILES_PER_TASK,
    ) -> list[ChurnModel]:
        """Encode the profiles once and fit several classifiers on them concurrently.

        Every trait becomes a feature, however rare. Exceeding ``max_traits`` raises an error.
        Training uses all profiles, with at most roughly ``profiles_per_task`` in each task.
        """
        # Add a featureless row of weight 0.5 per label so the fit is defined if a label is absent.
        prior_df = profiles_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "array('') AS traits", "double(id) AS label", "0.5D AS customers"
        )
        vocabulary = collect_distinct_traits(profiles_df, max_traits) or [""]
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "traits", "features")
        encoded_df = encoder.transform(
            profiles_df.select(*prior_df.columns).union(prior_df)
        ).drop("traits")
        with cached(
            _repartition_if_oversized(encoded_df, profiles_per_task)
        ) as training_df:

            def fit(classifier: ProbabilisticClassifier) -> ChurnModel:
                model = classifier.copy().setWeightCol("customers").fit(training_df)
                return cls(PipelineModel([encoder, model]))

            return run_concurrently(profiles_df.sparkSession, fit, classifiers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.pipeline.save(path)

    @cached_property
    def scorecard(self) -> Scorecard | None:
        """The model's weights as a scorecard, or None if it is not a logistic regression."""
        encoder, classifier = self.pipeline.stages
        if not isinstance(classifier, LogisticRegressionModel):
            return None
        weights = zip(
            encoder.vocabulary, classifier.coefficients.toArray().tolist(), strict=True
        )
        return Scorecard(classifier.intercept, dict(weights))

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add each customer's churn ``probability``."""
        if self.scorecard:
            return customers_df.withColumn(
                "probability", self._probability_by_scorecard
            )
        return self.score_profiles(with_traits(customers_df)).drop("traits")

    def score_profiles(self, profiles_df: DataFrame) -> DataFrame:
        """Add the churn ``probability`` to a DataFrame that has a ``traits`` column."""
        churn_probability = vector_to_array(F.col("probability"))[1].alias(
            "probability"
        )
        return self.pipeline.transform(profiles_df).select(
            *profiles_df.columns, churn_probability
        )

    @cached_property
    def _probability_by_scorecard(self) -> Column:
        return probability([self.scorecard])


def _repartition_if_oversized(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition if any partition exceeds ``max_rows``, as Spark sizes them by bytes on disk."""
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    total_rows, largest_size = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if largest_size <= max_rows:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(total_rows / max_rows), parallelism))
