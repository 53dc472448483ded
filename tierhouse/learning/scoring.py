"""Store churn model versions and churn scores in the gold layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.learning.churn_model import ChurnModel
from tierhouse.learning.traits import build_training_profiles
from tierhouse.plans.subscribers import KEY, with_churned
from tierhouse.sources.catalog import Layer

_MODEL_NAME = "churn_model"


def save_model(gold: Layer, model: ChurnModel) -> None:
    """Save the model as a new version, which becomes current once the write completes."""
    with gold.versions(_MODEL_NAME).draft() as draft_dir:
        model.save(draft_dir)


def load_current_model(gold: Layer) -> ChurnModel:
    """Load the most recently saved model."""
    return ChurnModel.load(gold.spark, gold.versions(_MODEL_NAME).current_path())


def train_and_score(gold: Layer, customers_df: DataFrame) -> DataFrame:
    """Train a model on the labelled customers, then save it and the scores for all customers."""
    model = ChurnModel.train(build_training_profiles(customers_df))
    save_model(gold, model)
    scored_df = model.score(with_churned(customers_df))
    output_df = scored_df.select(KEY, F.col("churned").cast("int"), "probability")
    return gold.save("churn_scores", output_df)
