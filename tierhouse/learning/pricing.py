"""Estimate the expected price of a combination of options with linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.functions.numbers import is_finite
from tierhouse.learning.design import DEFAULT_FIT_LIMITS
from tierhouse.runtime import TooManyRowsError, materialize

# One-hot encoding every level makes the features collinear. A tiny penalty selects one of the
# equivalent solutions without affecting the fitted values.
_TIE_BREAKING_PENALTY = 1e-8


def _encode_option_tokens(option_cols: Sequence[str]) -> Column:
    """Build an array of one token per option, keeping null distinct from any string value."""
    return F.array(
        *[
            F.concat_ws("=", F.lit(index), column(name))
            for index, name in enumerate(option_cols)
        ]
    )


def with_expected_price(
    df: DataFrame,
    option_cols: Sequence[str],
    price_col: str,
    output_col: str,
    max_terms: int = DEFAULT_FIT_LIMITS.max_terms,
) -> DataFrame:
    """Keep rows with a finite price and add its least-squares fit on the one-hot encoded options.

    The model is fitted on the mean price per option combination, weighted by row count, which is
    equivalent to fitting on the individual rows. Raises if option values exceed ``max_terms``.
    """
    priced_df = df.filter(is_finite(column(price_col)))
    mean_prices_df = priced_df.groupBy(*columns(option_cols)).agg(
        F.avg(column(price_col)).alias("_mean"), F.count("*").alias("_rows")
    )
    encoder = CountVectorizer(
        inputCol="_options", outputCol="_features", vocabSize=max_terms + 1
    )
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="_mean",
        weightCol="_rows",
        predictionCol=output_col,
        regParam=_TIE_BREAKING_PENALTY,
        maxIter=1_000,
        tol=1e-14,
    )
    training_df = materialize(mean_prices_df, "mean-prices").withColumn(
        "_options", _encode_option_tokens(option_cols)
    )
    if training_df.isEmpty():
        return priced_df.withColumn(output_col, column(price_col))
    model = Pipeline(stages=[encoder, regression]).fit(training_df)
    if model.stages[-1].numFeatures > max_terms:
        raise TooManyRowsError(f"More than {max_terms:,} option values")
    predictions_df = model.transform(
        priced_df.withColumn("_options", _encode_option_tokens(option_cols))
    )
    return predictions_df.drop("_options", "_features")
