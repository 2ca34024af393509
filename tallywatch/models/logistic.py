"""Logistic regression on named column expressions."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L2_PENALTY = 1e-4
# Round off floating-point noise caused by summation order so that scores are reproducible.
_WEIGHT_DIGITS = 4


def fit_logistic_regression(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return a column expression for the probability of `label`.

    The expression can score any rows that have the features. Null features are treated as 0.
    """
    inputs = [F.zeroifnull(feature.cast("double")) for feature in features.values()]
    observed = examples.select(
        F.array(*inputs).alias("inputs"), label.cast("int").alias("label")
    )
    # Add one all-zero example per class so the fit is defined even if the data lacks a class.
    synthetic = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(inputs)).alias("inputs"),
        F.col("id").alias("label"),
    )
    training = observed.unionByName(synthetic).persist()
    try:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY, tol=1e-2
        )
        model = regression.fit(
            training.withColumn("features", array_to_vector("inputs"))
        )
    finally:
        training.unpersist()
    weights = [round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients]
    log_odds = round(model.intercept, _WEIGHT_DIGITS) + sum(
        w * x for w, x in zip(weights, inputs)
    )
    return 1 / (1 + F.exp(-log_odds))
