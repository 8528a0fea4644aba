"""Logistic regression shared by the user classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L2_PENALTY = 0.01
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-4


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model to a boolean label and return the predicted probability as a column expression.

    Empty or single-class training data says nothing about the features, so it yields a constant.
    """
    num_examples, num_positive = examples.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positive in (0, num_examples):
        return F.lit((num_positive + 1) / (num_examples + 2))
    training = examples.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=_L2_PENALTY, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(training)
    terms = [
        F.col(name) * weight
        for name, weight in zip(feature_cols, model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
