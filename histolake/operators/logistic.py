"""Logistic regression with a ridge penalty, fitted by MLlib on all rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, count, count_if, exp, lit, zip_with

from histolake.functions.columns import ColumnOrName, literal_array


class LogisticModel(NamedTuple):
    """Fitted model coefficients, which can be stored and applied without MLlib."""

    weights: Sequence[float]
    intercept: float

    def probability(self, features: ColumnOrName) -> Column:
        """Return the predicted probability of class 1 for an array of features."""
        terms = zip_with(
            features, literal_array(self.weights, "double"), lambda x, w: x * w
        )
        margin = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return 1 / (1 + exp(-margin))


def fit_logistic(train_df: DataFrame) -> LogisticModel | None:
    """Fit an L2-regularised logistic regression, or return None if either class is absent.

    Minimises the summed log loss plus half the sum of squared weights. Each row must have a
    ``label`` of 1 or 0 and an array of finite ``features`` of similar scale.
    """
    row_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return None
    estimator = LogisticRegression(
        regParam=1 / row_count, standardization=False, tol=1e-9, maxIter=500
    )
    model = estimator.fit(
        train_df.select("label", array_to_vector("features").alias("features"))
    )
    return LogisticModel(model.coefficients.toArray().tolist(), model.intercept)
