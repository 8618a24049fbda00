"""Apply a fitted linear model as a SQL expression, so that the model is never serialized to tasks."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import expr


def linear_score(
    features_col: str, model: LinearRegressionModel | LogisticRegressionModel
) -> Column:
    """Return the intercept plus the dot product of the coefficients and the array column ``features_col``."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * {features_col}[{index}]" for index, weight in enumerate(weights)
    )
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))
