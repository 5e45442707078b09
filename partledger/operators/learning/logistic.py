"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.scratch import materialize_with_metrics


def fit_probability(
    df: DataFrame, label_col: str, features: Sequence[Column], monotone: bool = False
) -> Column:
    """Fit a model of the boolean ``label_col`` on all rows and return the predicted probability as an expression.

    Boolean features are cast to 0 or 1, and nulls become 0. If ``monotone``, coefficients are constrained to be
    non-negative. If either class is absent, no model is fitted and the smoothed positive rate is returned.
    """
    values = [F.zeroifnull(feature.cast("double")) for feature in features]
    training_df, (row_count, positive_count) = materialize_with_metrics(
        df.select(
            F.col(label_col).cast("double").alias("label"),
            F.array(*values).alias("features"),
        ),
        F.count("*"),
        F.count_if(F.col("label") == 1),
    )
    if not 0 < positive_count < row_count:
        return F.lit((positive_count + 1) / (row_count + 2))

    regression = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5)
    if monotone:
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(values), [0.0] * len(values))
        )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    terms = [
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
