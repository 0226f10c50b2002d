"""A small, interpretable logistic regression with one standardized coefficient per predictor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import named, nan_as_null, make_struct
from casemill.schemas import ROLES, TARGET, WARNING_FLAG
from casemill.workspace import materialize

PREDICTORS = (*ROLES.numeric, WARNING_FLAG, "is_concomitant_present")
REG_PARAM = 0.005


def _imputed_mean_and_stddev(name: str) -> Column:
    """Return a column's mean and sample standard deviation after mean imputation. ``std`` is null for a constant."""
    variance = F.try_divide(F.var_pop(name) * F.count(name), F.count("*") - 1)
    return make_struct(
        mean=F.avg(name), std=F.when(F.min(name) < F.max(name), F.sqrt(variance))
    )


def logistic_coefficients(
    df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    target: str = TARGET,
    l2_penalty: float = REG_PARAM,
) -> DataFrame:
    """Return ``(term, coefficient)`` for each predictor and the intercept, or no rows if a class is absent.

    Predictors are mean-imputed and scaled to unit sample standard deviation. Each class has total
    weight 0.5, and ``l2_penalty`` times the sum of squared predictor coefficients is added to the loss.
    """
    labelled_df = df.filter(F.col(target).isin(0, 1)).select(
        target, *named(nan_as_null(df, predictors))
    )
    count_exprs = [F.count("*"), F.count_if(F.col(target) == 1)]
    n_rows, n_positive, *moments = labelled_df.agg(
        *count_exprs, *map(_imputed_mean_and_stddev, predictors)
    ).first()
    if n_positive in (0, n_rows):
        return df.sparkSession.createDataFrame([], "term string, coefficient double")

    standardized = [
        F.coalesce((F.col(name) - mean) / std, F.lit(0.0)) if std else F.lit(0.0)
        for name, (mean, std) in zip(predictors, moments)
    ]
    class_size = F.when(F.col(target) == 1, n_positive).otherwise(n_rows - n_positive)
    examples_df = materialize(
        labelled_df.groupBy(*labelled_df.columns)
        .agg((F.count("*") * 0.5 / class_size).alias("weight"))
        .select(
            target, "weight", array_to_vector(F.array(*standardized)).alias("features")
        )
    )
    # Spark's L2 term is regParam / 2 times the sum of squared coefficients, so double the penalty.
    model = LogisticRegression(
        labelCol=target,
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-14,
        maxIter=1000,
    ).fit(examples_df)
    coefficients = {
        **dict(zip(predictors, model.coefficients.toArray().tolist())),
        "intercept": model.intercept,
    }
    records = [
        make_struct(term=term, coefficient=value)
        for term, value in coefficients.items()
    ]
    return df.sparkSession.tvf.inline(F.array(*records))
