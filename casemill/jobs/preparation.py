"""Jobs that preprocess a dataset for modelling and publish the fitted parameters for reuse.

To apply the same transformation to new data, pass ``Outputs(spark, output_dir).read(name)`` to
the corresponding function in ``casemill.operators.preparation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casemill.operators import preparation
from casemill.sources.outputs import Outputs


def _publish_fitted_params(
    name: str, fitted_params: DataFrame, output_dir: str
) -> DataFrame:
    outputs = Outputs(fitted_params.sparkSession, output_dir)
    return outputs.report(name, fitted_params)


def impute(dataset: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``fill_values`` and return the dataset with missing values imputed."""
    return preparation.impute_missing(
        dataset,
        _publish_fitted_params(
            "fill_values", preparation.fit_imputation_values(dataset), output_dir
        ),
    )


def cap_outliers(dataset: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``bounds`` and return the dataset with its long-tailed count columns capped."""
    return preparation.cap_outliers(
        dataset,
        _publish_fitted_params(
            "bounds", preparation.fit_outlier_bounds(dataset), output_dir
        ),
    )


def one_hot_encode(
    dataset: DataFrame, output_dir: str, id_column: str = "row_id"
) -> DataFrame:
    """Publish ``indicators`` and return the dataset as a sparse one-hot matrix."""
    indicators = _publish_fitted_params(
        "indicators", preparation.fit_one_hot_indicators(dataset), output_dir
    )
    return preparation.encode_one_hot(dataset, indicators, id_column)
