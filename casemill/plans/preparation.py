"""Queries that prepare the flat dataset for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.jobs import preparation as preparation_jobs
from casemill.operators import preparation
from casemill.sources.tables import read_table
from casemill.workspace import new_temp_path


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median, and missing outcomes and routes with the mode."""
    imputed = preparation_jobs.impute(
        read_table(spark, data_dir, "dataset_rows"), new_temp_path(spark, "fill-values")
    )
    return imputed.select(
        "row_id",
        *preparation.MISSING_INDICATORS,
        *preparation.MISSING_INDICATORS.values(),
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the drug and reaction counts at 1.5 interquartile ranges beyond their quartiles."""
    capped = preparation_jobs.cap_outliers(
        read_table(spark, data_dir, "dataset_rows"), new_temp_path(spark, "bounds")
    )
    return capped.select(
        "row_id",
        *[f"{name}_capped" for name in preparation.LONG_TAILED_COLUMNS],
        "is_outlier",
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical columns and the target."""
    dataset = read_table(spark, data_dir, "dataset_rows")
    return preparation.encode_ordinal(dataset, preparation.fit_category_codes(dataset))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features and return the indices of the non-zero entries."""
    return preparation_jobs.one_hot_encode(
        read_table(spark, data_dir, "dataset_rows"), new_temp_path(spark, "indicators")
    )
