"""Queries that profile, validate and export the flat dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.jobs import discovery
from casemill.operators import checks, profile, sampling
from casemill.schemas import ROLES
from casemill.sources.dataset_files import load_dataset
from casemill.sources.tables import read_table, table_path
from casemill.workspace import new_temp_path


def _read_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_rows")


def discovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profile tables and report whether the dataset is ready for modelling."""
    return discovery.discover(
        spark,
        table_path(data_dir, "dataset_rows"),
        new_temp_path(spark, "discovery"),
        "parquet",
    )


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and each column's role, data type and non-null count."""
    return profile.schema_info(_read_dataset(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows in collection order."""
    return sampling.head_rows(_read_dataset(spark, data_dir))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 100 rows and write it as CSV."""
    return discovery.export_sample(
        _read_dataset(spark, data_dir), new_temp_path(spark, "sample")
    )


def export_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset to CSV and read it back."""
    output_path = new_temp_path(spark, "export")
    discovery.export_dataset(_read_dataset(spark, data_dir), output_path)
    return load_dataset(spark, output_path)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe_numeric(
        profile.compute_numeric_distribution(_read_dataset(spark, data_dir))
    )


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins, plus the median, for each numeric column."""
    return profile.numeric_histogram(
        profile.compute_numeric_distribution(_read_dataset(spark, data_dir))
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 99th percentile of each numeric column in a single pass."""
    return profile.compute_approx_quantiles(_read_dataset(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return profile.compute_correlations(_read_dataset(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each categorical column and the target."""
    return profile.describe_categorical(
        profile.count_categories(_read_dataset(spark, data_dir))
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve most frequent values of each categorical column."""
    return profile.top_categories(
        profile.count_categories(_read_dataset(spark, data_dir), ROLES.categorical)
    )


def hospitalization_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hospitalization rate and its lift over the overall rate for each categorical value."""
    return profile.compute_target_rate_by_category(_read_dataset(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column and rank the columns by that count."""
    return profile.missing_profile(schema_info(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each row that is duplicated across all twelve columns."""
    return profile.duplicate_rows(_read_dataset(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hospitalization class distribution and check that class 1 is 5 to 25 percent of rows."""
    return checks.class_distribution(_read_dataset(spark, data_dir))


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the eight required constraints and report whether they all pass."""
    return checks.constraint_checks(
        checks.class_summary(_read_dataset(spark, data_dir))
    )


def readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine final checks that determine whether the dataset is ready for modelling."""
    return checks.readiness_report(
        checks.dataset_summary(_read_dataset(spark, data_dir))
    )


def validate_dataset_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per domain rule violation, and write valid and invalid rows to separate outputs."""
    quarantined = discovery.validate_domains(
        _read_dataset(spark, data_dir), new_temp_path(spark, "validation")
    )
    return quarantined.select("row_id", F.explode("broken_rules").alias("rule_name"))
