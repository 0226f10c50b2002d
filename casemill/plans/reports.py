"""Queries that flatten and audit the stored nested reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.operators import features, report_quality
from casemill.sources.tables import read_table


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "safety_reports")


def report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each report into eleven features and the hospitalization target."""
    return features.flatten_reports(_read_reports(spark, data_dir)).drop("drug_keys")


def report_drug_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's distinct suspect drug keys, in order, as a pipe-delimited string for CSV."""
    return features.summarize_report_keys(_read_reports(spark, data_dir))


def normalize_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct free-text product name to its drug key."""
    return features.normalize_product_names(_read_reports(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target leakage of each excluded seriousness field."""
    return report_quality.leakage_audit(_read_reports(spark, data_dir))


def completeness_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of missing ages, outcomes and routes for each sending company."""
    return report_quality.completeness_by_sender(_read_reports(spark, data_dir))


def redelivered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports ingested more than once: true duplicates, as opposed to patients with matching features."""
    return report_quality.redelivered_reports(_read_reports(spark, data_dir))
