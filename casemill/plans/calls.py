"""Queries over the API call log of previous collection runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.operators import call_audits
from casemill.sources.tables import read_table


def failed_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with failed label lookups, whose cached zeros may be false negatives."""
    calls = read_table(spark, data_dir, "api_calls")
    cache = read_table(spark, data_dir, "label_cache")
    return call_audits.failed_lookup_keys(calls, cache)


def page_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome (fetched, gave up or interrupted) and error counts for each run and page."""
    return call_audits.page_retry_outcomes(read_table(spark, data_dir, "api_calls"))


def call_quota_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak load across all runs with the rate limit of 240 requests per sliding 60-second window."""
    return call_audits.quota_peaks(read_table(spark, data_dir, "api_calls"))


def collection_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collection run: pages fetched, keys looked up, request rate and failure count."""
    return call_audits.run_summaries(read_table(spark, data_dir, "api_calls"))
