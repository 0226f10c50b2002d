"""Queries that enrich reports with boxed-warning flags and maintain the lookup cache."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.jobs import enrichment as enrichment_jobs
from casemill.jobs import merging
from casemill.operators import (
    cache_files,
    checks,
    drug_statistics,
    enrichment,
    features,
    report_quality,
)
from casemill.plans import inputs
from casemill.schemas import DATASET_COLUMNS, TARGET, WARNING_FLAG
from casemill.sources.lookup_cache import LookupCache, read_cache_files
from casemill.sources.tables import read_table
from casemill.workspace import new_temp_path, materialize


def build_hospitalization_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the page folder to the final dataset, its sample and the run summary."""
    return enrichment_jobs.build_dataset(
        inputs.restore_page_folder(spark, data_dir),
        inputs.create_working_cache(spark, data_dir),
        inputs.build_label_resolver(spark, data_dir),
        new_temp_path(spark, "dataset"),
    )


def enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final dataset from stored reports, flagging those where a suspect drug has a boxed warning."""
    return enrichment_jobs.enrich_reports(
        read_table(spark, data_dir, "safety_reports"),
        inputs.create_working_cache(spark, data_dir),
        inputs.build_label_resolver(spark, data_dir),
        new_temp_path(spark, "dataset"),
    )


def enrich_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the enrichment step, building the final dataset from the unenriched CSV and a warm cache."""
    return enrichment_jobs.enrich_checkpoint(
        read_table(spark, data_dir, "checkpoint_lines"),
        inputs.create_working_cache(spark, data_dir),
        inputs.build_label_resolver(spark, data_dir),
        new_temp_path(spark, "dataset"),
    )


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a lookup run after its first save, resume it in a second run and return the resulting cache."""
    initial_cache_df = read_table(spark, data_dir, "label_cache")
    keys_df = materialize(
        enrichment.get_distinct_keys(
            features.with_unpacked_keys(inputs.load_checkpoint_rows(spark, data_dir))
        )
    )
    resolver = inputs.build_label_resolver(spark, data_dir, reused=True)
    batch_size = math.ceil(
        enrichment.filter_uncached_keys(keys_df, initial_cache_df).count() / 2
    )

    cache_path = inputs.create_working_cache(spark, data_dir).path
    LookupCache(spark, cache_path, keys_per_save=batch_size).fill(
        keys_df, resolver, max_saves=1
    )
    resumed_cache = LookupCache(spark, cache_path)
    resumed_cache.fill(keys_df, resolver)

    origins_df = initial_cache_df.select("drug_key", F.lit("cached").alias("origin"))
    return (
        resumed_cache.read()
        .join(origins_df, "drug_key", "left")
        .fillna({"origin": "looked_up"})
    )


def refresh_warning_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stale cache from the current labels and return the reports whose warning flag changed."""
    reports_df = read_table(spark, data_dir, "safety_reports")
    cache = inputs.create_working_cache(spark, data_dir)
    resolver = inputs.build_label_resolver(spark, data_dir, reused=True)
    dataset_path = new_temp_path(spark, "dataset")
    enrichment_jobs.enrich_reports(reports_df, cache, resolver, dataset_path)
    return enrichment_jobs.refresh_warning_flags(
        reports_df, cache, resolver, dataset_path, new_temp_path(spark, "refresh")
    )


def hospitalization_by_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospitalization rates between reports with and without a boxed-warning drug."""
    return enrichment.hospitalization_by_warning(
        inputs.load_enriched_reports(spark, data_dir, WARNING_FLAG, TARGET)
    )


def warning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of reports flagged with a boxed warning."""
    return enrichment.compute_warning_rate(
        inputs.load_enriched_reports(spark, data_dir, WARNING_FLAG)
    )


def monthly_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readiness check metrics for each month of enriched reports."""
    return checks.monthly_readiness(
        inputs.load_enriched_reports(spark, data_dir, "receivedate", *DATASET_COLUMNS)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift for each dataset column."""
    return report_quality.compute_yearly_drift(
        inputs.load_enriched_reports(spark, data_dir, "receivedate", *DATASET_COLUMNS)
    )


def uncached_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct drug keys that still need a label lookup."""
    usage_df = drug_statistics.compute_key_usage(
        inputs.load_report_keys(spark, data_dir)
    ).drop("n_hospitalized")
    return enrichment.filter_uncached_keys(
        usage_df, read_table(spark, data_dir, "label_cache")
    )


def cache_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, cached and uncached drug keys to size an enrichment run in advance."""
    return enrichment.cache_coverage(
        inputs.load_report_keys(spark, data_dir),
        read_table(spark, data_dir, "label_cache"),
    )


def import_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import entries from the saved JSON cache files. Corrupt files are reported and treated as empty."""
    entries_df = merging.import_cache_files(
        read_table(spark, data_dir, "cache_files"), new_temp_path(spark, "cache-import")
    )
    return entries_df.drop("saved_at")


def merge_lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new keys from other runs into the cache and return it with each new key's source file."""
    cache = inputs.create_working_cache(spark, data_dir)
    inserted_df = merging.merge_cache_files(
        read_table(spark, data_dir, "cache_files"), cache
    )
    return cache.read().join(
        inserted_df.select("drug_key", "source_file"), "drug_key", "left"
    )


def export_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cache to JSON files twice, overwriting the first export, and read it back."""
    export_dir = new_temp_path(spark, "cache-export")
    for _ in range(2):
        merging.export_cache_files(
            read_table(spark, data_dir, "label_cache"), export_dir
        )
    return cache_files.parse_cache_files(read_cache_files(spark, export_dir)).select(
        "drug_key", "has_warning"
    )
