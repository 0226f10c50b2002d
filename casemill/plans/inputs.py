"""Shared query inputs derived from the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.jobs.enrichment import label_table_resolver
from casemill.operators import enrichment
from casemill.operators.features import flatten_reports, extract_keyed_reports
from casemill.operators.label_matching import tokenize_label_names
from casemill.sources.checkpoint_csv import get_accepted_lines, parse_csv_lines
from casemill.sources.lookup_cache import LookupCache, Resolver
from casemill.sources.page_folder import read_page_folder, write_page_folder
from casemill.sources.tables import read_table
from casemill.workspace import new_temp_path


def restore_page_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved responses as files in a new temporary directory and read them back."""
    pages_dir = new_temp_path(spark, "pages")
    write_page_folder(read_table(spark, data_dir, "report_pages"), pages_dir)
    return read_page_folder(spark, pages_dir)


def load_checkpoint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the unenriched CSV and return its valid rows."""
    return get_accepted_lines(
        parse_csv_lines(read_table(spark, data_dir, "checkpoint_lines"))
    )


def load_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID, target and drug keys of each stored report."""
    return extract_keyed_reports(read_table(spark, data_dir, "safety_reports"))


def load_label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_label_names(read_table(spark, data_dir, "drug_labels"))


def build_label_resolver(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> Resolver:
    return label_table_resolver(read_table(spark, data_dir, "drug_labels"), reused)


def create_working_cache(
    spark: SparkSession, data_dir: str, keys_per_save: int | None = None
) -> LookupCache:
    """Create a temporary copy of the lookup cache that a query can safely modify."""
    cache = LookupCache(spark, new_temp_path(spark, "cache"), keys_per_save)
    cache.replace(read_table(spark, data_dir, "label_cache"))
    return cache


def load_enriched_reports(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load enriched reports with ``report_id`` and the requested columns, which may include ``receivedate``."""
    flattened_df = flatten_reports(
        read_table(spark, data_dir, "safety_reports"), keep=["report_id", "receivedate"]
    )
    return enrichment.enrich_with_warnings(
        flattened_df.select("report_id", *columns, "drug_keys"),
        load_label_names(spark, data_dir),
        read_table(spark, data_dir, "label_cache"),
    )
