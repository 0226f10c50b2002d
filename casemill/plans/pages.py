"""Queries over the saved response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.jobs import extraction
from casemill.jobs.merging import CaseTable
from casemill.operators import cases, features, pages
from casemill.plans.inputs import restore_page_folder
from casemill.schemas import TARGET
from casemill.sources.page_folder import is_plain_file_name
from casemill.sources.tables import read_table
from casemill.workspace import new_temp_path

_HEADLINE_FIELDS = f"""
    safetyreportid string, occurcountry string, {TARGET} string,
    primarysource struct<qualification: string>, patient struct<patientonsetage: string, patientsex: string>"""


def _read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_pages")


def page_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the response folder as a valid page, an empty page, corrupt or ignored."""
    # Files with invalid names (e.g. containing a slash) cannot be restored but must still be listed as ignored.
    invalid_names_df = _read_page_files(spark, data_dir).filter(
        ~is_plain_file_name(F.col("file_name"))
    )
    placeholders_df = invalid_names_df.select("file_name", F.lit("").alias("body"))
    files_df = restore_page_folder(spark, data_dir).unionByName(placeholders_df)
    return extraction.take_inventory(files_df, new_temp_path(spark, "inventory"))


def unnest_page_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode pages into one row per report, with a stable ID and the raw values of its main fields."""
    return pages.parse_page_reports(
        _read_page_files(spark, data_dir), _HEADLINE_FIELDS
    ).select(
        "report_id",
        "page_offset",
        "page_position",
        "safetyreportid",
        "occurcountry",
        TARGET,
        "primarysource.qualification",
        "patient.patientonsetage",
        "patient.patientsex",
    )


def best_drug_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug key and its source name field for every drug entry in the pages."""
    return features.extract_drug_entry_keys(
        pages.parse_page_reports(_read_page_files(spark, data_dir))
    )


def collect_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unenriched dataset from the page folder and also write it as CSV."""
    return extraction.extract_dataset(
        restore_page_folder(spark, data_dir), new_temp_path(spark, "unenriched")
    )


def archive_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive responses by offset, twice to exercise idempotency, and return each stored page's size and SHA-256."""
    archive = extraction.PageArchive(spark, new_temp_path(spark, "archive"))
    archive.save_pages(_read_page_files(spark, data_dir))
    archive.save_pages(_read_page_files(spark, data_dir))
    return archive.read().select(
        "page_offset",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset at which an interrupted collection resumes, with its page and report counts so far."""
    return pages.compute_resume_cursor(
        pages.page_inventory(_read_page_files(spark, data_dir))
    )


def page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges to refetch because their pages are missing or corrupt."""
    return pages.find_page_gaps(pages.page_inventory(_read_page_files(spark, data_dir)))


def page_row_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the whole pages needed to reach a 10,000-row target and write out their reports."""
    return extraction.extract_within_budget(
        _read_page_files(spark, data_dir), new_temp_path(spark, "budget")
    )


def checkpoint_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the pages that trigger a cumulative snapshot and export the latest snapshot."""
    return extraction.export_latest_snapshot(
        _read_page_files(spark, data_dir), new_temp_path(spark, "snapshots")
    )


def append_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and newly fetched reports into one flat dataset without deduplicating."""

    def flatten_with_origin(reports_df: DataFrame, origin: str) -> DataFrame:
        return features.flatten_reports(
            reports_df.withColumn("origin", F.lit(origin)), keep=["origin", "report_id"]
        )

    stored_df = flatten_with_origin(
        read_table(spark, data_dir, "safety_reports"), cases.ORIGIN_STORED
    )
    fetched_df = flatten_with_origin(
        pages.parse_page_reports(_read_page_files(spark, data_dir)),
        cases.ORIGIN_FETCHED,
    )
    return features.with_packed_keys(stored_df.unionByName(fetched_df))


def upsert_case_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched reports into a table of stored cases, keeping the latest version of each case."""
    case_table = CaseTable(spark, new_temp_path(spark, "cases"))
    case_table.load_stored(read_table(spark, data_dir, "safety_reports"))
    case_table.merge_fetched(
        pages.parse_page_reports(_read_page_files(spark, data_dir))
    )
    return case_table.cases.read()
