"""Jobs that import, export and merge stored tables across runs. Merges are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.concurrency import run_concurrently
from casemill.operators import cache_files, cases
from casemill.sources.lookup_cache import LookupCache
from casemill.sources.outputs import Outputs
from casemill.sources.page_folder import list_files, write_page_folder
from casemill.sources.stored_table import KeyedTable
from casemill.workspace import LARGE_ROW_WRITE_OPTIONS, stage


def import_cache_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Return the entries of the JSON cache files and publish the list of unreadable files."""
    outputs = Outputs(files.sparkSession, output_dir)
    outputs.report("unreadable_files", cache_files.find_unreadable_cache_files(files))
    return cache_files.parse_cache_files(files)


def export_cache_files(
    entries: DataFrame, folder: str, keys_per_file: int = cache_files.KEYS_PER_FILE
) -> None:
    """Write cache entries as self-contained JSON files, overwriting any previous export.

    Stale files from the previous export are overwritten with empty caches.
    """
    files = stage(
        cache_files.serialize_cache_files(
            entries, entries.count() // keys_per_file + 1
        ),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    write_page_folder(files, folder, keep_replaced=False)
    existing_files = list_files(entries.sparkSession, folder).filter(
        F.col("file_name").rlike(cache_files.CACHE_FILE_NAME_PATTERN)
    )
    stale_files = existing_files.join(
        files.select("file_name"), "file_name", "left_anti"
    )
    write_page_folder(
        stale_files.withColumn("body", F.lit("{}")), folder, keep_replaced=False
    )


def merge_cache_files(files: DataFrame, cache: LookupCache) -> DataFrame:
    """Insert new keys from JSON cache files into the cache and return them with their ``source_file``."""
    return cache.insert_new(
        cache_files.get_earliest_entries(cache_files.parse_cache_files(files))
    )


class CaseTable:
    """Stores the latest version of each case. Reports without a case number are quarantined in ``set_aside``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.cases = KeyedTable(spark, f"{path}/cases", key=[cases.CASE_ID_COLUMN])
        self.set_aside = KeyedTable(
            spark, f"{path}/without_case_number", key=["origin", "report_id"]
        )

    def load_stored(self, reports: DataFrame) -> None:
        """Overwrite the table with a full load of stored nested reports."""
        versions = cases.extract_case_versions(reports, cases.ORIGIN_STORED)
        run_concurrently(
            self._spark,
            [
                lambda: self.cases.replace(cases.build_initial_cases(versions)),
                lambda: self.set_aside.replace(
                    versions.filter(F.isnull(cases.CASE_ID_COLUMN))
                ),
            ],
        )

    def merge_fetched(self, reports: DataFrame) -> None:
        """Upsert newly fetched nested reports. Only changed cases are written."""
        versions = stage(cases.extract_case_versions(reports, cases.ORIGIN_FETCHED))
        run_concurrently(
            self._spark,
            [
                lambda: self.cases.upsert(
                    cases.get_case_upserts(self.cases.read(), versions)
                ),
                lambda: self.set_aside.upsert(
                    versions.filter(F.isnull(cases.CASE_ID_COLUMN))
                ),
            ],
        )
