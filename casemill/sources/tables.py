"""The standard input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill import schemas

TABLE_SCHEMAS = {
    "safety_reports": schemas.STORED_REPORT_SCHEMA,
    "report_pages": schemas.SAVED_FILE_SCHEMA,
    "drug_labels": schemas.LABEL_SCHEMA,
    "label_cache": schemas.CACHE_SCHEMA,
    "cache_files": schemas.SAVED_FILE_SCHEMA,
    "checkpoint_lines": schemas.CSV_LINE_SCHEMA,
    "dataset_rows": schemas.DATASET_ROW_SCHEMA,
    "api_calls": schemas.CALL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table, stored as either a single file or a folder of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
