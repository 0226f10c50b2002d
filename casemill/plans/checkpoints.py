"""Queries over the lines of the unenriched checkpoint CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.jobs.enrichment import load_checkpoint
from casemill.operators import enrichment, features
from casemill.plans.inputs import load_checkpoint_rows
from casemill.schemas import WARNING_FLAG
from casemill.sources.tables import read_table
from casemill.workspace import new_temp_path, stage


def read_checkpoint_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed rows and quarantine malformed lines with a rejection reason."""
    return load_checkpoint(
        read_table(spark, data_dir, "checkpoint_lines"),
        new_temp_path(spark, "checkpoint"),
    )


def unpack_drug_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line's packed key list into one row per drug key."""
    return features.explode_packed_keys(
        load_checkpoint_rows(spark, data_dir), "line_id"
    )


def flag_reports_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warning flag from the cache only, for runs where label lookups are unavailable."""
    reports = features.with_unpacked_keys(load_checkpoint_rows(spark, data_dir)).select(
        "line_id", WARNING_FLAG, "drug_keys"
    )
    flagged = enrichment.count_warning_keys(
        stage(reports), read_table(spark, data_dir, "label_cache"), "line_id"
    )
    return flagged.select("line_id", "n_warning_keys", WARNING_FLAG)
