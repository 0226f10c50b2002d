"""Deduplicate reports into cases. Each follow-up reports the same case with a higher version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.text import parse_int
from casemill.functions.values import make_struct
from casemill.operators.features import flatten_reports
from casemill.schemas import TARGET

CASE_ID_COLUMN = "safetyreportid"
VERSION_COLUMN = "safetyreportversion"
CASE_FEATURES = ("nb_drugs", "worst_reaction_outcome", TARGET)
CASE_COLUMNS = (
    CASE_ID_COLUMN,
    VERSION_COLUMN,
    "origin",
    "report_id",
    "merge_action",
    *CASE_FEATURES,
)

ORIGIN_STORED = "stored"
ORIGIN_FETCHED = "fetched"

ACTION_KEPT = "kept"
ACTION_UPDATED = "updated"
ACTION_INSERTED = "inserted"


def extract_case_versions(reports: DataFrame, origin: str) -> DataFrame:
    """Flatten each nested report into a case version row. Non-integer versions become null."""
    return flatten_reports(
        reports, keep=["report_id", CASE_ID_COLUMN, VERSION_COLUMN]
    ).select(
        CASE_ID_COLUMN,
        parse_int(F.col(VERSION_COLUMN).cast("string")).alias(VERSION_COLUMN),
        F.lit(origin).alias("origin"),
        "report_id",
        *CASE_FEATURES,
    )


def _version_precedence() -> Column:
    """Return a sort key that is highest for a case's latest report. A null version sorts lowest."""
    return make_struct(
        version=F.col(VERSION_COLUMN),
        fetched=F.col("origin") == ORIGIN_FETCHED,
        report_id=F.col("report_id"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each case, using an aggregation to avoid skew from cases with many versions."""
    value_columns = [name for name in versions.columns if name != CASE_ID_COLUMN]
    return (
        versions.dropna(subset=CASE_ID_COLUMN)
        .groupBy(CASE_ID_COLUMN)
        .agg(F.max_by(F.struct(*value_columns), _version_precedence()).alias("winner"))
        .select(CASE_ID_COLUMN, "winner.*")
    )


def build_initial_cases(versions: DataFrame) -> DataFrame:
    """Build a new case table from the latest version of each case."""
    return (
        get_latest_versions(versions)
        .withColumn("merge_action", F.lit(ACTION_KEPT))
        .select(*CASE_COLUMNS)
    )


def get_case_upserts(cases: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows to upsert into a case table: new cases, and versions that supersede the stored one."""
    existing_cases = cases.select(
        CASE_ID_COLUMN,
        _version_precedence().alias("to_beat"),
        F.col("merge_action").alias("earlier_action"),
    )
    action = F.when(
        F.col("earlier_action") != ACTION_INSERTED, ACTION_UPDATED
    ).otherwise(ACTION_INSERTED)
    return (
        get_latest_versions(versions)
        .join(existing_cases, CASE_ID_COLUMN, "left")
        .filter(F.isnull("to_beat") | (_version_precedence() > F.col("to_beat")))
        .withColumn("merge_action", action)
        .select(*CASE_COLUMNS)
    )
