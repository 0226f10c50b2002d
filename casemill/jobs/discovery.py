"""Jobs that profile, validate and export the final dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.concurrency import run_concurrently
from casemill.operators import checks, domains, profile, sampling
from casemill.schemas import ROLES, ColumnRoles
from casemill.sources.dataset_files import (
    DATASET_NAMES,
    load_dataset,
    with_row_ids,
    write_dataset,
)
from casemill.sources.outputs import Outputs
from casemill.workspace import materialize


def discover(
    spark: SparkSession,
    dataset_path: str,
    output_dir: str,
    file_format: str = "csv",
    id_column: str = "row_id",
    roles: ColumnRoles = ROLES,
    required: checks.Requirements = checks.REQUIREMENTS,
) -> DataFrame:
    """Publish all profile tables for a dataset and return a single-row readiness summary.

    Tables derived from the same aggregates share one scan. Raises ``FileNotFoundError`` if the
    dataset does not exist.
    """
    dataset = with_row_ids(load_dataset(spark, dataset_path, file_format), id_column)
    outputs = Outputs(spark, output_dir)

    def publish_reports(**tables: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            spark, [partial(outputs.report, name, df) for name, df in tables.items()]
        )

    def check_readiness() -> DataFrame:
        summary = materialize(checks.dataset_summary(dataset, roles))
        schema_info = profile.schema_info(dataset, roles, summary)
        readiness, *_ = publish_reports(
            summary=checks.verdicts(summary, roles, required),
            constraint_checks=checks.constraint_checks(summary, roles, required),
            readiness_report=checks.readiness_report(summary, roles, required),
            schema_info=schema_info,
            missing_profile=profile.missing_profile(schema_info),
        )
        return readiness

    def profile_numeric() -> None:
        distribution = materialize(
            profile.compute_numeric_distribution(dataset, roles.numeric)
        )
        outputs.report(
            "describe_numeric", profile.describe_numeric(distribution, roles.numeric)
        )
        outputs.table("numeric_histogram", profile.numeric_histogram(distribution))

    def profile_categorical() -> None:
        category_counts = materialize(profile.count_categories(dataset, roles.coded))
        class_counts = category_counts.filter(F.col("column_name") == roles.target)
        publish_reports(
            describe_categorical=profile.describe_categorical(
                category_counts, roles.coded
            ),
            top_categories=profile.top_categories(category_counts, roles.categorical),
            class_distribution=checks.class_distribution(
                class_counts, "category", required, weight="n"
            ),
        )

    def publish_head_rows() -> None:
        outputs.table("head_rows", sampling.head_rows(dataset, id_column))

    readiness, *_ = run_concurrently(
        spark,
        [check_readiness, profile_numeric, profile_categorical, publish_head_rows],
    )
    return readiness


def validate_domains(dataset: DataFrame, output_dir: str) -> DataFrame:
    """Publish the valid rows, quarantined rows and violation counts per rule; return the quarantined rows."""
    outputs = Outputs(dataset.sparkSession, output_dir)

    def quarantine_invalid_rows() -> DataFrame:
        invalid_df = outputs.table(
            "quarantine",
            domains.with_rule_violations(dataset.filter(~domains.is_valid())),
        )
        outputs.report("rows_per_rule", domains.rows_per_rule(invalid_df))
        return invalid_df

    quarantine_df, _ = run_concurrently(
        outputs.spark,
        [
            quarantine_invalid_rows,
            lambda: outputs.table("valid_rows", dataset.filter(domains.is_valid())),
        ],
    )
    return quarantine_df


def export_dataset(
    dataset: DataFrame, output_dir: str, file_format: str = "csv"
) -> None:
    """Export the twelve dataset columns, overwriting any previous export. Read it back with ``load_dataset``."""
    outputs = Outputs(dataset.sparkSession, output_dir)
    write_dataset(dataset, outputs.path(DATASET_NAMES[file_format]), file_format)


def export_sample(
    dataset: DataFrame,
    output_dir: str,
    id_column: str = "row_id",
    size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Export a reproducible sample as CSV and return it with its row IDs."""
    sample = materialize(sampling.seeded_sample(dataset, id_column, size, seed))
    export_dataset(sample, output_dir)
    return sample
