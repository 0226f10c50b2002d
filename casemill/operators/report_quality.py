"""Data quality audits of the source reports: target leakage, duplicates, completeness and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.text import is_flag_set
from casemill.functions.values import percent, make_struct
from casemill.operators import quantiles
from casemill.operators.features import flatten_reports
from casemill.operators.joins import join_null_safe
from casemill.operators.profile import count_categories
from casemill.schemas import DATASET_COLUMNS, LEAKAGE_FIELDS, TARGET
from casemill.workspace import materialize

_OPTIONAL_FEATURES = {
    "age": "patient_age",
    "outcome": "worst_reaction_outcome",
    "route": "route_of_admin",
}


def leakage_audit(
    reports: DataFrame, fields: Sequence[str] = LEAKAGE_FIELDS
) -> DataFrame:
    """Measure how strongly each flag field of the nested reports predicts the target."""
    hospitalized = F.col(TARGET)
    audits = []
    for field in fields:
        is_set, is_unset = F.col(field), ~F.col(field)
        audits.append(
            make_struct(
                field_name=field,
                n_set=F.count_if(is_set),
                n_unset=F.count_if(is_unset),
                rate_if_set=F.try_divide(
                    F.count_if(is_set & hospitalized), F.count_if(is_set)
                ),
                rate_if_unset=F.try_divide(
                    F.count_if(is_unset & hospitalized), F.count_if(is_unset)
                ),
                share_of_hospitalized=F.try_divide(
                    F.count_if(is_set & hospitalized), F.count_if(hospitalized)
                ),
            )
        )
    flags = reports.select(
        *[is_flag_set(F.col(field)).alias(field) for field in (*fields, TARGET)]
    )
    return flags.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))


def redelivered_reports(reports: DataFrame) -> DataFrame:
    """Find nested reports collected more than once, which happens when pagination shifts during a run.

    Returns one row per group of reports that differ only in ``report_id``. A content hash is shuffled instead of the report.
    """
    content = F.to_json(
        F.struct(*[name for name in reports.columns if name != "report_id"])
    )
    return (
        reports.groupBy(F.unhex(F.sha2(content, 256)).alias("digest"), "safetyreportid")
        .agg(
            F.min("report_id").alias("first_report_id"),
            F.max("report_id").alias("last_report_id"),
            F.count("*").alias("n_deliveries"),
        )
        .filter(F.col("n_deliveries") > 1)
        .drop("digest")
    )


def completeness_by_sender(reports: DataFrame) -> DataFrame:
    """Compute report and case counts, missing percentages and median age per sender of nested reports."""
    flattened = flatten_reports(reports, keep=["sender", "safetyreportid"])
    n_reports = F.sum("n")
    # Pre-aggregate by case to avoid skew from high-volume senders.
    counts = (
        flattened.groupBy("sender", "safetyreportid")
        .agg(
            F.count("*").alias("n"),
            *[
                F.count(column).alias(name)
                for name, column in _OPTIONAL_FEATURES.items()
            ],
        )
        .groupBy("sender")
        .agg(
            n_reports.alias("n_reports"),
            F.count("safetyreportid").alias("n_cases"),
            *[
                percent(n_reports - F.sum(name), n_reports).alias(f"{name}_missing_pct")
                for name in _OPTIONAL_FEATURES
            ],
        )
    )
    age_counts = flattened.groupBy("sender", F.col("patient_age").alias("value")).agg(
        F.count("patient_age").alias("n")
    )
    medians = (
        quantiles.with_cumulative_counts(age_counts.filter(F.col("n") > 0), ["sender"])
        .groupBy("sender")
        .agg(quantiles.quantile(0.5).alias("median_age"))
    )
    return join_null_safe(counts, medians, ["sender"], "left")


def compute_yearly_drift(
    dataset: DataFrame, columns: Sequence[str] = DATASET_COLUMNS
) -> DataFrame:
    """Compute the total variation distance from the previous year, per column and ``receivedate`` year.

    Every distinct value, including null, is a category. Years with no data for the previous year are omitted.
    """
    year, n = F.col("received_year"), F.col("n")
    with_year = dataset.dropna(subset="receivedate").withColumn(
        "received_year", F.year("receivedate")
    )
    current_and_lagged = F.array(
        make_struct(received_year=year, n_now=n, n_before=F.lit(0).cast("bigint")),
        make_struct(received_year=year + 1, n_now=F.lit(0).cast("bigint"), n_before=n),
    )
    paired_counts = materialize(
        count_categories(with_year, columns, by=["received_year"])
        .select("column_name", "category", F.inline(current_and_lagged))
        .groupBy("column_name", "received_year", "category")
        .agg(F.sum("n_now").alias("n_now"), F.sum("n_before").alias("n_before"))
    )
    # Safe to broadcast: one row per column and calendar year.
    yearly_totals = (
        paired_counts.groupBy("column_name", "received_year")
        .agg(F.sum("n_now").alias("n_rows"), F.sum("n_before").alias("n_rows_before"))
        .filter((F.col("n_rows") > 0) & (F.col("n_rows_before") > 0))
    )
    proportion_diff = F.abs(
        F.col("n_now") / F.col("n_rows") - F.col("n_before") / F.col("n_rows_before")
    )
    return (
        paired_counts.join(F.broadcast(yearly_totals), ["column_name", "received_year"])
        .groupBy("column_name", "received_year", "n_rows", "n_rows_before")
        .agg(F.least(F.sum(proportion_diff) / 2, F.lit(1.0)).alias("distance"))
    )
