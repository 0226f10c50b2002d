"""Approximate distinct counts of drug keys and cases using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import format_year_month

ALL_PERIODS = "all"

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# Merge sketches in two stages so that no task receives a sketch from every input split.
_MERGE_GROUPS = 256


def _explode_report_keys(keyed_reports: DataFrame) -> DataFrame:
    """Explode to one row per report and key (null if it has none); ``is_first`` marks one row per report."""
    return (
        keyed_reports.select(
            "*", F.posexplode_outer("drug_keys").alias("place", "drug_key")
        )
        .withColumn("is_first", F.coalesce("place", F.lit(0)) == 0)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )


def _merge_summaries() -> list[Column]:
    sketches = [
        F.hll_union_agg(name).alias(name) for name in ("key_sketch", "case_sketch")
    ]
    return [F.sum("n_reports").alias("n_reports"), *sketches]


def monthly_summaries(keyed_reports: DataFrame) -> DataFrame:
    """Compute the report count and sketches of drug keys and case IDs per ``receivedate`` month."""
    return (
        _explode_report_keys(keyed_reports)
        .groupBy(F.trunc("receivedate", "month").alias("month"), "merge_group")
        .agg(
            F.count_if("is_first").alias("n_reports"),
            _build_hll_sketch("drug_key").alias("key_sketch"),
            _build_hll_sketch("safetyreportid").alias("case_sketch"),
        )
        .groupBy("month")
        .agg(*_merge_summaries())
    )


def estimate_distinct_counts_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries to estimate distinct keys and cases per month, per year and overall."""
    periods = F.array_compact(
        F.array(
            format_year_month(F.col("month")),
            F.date_format("month", "yyyy"),
            F.lit(ALL_PERIODS),
        )
    )
    return (
        summaries.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(*_merge_summaries())
        .select(
            "period_name",
            "n_reports",
            F.hll_sketch_estimate("key_sketch").alias("approx_keys"),
            F.hll_sketch_estimate("case_sketch").alias("approx_cases"),
        )
    )
