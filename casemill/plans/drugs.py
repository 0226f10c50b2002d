"""Queries over drug keys and their matching drug labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.operators import (
    drug_pairs,
    drug_statistics,
    enrichment,
    features,
    label_matching,
    sketches,
)
from casemill.operators.name_families import build_name_families
from casemill.plans.inputs import load_report_keys, load_label_names
from casemill.sources.stored_table import KeyedTable
from casemill.sources.tables import read_table
from casemill.workspace import new_temp_path, stage


def drug_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each drug key to its reports, ranked in collection order."""
    return drug_statistics.build_inverted_index(load_report_keys(spark, data_dir))


def label_boxed_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boxed-warning flag for each drug label."""
    return label_matching.parse_label_warnings(
        read_table(spark, data_dir, "drug_labels")
    )


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching label and its warning flag for each distinct drug key."""
    keys_df = enrichment.get_distinct_keys(load_report_keys(spark, data_dir))
    return label_matching.lookup_labels(keys_df, load_label_names(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug keys whose matching labels have conflicting warning flags, so match order decides the flag."""
    keys_df = drug_statistics.compute_key_usage(
        load_report_keys(spark, data_dir)
    ).select("drug_key", "n_reports")
    conflicts_df = label_matching.find_conflicting_keys(
        keys_df, load_label_names(spark, data_dir)
    )
    return conflicts_df.select(
        "drug_key", "n_labels", "n_with_warning", "chosen_flag", "n_reports"
    )


def label_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and reports matched by each label name field, and those left unmatched."""
    report_keys_df = stage(
        load_report_keys(spark, data_dir).select("report_id", "drug_keys")
    )
    return label_matching.compute_match_coverage(
        report_keys_df, load_label_names(spark, data_dir)
    )


def documented_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age in years, distinct reaction count, most severe outcome and main-drug warning flag per report."""
    features_df = features.compute_refined_features(
        read_table(spark, data_dir, "safety_reports")
    )
    return enrichment.flag_main_drug(features_df, load_label_names(spark, data_dir))


def drug_hospitalization_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suspect drug's hospitalization odds ratio against all other reports, with its warning flag."""
    report_keys_df = load_report_keys(spark, data_dir)
    usage_df = label_matching.lookup_labels(
        drug_statistics.compute_key_usage(report_keys_df),
        load_label_names(spark, data_dir),
    )
    odds_df = drug_statistics.compute_hospitalization_odds(usage_df, report_keys_df)
    return odds_df.select(
        "drug_key", "has_warning", "n_reports", "n_hospitalized", "rate", "odds_ratio"
    )


def drug_pair_hospitalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospitalization rates for co-occurring suspect drugs, both as a pair and individually."""
    return drug_pairs.compute_pair_hospitalization_rates(
        load_report_keys(spark, data_dir)
    )


def drug_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group generic and brand names into connected components linked by shared labels."""
    return build_name_families(read_table(spark, data_dir, "drug_labels"))


def approx_distinct_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key and case counts per month, per year and overall from stored monthly sketches."""
    reports_df = read_table(spark, data_dir, "safety_reports")
    report_keys_df = features.extract_keyed_reports(
        reports_df, keep=["receivedate", "safetyreportid"]
    )
    summary_table = KeyedTable(
        spark, new_temp_path(spark, "monthly-summaries"), key=["month"]
    )
    summary_table.upsert(sketches.monthly_summaries(report_keys_df))
    return sketches.estimate_distinct_counts_by_period(summary_table.read())


def approx_frequent_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug keys that occur in at least 1% of reports, with their counts."""
    return drug_statistics.find_frequent_keys(load_report_keys(spark, data_dir))


def drug_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed-to-expected reporting ratio for each suspect drug and reaction pair."""
    reports_df = read_table(spark, data_dir, "safety_reports")
    with_reactions_df = reports_df.withColumn(
        "reactions", F.col("patient.reaction.reactionmeddrapt")
    )
    return drug_statistics.compute_reaction_signals(
        features.extract_keyed_reports(with_reactions_df, keep=["reactions"])
    )
