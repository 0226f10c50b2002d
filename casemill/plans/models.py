"""Queries that score hospitalization risk, evaluate the scores and train classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.jobs import training
from casemill.jobs.triage import build_review_queue
from casemill.models import coefficients, evaluation, questions
from casemill.models.baseline import RISK_GROUP_COLUMNS, GroupRateBaseline
from casemill.models.splits import (
    TEST,
    TRAIN,
    count_case_leakage,
    filter_by_split,
    assign_split,
)
from casemill.operators.features import hospitalized
from casemill.plans.inputs import load_enriched_reports
from casemill.schemas import DATASET_COLUMNS
from casemill.sources.tables import read_table
from casemill.workspace import new_temp_path


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.build_hospitalization_examples(
        read_table(spark, data_dir, "dataset_rows")
    )


def baseline_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dataset row with its risk group's hospitalization rate in the training split."""
    examples_df = _load_examples(spark, data_dir)
    return (
        GroupRateBaseline(filter_by_split(examples_df, TRAIN))
        .score(examples_df)
        .select("row_id", "split_name", "target", "score")
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion matrix, precision, recall and F1 at every threshold on the test split."""
    curve_df = evaluation.precision_recall_curve(
        filter_by_split(baseline_risk_scores(spark, data_dir), TEST)
    )
    return curve_df.select("point_no", *evaluation.CURVE_COLUMNS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's PR-AUC and ROC-AUC on the training and test splits."""
    group_columns = ["split_name"]
    curve_df = evaluation.precision_recall_curve(
        filter_by_split(baseline_risk_scores(spark, data_dir), TRAIN, TEST),
        group_columns,
    )
    splits_df = spark.tvf.explode(F.lit([TRAIN, TEST])).toDF(*group_columns)
    return splits_df.join(
        evaluation.ranking_metrics(curve_df, group_columns), group_columns, "left"
    ).fillna({"n_rows": 0, "n_positive": 0})


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select baseline alert thresholds by recall target, F1 and cost, and check each against the metric goals."""
    return evaluation.select_decision_thresholds(
        precision_recall_curve(spark, data_dir)
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's high-risk reports by descending hospitalization risk."""
    incoming_df = load_enriched_reports(
        spark, data_dir, "receivedate", *RISK_GROUP_COLUMNS
    )
    return build_review_queue(
        incoming_df, _load_examples(spark, data_dir), new_temp_path(spark, "queue")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized coefficients of a class-balanced logistic regression for hospitalization."""
    return coefficients.logistic_coefficients(
        read_table(spark, data_dir, "dataset_rows")
    )


def train_hospitalization_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the hospitalization classifier, and return its score and alert flag for every row."""
    return training.train_alert_model(
        _load_examples(spark, data_dir), new_temp_path(spark, "hospitalization-model")
    )


def select_model_by_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with three classifiers and save the one with the best PR-AUC."""
    return training.select_model(
        _load_examples(spark, data_dir), new_temp_path(spark, "model-selection")
    )


def temporal_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's reports with a classifier trained on earlier years to check F1 stability over time."""
    dataset_df = load_enriched_reports(spark, data_dir, "receivedate", *DATASET_COLUMNS)
    return training.validate_over_time(
        dataset_df, new_temp_path(spark, "temporal-validation")
    )


def predict_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict patient death, and score every report."""
    examples_df = questions.build_death_examples(
        read_table(spark, data_dir, "safety_reports")
    )
    return training.train_ranking_model(
        examples_df, questions.DEATH_INPUTS, new_temp_path(spark, "death-model")
    )


def predict_professional_reporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict whether the reporter is a health professional, and score every report."""
    examples_df = questions.build_reporter_examples(
        read_table(spark, data_dir, "safety_reports")
    )
    return training.train_ranking_model(
        examples_df, questions.REPORTER_INPUTS, new_temp_path(spark, "reporter-model")
    )


def case_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test reports that are follow-ups or duplicates of a case in the training split."""
    examples_df = assign_split(
        read_table(spark, data_dir, "safety_reports"), "report_id", hospitalized()
    )
    return count_case_leakage(examples_df, "safetyreportid")
