"""Jobs that train, compare and validate classifiers. ``examples`` must have ``target`` and ``split_name`` columns."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.concurrency import run_concurrently
from casemill.models import classifier, evaluation
from casemill.models.classifier import ClassifierSpec, RiskModel
from casemill.models.evaluation import DEFAULT_GOALS, AlertGoals
from casemill.models.preprocessing import ModelInputs, deduplicate_with_weights
from casemill.models.questions import HOSPITALIZATION_INPUTS
from casemill.models.splits import TEST, TRAIN, filter_by_split
from casemill.schemas import TARGET
from casemill.sources.outputs import Outputs
from casemill.workspace import materialize, stage

CURRENT_MODEL_OUTPUT = "current_model"
CANDIDATE_CLASSIFIERS = (
    classifier.LOGISTIC_REGRESSION,
    classifier.RANDOM_FOREST,
    classifier.DECISION_TREE,
)


def load_model(spark: SparkSession, output_dir: str) -> RiskModel:
    """Load the model most recently published under ``output_dir``."""
    outputs = Outputs(spark, output_dir)
    return RiskModel.load(
        spark, outputs.path(outputs.read(CURRENT_MODEL_OUTPUT).first().folder)
    )


def _publish_model(model: RiskModel, outputs: Outputs) -> None:
    """Save a model to a new folder, then mark it as current. Older versions are kept, as scorers may still be loading them."""
    folder = f"models/{uuid.uuid4().hex}"
    model.save(outputs.spark, outputs.path(folder))
    outputs.table(
        CURRENT_MODEL_OUTPUT,
        outputs.spark.range(1, numPartitions=1).select(F.lit(folder).alias("folder")),
    )


def fit_alert_model(
    examples: DataFrame,
    inputs: ModelInputs = HOSPITALIZATION_INPUTS,
    goals: AlertGoals = DEFAULT_GOALS,
) -> RiskModel:
    """Fit a classifier and lower its threshold until it meets the recall goal on the training set."""
    train_df = deduplicate_with_weights(filter_by_split(examples, TRAIN), inputs)
    return classifier.with_recall_threshold(
        classifier.fit_classifier(train_df, inputs), train_df, goals
    )


def train_alert_model(
    examples: DataFrame,
    output_dir: str,
    id_column: str = "row_id",
    inputs: ModelInputs = HOSPITALIZATION_INPUTS,
    goals: AlertGoals = DEFAULT_GOALS,
) -> DataFrame:
    """Publish the model from ``fit_alert_model`` with its scores and test metrics; return the scores.

    Scoring uses the reloaded model, so the scores match what downstream consumers will get.
    """
    spark = examples.sparkSession
    outputs = Outputs(spark, output_dir)
    _publish_model(fit_alert_model(examples, inputs, goals), outputs)
    scored = load_model(spark, output_dir).score(examples)
    predictions = scored.select(
        id_column, "split_name", "target", "score", "threshold", "predicted"
    )
    scores = outputs.table("scores", predictions)
    outputs.report(
        "test_metrics",
        evaluation.model_report(filter_by_split(scores, TEST), "split_name", goals),
    )
    return scores


def train_ranking_model(
    examples: DataFrame,
    inputs: ModelInputs,
    output_dir: str,
    id_column: str = "report_id",
) -> DataFrame:
    """Publish a classifier without a threshold, its scores and its test AUC metrics; return the scores."""
    spark = examples.sparkSession
    staged = stage(examples)
    model = classifier.fit_classifier(
        deduplicate_with_weights(filter_by_split(staged, TRAIN), inputs), inputs
    )
    outputs = Outputs(spark, output_dir)

    def score_and_report() -> DataFrame:
        scored = outputs.table(
            "scores",
            model.score(staged).select(id_column, "split_name", "target", "score"),
        )
        curve = evaluation.precision_recall_curve(filter_by_split(scored, TEST))
        outputs.report("test_metrics", evaluation.ranking_metrics(curve))
        return scored

    scores, _ = run_concurrently(
        spark, [score_and_report, lambda: _publish_model(model, outputs)]
    )
    return scores


def select_model(
    examples: DataFrame,
    output_dir: str,
    id_column: str = "row_id",
    inputs: ModelInputs = HOSPITALIZATION_INPUTS,
    candidates: Sequence[ClassifierSpec] = CANDIDATE_CLASSIFIERS,
) -> DataFrame:
    """Compare the candidates on the test set, and publish the comparison and the model with the best PR-AUC.

    Returns each candidate's test scores joined with its comparison result. Ties go to the earlier candidate.
    """
    spark = examples.sparkSession
    train_df = deduplicate_with_weights(filter_by_split(examples, TRAIN), inputs)
    test_df = filter_by_split(examples, TEST)
    models = classifier.fit_classifiers(train_df, inputs, candidates)
    scored_dfs = [
        model.score(test_df).select(
            F.lit(model_no).alias("model_no"),
            id_column,
            "target",
            F.lit(spec.name).alias("model_name"),
            "score",
        )
        for model_no, (spec, model) in enumerate(zip(candidates, models), start=1)
    ]
    group_columns = ["model_no", "model_name"]
    outputs = Outputs(spark, output_dir)
    scores = outputs.table("scores", reduce(DataFrame.unionByName, scored_dfs))
    metrics = materialize(
        evaluation.ranking_metrics(
            evaluation.precision_recall_curve(scores, group_columns), group_columns
        )
    )
    best_model_no = (
        metrics.agg(
            F.max_by("model_no", F.struct("pr_auc", -F.col("model_no")))
        ).first()[0]
        or 1
    )
    comparison = outputs.report(
        "comparison", metrics.withColumn("selected", F.col("model_no") == best_model_no)
    )
    _publish_model(models[best_model_no - 1], outputs)
    # Safe to broadcast: the comparison has one row per candidate.
    return scores.join(
        F.broadcast(comparison.select("model_no", "pr_auc", "selected")), "model_no"
    )


def _get_validation_years(df: DataFrame) -> list[int]:
    """Return the years whose training data (all earlier years) contains both classes."""
    classes_by_year = (
        df.groupBy("fold_year").agg(F.collect_set("target").alias("classes")).collect()
    )
    seen_classes: set[int] = set()
    validation_years = []
    for year, classes in sorted(classes_by_year):
        if seen_classes >= {0, 1}:
            validation_years.append(year)
        seen_classes.update(classes)
    return validation_years


def validate_over_time(
    dataset: DataFrame,
    output_dir: str,
    inputs: ModelInputs = HOSPITALIZATION_INPUTS,
    goals: AlertGoals = DEFAULT_GOALS,
) -> DataFrame:
    """Run walk-forward validation: score each ``receivedate`` year with a model and threshold fitted on earlier years.

    Publishes the scores and per-fold metrics, and returns the scores joined with their fold's F1.
    """
    spark = dataset.sparkSession
    fold_year = F.col("fold_year")
    examples = stage(
        dataset.dropna(subset="receivedate").select(
            "report_id",
            F.year("receivedate").alias("fold_year"),
            F.col(TARGET).alias("target"),
            *inputs.columns,
        )
    )

    def score_fold(year: int) -> DataFrame:
        train_df = deduplicate_with_weights(examples.filter(fold_year < year), inputs)
        model = classifier.with_best_f1_threshold(
            classifier.fit_classifier(train_df, inputs), train_df
        )
        return model.score(examples.filter(fold_year == year)).drop(*inputs.columns)

    fold_scores = run_concurrently(
        spark, [partial(score_fold, year) for year in _get_validation_years(examples)]
    )
    scores_schema = "report_id bigint, fold_year int, target int, score double, threshold double, predicted int"
    outputs = Outputs(spark, output_dir)
    scored = (
        reduce(DataFrame.unionByName, fold_scores)
        if fold_scores
        else spark.createDataFrame([], scores_schema)
    )
    scores = outputs.table("scores", scored)
    fold_metrics = outputs.report(
        "fold_metrics", evaluation.model_report(scores, "fold_year", goals)
    )
    # Safe to broadcast: the metrics have one row per calendar year.
    fold_results = fold_metrics.select(
        fold_year,
        F.col("f1").alias("fold_f1"),
        (F.col("f1") >= goals.min_f1).alias("goal_met"),
    )
    return scores.join(F.broadcast(fold_results), "fold_year").select(
        *scores.columns, "fold_f1", "goal_met"
    )
