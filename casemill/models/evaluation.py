"""Exact evaluation metrics for rows with a ``score`` and a 0/1 ``target``. Scores are never binned."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import named, make_struct, total
from casemill.operators.ordering import running_sums

CURVE_COLUMNS = (
    "threshold",
    "tp",
    "fp",
    "fn",
    "tn",
    "precision_value",
    "recall_value",
    "f1",
)


@dataclass(frozen=True)
class AlertGoals:
    """Minimum alert metrics, and the costs of a false negative and a false positive."""

    min_recall: float = 0.80
    min_precision: float = 0.50
    min_f1: float = 0.60
    missed_case_eur: int = 30_000
    false_alert_eur: int = 30

    def met(self) -> Column:
        all_met = (
            (F.col("recall_value") >= self.min_recall)
            & (F.col("precision_value") >= self.min_precision)
            & (F.col("f1") >= self.min_f1)
        )
        return F.coalesce(all_met, F.lit(False))


DEFAULT_GOALS = AlertGoals()


def _metric_columns() -> dict[str, Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision_value": F.try_divide(tp, tp + fp),
        "recall_value": F.try_divide(tp, tp + fn),
        "f1": F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)),
    }


def precision_recall_curve(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix and metrics using each distinct score as the alert threshold.

    ``point_no`` numbers the points from the highest threshold. ``positives`` and ``negatives`` count the rows
    with exactly that score. Rows are weighted by the ``weight`` column, if given; unscored rows are dropped.
    """

    def count_class(target: int) -> Column:
        return total(F.when(F.col("target") == target, F.col(weight) if weight else 1))

    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_df = (
        scored_df.dropna(subset="score")
        .groupBy(*by, F.col("score").alias("threshold"))
        .agg(count_class(1).alias("positives"), count_class(0).alias("negatives"))
    )
    cumulative_df = running_sums(
        counts_df,
        [F.desc("threshold")],
        running={"point_no": F.lit(1), "tp": positives, "fp": negatives},
        totals={"n_positive": positives, "n_negative": negatives},
        by=by,
    )
    predicted_negatives = {
        "fn": F.col("n_positive") - F.col("tp"),
        "tn": F.col("n_negative") - F.col("fp"),
    }
    return (
        cumulative_df.withColumns(predicted_negatives)
        .withColumns(_metric_columns())
        .drop("n_positive", "n_negative")
    )


def ranking_metrics(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``pr_auc`` (average precision) and ``roc_auc`` (ties count as half) from a precision-recall curve."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_positive = total(positives)
    n_negative = total(negatives)
    concordant_pairs = F.sum(positives * (F.col("tn") + negatives / 2))
    return curve_df.groupBy(*by).agg(
        (n_positive + n_negative).alias("n_rows"),
        n_positive.alias("n_positive"),
        F.try_divide(F.sum(positives * F.col("precision_value")), n_positive).alias(
            "pr_auc"
        ),
        F.try_divide(concordant_pairs, n_positive.cast("double") * n_negative).alias(
            "roc_auc"
        ),
    )


def find_recall_threshold(
    curve_df: DataFrame, goals: AlertGoals = DEFAULT_GOALS
) -> float | None:
    """Return the highest threshold that meets the recall goal, or None if there are no positive rows."""
    return (
        curve_df.filter(F.col("recall_value") >= goals.min_recall)
        .agg(F.max("threshold"))
        .first()[0]
    )


def select_decision_thresholds(
    curve_df: DataFrame, goals: AlertGoals = DEFAULT_GOALS
) -> DataFrame:
    """Select an operating point on the curve for each policy. Ties are broken by the highest threshold."""
    threshold = F.col("threshold")
    sort_keys = {
        "recall_target": F.when(F.col("recall_value") >= goals.min_recall, threshold),
        "best_f1": F.struct("f1", threshold),
        "least_cost": F.struct(-F.col("cost_eur"), threshold),
    }
    point = F.struct(*CURVE_COLUMNS, "cost_eur")
    operating_points = [
        make_struct(policy=name, point=F.max_by(point, sort_key))
        for name, sort_key in sort_keys.items()
    ]
    return (
        curve_df.dropna(subset="recall_value")
        .withColumn(
            "cost_eur",
            F.col("fn") * goals.missed_case_eur + F.col("fp") * goals.false_alert_eur,
        )
        .agg(F.array(*operating_points).alias("choices"))
        .select(F.inline("choices"))
        .filter(F.isnotnull("point"))
        .select("policy", "point.*")
        .withColumn("goals_met", goals.met())
    )


def alert_metrics(
    predictions_df: DataFrame, by: Sequence[str] = (), goals: AlertGoals = DEFAULT_GOALS
) -> DataFrame:
    """Compute the confusion matrix and metrics for the 0/1 ``predicted`` column and check them against the goals."""
    confusion_cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = {
        name: F.count_if(
            (F.col("predicted") == predicted) & (F.col("target") == target)
        )
        for name, (predicted, target) in confusion_cells.items()
    }
    goal_values = {
        "recall_goal": goals.min_recall,
        "precision_goal": goals.min_precision,
        "f1_goal": goals.min_f1,
    }
    return (
        predictions_df.groupBy(*by)
        .agg(*named(counts))
        .withColumns(
            _metric_columns()
            | {name: F.lit(goal) for name, goal in goal_values.items()}
        )
        .withColumn("goals_met", goals.met())
    )


def model_report(
    predictions_df: DataFrame, by: str, goals: AlertGoals = DEFAULT_GOALS
) -> DataFrame:
    """Compute ranking and alert metrics for each value of ``by``. Scans the input twice."""
    auc_df = ranking_metrics(precision_recall_curve(predictions_df, [by]), [by])
    return auc_df.join(alert_metrics(predictions_df, [by], goals), by)
