"""Daily review queue for safety analysts, ordered by hospitalization risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.models.baseline import GroupRateBaseline
from casemill.models.evaluation import (
    DEFAULT_GOALS,
    AlertGoals,
    precision_recall_curve,
    find_recall_threshold,
)
from casemill.models.splits import TEST, TRAIN, filter_by_split
from casemill.operators.ordering import rank_rows
from casemill.sources.outputs import Outputs


def build_review_queue(
    incoming_df: DataFrame,
    examples: DataFrame,
    output_dir: str,
    goals: AlertGoals = DEFAULT_GOALS,
) -> DataFrame:
    """Publish and return the review queue: each day's high-risk reports, ranked by descending score.

    ``incoming_df`` holds enriched rows with ``receivedate``. They are scored by a group-rate baseline fitted on
    the training ``examples``, and queued if they reach the threshold that meets the recall goal on the test split.
    """
    baseline = GroupRateBaseline(filter_by_split(examples, TRAIN))
    threshold = find_recall_threshold(
        precision_recall_curve(baseline.score(filter_by_split(examples, TEST))), goals
    )
    high_risk_df = (
        baseline.score(incoming_df)
        .filter(F.col("score") >= F.lit(threshold))
        .select("report_id", "receivedate", "score")
    )
    queue = rank_rows(
        high_risk_df,
        [F.desc("score"), "report_id"],
        "queue_position",
        by=["receivedate"],
    )
    outputs = Outputs(incoming_df.sparkSession, output_dir)
    return outputs.table("queue", queue)
