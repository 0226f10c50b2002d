"""DuckDB SQL for baseline scoring and evaluation. Trained models have no SQL equivalent."""

from casemill.plans.enrichment_sql import DATED_ENRICHED_REPORTS
from casemill.plans.profile_sql import NORMALIZED_ROWS
from casemill.plans.shared_sql import safe_divide

_BASELINE_GROUP_COLUMNS = (
    "reporter_qualification",
    "worst_reaction_outcome",
    "has_black_box_warning",
    "is_concomitant_present",
)

_EXAMPLES = f"""
SELECT *, seriousnesshospitalization AS target,
       CASE WHEN coalesce(target, 2) NOT IN (0, 1) THEN 'unlabelled' WHEN row_id % 5 = 0 THEN 'test' ELSE 'train' END
           AS split_name
FROM ({NORMALIZED_ROWS})"""


def _score_rows_sql(rows_sql: str) -> str:
    return f"""
    WITH train AS (FROM ({_EXAMPLES}) WHERE split_name = 'train')
    SELECT given.*, coalesce(rate, (SELECT {safe_divide("sum(target)", "count(*)")} FROM train)) AS score
    FROM ({rows_sql}) given
    LEFT JOIN (SELECT {", ".join(_BASELINE_GROUP_COLUMNS)}, {safe_divide("sum(target)", "count(*)")} AS rate FROM train GROUP BY ALL) rates
        ON {" AND ".join(f"given.{name} IS NOT DISTINCT FROM rates.{name}" for name in _BASELINE_GROUP_COLUMNS)}"""


BASELINE_RISK_SCORES_SQL = (
    f"SELECT row_id, split_name, target, score FROM ({_score_rows_sql(_EXAMPLES)})"
)

PRECISION_RECALL_CURVE_SQL = f"""
WITH tested AS (FROM ({BASELINE_RISK_SCORES_SQL}) WHERE split_name = 'test' AND score NOTNULL), points AS (
    SELECT DISTINCT dense_rank() OVER alerted AS point_no, score AS threshold,
           (sum(target) OVER alerted)::BIGINT AS tp, (sum(1 - target) OVER alerted)::BIGINT AS fp,
           (sum(target) OVER () - tp)::BIGINT AS fn, (sum(1 - target) OVER () - fp)::BIGINT AS tn
    FROM tested WINDOW alerted AS (ORDER BY score DESC)
)
SELECT *, {safe_divide("tp", "tp + fp")} AS precision_value, {safe_divide("tp", "tp + fn")} AS recall_value,
       {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
FROM points
"""

RANKING_METRICS_SQL = f"""
WITH ranked AS (
    SELECT split_name, target, avg(target) OVER (PARTITION BY split_name ORDER BY score DESC) AS precision_here,
           rank() OVER (PARTITION BY split_name ORDER BY score)
               + (count(*) OVER (PARTITION BY split_name, score) - 1) / 2 AS mid_rank
    FROM ({BASELINE_RISK_SCORES_SQL}) WHERE score NOTNULL
)
SELECT split_name, count(target) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
       avg(precision_here) FILTER (target = 1) AS pr_auc,
       (avg(mid_rank) FILTER (target = 1) - (n_positive + 1) / 2) / nullif(n_rows - n_positive, 0) AS roc_auc
FROM (SELECT unnest(['train', 'test']) AS split_name) LEFT JOIN ranked USING (split_name) GROUP BY split_name
"""

DECISION_THRESHOLDS_SQL = f"""
WITH choices AS (
    SELECT * EXCLUDE (point_no), 30000 * fn + 30 * fp AS cost_eur,
           recall_value >= 0.8 AND precision_value >= 0.5 AND f1 >= 0.6 AS goals_met
    FROM ({PRECISION_RECALL_CURVE_SQL}) WHERE tp + fn > 0
)
(SELECT 'recall_target' AS policy, * FROM choices WHERE recall_value >= 0.8 ORDER BY threshold DESC LIMIT 1)
UNION ALL (SELECT 'best_f1', * FROM choices ORDER BY f1 DESC, threshold DESC LIMIT 1)
UNION ALL (SELECT 'least_cost', * FROM choices ORDER BY cost_eur, threshold DESC LIMIT 1)
"""

REVIEW_QUEUE_SQL = f"""
SELECT report_id, receivedate, score,
       row_number() OVER (PARTITION BY receivedate ORDER BY score DESC, report_id) AS queue_position
FROM ({_score_rows_sql(DATED_ENRICHED_REPORTS)})
WHERE score >= (SELECT threshold FROM ({DECISION_THRESHOLDS_SQL}) WHERE policy = 'recall_target')
"""

CASE_SPLIT_LEAKAGE_SQL = f"""
SELECT count(DISTINCT safetyreportid) AS n_cases, count(DISTINCT safetyreportid) FILTER (seen) AS n_shared_cases,
       count(*) FILTER (tested) AS n_test_reports, count(*) FILTER (seen) AS n_seen_in_training,
       {safe_divide("100 * n_seen_in_training", "n_test_reports")} AS seen_pct
FROM (
    SELECT safetyreportid, report_id % 5 = 0 AS tested,
           tested AND safetyreportid IN (SELECT safetyreportid FROM safety_reports WHERE report_id % 5 <> 0) AS seen
    FROM safety_reports
)
"""
