"""DuckDB SQL for the expected contents of each streaming job's table once all input is processed."""

from casemill.plans.calls_sql import DISTINCT_CALLS
from casemill.plans.enrichment_sql import ENRICH_REPORTS_SQL
from casemill.plans.pages_sql import COLLECT_RAW_DATASET_SQL, PAGE_REPORTS
from casemill.plans.profile_sql import EQUAL_ROW_GROUPS_SQL
from casemill.plans.reports_sql import REPORT_KEYS_SQL
from casemill.plans.shared_sql import DATASET_SELECT_LIST, is_set

_HOSPITALIZED_COUNT = f"count(*) FILTER ({is_set('seriousnesshospitalization')})"

STREAM_INGEST_PAGES_SQL = f"""
SELECT report_id, page_offset, {DATASET_SELECT_LIST}, drug_keys
FROM ({COLLECT_RAW_DATASET_SQL}) JOIN ({PAGE_REPORTS}) USING (report_id)
"""

STREAM_ENRICH_REPORTS_SQL = ENRICH_REPORTS_SQL

STREAM_DUPLICATE_ROWS_SQL = EQUAL_ROW_GROUPS_SQL

STREAM_CLASS_BALANCE_SQL = f"""
SELECT coalesce(strftime(receivedate, '%Y-%m'), 'unknown') AS received_month, count(*) AS n_reports,
       {_HOSPITALIZED_COUNT} AS n_hospitalized, n_hospitalized / n_reports AS minority_share,
       minority_share BETWEEN 0.05 AND 0.25 AS in_range
FROM safety_reports GROUP BY received_month
"""

STREAM_DRUG_KEY_TOTALS_SQL = f"""
SELECT drug_key, count(*) AS n_reports, {_HOSPITALIZED_COUNT} AS n_hospitalized,
       min(receivedate) AS first_received, max(receivedate) AS last_received
FROM ({REPORT_KEYS_SQL}) JOIN safety_reports USING (report_id) GROUP BY drug_key
"""

STREAM_CALL_HEALTH_SQL = f"""
SELECT endpoint, date_trunc('minute', called_at) AS minute_start, count(*) AS n_calls,
       count(*) FILTER (http_status = 200) AS n_ok, count(*) FILTER (http_status = 404) AS n_not_found,
       count(*) FILTER (http_status = 429) AS n_throttled,
       n_calls - n_ok - n_not_found - n_throttled AS n_other_failures
FROM ({DISTINCT_CALLS}) GROUP BY endpoint, minute_start
"""
