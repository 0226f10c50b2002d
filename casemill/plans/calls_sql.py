"""DuckDB reference SQL for the API call log queries."""

DISTINCT_CALLS = "SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(called_at)) AS called_at) FROM api_calls"

FAILED_LOOKUP_KEYS_SQL = f"""
WITH label_calls AS (
    SELECT *, coalesce(http_status, 0) NOT IN (200, 404) AS failed
    FROM ({DISTINCT_CALLS}) WHERE endpoint = 'label' AND drug_key NOTNULL
), clean AS (
    SELECT drug_key FROM label_calls GROUP BY drug_key, run_id HAVING NOT bool_or(failed)
)
SELECT drug_key, count(*) AS n_calls, count(*) FILTER (failed) AS n_failed,
       max(called_at) FILTER (failed) AS last_failed_at, has_warning AS cached_value,
       has_warning IS NOT DISTINCT FROM 0 AND drug_key NOT IN (FROM clean) AS needs_retry
FROM label_calls LEFT JOIN label_cache USING (drug_key) GROUP BY drug_key, has_warning HAVING bool_or(failed)
"""

PAGE_RETRY_OUTCOMES_SQL = f"""
SELECT run_id, page_offset, count(*) AS n_calls, count(*) - count(http_status) AS n_connection_errors,
       count(*) FILTER (http_status <> 200) AS n_http_errors,
       CASE WHEN bool_or(http_status = 200) THEN 'fetched' WHEN n_http_errors >= 5 THEN 'gave_up'
            ELSE 'interrupted' END AS outcome,
       min(called_at) AS first_called_at, max(called_at) AS last_called_at
FROM ({DISTINCT_CALLS}) WHERE endpoint = 'event' AND page_offset NOTNULL GROUP BY run_id, page_offset
"""

CALL_QUOTA_PEAKS_SQL = f"""
SELECT date_trunc('minute', called_at) AS minute_start, count(*) AS n_calls, max(recent) AS peak_load,
       count(*) FILTER (recent > 240) AS n_over_quota
FROM (
    SELECT called_at, count(*) OVER (ORDER BY epoch_us(called_at) RANGE 59999999 PRECEDING) AS recent FROM ({DISTINCT_CALLS})
) GROUP BY minute_start
"""

COLLECTION_RUN_SUMMARY_SQL = f"""
SELECT run_id, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS n_calls,
       (n_calls - 1) * 60e6 / nullif(epoch_us(ended_at) - epoch_us(started_at), 0) AS calls_per_minute,
       count(*) FILTER (answered IS NOT TRUE) AS n_failed,
       count(DISTINCT page_offset) FILTER (answered AND endpoint = 'event') AS n_pages,
       count(DISTINCT drug_key) FILTER (answered AND endpoint = 'label') AS n_keys
FROM (SELECT *, http_status = 200 OR (http_status = 404 AND endpoint <> 'event') AS answered FROM ({DISTINCT_CALLS}))
GROUP BY run_id
"""
