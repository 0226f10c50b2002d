"""DuckDB SQL for the enrichment and cache queries."""

from casemill.plans.checkpoints_sql import (
    READ_CHECKPOINT_CSV_SQL,
    UNPACK_DRUG_KEYS_SQL,
    unpack_keys_sql,
)
from casemill.plans.drugs_sql import LABEL_LOOKUP_SQL, lookup_labels_sql
from casemill.plans.pages_sql import COLLECT_RAW_DATASET_SQL
from casemill.plans.reports_sql import REPORT_FEATURES_SQL, REPORT_KEYS_SQL
from casemill.plans.shared_sql import (
    DATASET_SELECT_LIST,
    parse_json_object,
    safe_divide,
)
from casemill.schemas import DATASET_COLUMNS


def enrich_rows_sql(rows_sql: str, row_keys_sql: str, id_column: str) -> str:
    return f"""
    WITH row_keys AS MATERIALIZED ({row_keys_sql}), flagged AS (
        SELECT {id_column} FROM row_keys JOIN ({lookup_labels_sql("FROM row_keys")}) fresh USING (drug_key)
        LEFT JOIN label_cache cached USING (drug_key) WHERE coalesce(cached.has_warning, fresh.has_warning) = 1
    )
    SELECT * REPLACE (
        CASE WHEN {id_column} IN (FROM flagged) THEN 1 ELSE has_black_box_warning END AS has_black_box_warning
    ) FROM (SELECT {id_column}, {DATASET_SELECT_LIST} FROM ({rows_sql}))"""


ENRICH_REPORTS_SQL = enrich_rows_sql(REPORT_FEATURES_SQL, REPORT_KEYS_SQL, "report_id")

ENRICH_CHECKPOINT_SQL = enrich_rows_sql(
    READ_CHECKPOINT_CSV_SQL, UNPACK_DRUG_KEYS_SQL, "line_id"
)

BUILD_HOSPITALIZATION_DATASET_SQL = enrich_rows_sql(
    COLLECT_RAW_DATASET_SQL,
    unpack_keys_sql(COLLECT_RAW_DATASET_SQL, "report_id"),
    "report_id",
)

DATED_ENRICHED_REPORTS = f"""
SELECT * FROM ({ENRICH_REPORTS_SQL}) JOIN (SELECT report_id, receivedate FROM safety_reports) USING (report_id)"""

RESUME_ENRICHMENT_SQL = f"""
SELECT drug_key, has_warning, 'cached' AS origin FROM label_cache
UNION ALL
SELECT drug_key, has_warning, 'looked_up' FROM ({lookup_labels_sql(UNPACK_DRUG_KEYS_SQL)}) ANTI JOIN label_cache USING (drug_key)
"""

REFRESH_WARNING_FLAGS_SQL = f"""
SELECT report_id, max(coalesce(cached.has_warning, fresh.has_warning)) AS old_flag, max(fresh.has_warning) AS new_flag,
       (count(*) FILTER (cached.has_warning <> fresh.has_warning))::INT AS n_changed_keys
FROM ({REPORT_KEYS_SQL}) JOIN ({LABEL_LOOKUP_SQL}) fresh USING (drug_key) LEFT JOIN label_cache cached USING (drug_key)
GROUP BY report_id HAVING old_flag <> new_flag
"""

HOSPITALIZATION_BY_WARNING_SQL = f"""
SELECT has_black_box_warning, seriousnesshospitalization, count(report_id) AS n_reports,
       {safe_divide("100 * count(report_id)", "sum(count(report_id)) OVER (PARTITION BY has_black_box_warning)")}
           AS pct_of_flag
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(has_black_box_warning, seriousnesshospitalization)
LEFT JOIN ({ENRICH_REPORTS_SQL}) USING (has_black_box_warning, seriousnesshospitalization)
GROUP BY has_black_box_warning, seriousnesshospitalization
"""

WARNING_RATE_SQL = f"""
SELECT count(*) AS n_reports, count(*) FILTER (has_black_box_warning = 1) AS n_flagged,
       100 * avg(has_black_box_warning) AS flagged_pct
FROM ({ENRICH_REPORTS_SQL})
"""

MONTHLY_READINESS_SQL = f"""
SELECT coalesce(strftime(receivedate, '%Y-%m'), 'unknown') AS received_month, count(*) AS n_rows,
       avg(seriousnesshospitalization) AS minority_share, avg(has_black_box_warning) AS warning_share,
       100 * greatest({", ".join(f"avg(({name} ISNULL)::INT)" for name in DATASET_COLUMNS)}) AS max_missing_pct,
       count(*) - count(DISTINCT row({DATASET_SELECT_LIST})) AS n_duplicates,
       n_rows >= 10000 AND minority_share BETWEEN 0.05 AND 0.25 AND n_duplicates = 0 AND max_missing_pct < 80 AS ready
FROM ({DATED_ENRICHED_REPORTS}) GROUP BY received_month
"""

FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT year(receivedate)::INT AS received_year, unnest({list(DATASET_COLUMNS)}) AS column_name,
           unnest([{", ".join(f"{name}::VARCHAR" for name in DATASET_COLUMNS)}]) AS category
    FROM (SELECT * REPLACE (patient_age + 0 AS patient_age) FROM ({DATED_ENRICHED_REPORTS})) WHERE receivedate NOTNULL
), shares AS MATERIALIZED (
    SELECT column_name, received_year, category, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, received_year) AS share
    FROM cells GROUP BY column_name, received_year, category
), sizes AS (
    SELECT column_name, received_year, sum(n)::BIGINT AS n_rows FROM shares GROUP BY ALL
), common AS (
    SELECT a.column_name, a.received_year, sum(least(a.share, b.share)) AS shared
    FROM shares a JOIN shares b ON a.column_name = b.column_name AND a.received_year = b.received_year + 1
                               AND a.category IS NOT DISTINCT FROM b.category
    GROUP BY ALL
)
SELECT a.column_name, a.received_year, a.n_rows, b.n_rows AS n_rows_before, 1 - coalesce(shared, 0) AS distance
FROM sizes a LEFT JOIN common USING (column_name, received_year)
JOIN sizes b ON a.column_name = b.column_name AND a.received_year = b.received_year + 1
"""

UNCACHED_KEYS_SQL = f"""
SELECT drug_key, count(*) AS n_reports, min(report_id) AS first_report_id
FROM ({REPORT_KEYS_SQL}) ANTI JOIN label_cache USING (drug_key) GROUP BY drug_key
"""

CACHE_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM safety_reports) AS n_reports, count(*) AS n_keys, count(has_warning) AS n_cached,
       count(*) FILTER (has_warning ISNULL) AS n_needed
FROM (SELECT DISTINCT drug_key FROM ({REPORT_KEYS_SQL})) LEFT JOIN label_cache USING (drug_key)
"""

IMPORT_CACHE_FILES_SQL = f"""
WITH members AS (
    SELECT file_name, unnest(json_keys(doc)) AS drug_key, unnest(json_extract(doc, '$.*')) AS answer,
           generate_subscripts(json_keys(doc), 1) AS place
    FROM (SELECT file_name, {parse_json_object("body")} AS doc FROM cache_files)
)
SELECT file_name, drug_key,
       coalesce(answer::VARCHAR = 'true' OR TRY_CAST(answer::VARCHAR AS DOUBLE) = 1, false)::INT AS has_warning
FROM members QUALIFY place = max(place) OVER (PARTITION BY file_name, drug_key)
"""

MERGE_LOOKUP_CACHE_SQL = f"""
SELECT drug_key, has_warning, NULL::VARCHAR AS source_file FROM label_cache
UNION ALL
SELECT drug_key, has_warning, file_name
FROM ({IMPORT_CACHE_FILES_SQL}) JOIN cache_files USING (file_name) ANTI JOIN label_cache USING (drug_key)
QUALIFY row_number() OVER (PARTITION BY drug_key ORDER BY saved_at, file_name) = 1
"""

EXPORT_CACHE_FILES_SQL = "SELECT drug_key, has_warning FROM label_cache"
