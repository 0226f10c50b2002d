"""DuckDB SQL for the page queries."""

from casemill.plans.reports_sql import (
    STORED_REPORTS,
    drug_entries_sql,
    features,
    packed_keys_sql,
)
from casemill.plans.shared_sql import parse_integer, parse_json_object

_PAGES = f"""
WITH named AS (
    SELECT file_name, TRY_CAST(regexp_extract(file_name, '^batch_([0-9]+)[.]json$', 1) AS BIGINT) AS page_offset,
           {parse_json_object("body")} AS page, body
    FROM report_pages
)
SELECT *, CASE WHEN page_offset ISNULL THEN 'ignored'
               WHEN page ISNULL OR json_type(page, '$.results') NOT IN ('ARRAY', 'NULL') THEN 'unreadable'
               WHEN json_array_length(page, '$.results') > 0 THEN 'ok' ELSE 'empty' END AS status
FROM named"""

PAGE_INVENTORY_SQL = f"""
SELECT file_name, page_offset, status,
       CASE status WHEN 'ok' THEN json_array_length(page, '$.results') WHEN 'empty' THEN 0 END::INT AS n_reports
FROM ({_PAGES})
"""

_READABLE_PAGES = f"SELECT page_offset, n_reports FROM ({PAGE_INVENTORY_SQL}) WHERE status IN ('ok', 'empty')"

PAGE_REPORTS = f"""
SELECT page_offset + page_position AS report_id, * FROM (
    SELECT page_offset, (generate_subscripts(results, 1) - 1)::INT AS page_position, unnest(results) AS report
    FROM (SELECT page_offset, json_extract(page, '$.results[*]') AS results FROM ({_PAGES}) WHERE status = 'ok')
)"""

UNNEST_PAGE_REPORTS_SQL = f"""
SELECT report_id, page_offset, page_position,
       report ->> 'safetyreportid' AS safetyreportid,
       report ->> 'occurcountry' AS occurcountry,
       report ->> 'seriousnesshospitalization' AS seriousnesshospitalization,
       report ->> '$.primarysource.qualification' AS qualification,
       report ->> '$.patient.patientonsetage' AS patientonsetage,
       report ->> '$.patient.patientsex' AS patientsex
FROM ({PAGE_REPORTS})
"""

BEST_DRUG_KEY_SQL = f"SELECT report_id, drug_position, name_field, drug_key FROM ({drug_entries_sql(PAGE_REPORTS)})"


def _unenriched_dataset_sql(reports_sql: str) -> str:
    return f"SELECT * EXCLUDE (n_keys) FROM ({features(reports_sql)}) JOIN ({packed_keys_sql(reports_sql)}) USING (report_id)"


COLLECT_RAW_DATASET_SQL = _unenriched_dataset_sql(PAGE_REPORTS)

APPEND_REPORTS_SQL = f"""
SELECT 'stored' AS origin, * FROM ({_unenriched_dataset_sql(STORED_REPORTS)})
UNION ALL SELECT 'fetched', * FROM ({COLLECT_RAW_DATASET_SQL})
"""

ARCHIVE_RAW_PAGES_SQL = f"""
SELECT page_offset, strlen(body) AS body_bytes, sha256(body) AS body_sha256 FROM ({_PAGES}) WHERE status <> 'ignored'
"""

RESUME_CURSOR_SQL = f"""
SELECT count(*) AS n_pages, coalesce(sum(n_reports), 0)::BIGINT AS n_reports,
       coalesce(max(page_offset) + 300, 0) AS next_offset
FROM ({_READABLE_PAGES})
"""

PAGE_GAPS_SQL = f"""
WITH inventory AS ({PAGE_INVENTORY_SQL}), expected AS (
    SELECT unnest(generate_series(0, max(page_offset), 300)) AS page_offset FROM inventory
), missing AS (
    SELECT page_offset, status, page_offset - 300 * row_number() OVER (ORDER BY page_offset) AS island
    FROM expected LEFT JOIN inventory USING (page_offset) WHERE status ISNULL OR status = 'unreadable'
)
SELECT min(page_offset) AS first_offset, max(page_offset) AS last_offset, count(*) AS n_pages,
       count(status) AS n_unreadable
FROM missing GROUP BY island
"""

PAGE_ROW_BUDGET_SQL = f"""
SELECT page_offset, n_reports, (sum(n_reports) OVER so_far - n_reports)::BIGINT AS rows_before,
       rows_before < 10000 AND min(n_reports) OVER so_far > 0 AS taken
FROM ({_READABLE_PAGES}) WINDOW so_far AS (ORDER BY page_offset)
"""

CHECKPOINT_SNAPSHOTS_SQL = f"""
SELECT page_offset, (sum(n_reports) OVER (ORDER BY page_offset))::BIGINT AS rows_so_far,
       CASE WHEN rows_so_far % 1000 = 0 THEN 'checkpoint_' || rows_so_far || '.csv' END AS snapshot_name
FROM ({_READABLE_PAGES}) WHERE n_reports > 0
"""


def _case_versions_sql(reports_sql: str, origin: str) -> str:
    return f"""
    SELECT report ->> 'safetyreportid' AS safetyreportid,
           {parse_integer("(report ->> 'safetyreportversion')")} AS safetyreportversion,
           '{origin}' AS origin, report_id, nb_drugs, worst_reaction_outcome, seriousnesshospitalization
    FROM ({reports_sql}) JOIN ({features(reports_sql)}) USING (report_id)"""


UPSERT_CASE_VERSIONS_SQL = f"""
SELECT safetyreportid, safetyreportversion, origin, report_id,
       CASE WHEN origin = 'stored' THEN 'kept'
            WHEN bool_or(origin = 'stored') OVER (PARTITION BY safetyreportid) THEN 'updated'
            ELSE 'inserted' END AS merge_action,
       nb_drugs, worst_reaction_outcome, seriousnesshospitalization
FROM ({_case_versions_sql(STORED_REPORTS, "stored")} UNION ALL {_case_versions_sql(PAGE_REPORTS, "fetched")})
WHERE safetyreportid NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY safetyreportid ORDER BY safetyreportversion DESC NULLS LAST, origin, report_id DESC
) = 1
"""
