"""DuckDB SQL equivalents of the report queries, using unnests and joins where Spark uses array functions."""

from casemill.plans.shared_sql import (
    parse_decimal,
    parse_integer,
    is_set,
    normalized,
    strip,
)
from casemill.schemas import LEAKAGE_FIELDS

# Stored reports and page reports are both represented as (report_id, report) rows, where report is JSON.
STORED_REPORTS = "SELECT report_id, to_json(r) AS report FROM safety_reports r"


def _extract_drug_name(json_path: str) -> str:
    return f"""CASE json_type(drug, '{json_path}')
        WHEN 'ARRAY' THEN CASE WHEN json_array_length(drug, '{json_path}') > 0 THEN coalesce(drug ->> '{json_path}[0]', '') END
        ELSE CASE WHEN {strip(f"(drug ->> '{json_path}')")} <> '' THEN drug ->> '{json_path}' END END"""


def drug_entries_sql(reports_sql: str) -> str:
    """Build SQL that returns one row per drug entry, with its role, route, drug key and candidate flag."""
    return f"""
    WITH lists AS (
        SELECT report_id, json_extract(report, '$.patient.drug[*]') AS drugs FROM ({reports_sql})
    ), entries AS (
        SELECT report_id, unnest(drugs) AS drug, (generate_subscripts(drugs, 1) - 1)::INT AS drug_position FROM lists
    ), offers AS MATERIALIZED (
        SELECT report_id, drug_position,
               coalesce({strip("(drug ->> 'drugcharacterization')")}, '') AS drug_role,
               drug ->> 'drugadministrationroute' AS route,
               {_extract_drug_name("$.openfda.generic_name")} AS generic,
               {_extract_drug_name("$.openfda.brand_name")} AS brand,
               {_extract_drug_name("$.openfda.substance_name")} AS substance,
               {_extract_drug_name("$.medicinalproduct")} AS product
        FROM entries
    )
    SELECT report_id, drug_position, drug_role, route,
           drug_role = '1' OR NOT bool_or(drug_role = '1') OVER (PARTITION BY report_id) AS is_candidate,
           CASE WHEN generic NOTNULL THEN 'generic_name' WHEN brand NOTNULL THEN 'brand_name'
                WHEN substance NOTNULL THEN 'substance_name' WHEN product NOTNULL THEN 'medicinalproduct'
           END AS name_field,
           {normalized("coalesce(generic, brand, substance, product)")} AS drug_key
    FROM offers"""


def reactions(reports_sql: str) -> str:
    return f"""
    SELECT report_id, reaction ->> 'reactionmeddrapt' AS term, {parse_integer("(reaction ->> 'reactionoutcome')")} AS outcome
    FROM (SELECT report_id, unnest(json_extract(report, '$.patient.reaction[*]')) AS reaction FROM ({reports_sql}))"""


def features(reports_sql: str) -> str:
    return f"""
    WITH drug_facts AS (
        SELECT report_id, count(*) AS n_drugs, count(*) FILTER (drug_role = '1') AS n_suspects,
               bool_or(drug_role = '2') AS concomitant,
               first(route ORDER BY drug_position) FILTER (is_candidate) AS route
        FROM ({drug_entries_sql(reports_sql)}) GROUP BY report_id
    ), reaction_facts AS (
        SELECT report_id, count(*) AS n_reactions, max(outcome) AS worst FROM ({reactions(reports_sql)}) GROUP BY report_id
    )
    SELECT report_id,
           {parse_decimal("(report ->> '$.patient.patientonsetage')")} AS patient_age,
           coalesce(n_drugs, 0)::INT AS nb_drugs,
           coalesce(n_reactions, 0)::INT AS nb_reactions,
           worst AS worst_reaction_outcome,
           coalesce(n_suspects, 0)::INT AS nb_suspect_drugs,
           report ->> '$.patient.patientsex' AS patient_sex,
           report ->> '$.primarysource.qualification' AS reporter_qualification,
           route AS route_of_admin,
           report ->> 'occurcountry' AS country,
           0 AS has_black_box_warning,
           coalesce(concomitant, false)::INT AS is_concomitant_present,
           {is_set("(report ->> 'seriousnesshospitalization')")}::INT AS seriousnesshospitalization
    FROM ({reports_sql}) LEFT JOIN drug_facts USING (report_id) LEFT JOIN reaction_facts USING (report_id)"""


def report_keys_sql(reports_sql: str) -> str:
    """Build SQL that returns one row per report and distinct drug key."""
    return f"""
    SELECT report_id, drug_key, min(drug_position) AS first_position
    FROM ({drug_entries_sql(reports_sql)}) WHERE is_candidate AND drug_key <> '' GROUP BY report_id, drug_key"""


def packed_keys_sql(reports_sql: str) -> str:
    return f"""
    SELECT report_id, count(drug_key)::INT AS n_keys,
           coalesce(string_agg(drug_key, '|' ORDER BY first_position), '') AS drug_keys
    FROM ({reports_sql}) LEFT JOIN ({report_keys_sql(reports_sql)}) USING (report_id) GROUP BY report_id"""


REPORT_FEATURES_SQL = features(STORED_REPORTS)

REPORT_KEYS_SQL = report_keys_sql(STORED_REPORTS)

REPORT_DRUG_KEYS_SQL = f"""
SELECT report_id, coalesce(n, 0)::INT AS n_candidates, n_keys, drug_keys
FROM ({packed_keys_sql(STORED_REPORTS)})
LEFT JOIN (
    SELECT report_id, count(*) AS n FROM ({drug_entries_sql(STORED_REPORTS)}) WHERE is_candidate GROUP BY report_id
) USING (report_id)
"""

NORMALIZE_DRUG_NAMES_SQL = f"""
SELECT medicinalproduct, {normalized("medicinalproduct")} AS drug_key, count(*) AS n_entries
FROM (SELECT unnest(patient.drug).medicinalproduct AS medicinalproduct FROM safety_reports)
WHERE medicinalproduct NOTNULL GROUP BY medicinalproduct
"""

_LEAKAGE_FIELD_FLAGS = " UNION ALL ".join(
    f"SELECT '{field}' AS field_name, {is_set(field)} AS yes, {is_set('seriousnesshospitalization')} AS stay"
    " FROM safety_reports"
    for field in LEAKAGE_FIELDS
)

LEAKAGE_AUDIT_SQL = f"""
SELECT field_name, count(*) FILTER (yes) AS n_set, count(*) FILTER (NOT yes) AS n_unset,
       avg(stay::INT) FILTER (yes) AS rate_if_set, avg(stay::INT) FILTER (NOT yes) AS rate_if_unset,
       avg(yes::INT) FILTER (stay) AS share_of_hospitalized
FROM (SELECT unnest({list(LEAKAGE_FIELDS)}) AS field_name) LEFT JOIN ({_LEAKAGE_FIELD_FLAGS}) USING (field_name)
GROUP BY field_name
"""

COMPLETENESS_BY_SENDER_SQL = f"""
SELECT sender, count(*) AS n_reports, count(DISTINCT safetyreportid) AS n_cases,
       100 * avg((patient_age ISNULL)::INT) AS age_missing_pct,
       100 * avg((worst_reaction_outcome ISNULL)::INT) AS outcome_missing_pct,
       100 * avg((route_of_admin ISNULL)::INT) AS route_missing_pct,
       median(patient_age) AS median_age
FROM safety_reports JOIN ({REPORT_FEATURES_SQL}) USING (report_id) GROUP BY sender
"""

REDELIVERED_REPORTS_SQL = """
SELECT safetyreportid, first_report_id, last_report_id, n_deliveries FROM (
    SELECT * EXCLUDE (report_id), min(report_id) AS first_report_id, max(report_id) AS last_report_id,
           count(*) AS n_deliveries
    FROM safety_reports GROUP BY ALL
) WHERE n_deliveries > 1
"""
