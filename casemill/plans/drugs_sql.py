"""DuckDB SQL for the drug and label queries. Matching compares every drug key with every label name."""

from casemill.functions.labels import SEARCH_FIELDS
from casemill.plans.reports_sql import (
    REPORT_FEATURES_SQL,
    REPORT_KEYS_SQL,
    STORED_REPORTS,
    drug_entries_sql,
    reactions,
)
from casemill.plans.shared_sql import (
    parse_json_object,
    extract_json_strings,
    normalized,
    phrase,
    safe_divide,
    strip,
)

_PARSED_LABELS = f"SELECT label_id, {parse_json_object('body')} AS doc FROM drug_labels"


def _label_field_strings(field: str) -> str:
    return extract_json_strings(f"json_extract(doc, '$.{field}')")


LABEL_BOXED_WARNING_SQL = f"""
SELECT label_id, (
    len([t FOR t IN {_label_field_strings("boxed_warning")} || {_label_field_strings("black_box_warning")} IF {strip("t")} <> '']) > 0
    OR len([t FOR t IN {_label_field_strings("openfda.has_black_box_warning")} IF upper(t) = 'YES']) > 0
)::INT AS has_warning
FROM ({_PARSED_LABELS})
"""

_LABEL_NAMES = " UNION ALL ".join(
    f"SELECT label_id, {rank} AS field_rank, '{field}' AS field, unnest({_label_field_strings(field)}) AS name FROM ({_PARSED_LABELS})"
    for rank, field in enumerate(SEARCH_FIELDS)
)


def _label_matches_sql(keys_sql: str) -> str:
    return f"""
    WITH wanted AS MATERIALIZED (
        SELECT drug_key, {phrase("drug_key")} AS needle FROM (SELECT DISTINCT drug_key FROM ({keys_sql}))
    ), offered AS MATERIALIZED (
        SELECT *, {phrase("name")} AS haystack FROM ({_LABEL_NAMES}) JOIN ({LABEL_BOXED_WARNING_SQL}) USING (label_id)
    )
    SELECT drug_key, field_rank, field, label_id, has_warning
    FROM wanted JOIN offered ON contains(haystack, needle) WHERE trim(needle) <> ''"""


def lookup_labels_sql(keys_sql: str) -> str:
    """Build SQL that selects the first matching label for each distinct ``drug_key`` in ``keys_sql``."""
    return f"""
    SELECT drug_key, field AS matched_field, label_id, coalesce(has_warning, 0) AS has_warning
    FROM (SELECT DISTINCT drug_key FROM ({keys_sql})) LEFT JOIN ({_label_matches_sql(keys_sql)}) USING (drug_key)
    QUALIFY row_number() OVER (PARTITION BY drug_key ORDER BY field_rank, label_id) = 1"""


LABEL_LOOKUP_SQL = lookup_labels_sql(REPORT_KEYS_SQL)

DRUG_REPORT_INDEX_SQL = f"""
SELECT drug_key, report_id, row_number() OVER (PARTITION BY drug_key ORDER BY report_id) AS report_rank,
       count(*) OVER (PARTITION BY drug_key) AS n_reports
FROM ({REPORT_KEYS_SQL})
"""

LABEL_CONFLICTS_SQL = f"""
SELECT drug_key, n_labels, n_with_warning, has_warning AS chosen_flag, n_reports
FROM (
    SELECT drug_key, count(DISTINCT label_id) AS n_labels,
           count(DISTINCT label_id) FILTER (has_warning = 1) AS n_with_warning
    FROM ({_label_matches_sql(REPORT_KEYS_SQL)}) GROUP BY drug_key
)
JOIN ({LABEL_LOOKUP_SQL}) USING (drug_key)
JOIN (SELECT drug_key, count(*) AS n_reports FROM ({REPORT_KEYS_SQL}) GROUP BY drug_key) USING (drug_key)
WHERE n_with_warning BETWEEN 1 AND n_labels - 1
"""

LABEL_MATCH_COVERAGE_SQL = f"""
SELECT matched_field, count(DISTINCT drug_key) AS n_keys,
       count(DISTINCT drug_key) FILTER (has_warning = 1) AS n_warning_keys, count(DISTINCT report_id) AS n_reports
FROM (SELECT unnest({[*SEARCH_FIELDS, "none"]}) AS matched_field)
LEFT JOIN (
    SELECT coalesce(matched_field, 'none') AS matched_field, drug_key, has_warning, report_id
    FROM ({LABEL_LOOKUP_SQL}) JOIN ({REPORT_KEYS_SQL}) USING (drug_key)
) USING (matched_field)
GROUP BY matched_field
"""

DOCUMENTED_FEATURES_SQL = f"""
WITH main_drugs AS (
    SELECT report_id, first(drug_key ORDER BY drug_position) AS drug_key
    FROM ({drug_entries_sql(STORED_REPORTS)}) WHERE is_candidate GROUP BY report_id
), reaction_facts AS (
    SELECT report_id, count(DISTINCT term) AS n_terms,
           coalesce(max(outcome) FILTER (outcome BETWEEN 1 AND 5), max(outcome) FILTER (outcome = 6)) AS gravest
    FROM ({reactions(STORED_REPORTS)}) GROUP BY report_id
)
SELECT report_id,
       CASE coalesce({strip("patient.patientonsetageunit")}, '801')
           WHEN '800' THEN patient_age * 10 WHEN '801' THEN patient_age WHEN '802' THEN patient_age / 12
           WHEN '803' THEN patient_age * 7 / 365.25 WHEN '804' THEN patient_age / 365.25
           WHEN '805' THEN patient_age / 8766 END AS age_years,
       coalesce(n_terms, 0)::INT AS nb_distinct_reactions, gravest AS gravest_outcome,
       coalesce(has_warning, 0) AS main_drug_warning
FROM safety_reports JOIN ({REPORT_FEATURES_SQL}) USING (report_id)
LEFT JOIN reaction_facts USING (report_id) LEFT JOIN main_drugs USING (report_id)
LEFT JOIN ({LABEL_LOOKUP_SQL}) USING (drug_key)
"""

_KEY_OUTCOMES = f"""
SELECT report_id, drug_key, seriousnesshospitalization AS stay
FROM ({REPORT_KEYS_SQL}) JOIN ({REPORT_FEATURES_SQL}) USING (report_id)"""

DRUG_HOSPITALIZATION_ODDS_SQL = f"""
WITH everyone AS (
    SELECT sum(seriousnesshospitalization) AS stays, sum(1 - seriousnesshospitalization) AS no_stays
    FROM ({REPORT_FEATURES_SQL})
), cells AS (
    SELECT drug_key, sum(stay) AS a, sum(1 - stay) AS b,
           (SELECT stays FROM everyone) - sum(stay) AS c, (SELECT no_stays FROM everyone) - sum(1 - stay) AS d
    FROM ({_KEY_OUTCOMES}) GROUP BY drug_key
)
SELECT drug_key, has_warning, (a + b)::BIGINT AS n_reports, a::BIGINT AS n_hospitalized,
       {safe_divide("a", "a + b")} AS rate, {safe_divide("a * d", "b * c")} AS odds_ratio
FROM cells JOIN ({LABEL_LOOKUP_SQL}) USING (drug_key)
"""

DRUG_PAIR_HOSPITALIZATION_SQL = f"""
WITH outcomes AS MATERIALIZED (SELECT *, avg(stay) OVER (PARTITION BY drug_key) AS rate FROM ({_KEY_OUTCOMES}))
SELECT a.drug_key AS key_a, b.drug_key AS key_b, count(*) AS n_reports, sum(a.stay)::BIGINT AS n_hospitalized,
       avg(a.stay) AS pair_rate, min(a.rate) AS rate_a, min(b.rate) AS rate_b
FROM outcomes a JOIN outcomes b ON a.report_id = b.report_id AND a.drug_key < b.drug_key
GROUP BY key_a, key_b HAVING count(*) >= 2
"""

DRUG_NAME_FAMILIES_SQL = f"""
WITH RECURSIVE label_keys AS MATERIALIZED (
    SELECT DISTINCT label_id, {normalized("name")} AS drug_key FROM ({_LABEL_NAMES}) WHERE drug_key <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.drug_key AS here, b.drug_key AS there FROM label_keys a JOIN label_keys b USING (label_id)
), reached(origin, drug_key) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT origin, there FROM reached JOIN links ON here = drug_key WHERE there > origin
), members AS (
    SELECT drug_key, min(origin) AS family_key FROM reached GROUP BY drug_key
), warnings AS (
    SELECT drug_key, max(has_warning) AS warned
    FROM label_keys JOIN ({LABEL_BOXED_WARNING_SQL}) USING (label_id) GROUP BY drug_key
)
SELECT drug_key, family_key, count(*) OVER same_family AS family_size,
       max(warned) OVER same_family AS family_has_warning
FROM members JOIN warnings USING (drug_key) WINDOW same_family AS (PARTITION BY family_key)
"""

DRUG_REACTION_SIGNALS_SQL = f"""
WITH keys AS (
    SELECT report_id, drug_key, count(*) OVER (PARTITION BY drug_key) AS with_key FROM ({REPORT_KEYS_SQL})
), terms AS (
    SELECT *, count(*) OVER (PARTITION BY reaction) AS with_reaction
    FROM (
        SELECT DISTINCT report_id, unnest([r.reactionmeddrapt FOR r IN patient.reaction]) AS reaction
        FROM safety_reports
    ) WHERE reaction NOTNULL
), pairs AS (
    SELECT drug_key, reaction, count(*) AS n_reports, sum(seriousnesshospitalization)::BIGINT AS n_hospitalized,
           max(with_key * with_reaction) / (SELECT count(*) FROM safety_reports) AS expected_reports
    FROM keys JOIN terms USING (report_id) JOIN ({REPORT_FEATURES_SQL}) USING (report_id) GROUP BY drug_key, reaction
)
SELECT *, (n_reports + 0.5) / (expected_reports + 0.5) AS signal_ratio FROM pairs
"""
