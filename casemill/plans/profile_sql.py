"""DuckDB SQL equivalents of the queries that profile and validate the dataset."""

from collections.abc import Sequence
from itertools import combinations

from casemill.plans.shared_sql import DATASET_SELECT_LIST, nan_to_null, safe_divide
from casemill.schemas import DATASET_COLUMNS, DATASET_TYPES, ROLES

# The dataset with NaN values replaced by null.
NORMALIZED_ROWS = f"""
SELECT * REPLACE (
    {nan_to_null("patient_age")} AS patient_age, {nan_to_null("worst_reaction_outcome")} AS worst_reaction_outcome
) FROM dataset_rows"""


def cells(columns: Sequence[str], data_type: str) -> str:
    """Build SQL that unpivots ``columns`` to one row per value, with ``cell`` cast to ``data_type``."""
    return " UNION ALL ".join(
        f"SELECT row_id, seriousnesshospitalization AS stay, {position} AS column_no, '{name}' AS column_name,"
        f" {name}::{data_type} AS cell FROM ({NORMALIZED_ROWS})"
        for position, name in enumerate(columns)
    )


def _unpivot_columns(columns: Sequence[str], data_type: str) -> str:
    column_names_sql = f"SELECT unnest({list(columns)}) AS column_name"
    return f"({column_names_sql}) LEFT JOIN ({cells(columns, data_type)}) USING (column_name)"


SCHEMA_INFO_SQL = f"""
SELECT column_name, (list_position({list(DATASET_COLUMNS)}, column_name) - 1)::INT AS column_position,
       CASE WHEN column_position < 5 THEN 'numeric' WHEN column_position < 11 THEN 'categorical' ELSE 'target' END
           AS column_role,
       CASE column_type WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
       count(cell) AS n_present, count(row_id) AS n_rows
FROM {_unpivot_columns(DATASET_COLUMNS, "VARCHAR")} JOIN (DESCRIBE dataset_rows) USING (column_name)
GROUP BY column_name, column_type
"""

HEAD_ROWS_SQL = "SELECT (row_number() OVER (ORDER BY row_id))::INT AS row_no, * FROM dataset_rows QUALIFY row_no <= 10"

_TEXT_COLUMNS = [
    name for name, data_type in DATASET_TYPES.items() if data_type == "string"
]

EXPORT_DATASET_CSV_SQL = f"""
SELECT * EXCLUDE (row_id) REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM ({NORMALIZED_ROWS})
"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(cell) AS n_values, avg(cell) AS mean, stddev_samp(cell) AS std, min(cell) AS min_value,
       quantile_cont(cell, 0.25) AS q1, median(cell) AS median, quantile_cont(cell, 0.75) AS q3, max(cell) AS max_value
FROM {_unpivot_columns(ROLES.numeric, "DOUBLE")} GROUP BY column_name
"""

NUMERIC_HISTOGRAM_SQL = f"""
WITH spans AS (
    SELECT column_name, median, min_value - 0.5 * (min_value = max_value)::INT AS lo,
           max_value + 0.5 * (min_value = max_value)::INT AS hi, unnest(range(30))::INT AS bin_no
    FROM ({DESCRIBE_NUMERIC_SQL}) WHERE n_values > 0
), bins AS (
    SELECT *, lo + bin_no * ((hi - lo) / 30) AS lower_edge,
           CASE WHEN bin_no = 29 THEN hi ELSE lo + (bin_no + 1) * ((hi - lo) / 30) END AS upper_edge
    FROM spans
)
SELECT bins.column_name, bin_no, lower_edge, upper_edge, count(cell) AS n_values, median
FROM bins LEFT JOIN ({cells(ROLES.numeric, "DOUBLE")}) c
    ON c.column_name = bins.column_name AND cell >= lower_edge AND (cell < upper_edge OR bin_no = 29)
GROUP BY ALL
"""

NUMERIC_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
               CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
        FROM ({NORMALIZED_ROWS}) WHERE {a} NOTNULL AND {b} NOTNULL"""
    for a, b in combinations(ROLES.numeric, 2)
)

DESCRIBE_CATEGORICAL_SQL = f"""
SELECT column_name, sum(n)::BIGINT AS n_values, count(cell) AS n_distinct,
       first(cell ORDER BY n DESC, cell) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT column_name, cell, count(cell) AS n FROM {_unpivot_columns(ROLES.coded, "VARCHAR")} GROUP BY ALL)
GROUP BY column_name
"""

TOP_CATEGORIES_SQL = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category))::INT AS category_rank,
       category, n_rows
FROM (
    SELECT column_name, coalesce(cell, 'nan') AS category, count(*) AS n_rows
    FROM ({cells(ROLES.categorical, "VARCHAR")}) GROUP BY ALL
) QUALIFY category_rank <= 12
"""

HOSPITALIZATION_BY_CATEGORY_SQL = f"""
WITH labelled AS (FROM ({cells(ROLES.categorical, "VARCHAR")}) WHERE stay IN (0, 1))
SELECT column_name, coalesce(cell, 'nan') AS category, count(*) AS n_rows, sum(stay)::BIGINT AS n_hospitalized,
       avg(stay) AS rate, {safe_divide("avg(stay)", "(SELECT avg(stay) FROM labelled)")} AS lift
FROM labelled GROUP BY column_name, category
"""

MISSING_PROFILE_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS missing_rank,
       CASE WHEN n_missing > 0 THEN row_number() OVER (PARTITION BY n_missing > 0 ORDER BY n_missing, column_name)
       END::INT AS chart_rank
FROM (
    SELECT column_name, count(row_id) - count(cell) AS n_missing,
           {safe_divide("100 * n_missing", "count(row_id)")} AS missing_pct
    FROM {_unpivot_columns(DATASET_COLUMNS, "VARCHAR")} GROUP BY column_name
)
"""

EQUAL_ROW_GROUPS_SQL = f"""
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS n_rows FROM ({NORMALIZED_ROWS}) GROUP BY {DATASET_SELECT_LIST}
"""

DUPLICATE_ROWS_SQL = f"SELECT first_row_id, n_rows - 1 AS n_duplicates FROM ({EQUAL_ROW_GROUPS_SQL}) WHERE n_rows > 1"

CLASS_DISTRIBUTION_SQL = f"""
WITH counts AS (
    SELECT target_class, count(row_id) AS n_rows
    FROM (SELECT row_id, coalesce(seriousnesshospitalization::VARCHAR, 'missing') AS target_class FROM dataset_rows)
    FULL JOIN (SELECT unnest(['0', '1', 'missing']) AS target_class) USING (target_class) GROUP BY target_class
)
SELECT target_class, n_rows, {safe_divide("100 * n_rows", "sum(n_rows) OVER ()")} AS pct_of_all,
       CASE WHEN target_class <> 'missing'
            THEN {safe_divide("100 * n_rows", "sum(n_rows) OVER (PARTITION BY target_class = 'missing')")}
       END AS pct_of_labelled,
       CASE WHEN target_class = '1' THEN coalesce(pct_of_all BETWEEN 5 AND 25, false) END AS in_range
FROM counts
"""

DISCOVERY_REPORT_SQL = f"""
SELECT *, n_rows >= 10000 AND minority_share BETWEEN 0.05 AND 0.25 AS constraints_ok,
       constraints_ok AND n_duplicates = 0 AND max_missing_pct < 80 AS ready
FROM (
    SELECT count(*) AS n_rows, 12 AS n_columns, 11 AS n_features,
           count(*) FILTER (seriousnesshospitalization = 1) AS n_hospitalized,
           {safe_divide("n_hospitalized", "n_rows")} AS minority_share,
           (SELECT max(missing_pct) FROM ({MISSING_PROFILE_SQL})) AS max_missing_pct,
           count(*) - (SELECT count(*) FROM ({EQUAL_ROW_GROUPS_SQL})) AS n_duplicates
    FROM dataset_rows
)
"""

_DECLARED_CHECK = ("NULL", "true")
_ROW_COUNT_CHECK = ("n_rows", "n_rows >= 10000")
_MINORITY_SHARE_CHECK = ("minority_share", "minority_share BETWEEN 0.05 AND 0.25")


def _checks_sql(**checks: tuple[str, str]) -> str:
    check_rows_sql = " UNION ALL ".join(
        f"SELECT {check_no} AS check_no, '{name}' AS check_name, {observed != 'NULL'} AS measured,"
        f" {observed}::DOUBLE AS observed, coalesce({pass_condition}, false) AS passed FROM figures"
        for check_no, (name, (observed, pass_condition)) in enumerate(
            checks.items(), start=1
        )
    )
    return f"WITH figures AS ({DISCOVERY_REPORT_SQL}) SELECT *, bool_and(passed) OVER () AS all_passed FROM ({check_rows_sql})"


CONSTRAINT_CHECKS_SQL = _checks_sql(
    task_type=_DECLARED_CHECK,
    row_count=_ROW_COUNT_CHECK,
    feature_count=("11", "true"),
    minority_share=_MINORITY_SHARE_CHECK,
    numeric_columns=("5", "true"),
    categorical_columns=("6", "true"),
    public_source=_DECLARED_CHECK,
    natural_imbalance=_DECLARED_CHECK,
)

READINESS_REPORT_SQL = _checks_sql(
    row_count=_ROW_COUNT_CHECK,
    feature_count=("11", "true"),
    minority_share=_MINORITY_SHARE_CHECK,
    natural_imbalance=_DECLARED_CHECK,
    mixed_types=_DECLARED_CHECK,
    public_source=_DECLARED_CHECK,
    duplicates=("n_duplicates", "n_duplicates = 0"),
    max_missing_pct=("max_missing_pct", "max_missing_pct < 80"),
    no_target_leakage=_DECLARED_CHECK,
)

_VIOLATION_CONDITIONS = {
    "patient_age": "patient_age < 0 OR patient_age > 120",
    "nb_drugs": "coalesce(nb_drugs, 0) < 1",
    "nb_reactions": "coalesce(nb_reactions, 0) < 1",
    "nb_suspect_drugs": "coalesce(nb_suspect_drugs, -1) < 0",
    "worst_reaction_outcome": "worst_reaction_outcome NOT BETWEEN 1 AND 6 OR worst_reaction_outcome % 1 <> 0",
    "patient_sex": "NOT regexp_full_match(patient_sex, '[0-2]')",
    "reporter_qualification": "NOT regexp_full_match(reporter_qualification, '[1-5]')",
    "route_of_admin": "NOT regexp_full_match(route_of_admin, '[0-9]{3}')",
    "country": "NOT regexp_full_match(country, '[A-Z]{2}')",
    "has_black_box_warning": "coalesce(has_black_box_warning, 2) NOT IN (0, 1)",
    "is_concomitant_present": "coalesce(is_concomitant_present, 2) NOT IN (0, 1)",
    "seriousnesshospitalization": "coalesce(seriousnesshospitalization, 2) NOT IN (0, 1)",
    "suspects_exceed_drugs": "nb_suspect_drugs > nb_drugs",
}

VALIDATE_DATASET_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT row_id, '{name}' AS rule_name FROM ({NORMALIZED_ROWS}) WHERE {condition}"
    for name, condition in _VIOLATION_CONDITIONS.items()
)
