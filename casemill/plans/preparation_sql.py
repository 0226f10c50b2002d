"""DuckDB SQL equivalents of the queries that prepare the dataset for modelling."""

from casemill.plans.profile_sql import NORMALIZED_ROWS
from casemill.schemas import ROLES


def _column_mode(column: str) -> str:
    return f"(SELECT {column} FROM given WHERE {column} NOTNULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"


IMPUTE_MISSING_VALUES_SQL = f"""
WITH given AS ({NORMALIZED_ROWS})
SELECT row_id, coalesce(g.patient_age, (SELECT median(patient_age) FROM given)) AS patient_age,
       coalesce(g.worst_reaction_outcome, {_column_mode("worst_reaction_outcome")}) AS worst_reaction_outcome,
       coalesce(g.route_of_admin, {_column_mode("route_of_admin")}) AS route_of_admin,
       g.patient_age ISNULL AS age_missing, g.worst_reaction_outcome ISNULL AS outcome_missing,
       g.route_of_admin ISNULL AS route_missing
FROM given g
"""


def _capped(column: str) -> str:
    q1, q3 = (
        f"quantile_cont({column}::DOUBLE, {quantile}) OVER ()"
        for quantile in (0.25, 0.75)
    )
    margin = f"1.5 * ({q3} - {q1})"
    return f"CASE WHEN {column} NOTNULL THEN least(greatest({column}, {q1} - {margin}), {q3} + {margin}) END AS {column}_capped"


CAP_OUTLIERS_SQL = f"""
SELECT row_id, {_capped("nb_drugs")}, {_capped("nb_reactions")},
       coalesce(nb_drugs_capped <> nb_drugs OR nb_reactions_capped <> nb_reactions, false) AS is_outlier
FROM dataset_rows
"""


def _code(column: str) -> str:
    return f"CASE WHEN {column} ISNULL THEN -1 ELSE dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END::INT"


CATEGORY_CODES_SQL = f"""
SELECT row_id, {", ".join(f"{_code(name)} AS {name}_code" for name in ROLES.coded)} FROM dataset_rows
"""

_ACTIVE_INDICATORS = " UNION ALL ".join(
    f"SELECT row_id, {position} AS column_no, {_code(name)} AS code, '{name}=' || {name} AS feature_name"
    f" FROM dataset_rows WHERE {name} NOTNULL"
    for position, name in enumerate(ROLES.categorical)
)

ONE_HOT_ENCODE_SQL = f"""
SELECT row_id, (dense_rank() OVER (ORDER BY column_no, code) - 1)::INT AS feature_index, feature_name
FROM ({_ACTIVE_INDICATORS})
"""
