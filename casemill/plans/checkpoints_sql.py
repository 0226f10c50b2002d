"""DuckDB SQL for the queries over the unenriched checkpoint CSV."""

from casemill.plans.shared_sql import parse_decimal, parse_integer, strip
from casemill.sources.checkpoint_csv import FIELD_TYPES

_CSV_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(FIELD_TYPES)) + "$"


def _unquoted_field(name: str) -> str:
    return f"""nullif(CASE WHEN f.{name} LIKE '"%' THEN replace(f.{name}[2:-2], '""', '"') ELSE f.{name} END, '')"""


def _typed_field(name: str) -> str:
    text = f"t.{name}"
    integer_text = f"regexp_replace({strip(text)}, '^([+-]?[0-9]+)[.]0$', '\\1')"
    return {
        "double": parse_decimal(text),
        "int": parse_integer(integer_text),
        "string": text,
    }[FIELD_TYPES[name]]


READ_CHECKPOINT_CSV_SQL = f"""
WITH matched AS (
    SELECT line_id, regexp_extract(line, '{_CSV_LINE_PATTERN}', {list(FIELD_TYPES)}) AS f
    FROM checkpoint_lines WHERE regexp_matches(line, '{_CSV_LINE_PATTERN}')
), t AS MATERIALIZED (
    SELECT line_id, {", ".join(f"{_unquoted_field(name)} AS {name}" for name in FIELD_TYPES)} FROM matched
)
SELECT line_id, {", ".join(f"{_typed_field(name)} AS {name}" for name in FIELD_TYPES)}
FROM t WHERE {" AND ".join(f"(t.{name} ISNULL OR {_typed_field(name)} NOTNULL)" for name in FIELD_TYPES)}
"""


def unpack_keys_sql(rows_sql: str, id_column: str) -> str:
    return f"""
    SELECT {id_column}, (row_number() OVER (PARTITION BY {id_column} ORDER BY place) - 1)::INT AS key_position,
           {strip("piece")} AS drug_key
    FROM (
        SELECT {id_column}, unnest(string_split(drug_keys, '|')) AS piece,
               generate_subscripts(string_split(drug_keys, '|'), 1) AS place
        FROM ({rows_sql})
    ) WHERE {strip("piece")} <> ''"""


UNPACK_DRUG_KEYS_SQL = unpack_keys_sql(READ_CHECKPOINT_CSV_SQL, "line_id")

FLAG_REPORTS_FROM_CACHE_SQL = f"""
SELECT line_id, coalesce(n, 0)::INT AS n_warning_keys,
       CASE WHEN n > 0 THEN 1 ELSE has_black_box_warning END AS has_black_box_warning
FROM ({READ_CHECKPOINT_CSV_SQL})
LEFT JOIN (
    SELECT line_id, count(DISTINCT drug_key) AS n
    FROM ({UNPACK_DRUG_KEYS_SQL}) JOIN label_cache USING (drug_key) WHERE has_warning = 1 GROUP BY line_id
) USING (line_id)
"""
