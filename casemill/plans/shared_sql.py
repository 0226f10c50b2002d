"""Shared SQL fragments for the DuckDB equivalents of the queries."""

from casemill.schemas import DATASET_COLUMNS

DATASET_SELECT_LIST = ", ".join(DATASET_COLUMNS)

# Unicode whitespace and word characters, defined explicitly because RE2's shorthand classes are ASCII-only.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_WORD_CHAR_PATTERN = r"[\pL\pM\p{Nd}\p{Nl}\p{Pc}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_set(expr: str) -> str:
    return f"coalesce({strip(expr)} = '1', false)"


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(expr)}, '[+-]?[0-9]+') THEN TRY_CAST({strip(expr)} AS INT) END"


def parse_decimal(expr: str) -> str:
    is_decimal = rf"regexp_full_match({strip(expr)}, '[+-]?[0-9]+(\.[0-9]+)?')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({strip(expr)} AS DOUBLE) END"


def nan_to_null(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def upper(expr: str) -> str:
    return f"upper(replace({expr}, 'ß', 'SS'))"


def normalized(expr: str) -> str:
    """Build SQL that normalizes a drug name to its key. Control characters mark word starts (3, 1) and ends (2)."""
    prefix = f"regexp_extract({upper(expr)}, '^[^-/()]*')"
    marked = rf"regexp_replace({prefix}, '({_WORD_CHAR_PATTERN}+)', chr(3) || chr(1) || '\1' || chr(2), 'g')"
    dose_pattern = rf"\x01\p{{Nd}}+((\x02{WHITESPACE_PATTERN}+\x03\x01)?(MG|ML|MCG|G|UNIT|UNITS)\x02|\x02{WHITESPACE_PATTERN}*%\x03)"
    without_doses = rf"regexp_replace(regexp_replace({marked}, '{dose_pattern}', '', 'g'), '[\x01-\x03]', '', 'g')"
    return (
        f"trim(regexp_replace({without_doses}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def phrase(expr: str) -> str:
    """Build SQL that uppercases and tokenizes a string, with a space on both sides of each token."""
    return rf"' ' || array_to_string(regexp_extract_all({upper(expr)}, '[\pL\p{{Nd}}]+'), ' ') || ' '"


def parse_json_object(expr: str) -> str:
    """Build SQL that parses a string as JSON, returning null unless it is a single complete object."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def extract_json_strings(expr: str) -> str:
    """Build SQL that extracts a list of strings from a JSON string or array."""
    elements = f"CASE WHEN json_type({expr}) = 'ARRAY' THEN json_extract({expr}, '$[*]') ELSE [{expr}] END"
    return (
        f"[json_extract_string(m, '$') FOR m IN {elements} IF json_type(m) = 'VARCHAR']"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)"
