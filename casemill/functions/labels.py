"""Column expressions for drug label documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.documents import (
    get_variant_field,
    parse_json_strict,
    extract_strings,
)
from casemill.functions.text import has_text

# Fields searched for a drug key, in priority order.
SEARCH_FIELDS = (
    "openfda.generic_name",
    "openfda.brand_name",
    "generic_name",
    "brand_name",
)
# Fields that hold boxed warning text, and the flag field that only indicates whether one exists.
WARNING_TEXT_FIELDS = ("boxed_warning", "black_box_warning")
WARNING_FLAG_FIELD = "openfda.has_black_box_warning"

_LABEL_SCHEMA = """struct<
    openfda: variant, generic_name: variant, brand_name: variant,
    boxed_warning: variant, black_box_warning: variant>"""


def parse_label(body: Column) -> Column:
    """Parse a label's name and warning fields, or return null unless the body is one complete JSON object."""
    return parse_json_strict(body, _LABEL_SCHEMA)


def extract_label_strings(label: Column, field: str) -> Column:
    """The strings, bare or listed, in a field of a parsed label such as "openfda.brand_name"."""
    root_field, _, nested_field = field.partition(".")
    return extract_strings(
        get_variant_field(label[root_field], nested_field)
        if nested_field
        else label[root_field]
    )


def boxed_warning_flag(label: Column) -> Column:
    """Return 1 if a parsed label has boxed warning text or its warning flag is "YES", else 0.

    Only the dedicated fields are checked: ordinary warnings often mention a black box without being one.
    """
    warning_texts = F.concat(
        *[extract_label_strings(label, field) for field in WARNING_TEXT_FIELDS]
    )
    is_flagged = F.exists(
        extract_label_strings(label, WARNING_FLAG_FIELD),
        lambda flag: F.upper(flag) == "YES",
    )
    return (F.exists(warning_texts, has_text) | is_flagged).cast("int")
