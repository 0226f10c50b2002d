"""Strict JSON parsing and accessors for fields that can be either a string or an array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.values import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_json_strict(body: Column, data_type: str) -> Column:
    """Parse the body as ``data_type``, or return null unless it is exactly one complete JSON value of that type.

    Plain ``from_json`` returns partial results for truncated input and ignores content after the
    first value. To detect both cases, the body is wrapped in an envelope whose last field is only
    parsed if the body terminates correctly.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"content":['), body, F.lit('],"envelope_closed":true}')),
        f"content array<{data_type}>, envelope_closed boolean, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        content = parsed["content"]
        is_valid = (
            parsed["damaged"].isNull()
            & parsed["envelope_closed"]
            & (F.array_size(content) == 1)
        )
        return F.when(is_valid, F.get(content, 0))

    return evaluate_once(envelope, unwrap)


def get_variant_field(document: Column, name: str) -> Column:
    """Return a field of a variant object, or null if it is missing or the variant is not an object."""
    return F.try_variant_get(document, f"$.{name}", "variant")


def extract_strings(field: Column) -> Column:
    """Return the strings in a variant holding a single string or an array. Non-string values are dropped."""
    values = F.coalesce(field.try_cast("array<variant>"), F.array(field))
    strings = F.filter(values, lambda value: F.schema_of_variant(value) == "STRING")
    return strings.cast("array<string>")
