"""Expressions that derive a label lookup key from the names of a drug entry."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.reports import SUSPECT
from casemill.functions.text import clean_code, has_text, strip
from casemill.functions.values import evaluate_once

# Units that mark a number as a dose.
DOSE_UNITS = ("MG", "ML", "MCG", "G", "UNIT", "UNITS", "%")
# Characters that start the trailing details of a product name.
DETAIL_DELIMITERS = "-/()"
# Harmonized name fields of a drug entry, in priority order. The free-text product name is the fallback.
HARMONIZED_NAME_FIELDS = ("generic_name", "brand_name", "substance_name")
# Delimiter between a report's drug keys in a CSV field.
KEY_SEPARATOR = "|"

_PLAIN_WORDS_PATTERN = r"\A[A-Z]++(?: [A-Z]++)*+\z"
_NAME_PREFIX_PATTERN = rf"\A[^{re.escape(DETAIL_DELIMITERS)}]*"
_DOSE_PATTERN = rf"(?U)\b\d+\s*(?:{'|'.join(DOSE_UNITS)})\b"


def normalize_name(name: Column) -> Column:
    """Build a lookup key by uppercasing the name and removing trailing details, doses and extra whitespace.

    For example, "abc 81 mg (oral)" becomes "ABC". The key is empty if nothing remains.
    """
    prefix = F.regexp_extract(F.upper(name), _NAME_PREFIX_PATTERN, 0)
    cleaned = F.trim(
        F.regexp_replace(F.regexp_replace(prefix, _DOSE_PATTERN, ""), r"(?U)\s+", " ")
    )
    # Fast path: most harmonized names are already normalized, and one regex match is cheaper than three rewrites.
    return F.when(name.rlike(_PLAIN_WORDS_PATTERN), name).otherwise(cleaned)


def _blank_to_null(text: Column) -> Column:
    return F.when(has_text(text), text)


def _extract_name(field: Column) -> Column:
    """Return the first element of an array (even if blank), or a scalar string if it is not blank."""
    names = field.try_cast("array<string>")
    return F.when(names.isNull(), _blank_to_null(field.try_cast("string"))).when(
        F.array_size(names) > 0, F.coalesce(F.get(names, 0), F.lit(""))
    )


def _extract_candidate_names(drug: Column) -> dict[str, Column]:
    harmonized = drug["openfda"]
    names = {
        field: _extract_name(harmonized[field]) for field in HARMONIZED_NAME_FIELDS
    }
    return {**names, "medicinalproduct": _blank_to_null(drug["medicinalproduct"])}


def best_name_field(drug: Column) -> Column:
    """Return the name of the field that supplies the drug's key, or null if no field is usable."""
    return F.coalesce(
        *[
            F.when(name.isNotNull(), field)
            for field, name in _extract_candidate_names(drug).items()
        ]
    )


def best_name(drug: Column) -> Column:
    """Return the first usable name of a drug entry before normalization, or null if it has none.

    The name fields may be arrays of strings, or variants that hold a string or an array.
    """
    return F.coalesce(*_extract_candidate_names(drug).values())


def drug_key(drug: Column) -> Column:
    """Return the normalized ``best_name`` of a drug entry."""
    return evaluate_once(best_name(drug), normalize_name)


def select_candidate_drugs(drugs: Column) -> Column:
    """Return a report's suspect drugs, falling back to all of its drugs if there are none."""
    suspects = F.filter(
        drugs, lambda drug: clean_code(drug["drugcharacterization"]) == SUSPECT
    )
    return evaluate_once(
        suspects,
        lambda matches: F.when(F.array_size(matches) > 0, matches).otherwise(drugs),
    )


def extract_drug_keys(drugs: Column) -> Column:
    """Return the distinct non-empty keys of the candidate drugs in order of appearance; never null."""
    keys = F.transform(
        F.transform(select_candidate_drugs(drugs), best_name), normalize_name
    )
    return F.coalesce(
        F.array_distinct(F.filter(keys, lambda key: key != "")), F.array()
    )


def serialize_keys(keys: Column) -> Column:
    """Join an array of keys into a single CSV field."""
    return F.array_join(keys, KEY_SEPARATOR)


def unpack_keys(packed: Column) -> Column:
    """Split a serialized field into stripped, non-empty keys, keeping duplicates; never null."""
    raw_keys = F.split(F.coalesce(packed, F.lit("")), re.escape(KEY_SEPARATOR))
    return F.array_remove(F.transform(raw_keys, strip), "")
