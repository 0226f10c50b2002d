"""What may be personal data: the patterns that propose spans, and the features by which those are judged.

Quantifiers are possessive and matches begin only where a run begins, so no text makes a pattern quadratic.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.llm.spans import concat_non_null, find_matches

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "bank_account",
    "birth_date",
    "address",
)

# Matches that pass ``_is_well_formed`` are always treated as PII.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT_PATTERN = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT|@) )"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) |\.)"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"

# Tuned for recall. These overlap each other and the strict patterns; the model filters out false positives.
LOOSE_PATTERNS = {
    "email": rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[A-Za-z0-9-]{{1,63}}+(?:{_DOT_PATTERN}[A-Za-z0-9-]{{2,63}}+){{1,4}}",
    "ip": r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}(?![\w:])",
    "card": r"\d(?<!\w\d)\d{3}[ .-]?(?:\d{4}[ .-]?\d{4}[ .-]?\d{4}|\d{6}[ .-]?\d{5})(?!\w)",
    "phone": r"[+(\d](?<![\w+].)\d{0,4}\)?(?:[ ./-]?\(?\d{1,4}\)?)(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    "national_id": r"\d(?<![\w-]\d)\d{2}[ -]?\d{2}[ -]?\d{4}(?![\w-])",
    "bank_account": r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    "birth_date": r"\d(?<![\w./-]\d)\d{0,3}[./-]\d{1,2}[./-]\d{2,4}(?!\w|\.\d)",
    "address": rf"\d(?<!\w\d)\d{{0,4}} (?:[A-Z][a-z]{{1,20}} ){{1,3}}(?:{_STREET_SUFFIXES})\b",
}

# Keywords that typically precede each PII kind, and keywords that typically precede a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|host|client|address|from",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|m[oó]vil|cell|fax|reach",
    "national_id": r"\bssn|social security|tax id|taxpayer",
    "bank_account": "iban|account|konto|compte|cuenta|transfer",
    "birth_date": r"born|birth|\bdob|geboren|naissance|nacimiento",
    "address": "live|address|resid|ship|deliver",
}
NON_PII_KEYWORDS = r"order|invoice|version|release|isbn|serial|\bsku|\bpart\b|ticket|tracking|total|page|build|\bref|updated|published"


@cache
def candidates(text_column: str) -> Column:
    """Return a text's candidate spans as ``(kind, start, end, certain, features)``, where ``kind`` indexes ``PII_KINDS``."""
    text = F.col(text_column)

    def find_spans(kind: str, strict: bool) -> Column:
        matches = find_matches(
            text, (STRICT_PATTERNS if strict else LOOSE_PATTERNS)[kind]
        )
        if strict:
            matches = F.filter(
                matches, lambda match: _is_well_formed(kind, match["value"])
            )
        labels = F.lit(PII_KINDS.index(kind)).alias("kind"), F.lit(strict).alias(
            "certain"
        )
        return F.transform(
            matches, lambda match: F.struct(match.alias("match"), *labels)
        )

    def add_features(span: Column) -> Column:
        match = span["match"]
        features = F.when(
            ~span["certain"],
            _features(span["kind"], match["value"], match["before"], match["after"]),
        )
        fields = {
            "kind": span["kind"],
            "start": match["start"],
            "end": match["end"],
            "certain": span["certain"],
        }
        return F.struct(
            *[value.alias(name) for name, value in fields.items()],
            features.alias("features"),
        )

    numeric_spans = [
        find_spans(kind, True) for kind in STRICT_PATTERNS if kind != "email"
    ]
    numeric_spans += [
        find_spans(kind, False) for kind in LOOSE_PATTERNS if kind != "email"
    ]
    spans = concat_non_null(
        F.when(text.contains("@"), find_spans("email", True)),
        F.when(
            text.rlike(rf"[ \[({{](?:at|AT|@)[ \])}}] ?[A-Za-z0-9-]++{_DOT_PATTERN}\w"),
            find_spans("email", False),
        ),
        F.when(text.rlike("[0-9]"), concat_non_null(*numeric_spans)),
    )
    return F.transform(spans, add_features)


def passes_luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_well_formed(kind: str, value: Column) -> Column:
    match kind:
        case "ip":
            return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")
        case "card":
            return F.length(extract_digits(value)).between(14, 19) & passes_luhn(
                extract_digits(value)
            )
        case "phone":
            return F.length(extract_digits(value)).between(10, 15)
    return F.lit(True)


def _features(kind: Column, value: Column, before: Column, after: Column) -> Column:
    def distance_to(keywords: str) -> Column:
        """Return the number of characters since the start of the last keyword, or 99 if there is none."""
        suffix = F.regexp_extract(F.lower(before), f"(?s).*((?:{keywords}).*)", 1)
        return F.coalesce(F.nullifzero(F.length(suffix)), F.lit(99))

    pii_distance = F.coalesce(
        *[
            F.when(kind == index, distance_to(CONTEXT_KEYWORDS[name]))
            for index, name in enumerate(PII_KINDS)
        ]
    )
    non_pii_distance = distance_to(NON_PII_KEYWORDS)
    format_features = [
        *[kind == index for index in range(len(PII_KINDS))],
        F.length(value),
        F.length(extract_digits(value)),
        F.regexp_count(value, F.lit("[0-9]+")),
        F.length(F.regexp_extract(value, "[0-9]*$", 0)),
        *[
            F.regexp_count(value, F.lit(pattern))
            for pattern in (r"\+", r"[\[({]", "-", r"\.", " ", ":", "[A-Za-z]")
        ],
        value.startswith("0"),
        value.rlike(r"(?i)\b(?:com|org|net|edu|gov)$"),
        (kind == PII_KINDS.index("card"))
        & value.rlike("^[2-6]")
        & passes_luhn(extract_digits(value)),
    ]
    context_features = [pii_distance, non_pii_distance, non_pii_distance - pii_distance]
    context_features += [before.rlike(r"\d[.,/-]$"), after.rlike(r"^[.,/-]\d")]
    return F.array(
        *[feature.cast("double") for feature in (*format_features, *context_features)]
    )
