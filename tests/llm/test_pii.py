"""All names, numbers and addresses in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from casemill.llm import pii
from casemill.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose
from tests.support import make_df, get_physical_plan, values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_well_formed(kind, value):
    digits = [int(digit) for digit in reversed(value) if digit in "0123456789"]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_well_formed(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.starter_pii_model(spark)


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        "1.2.3.4",
        "255",
        "256",
        "0007",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "é",
        "\n",
        "9",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (316) 555-2121",
        "10.0.",
        "+4111111111111111",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(pii.find_pii(documents(spark, texts), model)),
        strict=True,
    ):
        assert [
            span[:3] for span in row.pii_spans if span.certain
        ] == reference_pii_spans(text), text


def test_ambiguous_candidates_are_classified_by_format_and_context(spark, model):
    expected = {
        "Write to jo [at] example [dot] com today": "Write to [EMAIL] today",
        "You can call me on 3165552121.": "You can call me on [PHONE].",
        "We sent order 3165552121.": None,
        "she has (316) 555-2121 now": "she has [PHONE] now",
        "SSN 219-09-9999, born 1984-03-12": "SSN [NATIONAL_ID], born [BIRTH_DATE]",
        "The page was updated 1984-03-12 at 12:30:05": None,
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN [BANK_ACCOUNT]",
        "a login from 2001:db8:85a3:8d3:13:8a2e:3700:7348 failed": "a login from [IP] failed",
        "and +1 (605) 555-9305 4111111111111111 then": "and [PHONE] [CARD] then",
        "and 4111111111111112 then": None,
        "Licensed under version 3. CC BY-NC 4.0, 1999-2024": None,
        "😀 a@b.co\N{ZERO WIDTH NO-BREAK SPACE}é 1.2.3.4@x.org": "😀 [EMAIL]\N{ZERO WIDTH NO-BREAK SPACE}é [EMAIL]",
        prose(1, 3000): None,
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    redacted_df = pii.redact_pii(documents(spark, expected), model)
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        after or before for before, after in expected.items()
    ]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, 14_000).offset(12_000).toArrow()
    rows = pii.find_pii(spark.createDataFrame(held_out), model).collect()
    detected = [
        any(span[:3] == tuple(row.spans[0]) for span in row.pii_spans)
        for row in rows
        if row.spans
    ]
    false_positives = [
        any(not span.certain for span in row.pii_spans) for row in rows if not row.spans
    ]
    assert sum(detected) > 0.95 * len(detected) and sum(false_positives) < 0.03 * len(
        false_positives
    )


def test_long_runs_and_many_spans_avoid_quadratic_time(spark, model):
    texts = [
        "a" * 500_000 + " @",
        "1" * 300_000,
        "a@b" + ".c" * 100_000,
        "x@y.z and 1.2.3.4 " * 10_000,
    ]
    redacted_rows = collect_sorted_by_id(pii.redact_pii(documents(spark, texts), model))
    assert [row.text for row in redacted_rows] == [
        *texts[:2],
        "[EMAIL]",
        "[EMAIL] and [IP] " * 10_000,
    ]


def test_preserves_other_columns_and_duplicate_rows_without_python_udfs_or_shuffle(
    spark, model
):
    schema = "row int, body string, spans int, text int, PII_SPANS int"
    docs_df = make_df(spark, [(1, "a@b.co", None, 2, 3)] * 2, schema).withColumn(
        "candidates", F.lit(4)
    )
    redacted_df = pii.redact_pii(docs_df, model, "body")
    assert (
        redacted_df.columns == docs_df.columns
        and values(redacted_df) == [(1, "[EMAIL]", None, 2, 3, 4)] * 2
    )
    assert pii.find_pii(docs_df, model, "body").first().pii_spans[0].kind == "email"
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redacted_df))


def test_thresholds_are_calibrated_to_held_out_precision(spark):
    scored_rows = [
        (0, 1, 0.95),
        (0, 1, 0.85),
        (0, 0, 0.7),
        (0, 1, 0.6),
        (1, 0, 0.9),
        (2, 1, 0.9),
        (2, 0, 0.1),
    ]
    thresholds_df = pii.calibrate_thresholds(
        make_df(spark, scored_rows, "kind int, label int, score double"), 0.9
    )
    assert values(thresholds_df) == [
        (0, pytest.approx(0.71)),
        (1, pii.UNREACHABLE_THRESHOLD),
        (2, pii.DEFAULT_THRESHOLD),
    ]


def test_training_requires_candidates(spark):
    with pytest.raises(ValueError, match="no candidates"):
        pii.train_pii_model(generate_synthetic_examples(spark, 0))
