"""All credentials in this module are synthetic test data generated from random characters."""

import random
import string
import textwrap

import pytest

from casemill.llm import secret_scan
from casemill.llm.secret_examples import generate_synthetic_examples
from casemill.llm.vocabularies import WORD_BPE, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import make_df, get_physical_plan, values


def random_string(alphabet, length):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_SECRET = random_string("0123456789abcdef", 40)
ALPHANUMERIC_SECRET = random_string(string.ascii_letters + string.digits, 28)
AWS_ACCESS_KEY = "AKIA" + random_string(string.ascii_uppercase, 16)


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.starter_secret_model(spark, vocabulary_path(WORD_BPE))


def test_distinguishes_secrets_from_false_positives(spark, model):
    cases = [
        (f'😀 token = "{HEX_SECRET}" and', HEX_SECRET, True),
        (f"the password={HEX_SECRET[:18]} of", HEX_SECRET[:18], True),
        (f"{prose(1, 200_000)} {AWS_ACCESS_KEY}.", AWS_ACCESS_KEY, True),
        (f"Authorization: Bearer {ALPHANUMERIC_SECRET}", ALPHANUMERIC_SECRET, True),
        (f"fixed in commit {HEX_SECRET}", HEX_SECRET, False),
        ("password: your_password_here", "your_password_here", False),
        ("api_key = config.getApiKey", "config.getApiKey", False),
        ("class Base64EncodedStreamReader", "Base64EncodedStreamReader", False),
    ]
    findings_df = secret_scan.scan_secrets(
        documents(spark, [text for text, _, _ in cases] + EDGE_CASE_TEXTS), model
    )
    assert values(findings_df, "doc_id", "start", "end", "value", "is_secret") == [
        (n, text.index(value), text.index(value) + len(value), value, is_secret)
        for n, (text, value, is_secret) in enumerate(cases)
    ]


def test_detects_full_private_key_blocks_and_url_passwords(spark, model):
    def make_pem(*lines):
        return "\n".join(
            ["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"]
        )

    body = textwrap.wrap(
        random_string(string.ascii_letters + string.digits + "+/", 1610) + "==", 64
    )
    escaped_pem = make_pem(*body).replace("\n", "\\n")
    truncated_pem = make_pem(*body)[:200]
    cases = [
        ("before\n{}\nafter", make_pem(*body), True),
        (
            "{}",
            make_pem(
                "Proc-Type: 4,ENCRYPTED",
                f"DEK-Info: AES-128-CBC,{HEX_SECRET[:32]}",
                "",
                *body,
            ),
            True,
        ),
        ('"private_key": "{}\\n",', escaped_pem, True),
        ("{} and so on", truncated_pem, True),
        ("{}", make_pem("x" * 40), False),
        ("postgres://app:{}@db.example:5432/main", ALPHANUMERIC_SECRET[:16], True),
        ("postgres://user:{}@localhost/main", "password", False),
    ]
    benign_texts = [
        "https://host.example:8080/a@b",
        "a file that starts with -----BEGIN PRIVATE KEY----- is a key",
    ]
    docs_df = documents(
        spark, [template.format(value) for template, value, _ in cases] + benign_texts
    )
    assert values(
        secret_scan.scan_secrets(docs_df, model),
        "doc_id",
        "start",
        "value",
        "is_secret",
    ) == [
        (n, template.index("{}"), value, is_secret)
        for n, (template, value, is_secret) in enumerate(cases)
    ]


def test_accuracy_on_held_out_examples(spark, model):
    held_out_df = spark.createDataFrame(
        generate_synthetic_examples(spark, 7500).offset(6000).toArrow()
    )
    predictions = values(
        secret_scan.scan_secrets(held_out_df, model, path_column="path"),
        "label",
        "is_secret",
    )
    assert len(predictions) > 1000 and sum(
        label == predicted for label, predicted in predictions
    ) > 0.97 * len(predictions)


def test_model_learns_from_path_alone_and_requires_labelled_findings(spark):
    rows = [
        (path, f"key={ALPHANUMERIC_SECRET}", label)
        for path, label in [("tests/a.py", 0), (".env", 1), (None, None)] * 20
    ]
    docs_df = make_df(spark, rows, "path string, text string, label int")
    model = secret_scan.train_secret_model(
        secret_scan.find_candidates(docs_df), ("word",)
    )
    findings_df = secret_scan.scan_secrets(docs_df.dropna(), model, path_column="path")
    assert set(values(findings_df, "path", "is_secret")) == {
        ("tests/a.py", False),
        (".env", True),
    }
    with pytest.raises(ValueError, match="no labelled findings"):
        secret_scan.train_secret_model(
            secret_scan.find_candidates(docs_df.limit(0)), ("word",)
        )


def test_handles_duplicate_rows_null_paths_and_column_name_collisions(spark, model):
    row = (None, f"secret={ALPHANUMERIC_SECRET}", 1, 2, 3, 4)
    docs_df = make_df(
        spark,
        [row, row],
        "path string, body string, features int, match int, probability int, value int",
    )
    findings_df = secret_scan.scan_secrets(docs_df, model, "body", "path")
    assert "Exchange" not in get_physical_plan(findings_df)
    assert (
        values(findings_df, "features", "match", "value", "is_secret")
        == [(1, 2, ALPHANUMERIC_SECRET, True)] * 2
    )


def test_long_runs_avoid_quadratic_time(spark):
    candidates_df = secret_scan.find_candidates(
        documents(spark, ["a" * 1_000_000, "key" * 300_000, "a1" * 500_000])
    )
    assert values(candidates_df, "doc_id", "start", "end") == [(2, 0, 1_000_000)]


def test_unterminated_keys_and_urls_avoid_quadratic_time(spark):
    pem_header = "-----BEGIN PRIVATE KEY-----"
    unterminated_key = pem_header + f"\n{'A' * 64}" * 20_000
    texts = [
        f"{pem_header} " * 30_000,
        pem_header + " " * 1_000_000,
        "://a:" * 200_000,
        unterminated_key,
    ]
    assert values(
        secret_scan.find_candidates(documents(spark, texts)), "doc_id", "end"
    ) == [(3, len(unterminated_key))]
