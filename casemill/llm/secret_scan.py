"""Scan texts for credentials, using a random forest to filter out false positives.

The regexes also match many non-secrets, such as placeholders, variable names and checksums. The forest classifies
each finding by its length, character transitions, dictionary coverage, file path and surrounding context.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.llm.batches import text_udf
from casemill.llm.columns import null_to_empty, unwrap_columns, wrap_columns
from casemill.llm.secret_examples import generate_synthetic_examples
from casemill.llm.spans import find_matches
from casemill.workspace import stage

# Documented access key prefixes, and keywords that indicate a credential or a benign value in source code.
KEY_PREFIXES = (
    r"AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|AIza|eyJ"
)
SECRET_KEYWORDS = r"passw(?:or)?d|pwd|secret|token|key|credential|bearer"
BENIGN_KEYWORDS = r"commit|sha\d|checksum|hash|digest|etag|integrity|uuid|[\W_]id\b"
PLACEHOLDER_KEYWORDS = r"example|sample|dummy|test|your|change|replace|xxxx|1234"

_ASSIGNMENT_PATTERN = (
    rf"(?i:{SECRET_KEYWORDS})[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?|Bearer "
)
_URL_USER_PATTERN = r"://[^\s:/@]{0,64}+:"
# Match a PEM block, even if it is truncated or has JSON-style escaped line breaks.
_LINE_BREAK_PATTERN = r"(?:\s|\\[nr])*+"
_PRIVATE_KEY_PATTERN = (
    rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{_LINE_BREAK_PATTERN}(?:Proc-Type|DEK-Info): [\w,-]++)*+"
    rf"(?:{_LINE_BREAK_PATTERN}[A-Za-z0-9+/=]{{16,}}+)++(?:{_LINE_BREAK_PATTERN}[A-Za-z0-9+/=]*+{_LINE_BREAK_PATTERN}-----END [A-Z ]{{1,40}}-----)?"
)
# Match a value assigned to a credential-like name, a password in a URL, a private key, a prefixed key, or any long
# run of token characters that contains a digit.
CANDIDATE_PATTERN = (
    rf"(?=[pPsStTkKcCbB:-])(?:(?:{_ASSIGNMENT_PATTERN})(?![\"']?-----BEGIN)[^\s\"',;]{{8,}}+"
    rf"|{_URL_USER_PATTERN}[^\s\"'/@]{{4,}}+(?=@)|{_PRIVATE_KEY_PATTERN})"
    rf"|(?<![\w+/-])(?=[\w+/-]{{20}})(?:(?:{KEY_PREFIXES})[\w.-]*[\w-]|(?=[A-Za-z_+/-]*+\d)[\w+/-]++={{0,2}})"
)

MIN_WORD_LENGTH = 4


@dataclass(frozen=True)
class SecretModel:
    forest: RandomForestRegressionModel
    words: tuple[str, ...]


def load_dictionary_words(tokenizer_path: str) -> tuple[str, ...]:
    """Load the whole words from a BPE vocabulary that uses an end-of-word suffix."""
    model = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    words = (
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    )
    return tuple(
        word
        for word in words
        if len(word) >= MIN_WORD_LENGTH and word.isascii() and word.isalpha()
    )


def find_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return one row per candidate: the other input columns plus ``start``, ``end``, ``value``, ``before`` and ``after``."""
    match = F.col("match")
    prefix = F.regexp_extract(
        match.value, f"^(?:{_ASSIGNMENT_PATTERN}|{_URL_USER_PATTERN})", 0
    )
    output_columns = {
        "start": match.start + F.length(prefix),
        "end": match.end,
        "value": F.substr(match.value, F.length(prefix) + 1),
        "before": F.concat(match.before, prefix),
        "after": match.after,
    }
    matches_df = docs.withColumn(
        text_column, F.explode(find_matches(F.col(text_column), CANDIDATE_PATTERN))
    )
    return unwrap_columns(
        wrap_columns(matches_df, match=F.col(text_column)),
        output_columns,
        without=[text_column],
    )


def train_secret_model(
    findings: DataFrame,
    words: tuple[str, ...],
    label_column: str = "label",
    path_column: str | None = "path",
    n_trees: int = 40,
    max_depth: int = 10,
) -> SecretModel:
    """Train a model on ``find_candidates`` rows labelled 1 for a secret and 0 for a false positive.

    Regression trees average the labels in each leaf, so the prediction is a probability. Rows with other
    labels are ignored. Raises ``ValueError`` if no rows remain.
    """
    label = F.col(label_column).cast("int")
    features = _features(findings.sparkSession, path_column, words)
    train_df = stage(
        findings.filter(label.isin(0, 1)).select(
            label.alias("label"), features.alias("features")
        )
    )
    if train_df.isEmpty():
        raise ValueError("There are no labelled findings to learn from")
    estimator = RandomForestRegressor(
        numTrees=n_trees, maxDepth=max_depth, predictionCol="probability", seed=1
    )
    return SecretModel(estimator.fit(train_df), words)


@lru_cache(maxsize=1)
def starter_secret_model(spark: SparkSession, tokenizer_path: str) -> SecretModel:
    """Train a model on the built-in synthetic examples, for use until you have labelled findings. Cached per session."""
    return train_secret_model(
        stage(find_candidates(stage(generate_synthetic_examples(spark)))),
        load_dictionary_words(tokenizer_path),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``find_candidates`` rows with the ``probability`` of being a secret and an ``is_secret`` flag.

    Texts are scanned in full without a shuffle, and only the candidates are sent to Python workers. Null and
    empty texts produce no rows, a null path is treated as empty, and duplicate rows produce duplicate findings.
    Output columns overwrite input columns with the same names.
    """
    findings = find_candidates(docs, text_column)
    scored = model.forest.transform(
        wrap_columns(
            findings, features=_features(docs.sparkSession, path_column, model.words)
        )
    )
    return unwrap_columns(
        scored,
        {
            "probability": F.col("probability"),
            "is_secret": F.col("probability") >= threshold,
        },
    )


def _features(
    spark: SparkSession, path_column: str | None, words: tuple[str, ...]
) -> Column:
    value = null_to_empty("value")
    before = F.lower(null_to_empty("before"))
    after = null_to_empty("after")
    path = F.lower(null_to_empty(path_column)) if path_column else F.lit("")

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.greatest(
            F.length(value), F.lit(1)
        )

    transition_patterns = (
        "[a-z](?=[A-Z])",
        "[A-Z](?=[a-z])",
        r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
        r"(.)(?=\1)",
    )
    features = [
        F.length(value),
        *map(
            match_ratio,
            (*transition_patterns, r"\d", "[A-Z]", "[^A-Za-z0-9]", "[0-9a-f]"),
        ),
        _dictionary_coverage(spark, words, value),
        value.rlike(f"^(?:{KEY_PREFIXES})"),
        value.startswith("-----BEGIN"),
        value.rlike(f"(?i){PLACEHOLDER_KEYWORDS}"),
        path.rlike("test|spec|fixture|mock|example|sample|doc"),
        path.rlike(r"\.env|config|settings|deploy|secret"),
        path.rlike(r"lock|\.sum$|\.min\."),
        before.rlike(rf"(?:{SECRET_KEYWORDS})\W{{1,8}}$"),
        before.rlike(rf"(?:{BENIGN_KEYWORDS}).{{0,12}}$"),
        before.rlike(r"[:=]\s*[\"']?$"),
        after.rlike("^[\"']"),
        after.startswith("@"),
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def _dictionary_coverage(
    spark: SparkSession, words: tuple[str, ...], value: Column
) -> Column:
    """Return the fraction of a value's characters that are covered by dictionary words."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in words:
        automaton.add_word(word)
    automaton.make_automaton()
    automaton_broadcast = spark.sparkContext.broadcast(automaton)

    def compute_coverage(text: str) -> float:
        covered = {
            end - offset
            for end, length in automaton_broadcast.value.iter(text.lower())
            for offset in range(length)
        }
        return len(covered) / max(len(text), 1)

    def compute_batch_coverage(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_coverage, texts.to_pylist()))

    return text_udf("dictionary_coverage", "double", lambda: compute_batch_coverage)(
        value
    )
