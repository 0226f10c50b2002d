"""Match drug keys to the names on drug labels.

A key matches a name if the key's tokens occur in the name contiguously and in order. Joining on a shared
token would pair every key that starts with a common word such as SODIUM with every name that contains
it. Instead, wherever a name contains the first token of a query key, it emits one n-gram for each
length of the keys starting with that token, and the keys are equi-joined to those n-grams. No step
cross-joins keys and labels, and a key whose first token appears in no name generates no n-grams.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.labels import (
    SEARCH_FIELDS,
    boxed_warning_flag,
    extract_label_strings,
    parse_label,
)
from casemill.functions.text import tokens
from casemill.functions.values import total
from casemill.operators.features import explode_drug_keys
from casemill.operators.joins import LookupTable
from casemill.workspace import materialize, stage

NO_MATCH = "none"


class _LabelColumns(NamedTuple):
    label: Column
    has_warning: Column
    names: Column


@cache
def _build_label_columns() -> _LabelColumns:
    """Build the expressions that parse ``body`` into ``label`` and derive ``has_warning`` and ``names`` from it."""
    label = F.col("label")
    names = F.array(*[extract_label_strings(label, field) for field in SEARCH_FIELDS])
    return _LabelColumns(parse_label(F.col("body")), boxed_warning_flag(label), names)


def parse_label_name_lists(labels: DataFrame) -> DataFrame:
    """Replace the label document ``body`` with ``has_warning`` and ``names``, which has one array per search field."""
    label, has_warning, names = _build_label_columns()
    parsed_df = labels.withColumn("label", label)
    return parsed_df.withColumns({"has_warning": has_warning, "names": names}).drop(
        "body", "label"
    )


def parse_label_warnings(labels: DataFrame) -> DataFrame:
    """Replace the label document ``body`` with ``has_warning`` (0 or 1)."""
    return parse_label_name_lists(labels).drop("names")


def tokenize_label_names(labels: DataFrame) -> DataFrame:
    """Return one searchable ``(label_id, has_warning, field_rank, tokens)`` row per label name."""
    return (
        parse_label_name_lists(labels)
        .select(
            "label_id",
            "has_warning",
            F.posexplode_outer("names").alias("field_rank", "names"),
        )
        .select(
            "label_id", "has_warning", "field_rank", F.explode("names").alias("name")
        )
        .select(
            "label_id",
            "has_warning",
            "field_rank",
            tokens(F.col("name")).alias("tokens"),
        )
    )


def _best_match() -> Column:
    return F.min(F.struct("field_rank", "label_id", "has_warning")).alias("hit")


def deduplicate_names(label_names: DataFrame) -> DataFrame:
    """Deduplicate names, keeping for each the only label that ``lookup_labels`` could select."""
    return label_names.groupBy("tokens").agg(_best_match()).select("hit.*", "tokens")


def with_phrases(keys: DataFrame) -> DataFrame:
    """Add ``phrase``, the key's space-joined tokens, and ``length``, its token count."""
    tokenized_keys = keys.withColumn("tokens", tokens(F.col("drug_key")))
    phrases = tokenized_keys.withColumns(
        {"phrase": F.array_join("tokens", " "), "length": F.array_size("tokens")}
    )
    return stage(phrases.drop("tokens"))


def generate_candidate_phrases(
    label_names: DataFrame, query_phrases: DataFrame, is_materialized: bool = False
) -> DataFrame:
    """Generate the n-grams of each name that have the same first token and length as a query phrase."""
    first_token = F.substring_index("phrase", " ", 1).alias("token")
    lengths_by_first_token = LookupTable(
        query_phrases.groupBy(first_token).agg(
            F.collect_set("length").alias("lengths")
        ),
        ["token"],
    )
    if not (is_materialized or lengths_by_first_token.is_broadcast):
        label_names = materialize(label_names)
    # Truncate each row's tokens to the longest key length, in case the rows have to be shuffled.
    max_length = query_phrases.agg(F.max("length")).scalar()
    token_positions = label_names.select(
        "*", F.posexplode_outer("tokens").alias("start", "token")
    )
    return (
        lengths_by_first_token.attach(
            token_positions.withColumn(
                "tokens", F.slice("tokens", F.col("start") + 1, max_length)
            )
        )
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.array_size("tokens"))
        .withColumn("phrase", F.array_join(F.slice("tokens", 1, F.col("length")), " "))
        .select("phrase", "field_rank", "label_id", "has_warning")
    )


def _match_phrases(
    label_names: DataFrame, query_phrases: DataFrame, is_materialized: bool = False
) -> DataFrame:
    """Filter candidate phrases by query phrase hash. Collisions are harmless, as the final join compares the text.

    Joining on the hash also lets Spark split a skewed phrase, which the downstream aggregation would otherwise prevent.
    """
    query_hashes = query_phrases.select(F.xxhash64("phrase").alias("wanted_hash"))
    candidates = generate_candidate_phrases(label_names, query_phrases, is_materialized)
    return candidates.join(
        query_hashes, F.xxhash64("phrase") == F.col("wanted_hash"), "left_semi"
    )


def lookup_labels(
    keys: DataFrame, label_names: DataFrame, is_materialized: bool = False
) -> DataFrame:
    """Add ``matched_field``, ``label_id`` and ``has_warning`` to rows with distinct ``drug_key``.

    Selects the match in the highest-priority search field, breaking ties by lowest label id. Only that
    label's warning is used, and unmatched keys get 0. ``label_names`` comes from ``tokenize_label_names``;
    set ``is_materialized`` if it is already materialized, to avoid storing another copy.
    """
    query_phrases = with_phrases(keys)
    best_matches = (
        _match_phrases(label_names, query_phrases, is_materialized)
        .groupBy("phrase")
        .agg(_best_match())
    )
    return query_phrases.join(best_matches, "phrase", "left").select(
        *keys.columns,
        F.get(F.lit(list(SEARCH_FIELDS)), "hit.field_rank").alias("matched_field"),
        "hit.label_id",
        F.coalesce("hit.has_warning", F.lit(0)).alias("has_warning"),
    )


def find_conflicting_keys(keys: DataFrame, label_names: DataFrame) -> DataFrame:
    """Return the keys that match labels both with and without a warning, so the flag depends on the label selected.

    Adds ``n_labels``, ``n_with_warning`` and ``chosen_flag``, the flag that ``lookup_labels`` returns.
    """
    query_phrases = with_phrases(keys)
    conflicts = (
        _match_phrases(label_names, query_phrases)
        .groupBy("phrase", "label_id", "has_warning")
        .agg(F.min("field_rank").alias("field_rank"))
        .groupBy("phrase")
        .agg(
            F.count("*").alias("n_labels"),
            F.sum("has_warning").alias("n_with_warning"),
            F.min_by("has_warning", F.struct("field_rank", "label_id")).alias(
                "chosen_flag"
            ),
        )
        .filter(
            (F.col("n_with_warning") > 0)
            & (F.col("n_with_warning") < F.col("n_labels"))
        )
    )
    return query_phrases.join(conflicts, "phrase").drop("phrase", "length")


def compute_match_coverage(
    keyed_reports: DataFrame, label_names: DataFrame
) -> DataFrame:
    """Count the keys resolved by each search field ("none" if unmatched) and the reports containing those keys.

    ``keyed_reports`` has ``report_id`` and ``drug_keys`` and is read twice.
    """
    report_keys = explode_drug_keys(keyed_reports.select("report_id", "drug_keys"))
    lookup_results = lookup_labels(
        report_keys.select("drug_key").distinct(), label_names
    )
    matches = LookupTable(
        lookup_results.drop("label_id").fillna({"matched_field": NO_MATCH}),
        ["drug_key"],
    )
    key_counts = matches.entries.groupBy("matched_field").agg(
        F.count("*").alias("n_keys"), F.sum("has_warning").alias("n_warning_keys")
    )
    report_counts = (
        matches.attach(report_keys)
        .groupBy("matched_field")
        .agg(F.count_distinct("report_id").alias("n_reports"))
    )
    all_fields = keyed_reports.sparkSession.tvf.explode(
        F.lit([*SEARCH_FIELDS, NO_MATCH])
    ).toDF("matched_field")
    return (
        all_fields.unionByName(key_counts, allowMissingColumns=True)
        .unionByName(report_counts, allowMissingColumns=True)
        .groupBy("matched_field")
        .agg(
            *[
                total(name).alias(name)
                for name in ("n_keys", "n_warning_keys", "n_reports")
            ]
        )
    )
