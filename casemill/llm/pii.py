"""Finding and redacting personal data by gradient boosting over candidate spans.

Patterns propose overlapping spans, boosted trees score each by its format and context, and a threshold per
kind, calibrated on held-out labels, selects. The trees are applied as SQL, so a corpus is processed in one
pass of built-in functions, with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemill.llm.columns import optimizer_barrier, unwrap_columns, wrap_columns
from casemill.llm.pii_candidates import PII_KINDS, candidates
from casemill.llm.pii_examples import generate_synthetic_examples
from casemill.llm.spans import drop_nested_spans, replace_spans
from casemill.llm.tree_sql import weighted_sum_sql
from casemill.workspace import stage

# Lower bound for all thresholds, and the fallback for a kind with no held-out candidates.
DEFAULT_THRESHOLD = 0.5
UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiModel:
    """A SQL expression that computes a probability from ``candidate.features``, and a threshold for each of ``PII_KINDS``."""

    score_sql: str
    thresholds: tuple[float, ...]


def train_pii_model(
    labelled: DataFrame,
    min_precision: float = 0.98,
    n_trees: int = 12,
    max_depth: int = 6,
    step_size: float = 0.5,
) -> PiiModel:
    """Train a model on ``text`` and its ground-truth ``spans``, an array of ``(kind, start, end)``.

    A candidate is a positive example if it exactly matches a ground-truth span. A quarter of the texts is
    held out for calibration: each kind gets the lowest threshold that reaches ``min_precision``, and is never
    selected if none does. Raises ``ValueError`` if the training texts contain no loose-pattern candidates.
    """
    candidate = F.col("candidate")
    kinds = F.lit(list(PII_KINDS))
    texts = stage(labelled.select("text", "spans"))
    bounds = F.array(candidate.start, candidate.end)
    is_positive = F.exists(
        "spans",
        lambda x: (x.kind == kinds[candidate.kind])
        & (F.array(x.start, x.end) == bounds),
    )
    examples = stage(
        texts.withColumn("candidate", F.explode(candidates("text")))
        .filter(~candidate.certain)
        .select(
            "candidate",
            F.coalesce(is_positive, F.lit(False)).cast("int").alias("label"),
            (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out"),
        )
    )
    training = examples.filter(~F.col("held_out")).select(
        "label", array_to_vector(candidate.features).alias("features")
    )
    if training.isEmpty():
        raise ValueError("The labelled texts hold no candidates to learn from")
    gbt_model = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        minInstancesPerNode=5,
        seed=1,
    ).fit(training)
    score_sql = (
        f"1 / (1 + exp(-2 * ({weighted_sum_sql(gbt_model, 'candidate.features')})))"
    )

    scored = examples.filter("held_out").select(
        "candidate.kind", "label", F.expr(score_sql).alias("score")
    )
    thresholds = dict(calibrate_thresholds(scored, min_precision).collect())
    return PiiModel(
        score_sql,
        tuple(
            thresholds.get(kind, DEFAULT_THRESHOLD) for kind in range(len(PII_KINDS))
        ),
    )


@lru_cache(maxsize=1)
def starter_pii_model(spark: SparkSession) -> PiiModel:
    """Return a model trained on the built-in synthetic examples, for use until you have labelled data. Cached per session."""
    return train_pii_model(generate_synthetic_examples(spark))


def find_pii(docs: DataFrame, model: PiiModel, text_column: str = "text") -> DataFrame:
    """Add ``pii_spans``, an array of ``(kind, start, end, score, certain)`` sorted by start and then kind.

    Strict-pattern (``certain``) spans are always kept, with score 1. A model-selected span is kept unless
    another span contains it; among spans with equal bounds, the highest-scoring one is kept. Null and empty
    texts have no spans. Texts are not truncated, duplicate rows are preserved, and the output column
    overwrites an input column of the same name.
    """
    return unwrap_columns(
        _add_pii_spans(docs, model, text_column), {"pii_spans": F.col("spans")}
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Replace each ``find_pii`` span with a tag like ``[EMAIL]``, preserving all rows, columns and null texts."""
    redacted = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", F.upper(span.kind)),
    )
    return unwrap_columns(
        _add_pii_spans(docs, model, text_column), {text_column: redacted}
    )


def _add_pii_spans(docs: DataFrame, model: PiiModel, text_column: str) -> DataFrame:
    rows = wrap_columns(docs, text=F.col(text_column)).withColumn(
        "candidates", candidates("text")
    )
    # Field order defines the sort order: by start, then longest first, then highest confidence first.
    scored = F.expr(f"""transform(candidates, candidate -> struct(
            candidate.start, -candidate.end AS negated_end, NOT candidate.certain AS selected,
            -if(candidate.certain, 1D, {model.score_sql}) AS negated_score, candidate.kind, candidate.end
        ))""")
    thresholds = F.lit(list(model.thresholds))
    kinds = F.lit(list(PII_KINDS))
    accepted = F.filter(
        scored,
        lambda span: ~span.selected | (-span.negated_score >= thresholds[span.kind]),
    )
    retained = drop_nested_spans(
        F.sort_array(accepted), keep=lambda span: ~span.selected
    )

    def to_sortable_output(span: Column) -> Column:
        fields = {"kind": kinds[span.kind], "start": span.start, "end": span.end}
        fields |= {"score": -span.negated_score, "certain": ~span.selected}
        result = F.struct(*[value.alias(name) for name, value in fields.items()])
        return F.struct(
            span.start.alias("start"), span.kind.alias("kind"), result.alias("span")
        )

    return rows.withColumn(
        "spans",
        optimizer_barrier(
            F.sort_array(F.transform(retained, to_sortable_output))["span"]
        ),
    )


def calibrate_thresholds(scored: DataFrame, min_precision: float) -> DataFrame:
    """Return the lowest threshold per kind that reaches ``min_precision``.

    Scores are first aggregated into buckets of width 0.01, so the window has only about fifty rows per kind.
    """
    score_bucket = F.floor(F.col("score") * 100) / 100
    buckets = scored.filter(F.col("score") >= DEFAULT_THRESHOLD).groupBy(
        "kind", score_bucket.alias("step")
    )
    buckets = buckets.agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    by_score_desc = Window.partitionBy("kind").orderBy(F.desc("step"))
    precision = F.sum("right").over(by_score_desc) / F.sum("all").over(by_score_desc)
    cutoff = F.coalesce(
        F.lead("step").over(by_score_desc) + 0.01, F.lit(DEFAULT_THRESHOLD)
    )
    thresholds = buckets.select(
        "kind",
        F.when(precision >= min_precision, cutoff)
        .otherwise(UNREACHABLE_THRESHOLD)
        .alias("least"),
    )
    return thresholds.groupBy("kind").agg(F.min("least"))
