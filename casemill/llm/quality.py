"""Quality filtering based on tokenizer fertility.

A vocabulary trained on ordinary text tokenizes ordinary text at a consistent rate. Low-quality text is an
outlier: it needs more or fewer tokens per character, triggers byte fallback, or has low token entropy.
Normal values vary by language, so each language gets its own bands (accepted ranges), estimated from the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.columns import ROW_COLUMN, unwrap_columns, wrap_columns
from casemill.llm.text_measures import measure_text
from casemill.operators.joins import LookupTable
from casemill.workspace import stage

# Minimum margin (below, above) around the median for each band, however uniform the corpus is.
MIN_BAND_MARGINS = {
    "chars_per_token": (0.5, 1.5),
    "byte_fallback_share": (1.0, 0.1),
    "token_entropy": (0.04, 0.08),
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    # IQR multiplier: a band extends this many interquartile ranges on each side of the median.
    reach: float = 4.0
    least_reach: Mapping[str, tuple[float, float]] = field(
        default_factory=MIN_BAND_MARGINS.copy
    )
    # A language with fewer distinct texts falls back to the bands of its script.
    min_texts_per_band: int = 20


def assess_quality(
    docs: DataFrame,
    vocabulary_path: str,
    text_column: str = "text",
    language_column: str | None = None,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Add the ``measure_text`` metrics and quality flags to every row.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    ``out_of_band`` lists the metrics outside the bands for the text's language and script, or for its
    script alone if the language is null or rare; the check is skipped for scripts too rare to have bands.
    ``kept`` is true if both checks pass. Duplicate rows are preserved and get the same flags. Output
    columns overwrite input columns of the same names.

    Texts are tokenized once. The columns in ``carry`` (all by default) are staged to shared storage with
    the metrics while the bands are computed.
    """
    language = F.col(language_column) if language_column else F.lit(None)
    metrics = measure_text(docs.sparkSession, text_column, vocabulary_path)
    rows = stage(
        wrap_columns(docs, carry, language=language.cast("string"), measures=metrics)
    )
    metric_names = rows.schema["measures"].dataType.names
    rows = rows.select(ROW_COLUMN, "language", "measures.*")

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    bands = stage(compute_fertility_bands(rows.filter(~base_failed), rules))
    script_bands = bands.filter(F.col("language").isNull()).select(
        "script", F.col("bands").alias("script_bands")
    )
    rows = LookupTable(script_bands, ["script"]).attach(
        LookupTable(bands, ["script", "language"]).attach(rows)
    )

    out_of_band = _out_of_band_metrics(F.coalesce("bands", "script_bands"), rules)
    passed = ~base_failed & (F.size(out_of_band) == 0)
    flags = {"base_failed": base_failed, "out_of_band": out_of_band, "kept": passed}
    return unwrap_columns(rows, {name: F.col(name) for name in metric_names} | flags)


def compute_fertility_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``(script, language, bands)`` from per-text metrics. Null-language rows hold the script-level bands.

    Texts are deduplicated so that a heavily duplicated one cannot skew the bands. Metrics are rounded to
    three decimals before computing quartiles, which bounds the size of the aggregation state.
    """
    rounded_metrics = [F.round(name, 3).alias(name) for name in rules.least_reach]
    distinct_texts = metrics.select(
        "script",
        F.explode(F.array_distinct(F.array("language", F.lit(None)))).alias("language"),
        F.xxhash64("n_words", "n_tokens", *rules.least_reach).alias("identity"),
        *rounded_metrics,
    ).distinct()

    def compute_band(metric: str) -> Column:
        quartiles = F.percentile(metric, [0.25, 0.5, 0.75])
        iqr_margin = rules.reach * (quartiles[2] - quartiles[0])
        lower_margin, upper_margin = (
            F.greatest(iqr_margin, F.lit(min_margin))
            for min_margin in rules.least_reach[metric]
        )
        return F.struct(
            (quartiles[1] - lower_margin).alias("low"),
            (quartiles[1] + upper_margin).alias("high"),
        ).alias(metric)

    return (
        distinct_texts.groupBy("script", "language")
        .agg(
            F.count("*").alias("n_texts"),
            F.struct(*map(compute_band, rules.least_reach)).alias("bands"),
        )
        .filter(F.col("n_texts") >= rules.min_texts_per_band)
        .drop("n_texts")
    )


def _out_of_band_metrics(bands: Column, rules: QualityRules) -> Column:
    violations = [
        F.when(~F.col(name).between(bands[name].low, bands[name].high), name)
        for name in rules.least_reach
    ]
    return F.array_compact(F.array(*violations))
