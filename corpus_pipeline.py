"""Pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables. Every stage but
the last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.llm import queries
from casemill.llm.columns import ROW_COLUMN, unwrap_columns, wrap_columns
from casemill.llm.language import identify_language
from casemill.llm.near_duplicates import drop_near_duplicates
from casemill.llm.pii import redact_pii, starter_pii_model
from casemill.llm.quality import assess_quality
from casemill.llm.vocabularies import PIECE_BPE, vocabulary_path
from casemill.workspace import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Documents with a null ``lang`` are assessed based on their script.
    """
    wrapped_df = wrap_columns(docs, text=F.col("text"), lang=F.col("lang"))
    assessed_df = assess_quality(
        wrapped_df,
        vocabulary_path(PIECE_BPE),
        language_column="lang",
        carry=[ROW_COLUMN],
    )
    return unwrap_columns(assessed_df.filter("kept"), {})


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages of the labelled documents in ``sf_dir``."""
    identified_df = identify_language(
        wrap_columns(docs, text=F.col("text")),
        queries.build_language_model(spark, sf_dir),
    )
    return unwrap_columns(identified_df.filter(~F.col("rejected")), {})


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by tags and recount ``n_chars``. Every row stays, and a null text stays null."""
    return redact_pii(docs, starter_pii_model(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every document to a sequence and offset. Null text is treated as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
