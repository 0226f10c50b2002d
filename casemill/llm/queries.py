"""Named queries ``(spark, data_dir) -> DataFrame`` that apply each operator to a whole table.

``data_dir`` contains ``documents``, ``labels``, ``embeddings`` and ``conversations``, each as ``<name>.parquet``.
Large outputs, such as token ids and formatted texts, are reported as digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.llm import language, packing, pii, secret_scan, toxicity, vector_search
from casemill.llm.bpe import BpeTokenizer, token_count
from casemill.llm.chat import format_conversations, parse_chatml, unescape
from casemill.llm.chosen_path import ForestConfig
from casemill.llm.key_filter import KeyBloomFilter
from casemill.llm.near_duplicates import cluster_near_duplicates
from casemill.llm.quality import assess_quality
from casemill.llm.vocabularies import BYTE_BPE, PIECE_BPE, WORD_BPE, vocabulary_path
from casemill.sources.filesystem import FileSystem
from casemill.sources.tables import table_path
from casemill.workspace import stage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOXICITY_THRESHOLD = 0.7
# Typical Parquet row group size. A row group is always read by a single task, however the file is split.
ROW_GROUP_BYTES = 128 << 20

_CHAT_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Text processing is expensive, so a table too small to use every core is repartitioned."""
    path = table_path(data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    needs_repartition = (
        len(docs.inputFiles()) < n_cores
        and FileSystem(spark, path).size(path) < n_cores * ROW_GROUP_BYTES
    )
    return docs.repartition(n_cores, "doc_id") if needs_repartition else docs


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = BpeTokenizer(spark, vocabulary_path(WORD_BPE))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and digest of certain personal data, and the list of all its spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii_spans", lambda span: span.certain)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pii.find_pii(docs, pii.starter_pii_model(spark)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and quality filter result, then the underlying tokenizer fertility metrics."""
    docs = read_documents(spark, data_dir)
    assessed = assess_quality(
        docs, vocabulary_path(PIECE_BPE), language_column="lang", carry=["doc_id"]
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed.select(
        *leading_columns,
        *[name for name in assessed.columns if name not in leading_columns],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = (
        read(spark, data_dir, "labels").filter(~is_held_out()).select("doc_id", "toxic")
    )
    train_df = stage(
        KeyBloomFilter(labels, "doc_id")
        .possible(docs)
        .join(labels, "doc_id")
        .drop("doc_id")
    )
    score = toxicity.toxicity_score("text", toxicity.train_toxicity_model(train_df))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, with vectors quantized in steps of 1/256."""

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")))

    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    neighbours = vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % 50 == 0),
        k=5,
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement in sequences of ``SEQUENCE_TOKENS`` tokens, with a checksum of its ids."""
    tokenizer = BpeTokenizer(docs.sparkSession, vocabulary_path(BYTE_BPE))
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    pieces = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence packing plan for all documents."""
    return build_packing_plan(read_documents(spark, data_dir))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML, parse the output back, and return counts and digests per conversation.

    Digests are order-dependent, so the parts of a split conversation are streamed in order through a single task.
    """
    column_names = StructType.fromDDL(_CHAT_DIGEST_SCHEMA).names

    def digest_conversation(conv_id: int, examples: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for example in examples:
            formatted, loss_spans = example["text"], [
                span for span in example["turns"] if span["in_loss"]
            ]
            parsed_turns = parse_chatml(formatted)
            loss_text = "".join(
                unescape(formatted[span["text_start"] : span["text_end"]])
                for span in loss_spans
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed_turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        conversations = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            lambda row: row["conv_id"],
        )
        for rows in batched(
            (digest_conversation(*conversation) for conversation in conversations), 4096
        ):
            conv_ids, *other_columns = zip(*rows)
            yield pa.record_batch(
                [pa.array(conv_ids, pa.int64()), *other_columns], column_names
            )

    examples = format_conversations(turns)
    split_df = (
        examples.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "example")
    )
    unsplit_df = examples.filter("NOT is_split")
    return unsplit_df.mapInArrow(digest_partition, _CHAT_DIGEST_SCHEMA).union(
        split_df.mapInArrow(digest_partition, _CHAT_DIGEST_SCHEMA)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (3-word shingles, similarity threshold 0.85) and flag the document to keep per cluster."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir),
        shingle_words=3,
        forest=ForestConfig(similarity=0.85),
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def build_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return language.train_language_model(
        read_documents(spark, data_dir).filter(~is_held_out())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its cosine score, and whether it is an outlier for that language."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    return language.identify_language(docs, build_language_model(spark, data_dir)).drop(
        "text"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential in the documents with its classification. Values are only exposed as digests."""
    model = secret_scan.starter_secret_model(spark, vocabulary_path(WORD_BPE))
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    findings = secret_scan.scan_secrets(docs, model, path_column="source")
    digest = F.sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "end", digest, "probability", "is_secret")
