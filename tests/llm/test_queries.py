"""Tests for the named queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casemill.llm import queries, queries_sql
from casemill.llm.pii import starter_pii_model
from casemill.llm.vocabularies import BYTE_BPE, WORD_BPE, vocabulary_path
from casemill.sources.tables import table_path
from casemill.workspace import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.llm.test_pii import reference_pii_spans
from tests.support import make_arrow_table, make_df, get_physical_plan, values

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
EDGE_CASE_VECTORS = {
    0: [1.0, -0.001],
    1: [0.5, 0.5],
    2: None,
    3: [None],
    5: [float("-inf")],
    50: [float("nan")],
}
EDGE_CASE_ROWS = {
    "documents": [
        (n, text, [None, "en"][n % 2], None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS + [prose(1)] * 2)
    ],
    "labels": [(n, None, [0, 1, None][n % 3]) for n in range(20)],
    "embeddings": EDGE_CASE_VECTORS.items(),
    "conversations": [(1, None, None, None)],
}
QUERIES = {
    "tokens": queries.token_round_trip,
    "personal data": queries.personal_data,
    "quality": queries.document_quality,
    "toxicity": queries.toxicity_scores,
    "search": queries.top_inner_products,
    "packing": queries.packed_sequences,
    "chat": lambda spark, data_dir: queries.compute_chat_digests(
        queries.read(spark, data_dir, "conversations")
    ),
    "near duplicates": queries.near_duplicates,
    "languages": queries.document_languages,
    "secrets": queries.secret_findings,
    "pipeline": corpus_pipeline.run,
}


def write_tables(data_dir, rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def result(spark, medium_tables, tmp_path_factory):
    """Yield a function that returns the collected rows for a given query and dataset.

    Queries run concurrently because a single query leaves most cores idle.
    """
    synthetic_datasets = {"odd": EDGE_CASE_ROWS, "empty": {}}
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), rows)
        for name, rows in synthetic_datasets.items()
    }
    starter_pii_model(spark)
    pool = ThreadPoolExecutor(4)
    futures = {
        (name, dataset): pool.submit(
            lambda query_fn, data_dir: query_fn(spark, data_dir).collect(),
            query,
            data_dir,
        )
        for dataset, data_dir in ({"sample": medium_tables} | data_dirs).items()
        for name, query in QUERIES.items()
    }
    yield lambda name, dataset="sample": futures[name, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sql(medium_tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(medium_tables, name)).create_view(name)
        yield lambda statement: sorted(connection.execute(statement).fetchall())


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, coalesce(text, '') FROM documents"))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_token_digests_match_reference_tokenizer(result, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE))
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    assert sorted(result("tokens")) == [
        (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
        for doc_id, ids, text in zip(texts, encoded, decoded)
    ]


def test_pii_counts_match_reference_and_clean_documents_have_no_spans(result, texts):
    assert len(result("personal data")) == len(texts)
    for row in result("personal data"):
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode()) and set(
            serialized_spans
        ) <= set(row.spans.split(","))
        assert spans or "+" in texts[row.doc_id] or not row.spans


@pytest.mark.parametrize(
    "name, statement",
    [
        ("quality", queries_sql.WORD_COUNTS_SQL),
        ("search", queries_sql.TOP_INNER_PRODUCTS_SQL),
        ("near duplicates", queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["quality", "search", "near duplicates"],
)
def test_query_matches_reference_sql(result, sql, name, statement):
    expected = sql(statement)
    assert sorted(row[: len(expected[0])] for row in result(name)) == expected


def test_chat_digests_match_reference_sql(result, sql):
    assert sorted(row[:5] for row in result("chat")) == sql(
        queries_sql.CHAT_DIGESTS_SQL
    )


def test_quality_filter_agrees_with_labels(result, sql):
    labels = dict(sql("SELECT doc_id, quality FROM labels"))
    evaluated_rows = [
        row for row in result("quality") if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in evaluated_rows if labels[row.doc_id] == 1]) > 0.99
    )
    assert (
        np.mean([row.kept for row in evaluated_rows if labels[row.doc_id] == 0]) < 0.2
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(result, sql):
    labels = dict(sql("SELECT doc_id, toxic FROM labels"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result("toxicity")
    )
    held_out = [
        row for row in result("toxicity") if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in held_out if labels[row.doc_id] == 1]) > 0.7
    assert (
        np.mean([row.predicted for row in held_out if labels[row.doc_id] == 0]) < 0.02
    )


def test_language_accuracy_on_held_out_documents(result, sql):
    languages = dict(sql("SELECT doc_id, lang FROM documents"))
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in result("languages")
                if row.held_out
            ]
        )
        > 0.97
    )


def test_packing_matches_reference_token_ids_with_near_optimal_sequence_count(
    result, texts
):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encoded)
    }
    sequence_lengths = {}
    for piece in sorted(result("packing"), key=lambda row: row.offset):
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(sequence_lengths.values()) == n_tokens
        and max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) < n_tokens / 2048 + 2
    )


def test_all_token_assignments_are_flagged_as_secrets(result, texts):
    doc_ids_with_token = {
        doc_id for doc_id, text in texts.items() if 'token = "' in text
    }
    assert {
        row.doc_id for row in result("secrets") if row.is_secret
    } >= doc_ids_with_token


@pytest.mark.parametrize("name", QUERIES)
def test_row_counts_on_edge_case_and_empty_tables(result, name):
    expected = {"search": 1, "chat": 1, "secrets": 0, "pipeline": 1}.get(
        name, len(EDGE_CASE_ROWS["documents"])
    )
    assert len(result(name, "odd")) == expected
    assert result(name, "empty") == []


def test_pipeline_packs_only_high_quality_documents_and_retains_most(result):
    high_quality_ids = {row.doc_id for row in result("quality") if row.kept}
    packed_ids = {row.doc_id for row in result("pipeline")}
    assert packed_ids < high_quality_ids and len(packed_ids) > 0.8 * len(
        high_quality_ids
    )


def test_each_stage_applies_its_transform_and_preserves_columns(spark, tmp_path):
    clean_rows = [(n, prose(n), "north", None, None) for n in range(40)]
    greek_text = prose(41).translate(str.maketrans("abdeghilnortwy", "αβδεγηιλνορτωυ"))
    # The email address is synthetic test data.
    dirty_rows = [
        (40, None),
        (41, greek_text),
        (42, f"{prose(0)} again"),
        (43, f"{prose(43)} jo@example.com"),
    ]
    dirty_rows.append((None, prose(44)))
    rows = [
        *clean_rows,
        clean_rows[1],
        *[(n, text, None, "web", 0) for n, text in dirty_rows],
    ]
    data_dir = write_tables(tmp_path, {"documents": clean_rows})
    colliding_columns = [
        f"7 AS {name}"
        for name in ("row", "kept", "score", "rejected", "id", "spans", "ids", "length")
    ]
    docs_df = make_df(spark, rows, SCHEMAS["documents"]).selectExpr(
        "*", *colliding_columns
    )

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, transform), dropped_row in zip(
        cleaning_stages, [(40,), (41,), (42,), ()], strict=True
    ):
        output_df = stage(transform(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes and output_df.first()[5:] == (
            7,
        ) * len(colliding_columns)
        assert values(output_df, "doc_id") == [
            row for row in values(docs_df, "doc_id") if row != dropped_row
        ]
        docs_df = output_df
    assert values(docs_df.filter("doc_id = 43"), "text", "n_chars") == [
        (f"{prose(43)} [EMAIL]", len(prose(43)) + 8)
    ]
    assert values(pack(spark, docs_df, data_dir), "doc_id") == values(docs_df, "doc_id")


def test_repartitions_single_small_file_but_not_one_file_per_core(
    spark, small_tables, tmp_path
):
    docs_df = queries.read_documents(spark, small_tables)
    docs_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        table_path(tmp_path, "documents")
    )
    assert "Exchange" in get_physical_plan(docs_df)
    assert "Exchange" not in get_physical_plan(
        queries.read_documents(spark, str(tmp_path))
    )
