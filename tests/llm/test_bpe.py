import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemill.llm import batches, bpe
from casemill.llm.bpe_merges import SHORT_WORD_BYTES
from casemill.llm.vocabularies import BYTE_BPE, WORD_BPE, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose
from tests.support import get_physical_plan

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "'s",
        "'S",
        "'",
        "1",
        "½",
        "!",
        "<",
    ),
    *(
        "the",
        "B",
        "Σ",
        "İ",
        "é",
        "\N{COMBINING ACUTE ACCENT}",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "a" * 40,
    ),
]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def path(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def assert_like_library(path, library):
    vocabulary = bpe.load_vocabulary(path)
    encode = bpe.Encoder(vocabulary)
    decode = bpe.Decoder(vocabulary)

    def assert_matches_reference(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        packed_ids = encode(pa.array(texts, pa.string()))
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in packed_ids.to_pylist()
        ] == expected
        assert decode(packed_ids).to_pylist() == library.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(assert_like_library, texts):
    assert_like_library(texts)


def test_short_and_long_word_merges_match_reference_tokenizer(assert_like_library):
    rng = random.Random(1)
    lengths = [*range(SHORT_WORD_BYTES - 3, SHORT_WORD_BYTES + 4), 50_000]
    for alphabet in ("a", "ab", "therni", "=-"):
        assert_like_library(["".join(rng.choices(alphabet, k=n)) for n in lengths])


def test_tokenizes_column_with_edge_case_long_and_duplicate_texts(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 1000) * 400]
    assert len(texts[-1]) > batches.SLICE_BYTES
    tokenizer = bpe.BpeTokenizer(spark, path)
    encoded_df = (
        documents(spark, texts)
        .coalesce(1)
        .select("doc_id", tokenizer.encode("text").alias("ids"))
    )
    round_trip_df = encoded_df.withColumns(
        {"n": bpe.token_count("ids"), "decoded": tokenizer.decode("ids")}
    )
    assert get_physical_plan(round_trip_df).count("bpe_encode(") == 1
    for text, row in zip(texts, collect_sorted_by_id(round_trip_df), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.n, bytes(row.ids)) == (len(ids), np.array(ids, "<u4").tobytes())
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_invalid_utf8_is_encoded_with_replacement_characters(spark, path, library):
    # Synthetic input: a string truncated in the middle of a multi-byte character.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61C3' AS STRING) AS text")
    (ids,) = invalid_utf8_df.select(
        bpe.BpeTokenizer(spark, path).encode("text")
    ).first()
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == library.encode("a\N{REPLACEMENT CHARACTER}").ids
    )


def test_decoder_skips_unknown_ids_and_replaces_invalid_bytes(path, library):
    ids = [172, 253, 999_999, 64]
    decode = bpe.Decoder(bpe.load_vocabulary(path))
    assert decode(pa.array([np.array(ids, "<u4").tobytes()])).to_pylist() == [
        library.decode(ids)
    ]


def test_full_cache_evicts_newer_words_without_changing_results():
    cache_misses = []

    def tokenize(uncached_words):
        cache_misses.extend(uncached_words)
        return [len(word).to_bytes(4, "little") for word in uncached_words]

    cache = batches.TokenCache(capacity=2)
    for words in (["a", "bb", "a", "ccc"], ["ccc", "a"]):
        assert cache.token_ids(pa.array(words).dictionary_encode(), tokenize)[
            0
        ].tolist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(vocabulary_path(BYTE_BPE)).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported normalizer"):
        bpe.load_vocabulary(str(tmp_path / "other.json"))
