import math
import random
import re
from collections import Counter
from itertools import batched

import pytest
import sentencepiece

from casemill.llm.quality import assess_quality
from casemill.llm.text_measures import ENTROPY_WINDOW_TOKENS
from casemill.llm.vocabularies import PIECE_BPE, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    words,
)
from tests.support import make_df, values


def assess(docs_df, **options):
    return assess_quality(docs_df, vocabulary_path(PIECE_BPE), **options)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text)


def reference_quality_counts(text):
    tokens = split_words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1f",
        "\N{NO-BREAK SPACE}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)),
        prose(1, 400_000),
    ]
    texts += [
        " ".join(["x"] * repeats + list(map(str, range(25))))
        for repeats in (24, 25, 26)
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *reference_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert values(assess(documents(spark, texts)), *columns) == expected


def test_fertility_metrics_match_full_text_tokenization(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(PIECE_BPE)
    )
    text = prose(1, 90, "east") + " ᚠᚢ 😀"
    ids = tokenizer.encode(text)
    windows = list(batched(ids, ENTROPY_WINDOW_TOKENS))
    entropy_bits = sum(
        -n * math.log2(n / len(window))
        for window in windows
        for n in Counter(window).values()
    )
    row, null_row = collect_sorted_by_id(assess(documents(spark, [text, None])))
    assert (row.script, row.n_tokens, row.chars_per_token) == (
        "Cyrillic",
        len(ids),
        row.word_chars / len(ids),
    )
    assert row.byte_fallback_share == sum(tokenizer.is_byte(ids)) / len(ids) > 0
    assert row.token_entropy == pytest.approx(
        entropy_bits / sum(len(window) * math.log2(len(window)) for window in windows)
    )
    assert (
        null_row.script,
        null_row.chars_per_token,
        null_row.token_entropy,
        null_row.kept,
    ) == (None, None, None, False)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_applies_outlier_bounds_per_language(request, session):
    rng = random.Random(2)
    runic_texts = [
        " ".join("".join(rng.choices("ᚠᚢᚦᚨᚱᚲᚷᚹ", k=4)) for _ in range(120))
        for _ in range(30)
    ]
    clean_rows = [
        (prose(n, language=lang), lang) for n in range(40) for lang in ("north", "east")
    ]
    clean_rows += [
        *((text, "runic") for text in runic_texts),
        (prose(50), None),
        (prose(51), "rare"),
    ]
    failed_metric_by_text = {
        " | ".join(words(60, 120)): "token_entropy",
        " ".join(f"{word}🜁" for word in words(61, 120)): "byte_fallback_share",
        " ".join(f"x{i * 7919}" for i in range(120)): "chars_per_token",
    }
    rows = [
        *clean_rows,
        *[(text, lang) for text in failed_metric_by_text for lang in ("north", None)]
        * 20,
    ]
    docs_df = make_df(
        request.getfixturevalue(session), rows, "text string, lang string"
    )
    assessed_rows = assess(docs_df, language_column="lang").collect()
    assert Counter(
        (row.text, row.lang) for row in assessed_rows if row.kept
    ) == Counter(clean_rows)
    assert len(assessed_rows) == len(rows) and all(
        failed_metric_by_text[row.text] in row.out_of_band
        for row in assessed_rows
        if not row.kept
    )


def test_preserves_input_columns_unless_overwritten_by_output(spark):
    schema = "row int, language int, bands int, measures int, kept string, body string"
    docs_df = make_df(spark, [(1, 2, None, 4, "no", prose(1))], schema)
    assessed_df = assess(docs_df, text_column="body")
    assert values(assessed_df, *docs_df.columns) == [(1, 2, None, 4, True, prose(1))]
