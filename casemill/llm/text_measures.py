"""Per-text metrics: word counts, repetition, and how well a public tokenizer vocabulary fits the text."""

from __future__ import annotations

import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession

from casemill.llm.batches import (
    TokenCache,
    to_binary_array,
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
    split_words,
    to_struct_array,
    text_udf,
)

SYMBOLS = "#*$%&|<>"
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
OTHER_SCRIPT = "Other"

# Whole-text entropy grows with text length, so entropy is measured over fixed-size windows instead.
ENTROPY_WINDOW_TOKENS = 64

METRICS_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    script: string, n_tokens: long, chars_per_token: double, byte_fallback_share: double, token_entropy: double
>"""


def measure_text(
    spark: SparkSession, text: Column | str, vocabulary_path: str
) -> Column:
    """Compute a text's ``METRICS_SCHEMA`` struct using a SentencePiece model with byte fallback.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    Words are tokenized individually, so whitespace does not affect the tokens. ``token_entropy`` is the
    entropy within token windows as a fraction of the maximum possible. ``script`` is the most common
    Unicode script among the letters. A null or blank text has counts of 0 and a null script and ratios.
    """
    resources = spark.sparkContext.broadcast(
        (Path(vocabulary_path).read_bytes(), build_script_lookup())
    )
    return text_udf(
        "measure_text", METRICS_SCHEMA, lambda: TextMetricsCalculator(*resources.value)
    )(text)


def build_script_lookup() -> np.ndarray:
    """Map each code point to a script id: 0 for non-letters, 1 for unlisted scripts, then ``SCRIPTS`` in order from 2."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    script_ids = np.zeros(len(all_chars), np.uint8)
    for letters in regex.finditer(r"\p{L}+", all_chars):
        script_ids[slice(*letters.span())] = 1
        for script_id, script in enumerate(SCRIPTS, 2):
            for match in regex.finditer(
                rf"\p{{{script}}}+",
                all_chars,
                pos=letters.start(),
                endpos=letters.end(),
            ):
                script_ids[slice(*match.span())] = script_id
    return script_ids


class TextMetricsCalculator:
    def __init__(self, model: bytes, script_lookup: np.ndarray):
        self._tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._is_byte = np.array(
            self._tokenizer.is_byte(list(range(self._tokenizer.vocab_size())))
        )
        self._scripts = script_lookup
        self._cache = TokenCache()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, word_offsets = split_words(texts)
        word_lengths = pc.utf8_length(words.dictionary).to_numpy()[
            words.indices.to_numpy()
        ]
        word_chars = _segment_sums(word_lengths, word_offsets)
        tokens, token_offsets = self._cache.token_ids(words, self._tokenize)
        token_offsets = token_offsets[word_offsets]
        n_tokens = np.diff(token_offsets)
        return to_struct_array(
            n_words=np.diff(word_offsets),
            word_chars=word_chars,
            n_symbols=pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64()),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=_count_repeated_words(words, word_offsets),
            script=self._main_scripts(texts),
            n_tokens=n_tokens,
            chars_per_token=_safe_divide(word_chars, n_tokens),
            byte_fallback_share=_safe_divide(
                _segment_sums(self._is_byte[tokens], token_offsets), n_tokens
            ),
            token_entropy=_window_entropy(tokens, token_offsets),
        )

    def _tokenize(self, words: list[str]) -> list[bytes]:
        ids = pa.array(
            self._tokenizer.encode(words, num_threads=1), pa.list_(pa.uint32())
        )
        return (
            to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _main_scripts(self, texts: pa.Array) -> pa.Array:
        script_names = pa.array([None, OTHER_SCRIPT, *SCRIPTS], pa.string())
        code_points, offsets = to_code_points(texts)
        bin_ids = (
            offsets_to_segment_ids(offsets) * len(script_names)
            + self._scripts[code_points]
        )
        counts = np.bincount(bin_ids, minlength=len(texts) * len(script_names)).reshape(
            len(texts), -1
        )
        counts[:, 0] = 0
        return script_names.take(counts.argmax(axis=1))


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    return pa.array(
        numerators / np.where(denominators > 0, denominators, 1),
        pa.float64(),
        mask=denominators == 0,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    keys = (
        offsets_to_segment_ids(lines.offsets.to_numpy()) << 32
        | lines.values.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
    word_ids = words.indices.to_numpy()
    text_ids = offsets_to_segment_ids(offsets)
    n_distinct = len(words.dictionary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    # A trigram can only repeat if its leading bigram does. Giving the bigrams dense ids keeps the keys within 64 bits.
    keys = text_ids[starts] * n_distinct + word_ids[starts]
    for shift in (1, 2):
        _, keys, counts = np.unique(
            keys * n_distinct + word_ids[starts + shift],
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = counts[keys] > 1
        starts = starts[is_repeated]
        keys = keys[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return _segment_sums(is_covered, offsets)


def _window_entropy(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // ENTROPY_WINDOW_TOKENS))
    text_ids = offsets_to_segment_ids(window_offsets)
    bounds = np.append(
        offsets[text_ids]
        + offsets_to_positions(window_offsets) * ENTROPY_WINDOW_TOKENS,
        len(tokens),
    )
    window_sizes = np.diff(bounds)
    keys, counts = np.unique(
        offsets_to_segment_ids(bounds) << 32 | tokens, return_counts=True
    )
    keys = keys[counts > 1]
    counts = counts[counts > 1]
    max_bits = np.bincount(
        text_ids, window_sizes * np.log2(window_sizes), len(offsets) - 1
    )
    redundant_bits = np.bincount(
        text_ids[keys >> 32], counts * np.log2(counts), len(offsets) - 1
    )
    return _safe_divide(max_bits - redundant_bits, max_bits)
