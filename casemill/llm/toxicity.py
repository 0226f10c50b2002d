"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on non-toxic text and one on toxic text. Every window of a text is
compressed with both. A window's gain is the number of bytes the toxic dictionary saves, and its residual
is the number of bytes it still needs. A logistic regression maps the rates of windows that pass each
(gain, residual) threshold to a probability. Rates are taken from the highest-scoring passage, so toxic
content is not diluted in long texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
    split_words,
    text_udf,
)
from casemill.llm.sampling import sample_per_class
from casemill.workspace import stage

NON_TOXIC_DICTIONARY_BYTES = 32 << 10
TOXIC_DICTIONARY_BYTES = 8 << 10
# (minimum gain, maximum residual) pairs, in bytes.
THRESHOLDS = tuple(product((1, 3, 5), (1, 2, 3, 4, np.inf)))
PASSAGE_WINDOWS = 400

# Prefix lengths used as stems, so that inflected forms of a word share their counts.
STEM_LENGTHS = (4, 5, 6, 7, 8, 24)
# Minimum odds ratio and log-likelihood ratio for a stem to count as a toxicity marker.
MIN_ODDS_RATIO = 40
MIN_EVIDENCE = 8.0

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Zstandard stores a block raw unless compression makes it smaller. This padding ensures it always does.
_TAIL_PADDING = bytes(32)
# Smoothing term added to the window count, so that a single unusual word does not flag a short text.
_PRIOR_WINDOWS = 50
_WINDOW_CACHE_SIZE = 1_000_000


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes
    window_words: int


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]
    intercept: float


def train_toxicity_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    window_words: int = 1,
    texts_per_class: int = 2000,
    max_sample_text_bytes: int = 10_000,
) -> ToxicityModel:
    """Train a toxicity model on the rows labelled 0 or 1.

    The dictionaries are trained on up to ``texts_per_class`` texts per label, each at most
    ``max_sample_text_bytes`` bytes long. Calibration uses the full text of every labelled row. If either
    label is absent, the model predicts the smoothed toxic rate for all texts. Scans the input three times.
    """
    df = labelled_df.select(
        F.col(label_column).cast("int"), F.make_valid_utf8(text_column)
    ).toDF("label", "text")
    df = df.filter(F.col("label").isin(0, 1))
    is_short = F.octet_length("text") <= max_sample_text_bytes
    counts = (
        df.groupBy("label")
        .agg(F.count("*"), F.approx_count_distinct(F.when(is_short, F.col("text"))))
        .collect()
    )
    class_counts, short_counts = (
        {row.label: row[column] for row in counts} for column in (1, 2)
    )
    if len(class_counts) < 2:
        log_odds = float(
            np.log((class_counts.get(1, 0) + 0.1) / (class_counts.get(0, 0) + 0.9))
        )
        return ToxicityModel(
            CompressionDictionaries(b"", b"", window_words),
            (0.0,) * len(THRESHOLDS),
            log_odds,
        )

    sample = sample_per_class(
        df.filter(is_short), "label", short_counts, texts_per_class, F.col("text")
    )
    sample = sample.toArrow().sort_by("text")
    is_toxic = sample["label"].to_numpy() == 1
    dictionaries = train_dictionaries(
        sample["text"].combine_chunks(), is_toxic, window_words
    )

    def make_batch_fn():
        compute_rates = CompressionGainScorer(dictionaries).rates
        return lambda texts: pa.array(
            compute_rates(texts).tolist(), pa.list_(pa.float64())
        )

    rates_df = stage(
        df.select(
            "label",
            text_udf("gain_rates", "array<double>", make_batch_fn)("text").alias(
                "rates"
            ),
        )
    )
    estimator = LogisticRegression(
        regParam=0.05 / sum(class_counts.values()),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    calibrator = estimator.fit(
        rates_df.select("label", array_to_vector(F.col("rates")).alias("features"))
    )
    return ToxicityModel(
        dictionaries, tuple(calibrator.coefficients.toArray()), calibrator.intercept
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, using all its windows. Null is scored as empty text."""

    def make_batch_fn():
        compute_rates = CompressionGainScorer(model.dictionaries).rates
        return lambda texts: pa.array(
            (1 + np.tanh((compute_rates(texts) @ model.weights + model.intercept) / 2))
            / 2
        )

    return text_udf("toxicity_score", "double", make_batch_fn)(text)


def train_dictionaries(
    texts: pa.Array, is_toxic: np.ndarray, window_words: int
) -> CompressionDictionaries:
    """Train one dictionary on the non-toxic texts and one on the marker words of the toxic texts.

    Most words in a toxic text are non-toxic. A dictionary trained on whole toxic texts would fill up
    with those words and differ from the non-toxic dictionary only by noise.
    """
    words, offsets = _split_normalized_words(texts)
    text_ids = offsets_to_segment_ids(offsets)
    is_marker = _is_toxic_marker(words, text_ids, is_toxic)

    def train(word_mask: np.ndarray, dict_size: int) -> bytes:
        passages = _join_words(
            words.filter(word_mask).dictionary_decode(),
            lengths_to_offsets(word_mask)[offsets],
        )
        samples = [
            f" {passage} ".encode() for passage in passages.to_pylist() if passage
        ]
        try:
            return zstandard.train_dictionary(
                dict_size, samples, k=32, d=6, split_point=1.0
            ).as_bytes()
        except zstandard.ZstdError:
            # Not enough training data: fall back to using the raw samples as the dictionary.
            return b"".join(samples)[-dict_size:]

    non_toxic_dict = train(~is_toxic[text_ids], NON_TOXIC_DICTIONARY_BYTES)
    return CompressionDictionaries(
        non_toxic_dict,
        train(is_toxic[text_ids] & is_marker, TOXIC_DICTIONARY_BYTES),
        window_words,
    )


class CompressionGainScorer:
    """Compresses text windows with both dictionaries, caching the result for each distinct window."""

    def __init__(self, dictionaries: CompressionDictionaries):
        self._window_words = dictionaries.window_words
        self._ordinary, self._toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content), write_dict_id=False
            ).compress
            for content in (dictionaries.ordinary, dictionaries.toxic)
        )
        self._overhead = len(zstandard.compress(_TAIL_PADDING))
        self._known: dict[str, int] = {}

    def _lengths(self, window: str) -> int:
        """Return both compressed sizes packed into one integer: non-toxic in the high 32 bits, toxic in the low."""
        if (packed_sizes := self._known.get(window)) is None:
            data = f" {window} ".encode() + _TAIL_PADDING
            packed_sizes = self._known[window] = len(self._ordinary(data)) << 32 | len(
                self._toxic(data)
            )
        return packed_sizes

    def rates(self, texts: pa.Array) -> np.ndarray:
        """Return, per text and threshold, the square root of the highest percentage of passing windows in a passage."""
        if len(self._known) > _WINDOW_CACHE_SIZE:
            self._known.clear()
        words, word_offsets = _split_normalized_words(texts)
        offsets = lengths_to_offsets(-(-np.diff(word_offsets) // self._window_words))
        text_ids = offsets_to_segment_ids(offsets)
        bounds = np.append(
            word_offsets[text_ids] + offsets_to_positions(offsets) * self._window_words,
            len(words),
        )
        windows = (
            words
            if self._window_words == 1
            else _join_words(words.dictionary_decode(), bounds).dictionary_encode()
        )
        distinct = windows.dictionary.to_numpy(zero_copy_only=False)
        non_toxic_sizes, toxic_sizes = np.divmod(
            np.fromiter(map(self._lengths, distinct), np.int64, len(distinct)), 1 << 32
        )
        window_ids = windows.indices.to_numpy()
        candidates = np.flatnonzero((non_toxic_sizes > toxic_sizes)[window_ids])
        gains = (non_toxic_sizes - toxic_sizes)[window_ids[candidates]]
        residuals = toxic_sizes[window_ids[candidates]] - self._overhead
        counts = np.zeros((len(THRESHOLDS), len(texts)), np.int64)
        for max_counts, (min_gain, max_residual) in zip(counts, THRESHOLDS):
            passed = candidates[(gains >= min_gain) & (residuals <= max_residual)]
            passage_ends = np.minimum(
                passed + PASSAGE_WINDOWS, offsets[text_ids[passed] + 1]
            )
            np.maximum.at(
                max_counts,
                text_ids[passed],
                np.searchsorted(passed, passage_ends) - np.arange(len(passed)),
            )
        return np.sqrt(
            100
            * counts
            / (np.minimum(np.diff(offsets), PASSAGE_WINDOWS) + _PRIOR_WINDOWS)
        ).T


def _split_normalized_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts with ``split_words``, then lowercase the words and replace punctuation with spaces."""
    words, offsets = split_words(texts)
    normalized = pc.utf8_trim(
        pc.replace_substring_regex(
            pc.utf8_lower(words.dictionary), _NON_WORD_PATTERN, " "
        ),
        " ",
    )
    return pa.DictionaryArray.from_arrays(words.indices, normalized), offsets


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )


def _is_toxic_marker(
    words: pa.DictionaryArray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the words with a stem that is significantly overrepresented in toxic texts."""
    is_marker = np.zeros(len(words.dictionary), bool)
    terminated_words = pc.binary_join_element_wise(
        words.dictionary.cast(pa.string()), "", " "
    )
    for length in STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        text_stem_pairs = np.sort(text_ids << 32 | stem_ids[words.indices.to_numpy()])
        text_stem_pairs = text_stem_pairs[np.diff(text_stem_pairs, prepend=-1) != 0]
        doc_freq = np.bincount(text_stem_pairs & 0xFFFFFFFF) + 1e-9
        toxic_freq = (
            np.bincount(text_stem_pairs & 0xFFFFFFFF, is_toxic[text_stem_pairs >> 32])
            + 1e-10
        )
        base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
        toxic_lift = toxic_freq / doc_freq / base_rate
        non_toxic_lift = (doc_freq - toxic_freq) / doc_freq / (1 - base_rate)
        log_likelihood_ratio = toxic_freq * np.log(toxic_lift) + (
            doc_freq - toxic_freq
        ) * np.log(non_toxic_lift)
        is_marker |= (
            (toxic_lift >= MIN_ODDS_RATIO * non_toxic_lift)
            & (log_likelihood_ratio >= MIN_EVIDENCE)
        )[stem_ids]
    return is_marker[words.indices.to_numpy()]
