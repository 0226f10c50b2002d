"""Language identification with a nearest-centroid classifier.

Each text is a normalised TF-IDF vector of hashed character n-grams. Each language has several centroids,
fitted by spherical k-means, so that different registers or spellings are not averaged together. The most
cosine-similar centroid determines the language, and a text far from all centroids is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import (
    to_code_points,
    to_flat_bytes,
    iter_slices,
    to_struct_array,
    text_udf,
    configure_small_batches,
)
from casemill.llm.columns import optimizer_barrier, unwrap_columns, wrap_columns
from casemill.llm.sampling import sample_per_class
from casemill.llm.text_measures import build_script_lookup
from casemill.workspace import LARGE_ROW_WRITE_OPTIONS, stage

UNDETERMINED = "und"

MAX_NGRAM_SIZE = 3
FEATURE_BITS = 14
# Together with the number of features, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 500
# Short texts are far from any centroid, so rejection thresholds are set per length bucket: 1, 2-3, 4-7, ... letters.
N_LENGTH_BUCKETS = 12

_N_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_languages: np.ndarray
    # Cosine similarity threshold for acceptance, per language and length bucket.
    least_similarity: np.ndarray


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    texts_per_language: int = 600,
    rejection_ratio: float = 0.45,
) -> LanguageModel:
    """Train a model on the rows that have a language label and at least one letter.

    Centroids are fitted on up to ``texts_per_language`` full texts per language. Document frequencies
    and rejection thresholds use all training rows: the threshold is ``rejection_ratio`` times the mean
    similarity for the language and length bucket. Returns an empty model if there are no training rows.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    configure_small_batches(docs.sparkSession)
    labelled = docs.select(
        F.col(language_column).cast("string"), F.make_valid_utf8(text_column)
    )
    labelled = (
        labelled.toDF("language", "text").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    counts = labelled.groupBy("language").agg(
        F.approx_count_distinct("text"), F.count("*")
    )
    counts = counts.limit(MAX_LANGUAGES + 1).collect()
    class_sizes = {name: n_distinct for name, n_distinct, _ in counts}
    n_texts = sum(count for *_, count in counts)
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} different values"
        )
    languages = tuple(sorted(class_sizes))
    thresholds = np.zeros((len(languages), N_LENGTH_BUCKETS))
    if not languages:
        return LanguageModel(
            (),
            np.ones(_N_FEATURES),
            np.empty((0, _N_FEATURES)),
            np.empty(0, int),
            thresholds,
        )

    letter_lookup = docs.sparkSession.sparkContext.broadcast(build_script_lookup() > 0)
    idf = (
        1 + np.log((1 + n_texts) / (1 + _document_frequencies(labelled, letter_lookup)))
    ).astype(np.float32)

    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            _tfidf_unit_vector(row, idf).tobytes()
            for row, _ in _count_ngrams(texts, letter_lookup.value)
        )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = (
            to_flat_bytes(sample["vector"].combine_chunks().sort())[0]
            .view(np.float32)
            .reshape(len(sample), -1)
        )
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        return pa.table(
            {"language": sample["language"][:1], "centroids": [centroids.tobytes()]}
        )

    sample = sample_per_class(
        labelled, "language", class_sizes, texts_per_language, F.col("text")
    )
    vector = text_udf("tf_idf", "binary", lambda: vectorize)("text")
    sample = stage(
        sample.select("language", vector.alias("vector")), **LARGE_ROW_WRITE_OPTIONS
    )
    fitted = dict(
        sample.groupBy("language")
        .applyInArrow(fit_centroids, "language string, centroids binary")
        .collect()
    )
    centroids = [
        np.frombuffer(fitted.get(name, b""), np.float32).reshape(-1, _N_FEATURES)
        for name in languages
    ]
    centroid_languages = np.repeat(
        np.arange(len(languages)), [len(matrix) for matrix in centroids]
    )
    model = LanguageModel(
        languages, idf, np.vstack(centroids), centroid_languages, thresholds
    )

    predictions = labelled.select(
        "language", _nearest_centroid("text", model, letter_lookup).alias("guess")
    )
    score_if_correct = F.when(
        F.col("guess.lang_pred") == F.col("language"), F.col("guess.score")
    )
    mean_scores = (
        predictions.groupBy("language", "guess.length_class")
        .agg(F.avg(score_if_correct).alias("similarity"))
        .dropna()
    )
    for language, length_bucket, similarity in mean_scores.collect():
        thresholds[languages.index(language), length_bucket] = round(
            rejection_ratio * similarity, 6
        )
    return replace(model, least_similarity=np.maximum.accumulate(thresholds, axis=1))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score``, and a ``rejected`` flag for scores that are too low.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if
    the model is empty. Ties go to the language that sorts first. Texts are not truncated, duplicate rows
    are preserved, and the three output columns overwrite input columns of the same names. Needs no shuffle.
    """
    letter_lookup = docs.sparkSession.sparkContext.broadcast(build_script_lookup() > 0)
    rows = wrap_columns(
        docs,
        guess=optimizer_barrier(_nearest_centroid(text_column, model, letter_lookup)),
    )
    return unwrap_columns(
        rows,
        {name: F.col("guess")[name] for name in ("lang_pred", "score", "rejected")},
    )


def _count_ngrams(
    texts: pa.Array, is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the hashed n-gram counts and letter count of each text. Runs of non-letters collapse to one space."""
    for chunk in iter_slices(texts):
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise("", pc.utf8_lower(chunk), "", " ")
        )
        letter_mask = is_letter[code_points]
        code_points = np.where(letter_mask, code_points, np.uint32(0x20))
        keep_mask = letter_mask | np.roll(letter_mask, 1)
        keep_mask[offsets[:-1]] = True
        for start, end in zip(offsets[:-1], offsets[1:]):
            text = code_points[start:end][keep_mask[start:end]]
            hashes = [text * _HASH_MULTIPLIER]
            for shift in range(1, MAX_NGRAM_SIZE):
                hashes.append((hashes[-1][:-1] ^ text[shift:]) * _HASH_MULTIPLIER)
            hashes[0] = hashes[0][text != 0x20]
            yield np.bincount(
                np.concatenate(hashes) >> (32 - FEATURE_BITS), minlength=_N_FEATURES
            ), len(hashes[0])


def _tfidf_unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2-normalised TF-IDF vector. Square-root scaling keeps one frequent word from dominating."""
    vector = np.sqrt(counts.astype(np.float32)) * idf
    return vector / (np.sqrt(vector @ vector) or np.float32(1))


def _document_frequencies(labelled: DataFrame, letter_lookup: Broadcast) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_texts = np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            for counts, _ in _count_ngrams(batch["text"], letter_lookup.value):
                n_texts += counts > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(n_texts), "n_texts": n_texts[n_texts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, n_texts long"
    )
    frequencies = np.zeros(_N_FEATURES)
    for feature, n_texts in partial_counts.groupBy("feature").sum("n_texts").collect():
        frequencies[feature] = n_texts
    return frequencies


def _spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids. Clusters of at most a quarter of the average size are dropped as outliers."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        membership = assignments == np.arange(k)[:, None]
        centroids = (
            membership[membership.sum(axis=1) * 4 * k > len(vectors)].astype(np.float32)
            @ vectors
        )
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), np.float32(1e-9)
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _nearest_centroid(
    text: Column | str, model: LanguageModel, letter_lookup: Broadcast
) -> Column:
    def predict(texts: pa.Array) -> pa.StructArray:
        language_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        length_buckets = np.zeros(len(texts), np.int32)
        rejected = np.ones(len(texts), bool)
        for row, (counts, n_letters) in enumerate(
            _count_ngrams(texts, letter_lookup.value)
        ):
            if n_letters and len(model.centroids):
                cosines = model.centroids @ _tfidf_unit_vector(counts, model.idf)
                language_ids[row], scores[row] = model.centroid_languages[
                    cosines.argmax()
                ], min(cosines.max(), 1.0)
                length_buckets[row] = min(n_letters.bit_length(), N_LENGTH_BUCKETS) - 1
                rejected[row] = (
                    scores[row]
                    <= model.least_similarity[language_ids[row], length_buckets[row]]
                )
        labels = pa.array([*model.languages, UNDETERMINED]).take(language_ids)
        return to_struct_array(
            lang_pred=labels,
            score=scores,
            rejected=rejected,
            length_class=length_buckets,
        )

    return_type = (
        "struct<lang_pred: string, score: double, rejected: boolean, length_class: int>"
    )
    return text_udf("nearest_centroid", return_type, lambda: predict)(text)
