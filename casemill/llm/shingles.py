"""Word shingle sets, MinHash signatures, and exact Jaccard comparison of a bounded number of sets."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from casemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_slices,
    split_words,
    to_struct_array,
    text_udf,
)

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields a single shingle. A text with no words yields an empty set.
    """
    for chunk in iter_slices(texts):
        words, offsets = split_words(pc.ascii_lower(chunk))
        distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )[words.indices.to_numpy()]
        ngram_hashes = [word_hashes]
        for shift in range(1, shingle_words):
            prefix_hashes = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
            ngram_hashes.append(
                (prefix_hashes ^ prefix_hashes >> np.uint64(29)) + word_hashes[shift:]
            )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            extra_words = max(min(shingle_words, end - start) - 1, 0)
            shingles = np.sort(ngram_hashes[extra_words][start : end - extra_words])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def sketch(text: Column | str, shingle_words: int) -> Column:
    """Return a struct of a text's ``n_shingles``, 128-bit shingle set ``fingerprint`` and MinHash ``signature``."""
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=(SIGNATURE_TOKENS, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        values = shingles.astype(np.uint32)
        min_hashes = np.full(SIGNATURE_TOKENS, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
                out=min_hashes,
            )
        return (
            (min_hashes * _HASH_MULTIPLIER >> np.uint64(64 - 8 * TOKEN_BYTES))
            .astype(f"<u{TOKEN_BYTES}")
            .tobytes()
        )

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        sets = list(shingle_sets(texts, shingle_words))
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=pa.array(map(compute_signature, sets), pa.binary()),
        )

    return text_udf(
        "sketch",
        "struct<n_shingles: long, fingerprint: binary, signature: binary>",
        lambda: compute_sketches,
    )(text)


def merge_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into ``labels`` in place (union-find). Each label is the smallest index in its connected component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs with Jaccard similarity of at least ``threshold``, compared exactly as integers."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, set_ids = (
        shingles[order],
        offsets_to_segment_ids(lengths_to_offsets(sizes))[order],
    )
    bounds = np.flatnonzero(
        np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    )

    # Shingles that occur in exactly the same sets contribute equally, so collapse them into one weighted column.
    set_hashes = np.random.default_rng(0).integers(
        1 << 64, size=len(sets), dtype=np.uint64
    )
    shared_indices = np.flatnonzero(np.diff(bounds) > 1)
    membership_hashes = np.add.reduceat(set_hashes[set_ids], bounds[:-1])[
        shared_indices
    ]
    _, first_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    column_by_shingle = np.full(len(bounds) - 1, -1)
    column_by_shingle[shared_indices[first_indices]] = np.arange(len(first_indices))
    columns = np.repeat(column_by_shingle, np.diff(bounds))

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(weights), _SHINGLE_BATCH_SIZE):
        batch_weights = weights[start : start + _SHINGLE_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros((len(sets), len(batch_weights)))
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence * batch_weights) @ incidence.T
    intersections *= threshold.numerator + threshold.denominator
    return np.nonzero(
        np.triu(intersections >= np.add.outer(sizes, sizes) * threshold.numerator, 1)
    )
