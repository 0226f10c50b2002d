"""Working on a column of texts inside a task, a few megabytes at a time, with Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

# Spark's defaults suit narrow rows. With whole texts they make buffers of tens of megabytes, on and off the heap.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1900k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

SliceFunction = Callable[[pa.Array], pa.Array]


def configure_small_batches(spark: SparkSession) -> None:
    """Apply those of the ``SMALL_BATCHES`` that the session leaves open. Queries read them only when they run."""
    for name, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def text_udf(
    name: str, data_type: str, prepare: Callable[[], SliceFunction]
) -> Callable[[Column | str], Column]:
    """A ``sliced_udf`` of texts. Spark's strings may hold bytes that are not UTF-8; those arrive as U+FFFD."""
    return lambda text: sliced_udf(name, data_type, prepare)(F.make_valid_utf8(text))


def sliced_udf(
    name: str, data_type: str, prepare: Callable[[], SliceFunction]
) -> Callable[[Column | str], Column]:
    """A column function. ``prepare`` runs once per task; what it returns is applied to each of the ``slices``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for batch in batches:
            compute = compute or prepare()
            yield from map(compute, iter_slices(batch))
        # The worker lives on, and Arrow would keep for itself what this task has freed.
        pa.default_memory_pool().release_unused()

    configure_small_batches(SparkSession.active())
    apply.__name__ = name
    return F.arrow_udf(apply, data_type)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, with null as empty. A text over ``SLICE_BYTES`` is a run by itself."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")
            - 1
            - start
        )
        count = int(np.clip(fitting, 1, SLICE_ROWS))
        yield texts.slice(start, count)
        start += count


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, its place within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of a flat array."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts end to end, and their offsets."""
    joined = to_flat_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of characters other than ASCII white space, end to end, and the offsets of each text's words."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenCache:
    """Remembers the tokens of words, within a capacity that bounds a task's memory.

    When it is full the newer half goes, since the words that are met first are mostly the frequent ones.
    """

    def __init__(self, capacity: int = 200_000):
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def token_ids(
        self, words: pa.DictionaryArray, tokenize: Callable[[list[str]], list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the words end to end, and the offsets of each word's ids."""
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in distinct if word not in self._known]:
            self._known.update(zip(new, tokenize(new)))
        packed = pa.array([self._known[word] for word in distinct], pa.large_binary())
        data, offsets = to_flat_bytes(packed.take(words.indices))
        return data.view("<u4"), offsets // 4
