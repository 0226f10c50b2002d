"""Helpers for starting streaming queries that store their checkpoints alongside their output tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from casemill.workspace import is_single_machine

# By default a file source ignores files a week older than the newest it has seen. Raise the limit to include late files.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d"}

# State grows with the number of distinct keys, so use RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Changelog checkpointing minimizes the upload per batch, but a restart has to replay the log key by key.
# ``availableNow`` queries therefore disable it and upload RocksDB's new files, which load without replay.
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_query_start_lock = threading.Lock()


def stream_parquet_folder(
    spark: SparkSession, folder: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream Parquet files as they land in ``folder`` or its subfolders, reading each file once."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **FILE_SOURCE_OPTIONS | options
    )
    return reader.parquet(folder)


@contextmanager
def _apply_state_store_defaults(
    spark: SparkSession, keeps_running: bool
) -> Iterator[None]:
    """Temporarily apply defaults for state store settings that are unset. A query copies them when it starts."""
    defaults = _STATE_SETTINGS | {_CHANGELOG_SETTING: str(keeps_running).lower()}
    if is_single_machine(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too many for a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to ``write_batch``, resuming from its checkpoint.

    ``every`` is the trigger interval, such as "1 minute". Without it, the query stops after processing all
    available data. The last batch is replayed after a failure, so ``write_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start_writer(df.sparkSession, writer, output, every)


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Like ``start``, but for a writer whose sink is already configured."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock, _apply_state_store_defaults(
        spark, keeps_running=bool(every)
    ):
        return writer.option("checkpointLocation", f"{output}/progress").start()


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the block, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
