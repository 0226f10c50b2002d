"""Backfill a streaming job from a stored table in several batches rather than one large batch."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.sources.filesystem import FileSystem
from casemill.sources.page_folder import stream_page_folder, write_page_folder
from casemill.streaming.runner import FILE_SOURCE_OPTIONS, stream_parquet_folder
from casemill.workspace import new_temp_path

DEFAULT_NUM_BATCHES = 3

# Starts a streaming query that terminates after processing all available data.
QueryStarter = Callable[[DataFrame], StreamingQuery]

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# The setting is session-wide, so concurrent replays must hold this lock while overriding and restoring it.
_file_writers_lock = threading.Lock()


@contextmanager
def _concurrent_file_writers(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Let each task write to ``n_files`` partitions concurrently, avoiding a sort by partition column."""
    with _file_writers_lock:
        previous_limit = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, n_files + 1)
        try:
            yield
        finally:
            spark.conf.set(_MAX_FILE_WRITERS_SETTING, previous_limit)


def replay_table(
    df: DataFrame, start_query: QueryStarter, n_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Split ``df`` into batches and replay them one at a time, resuming the query from its checkpoint for each."""
    spark = df.sparkSession
    folder = new_temp_path(spark, "replay")
    staging_dir = f"{folder}/waiting"
    input_dir = f"{folder}/inbox"
    batched_df = df.withColumn("delivery", F.monotonically_increasing_id() % n_batches)
    with _concurrent_file_writers(spark, n_batches):
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
    fs = FileSystem(spark, folder)
    fs.make_folder(input_dir)
    for batch_index in range(n_batches):
        if fs.exists(f"{staging_dir}/delivery={batch_index}"):
            fs.move(
                f"{staging_dir}/delivery={batch_index}",
                f"{input_dir}/delivery-{batch_index}",
            )
            start_query(
                stream_parquet_folder(spark, input_dir, df.schema)
            ).awaitTermination()


def replay_pages(
    files_df: DataFrame, start_query: QueryStarter, n_batches: int = DEFAULT_NUM_BATCHES
) -> str:
    """Like ``replay_table``, but write each ``(file_name, body)`` row as a page file. Return the page folder."""
    spark = files_df.sparkSession
    folder = new_temp_path(spark, "pages")
    for batch_index in range(n_batches):
        write_page_folder(
            files_df.filter(
                F.pmod(F.xxhash64("file_name"), F.lit(n_batches)) == batch_index
            ),
            folder,
        )
        start_query(
            stream_page_folder(spark, folder, **FILE_SOURCE_OPTIONS)
        ).awaitTermination()
    return folder
