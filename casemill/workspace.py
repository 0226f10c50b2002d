"""Materialize intermediate results in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from casemill.sources.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Write options for rows of hundreds of kilobytes. A Parquet scan decodes thousands of rows at a
# time, but never more than one row group, so small row groups keep it within a task's memory.
LARGE_ROW_WRITE_OPTIONS = {"parquet.block.row.count.limit": "128"}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch", default=None)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is required on a cluster. In local mode it defaults to a folder in the warehouse directory.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return (
        folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    ).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, under the active scratch folder if there is one."""
    parent = _scratch_folder.get() or f"{get_shared_folder(spark)}/casemill"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that this thread materialized or staged within the block."""
    parent = f"{get_shared_folder(spark)}/casemill"
    with FileSystem(spark, parent).scratch_folder(parent) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate its lineage with a reliable checkpoint.

    Intended for aggregates and other narrow results that are read more than once. Inside a ``scratch``
    block the rows are staged instead, because only Spark's context cleaner can remove a checkpoint.
    """
    if _scratch_folder.get():
        return stage(rows)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage(
    rows: DataFrame, folder: str | None = None, **write_options: str
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    Intended for results with one row per report, where downstream reads benefit from column pruning. To keep
    a result after a ``scratch`` block exits, pass a ``folder`` obtained from ``new_temp_path`` before the block.
    """
    spark = rows.sparkSession
    folder = folder or new_temp_path(spark, "stage")
    rows.write.options(**write_options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
