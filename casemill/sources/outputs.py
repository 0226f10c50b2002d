"""Job outputs: plain Parquet and CSV folders at fixed paths, overwritten on each run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from casemill.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

_MAX_LOGGED_ROWS = 20


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def overwrite_part_files(
    rows: DataFrame,
    folder: str,
    write_fn: Callable[[DataFrame, str], None] = _write_parquet,
) -> None:
    """Overwrite the part files in ``folder`` with ``rows``, which may be derived from that same folder.

    Spark's overwrite mode deletes the whole folder up front, including unrelated files, even if the job
    then fails. This writes to a staging folder first, then replaces the existing part files and overwrites
    any surplus ones with a zero-row file. Nothing is deleted, and other files are left untouched.
    """
    fs = FileSystem(rows.sparkSession, folder)

    def list_part_files(path: str) -> list[str]:
        return [name for name in fs.list_names(path) if name.startswith("part-")]

    if not fs.exists(folder):
        write_fn(rows, folder)
    else:
        with fs.scratch_folder(folder) as staging_dir:
            write_fn(rows, f"{staging_dir}/rows")
            write_fn(rows.limit(0), f"{staging_dir}/none")
            empty_part_path = (
                f"{staging_dir}/none/{list_part_files(f'{staging_dir}/none')[0]}"
            )
            for new_part, old_part in zip_longest(
                list_part_files(f"{staging_dir}/rows"), list_part_files(folder)
            ):
                if new_part:
                    fs.give_content(
                        f"{folder}/{old_part or new_part}",
                        f"{staging_dir}/rows/{new_part}",
                    )
                else:
                    fs.copy(empty_part_path, f"{folder}/{old_part}")
    fs.touch(f"{folder}/{SUCCESS_MARKER}")


@dataclass(frozen=True)
class Outputs:
    """Reads and writes named tables in a job's output folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(f"No run has written {name} to {self.folder}")
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        overwrite_part_files(rows, self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write and return a table like ``table``, and log its first rows."""
        stored_df = self.table(name, rows)
        if log.isEnabledFor(logging.INFO):
            for row in stored_df.take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return stored_df
