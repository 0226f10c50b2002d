"""Parquet tables that jobs append to or upsert into across runs. Concurrent writers are not supported."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.sources.filesystem import FileSystem
from casemill.sources.outputs import SUCCESS_MARKER, overwrite_part_files


class AppendTable:
    """An append-only Parquet table. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self._schema = StructType.fromDDL(schema)
        self._storage = FileSystem(spark, path)

    def exists(self) -> bool:
        return self._storage.exists(self.path)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path) if self.exists() else reader.parquet()

    def append(self, df: DataFrame) -> None:
        df.select(*self._schema.names).write.mode("append").parquet(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, overwriting the output of any previous attempt."""
        overwrite_part_files(
            df.select(*self._schema.names), f"{self.path}/batch={batch_id}"
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a few delta folders.

    An upsert writes only the changed rows. After ``compact_after`` upserts the table is compacted into a new
    snapshot, and older ones can be cleaned up. If ``schema`` is given, an unwritten table reads as empty.
    """

    write_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        compact_after: int = 32,
    ):
        self.spark, self.path = spark, path
        self._key = list(key)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._compact_after = compact_after
        self._storage = FileSystem(spark, path)

    def exists(self) -> bool:
        return bool(self.folders())

    def folders(self) -> list[str]:
        """Return the paths of the current snapshot and its deltas, oldest first."""
        generation = self.generation()
        n_committed = bisect_left(
            range(1 << 16),
            True,
            key=lambda version: not self._is_written(generation, version),
        )
        return [self._folder(generation, version) for version in range(n_committed)]

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        folders = self.folders()
        if self._schema is None:
            if not folders:
                raise FileNotFoundError(f"There is no table at {self.path}")
            self._schema = self.spark.read.parquet(folders[0]).schema
        snapshot_df = self.spark.read.schema(self._schema).parquet(*folders[:1])
        if len(folders) < 2:
            return snapshot_df
        deltas_df = self.spark.read.schema(self._schema).parquet(*folders[1:])
        join_condition = [
            snapshot_df[name].eqNullSafe(deltas_df[name]) for name in self._key
        ]
        unchanged_df = snapshot_df.join(deltas_df, join_condition, "left_anti")
        if len(folders) > 2:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(F.desc("_file"))
            )
            deltas_df = deltas_df.withColumn("_file", F.col("_metadata.file_path"))
            deltas_df = deltas_df.withColumn("_age", recency_rank).filter("_age = 1")
        return unchanged_df.union(deltas_df.select(*self._schema.names))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        generation = self.generation() + 1
        self._write(df, self._folder(generation, 0))
        self._storage.touch(self._marker(generation))

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and replace stored rows with matching keys. ``df`` must have one row per key."""
        next_version = len(self.folders())
        if next_version == 0:
            self.replace(df)
            return
        self._write(df, self._folder(self.generation(), next_version))
        if next_version >= self._compact_after:
            self.replace(self.read())

    def generation(self) -> int:
        """Return the latest snapshot number, using binary search to avoid listing older snapshots."""
        return bisect_left(
            range(1, 1 << 24),
            True,
            key=lambda number: not self._storage.exists(self._marker(number)),
        )

    def _marker(self, generation: int) -> str:
        return f"{self.path}/_snapshots/{generation}"

    def _folder(self, generation: int, version: int) -> str:
        return f"{self.path}/{generation:08d}/{version:05d}"

    def _is_written(self, generation: int, version: int) -> bool:
        return self._storage.exists(
            f"{self._folder(generation, version)}/{SUCCESS_MARKER}"
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        self._schema = self._schema or df.schema
        df = df.select(*self._schema.names)
        overwrite_part_files(
            df,
            folder,
            lambda out_df, path: out_df.write.options(**self.write_options).parquet(
                path
            ),
        )
