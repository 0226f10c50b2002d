"""File system operations through the Hadoop API, so they work on any storage that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``. It only deletes folders created by ``scratch_folder``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")
        self._fs = self._path(location).getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def uri(self, path: str) -> str:
        """Return the fully qualified URI (with scheme and authority), which resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"Could not create the folder {folder}")

    def touch(self, path: str) -> None:
        """Create an empty file if it does not already exist."""
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def give_content(self, target: str, source: str) -> None:
        """Replace ``target`` with ``source`` in a single overwriting rename."""
        options = self._gateway.new_array(self._hadoop("Options$Rename"), 1)
        options[0] = self._hadoop("Options$Rename").OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def copy(self, source: str, target: str) -> None:
        """Copy a small file."""
        self._hadoop("FileUtil").copy(
            self._fs,
            self._path(source),
            self._fs,
            self._path(target),
            False,
            self._settings,
        )

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder that is hidden from Spark scans of ``parent`` and deleted on exit."""
        folder = f"{parent}/_scratch-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
