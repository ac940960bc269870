"""File system helpers for any storage accessible to the Spark session (HDFS, object stores, local disk)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class Storage:
    """Wraps the Hadoop file system for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._files.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if `path` already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.rename_if_absent(temp_path, path)

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename a fully written file or folder. Return False if `target` already exists."""
        if self.exists(target):
            return False
        if self._files.rename(self._path(source), self._path(target)):
            return True
        if self.exists(target):
            return False
        raise OSError(f"could not rename {source} to {target}")

    def folder_until_exit(self, parent: str) -> str:
        """Create a subfolder of `parent` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a subfolder of `parent` that is deleted when the block exits."""
        folder = self._new_folder(parent)
        try:
            yield folder
        finally:
            self.remove(folder)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders created by this application."""
        self._files.delete(self._path(folder), True)

    def _new_folder(self, parent: str) -> str:
        folder = f"{parent.rstrip('/')}/eventlens-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder


def new_folder_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for a new folder. It is only read after the write completes, so `_SUCCESS` is skipped."""
    return rows.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
