"""Metadata operations on the Hadoop file system for a given location."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from wardlens.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A PyArrow file system for use in Python tasks, and a folder path on it.
ArrowLocation = tuple[arrow_fs.FileSystem, str]


def connect(qualified_root: str) -> ArrowLocation:
    """Open a shared mount, `hdfs://`, `s3a://` or `gs://` with the executor's own credentials."""
    if qualified_root.startswith("file:"):
        return arrow_fs.LocalFileSystem(), qualified_root.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", qualified_root))


class FileSystem:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """List the names of the files and folders directly inside a folder."""
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def remove_own(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths created by the current run."""
        self._fs.delete(self._path(path), True)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a string that changes when a file or folder is rewritten or appended to."""
        summary = self._fs.getContentSummary(self._path(path))
        modified = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified}"

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that does not exist yet."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, path: str) -> dict:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the `with` block exits."""
        folder = self.make_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_own(folder)
            self._fs.cancelDeleteOnExit(self._path(folder))
