"""File utilities for any file system Spark supports: HDFS, object stores and local disk."""

from __future__ import annotations

import os
import uuid

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def resolve_task_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a :meth:`HadoopPath.qualified` URI to a PyArrow file system and path, as tasks have no JVM access."""
    if "://" in uri and not uri.startswith("file:"):
        scheme, _, rest = uri.replace("s3a://", "s3://", 1).partition("://")
        authority, _, path = rest.partition("/")
        filesystem, base_path = FileSystem.from_uri(f"{scheme}://{authority}/")
        return filesystem, f"{base_path.rstrip('/')}/{path}"
    return LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self, temporary: bool = False) -> None:
        """Create the directory if it doesn't exist. If ``temporary``, delete it on JVM exit."""
        self._system.mkdirs(self._path)
        if temporary:
            self._system.deleteOnExit(self._path)

    def children(self, glob: str = "*") -> list[str]:
        """List the names of the directory entries that match ``glob``."""
        statuses = self._system.listStatus(
            self._path, self._java("org.apache.hadoop.fs.GlobFilter")(glob)
        )
        return [statuses[i].getPath().getName() for i in range(len(statuses))]

    def claim(self, text: str) -> bool:
        """Atomically create the file with ``text`` unless it exists. Only one concurrent writer succeeds."""
        temp_path = self._path.suffix(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._system.getUri().getScheme() != "file":
                return not self._system.exists(self._path) and self._system.rename(
                    temp_path, self._path
                )
            # Use a hard link because a local rename would overwrite a concurrent writer's file.
            os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)
