"""Direct file I/O from Spark tasks on a shared mount, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import SparkSession

from mentionmesh.files import HadoopPath, resolve_task_path


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a task output folder and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    folder = HadoopPath(spark, path)
    folder.make_folder()
    if folder.children():
        raise FileExistsError(f"{path} is not empty.")
    return folder.qualified()


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its previous output."""
    filesystem, path = resolve_task_path(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_task_path(uri)
    return filesystem.open_input_file(path)


def read_file_buffer(uri: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped for local or mounted paths and read into memory otherwise."""
    filesystem, path = resolve_task_path(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return file.read_buffer()
