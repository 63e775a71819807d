"""List, read and extract zip archives of news records into rows of text on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. This module lists
directories itself so that no archive is silently dropped.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mentionmesh.files import HadoopPath, resolve_task_path
from mentionmesh.operators.relational import repartition_if_needed
from mentionmesh.scratch import Snapshot
from mentionmesh.sources.tables import file_stream_options, stream_parquet

UNPACKED_SCHEMA = "path STRING, entry_no INT, line_no BIGINT, entry_name STRING, value STRING, damage STRING"
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "entry_no": pa.int32(),
        "line_no": pa.int64(),
        "entry_name": pa.string(),
        "value": pa.string(),
        "damage": pa.string(),
    }
)
_TABLE_SCHEMA = "path STRING, content BINARY"
_LISTING_SCHEMA = "path STRING, location STRING, length BIGINT"

# Amount of decompressed text a task buffers, regardless of entry size. Smaller archives are decompressed only once.
_CHUNK_SIZE = 16 * 2**20

# Exceptions raised when reading a truncated, corrupt, encrypted or unsupported zip file.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(path, location, length)`` for every ``*.zip`` file under a directory, with paths relative to it.

    If ``path`` ends in ``.parquet``, read it as a ``(path, content)`` table of archives instead.
    """
    if path.endswith(".parquet"):
        return repartition_if_needed(
            spark.read.schema(_TABLE_SCHEMA).parquet(path), "path"
        )
    num_partitions = spark.sparkContext.defaultParallelism
    root = HadoopPath(spark, path).qualified().rstrip("/")
    listing_df = spark.range(0, 1, 1, 1).selectExpr(
        "'' AS path", "'' AS location", "bigint(NULL) AS length"
    )
    for recursive in (False, True):
        expand_dirs = partial(_list_folders, root=root, recursive=recursive)
        listing_df = listing_df.mapInArrow(expand_dirs, _LISTING_SCHEMA).repartition(
            num_partitions, "path"
        )
    return listing_df


def stream_archives(spark: SparkSession, path: str, manifest_path: str) -> DataFrame:
    """Stream the currently available archives, with the same schema as :func:`read_archives`.

    Newly discovered archives are appended to the table at ``manifest_path``, one file per micro-batch.
    """
    if path.endswith(".parquet"):
        return stream_parquet(spark, path, _TABLE_SCHEMA)
    HadoopPath(spark, manifest_path).make_folder()
    manifest_df = spark.read.schema(_LISTING_SCHEMA).parquet(manifest_path)
    options = file_stream_options(spark)
    batch_bytes = int(options.pop("maxBytesPerTrigger"))
    new_archives = Snapshot(
        read_archives(spark, path).join(manifest_df, "location", "left_anti"),
        volume="sum(length)",
    )
    if new_archives.count:
        new_archives.rows.repartition(
            new_archives.measured["volume"] // batch_bytes + 1
        ).write.mode("append").parquet(manifest_path)
    new_archives.discard()
    return (
        spark.readStream.schema(_LISTING_SCHEMA)
        .options(maxFilesPerTrigger="1", **options)
        .parquet(manifest_path)
    )


def unpack_archives(archives_df: DataFrame) -> DataFrame:
    """Extract the archives whose ``path`` ends in ``.zip`` into one row per line of text.

    Archives are read from the ``content`` or ``location`` column. Lines end at LF, CR or CRLF, and
    invalid UTF-8 bytes are replaced with U+FFFD. An archive that is empty, is truncated or fails a
    checksum produces no lines, only a single row with its ``path`` and the error in ``damage``.
    """
    source_col = "content" if "content" in archives_df.columns else "location"
    zip_files_df = archives_df.filter(col("path").endswith(".zip")).select(
        "path", source_col
    )
    return zip_files_df.mapInArrow(_unpack_batches, UNPACKED_SCHEMA)


def filter_valid_lines(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter("damage IS NULL").drop("damage")


def damaged_archives(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter("damage IS NOT NULL").select("path", "damage")


def _list_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory row (null ``length``) into its zip files and, unless ``recursive``, its subdirectories."""
    filesystem, base_path = resolve_task_path(root)
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        for directory in batch["path"].filter(batch["length"].is_null()).to_pylist():
            rows = []
            for entry in filesystem.get_file_info(
                FileSelector(f"{base_path}/{directory}", recursive=recursive)
            ):
                path = entry.path[len(base_path) :].lstrip("/")
                if path.endswith(".zip") if entry.is_file else not recursive:
                    rows.append(
                        {
                            "path": path,
                            "location": f"{root}/{path}",
                            "length": entry.size,
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks, buffered_size = [], 0
    for path, source in (row for batch in batches for row in zip(*batch.columns)):
        for chunk in _read_archive_chunks(path.as_py(), _fetch_archive(source.as_py())):
            chunks.append(chunk)
            buffered_size += len(chunk[4] or "") + len(chunk[0])
            if buffered_size >= _CHUNK_SIZE:
                yield from _split_lines(chunks)
                chunks, buffered_size = [], 0
    if chunks:
        yield from _split_lines(chunks)


def _fetch_archive(source: str | bytes | None) -> BinaryIO:
    """Load an archive into memory. Fetch errors fail the task and are never reported as archive corruption."""
    if not isinstance(source, str):
        return io.BytesIO(source)
    filesystem, path = resolve_task_path(source)
    with filesystem.open_input_file(path) as file:
        return io.BytesIO(file.read())


def _read_archive_chunks(path: str, content: BinaryIO) -> Iterator[tuple]:
    """Return rows matching ``UNPACKED_SCHEMA``, with a multi-line chunk in each ``value``."""
    try:
        archive = zipfile.ZipFile(content)
        if sum(entry.file_size for entry in archive.infolist()) <= _CHUNK_SIZE:
            return iter(list(_read_entry_chunks(path, archive)))
        # A checksum is verified only once its entry is fully read, so validate all entries before emitting any lines.
        for _ in _read_entry_chunks(path, archive):
            pass
    except _ZIP_ERRORS as error:
        return iter(
            [(path, None, None, None, None, f"{type(error).__name__}: {error}")]
        )
    return _read_entry_chunks(path, archive)


def _read_entry_chunks(path: str, archive: zipfile.ZipFile) -> Iterator[tuple]:
    for entry_no, entry in enumerate(archive.infolist()):
        line_no = 0
        with io.TextIOWrapper(
            archive.open(entry), encoding="utf-8", errors="replace"
        ) as stream:
            while text := stream.read(_CHUNK_SIZE) + stream.readline():
                yield path, entry_no, line_no, entry.filename, text.removesuffix(
                    "\n"
                ), None
                line_no += text.count("\n")


def _split_lines(chunks: list[tuple]) -> Iterator[pa.RecordBatch]:
    chunk_batch = pa.record_batch(list(zip(*chunks)), schema=_ARROW_SCHEMA)
    lines = pc.split_pattern(chunk_batch["value"], "\n").fill_null([None])
    chunk_indices = lines.value_parent_indices().to_numpy()
    line_offsets = (
        np.arange(len(chunk_indices)) - lines.offsets.to_numpy()[chunk_indices]
    )
    metadata = chunk_batch.drop_columns(["value"])
    for start in range(0, len(chunk_indices), 2**16):
        row_slice = slice(start, start + 2**16)
        line_batch = metadata.take(chunk_indices[row_slice]).add_column(
            4, "value", lines.values[row_slice]
        )
        yield line_batch.set_column(
            2, "line_no", pc.add(line_batch["line_no"], line_offsets[row_slice])
        )
