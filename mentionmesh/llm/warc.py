"""Read and write pages as Zstandard-compressed WARC files with a trained dictionary.

Each file starts with a skippable frame containing the dictionary. Every record is a separate frame
to allow random access by offset, and the dictionary makes up for the poor compression of small frames.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha1, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from mentionmesh.llm.tables import annotate, sample_rows
from mentionmesh.llm.task_files import create_empty_folder, open_input_file, published
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import materialize

_DICTIONARY_MAGIC = 0x184D2A5D
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 8 * 2**20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload_bytes: int
    digest: bytes
    payload: bytes
    original: dict | None = None


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 110 * 1024,
    sample_records: int = 2000,
    max_sample_record_bytes: int = 64 * 1024,
    level: int = 6,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` in a new ``folder`` and return the index ``(page_id, file, offset, length)``.

    Each task writes one file. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest id becomes a response record and the others become revisit records. Null ids sort first,
    and rows tied for the largest id are all responses; identical rows share a record id. Null html is
    written as empty, a null url as ``about:blank``, and other columns are ignored. Empty input writes no files.

    The dictionary is trained on at most ``sample_records`` records of up to ``max_sample_record_bytes``.
    """
    folder = create_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        octet_length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    sample = sample_rows(
        pages,
        ["page_id", "url"],
        sample_records,
        col("payload_bytes") <= max_sample_record_bytes,
    )
    dictionary = _train_dictionary(
        [_Page(*row) for row in sample], date, dictionary_bytes
    )

    large_pages = pages.where(col("payload_bytes") >= min_revisit_bytes)
    digest_groups = aggregate(
        large_pages,
        [col("digest").alias("key")],
        original="max(struct(page_id, url))",
        copies="count(*)",
    )

    def build_revisit_columns(group):
        is_revisit = group.isNotNull() & ~group["original"]["page_id"].eqNullSafe(
            col("page_id")
        )
        return {
            "original": when(is_revisit, group["original"]),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }

    records = annotate(
        pages,
        col("digest"),
        materialize(digest_groups.where("copies > 1")),
        build_revisit_columns,
    )
    write_partition = partial(
        _write_file, folder=folder, dictionary=dictionary, level=level, date=date
    )
    return materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the archives in the ``file`` column, e.g. of the writer's index.

    Returns ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)``. Size
    and SHA-1 are computed from the bytes read. A revisit inherits them from the original response, whose
    page id is ``refers_to``; they are null if that response is not in the input files.
    ``payloads=False`` omits the ``payload`` column.
    """
    spark = files.sparkSession
    distinct_files = materialize(files.select("file").distinct())
    num_partitions = max(spark.sparkContext.defaultParallelism, distinct_files.count())
    read_partition = partial(_read_files, payloads=payloads)
    records = materialize(
        distinct_files.repartition(num_partitions).mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    )
    originals = materialize(
        originals.join(revisits, "refers_to_record", "left_semi").dropDuplicates(
            ["refers_to_record"]
        )
    )
    resolved = revisits.join(originals, "refers_to_record", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        *payload_columns[: 3 if payloads else 2],
    )


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {digest.hex()}').urn}>"


def _sha1_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _serialize_record(page: _Page, date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n"
    block = http_header.encode() + page.payload
    fields = {
        "WARC-Type": "revisit" if page.original else "response",
        "WARC-Record-ID": _record_id(page.page_id, page.url, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.url),
        "WARC-Payload-Digest": _sha1_label(page.digest),
        "WARC-Block-Digest": _sha1_label(hashlib.sha1(block).digest()),
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page.original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _record_id(
            page.original["page_id"], page.original["url"], page.digest
        )
        fields["WARC-Refers-To-Target-URI"] = _target_uri(page.original["url"])
        fields["WARC-Refers-To-Date"] = date
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _train_dictionary(sample: list[_Page], date: str, size: int) -> bytes:
    # Training fails with too few samples, so pad with empty records, which still contribute headers.
    empty_pages = [
        _Page(page_id, None, 0, hashlib.sha1().digest(), b"") for page_id in range(32)
    ]
    records = [_serialize_record(page, date) for page in empty_pages + sample]
    return zstandard.train_dictionary(
        size, records, k=256, d=6, split_point=1.0
    ).as_bytes()


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    level: int,
    date: str,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06}.warc.zst"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dictionary = zstandard.ZstdCompressor(
        level, write_checksum=True
    ).compress(dictionary)
    with published(path) as stream:
        offset = stream.write(
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
        for batch in chain([first_batch], batches):
            index_rows = []
            for row in batch.to_pylist():
                length = stream.write(
                    compressor.compress(_serialize_record(_Page(**row), date))
                )
                index_rows.append(
                    {
                        "page_id": row["page_id"],
                        "file": path,
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
            yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path in (name for batch in batches for name in batch["file"].to_pylist()):
        with open_input_file(path) as stream:
            for fields, block in _parse_records(_open_zstd_reader(stream), path):
                payload = block.partition(b"\r\n\r\n")[2]
                rows.append(
                    {
                        "page_id": (
                            int(fields["page-id"]) if "page-id" in fields else None
                        ),
                        "url": fields.get("warc-target-uri"),
                        "record_id": fields["warc-record-id"],
                        "record_type": fields["warc-type"],
                        "refers_to_record": fields.get("warc-refers-to"),
                        "payload_bytes": len(payload),
                        "payload_digest": hashlib.sha1(payload).hexdigest(),
                        "payload": payload if payloads else None,
                    }
                )
                batch_bytes += len(block)
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_zstd_reader(stream: pa.NativeFile) -> BinaryIO:
    magic, frame_size = struct.unpack("<II", stream.read(8))
    dictionary = None
    if magic == _DICTIONARY_MAGIC:
        dictionary_data = stream.read(frame_size)
        is_compressed = dictionary_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dictionary_data) if is_compressed else dictionary_data
        )
    else:
        stream.seek(0)
    return io.BufferedReader(
        zstandard.ZstdDecompressor(dictionary).stream_reader(
            stream, read_across_frames=True
        )
    )


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{path} holds a damaged record.")
        yield fields, block
