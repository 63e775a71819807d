"""Serialize numeric arrays into compact packets, keyed by graph block, for Spark to shuffle and store."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKET_SCHEMA = "block INT, other INT, kind STRING, arrays BINARY"
# Sentinel block ID for hub vertices, which are not assigned to a block.
HUB_BLOCK_ID = -1
# Approximate number of rows a task serializes at a time.
ROWS_PER_CHUNK = 1_000_000

# Array header: dtype, uncompressed size and compressed size in bytes.
_HEADER_FORMAT = "<3sII"
_EMPTY = np.empty(0, np.int64)

VertexColumns = dict[str, np.ndarray]


class Tile(NamedTuple):
    """Directed edges from one block to the ``dst`` vertices of a destination block.

    ``near`` indexes the source block's members, and ``far`` indexes the values sent by the destination block.
    """

    near: np.ndarray
    far: np.ndarray
    weights: np.ndarray
    dst: np.ndarray


class Block:
    """A graph partition: ``members`` sorted by vertex ID, with edges grouped into ``tiles`` by destination block."""

    def __init__(self, packets: pa.Table, attributes: Sequence[str]):
        """Load vertices with the given ``attributes`` and ``(src, dst, weight, other)`` edges from ``packets``."""
        self.number = packets["block"][0].as_py()
        payloads = deserialize_packets(packets)
        members = dict(
            zip(
                attributes,
                payloads["members"].get(self.number, [_EMPTY] * len(attributes)),
            )
        )
        id_order = np.argsort(members["id"])
        self.members: VertexColumns = {
            name: column[id_order] for name, column in members.items()
        }
        self.tiles: dict[int, Tile] = {}
        *edges, dst_blocks = payloads["arcs"].get(self.number, [_EMPTY] * 4)
        for dst_block, (src, dst, weights) in split(edges, dst_blocks):
            dst_indices = (
                dst
                if dst_block == HUB_BLOCK_ID
                else np.unique(dst, return_inverse=True)[1]
            )
            self.tiles[dst_block] = Tile(
                np.searchsorted(self.members["id"], src), dst_indices, weights, dst
            )


def pack_rows(df: DataFrame, kind: str) -> DataFrame:
    """Pack numeric rows into packets, using the last column as the destination block ID."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            *columns, block_ids = (column.to_numpy() for column in chunk.columns)
            yield from serialize_packets(
                partition_by_block(columns, block_ids, kind)
            ).to_batches()

    return df.mapInArrow(pack_chunks, PACKET_SCHEMA)


def empty_packets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PACKET_SCHEMA).limit(0)


def process_block_packets(
    packets: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], Iterable[tuple]],
) -> DataFrame:
    """Cogroup ``packets`` and ``messages`` by block, apply ``func`` and serialize its output as packets."""
    cogrouped = packets.groupBy("block").cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda left, right: serialize_packets(func(left, right)), PACKET_SCHEMA
    )


def partition_by_block(
    columns: Sequence[np.ndarray], block_ids: np.ndarray, kind: str
) -> Iterator[tuple]:
    """Partition the rows of ``columns`` by ``block_ids``, yielding one packet per block."""
    return (
        (block_id, block_id, kind, arrays)
        for block_id, arrays in split(columns, block_ids)
    )


def serialize_packets(packets: Iterable[tuple]) -> pa.Table:
    """Serialize ``(block, other, kind, arrays)`` tuples into an Arrow table."""
    schema = pa.schema(
        {
            "block": pa.int32(),
            "other": pa.int32(),
            "kind": pa.string(),
            "arrays": pa.binary(),
        }
    )
    rows = [
        (*metadata, b"".join(map(_compress_array, arrays)))
        for *metadata, arrays in packets
    ]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def deserialize_packets(*tables: pa.Table) -> dict[str, dict[int, list[np.ndarray]]]:
    """Decode packets into ``{kind: {other: arrays}}`` in key order, concatenating those that share both keys."""
    chunks = defaultdict(list)
    payloads = defaultdict(dict)
    for row in (row for table in tables for row in table.to_pylist()):
        chunks[row["kind"], row["other"]].append(_decode_arrays(row["arrays"]))
    for kind, other_block in sorted(chunks):
        payloads[kind][other_block] = [
            np.concatenate(column) for column in zip(*chunks[kind, other_block])
        ]
    return payloads


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def split(
    columns: Sequence[np.ndarray], keys: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each distinct key with its rows of ``columns``, sorted by the first column."""
    order = np.lexsort((columns[0], _downcast_array(keys)))
    for indices in np.split(order, run_starts(keys[order]))[1:]:
        yield int(keys[indices[0]]), [column[indices] for column in columns]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= ROWS_PER_CHUNK:
            yield pa.Table.from_batches(chunk)
            chunk, num_rows = [], 0
    if chunk:
        yield pa.Table.from_batches(chunk)


def _downcast_array(array: np.ndarray) -> np.ndarray:
    """Downcast a non-negative integer array to the smallest dtype that fits. Return other arrays unchanged."""
    is_nonnegative_int = array.dtype.kind == "i" and array.min(initial=0) >= 0
    return (
        array.astype(np.min_scalar_type(array.max(initial=0)))
        if is_nonnegative_int
        else array
    )


def _compress_array(array: np.ndarray) -> bytes:
    """Compress an array losslessly with zstd. Byte-shuffle it first, because high-order bytes rarely vary."""
    array = np.ascontiguousarray(_downcast_array(array))
    compressed = pa.compress(
        array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )
    return (
        struct.pack(
            _HEADER_FORMAT, array.dtype.str.encode(), array.nbytes, len(compressed)
        )
        + compressed
    )


def _decode_arrays(payload: bytes) -> Iterator[np.ndarray]:
    stream = BytesIO(payload)
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        dtype_code, raw_size, compressed_size = struct.unpack(_HEADER_FORMAT, header)
        dtype = np.dtype(dtype_code.decode())
        shuffled = pa.decompress(
            stream.read(compressed_size), raw_size, "zstd", asbytes=True
        )
        array = (
            np.frombuffer(shuffled, np.uint8)
            .reshape(dtype.itemsize, -1)
            .T.ravel()
            .view(dtype)
        )
        yield array.astype(np.float64 if dtype.kind == "f" else np.int64, copy=False)
