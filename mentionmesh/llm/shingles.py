"""Word shingle sets and a near-duplicate prefilter with no false negatives.

Most shingles in a corpus occur only once. To identify them cheaply, each batch of texts is
hash-partitioned into buckets as packed blocks of six bytes per shingle, and each bucket reports
its duplicates. Shingles are deduplicated per batch, so frequent ones do not cause bucket skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from mentionmesh.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_offsets,
    struct_array,
)
from mentionmesh.llm.words import (
    Words,
    sliced_arrow_udf,
    hash_strings,
    rebatch_by_size,
    reduce_windows,
    find_window_starts,
)

# Approximate amount of input text per shingle bucket.
BUCKET_BYTES = 8 * 2**20

# Row indices in a batch of this size fit in 16 bits; the maximum value is reserved for "no row".
_SLICE_BYTES = 4 * 2**20
_ROW_SENTINEL = 0xFFFF
_SHARED_ROWS_SCHEMA = "block BIGINT, rows BINARY, roster ARRAY<STRUCT<key: BINARY, size: BIGINT, shared: BIGINT>>"


def shingle_set(text: Column, width: int) -> Column:
    """Return the 64-bit hashes of a text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        sizes, hashes = _compute_shingle_sets(texts, width)
        return list_array(sizes_to_offsets(sizes), hashes.view(np.int64))

    return sliced_arrow_udf(compute_shingle_lists, "ARRAY<BIGINT>")(text)


def count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count the distinct and shared shingles of ``(key, text)`` rows, returning ``(key, size, shared)``.

    ``shared`` is an upper bound. A text duplicated across partitions yields one row per partition.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // BUCKET_BYTES),
    )
    # Sorting makes duplicates adjacent and keeps batch boundaries deterministic across task retries.
    blocks = texts.sortWithinPartitions("key").mapInArrow(
        partial(_partition_shingles, width=width, buckets=buckets),
        f"bucket INT, shingles BINARY, {_SHARED_ROWS_SCHEMA}",
    )
    shared_rows = (
        blocks.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_shingle_rows, _SHARED_ROWS_SCHEMA)
    )
    return shared_rows.groupBy("block").applyInArrow(
        _sum_shared_counts, "key BINARY, size BIGINT, shared BIGINT"
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_hashes = np.insert(
        hash_strings(words.values), np.repeat(words.offsets[1:], padding), 0
    )
    starts, text_indices = find_window_starts(
        sizes_to_offsets(words.counts + padding), width
    )
    hashes = reduce_windows(padded_hashes, width)[starts]
    for start, end in pairwise(run_offsets(text_indices).tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(text_indices, hashes)[:-1]
    return (
        np.bincount(text_indices[distinct_indices], minlength=len(texts)),
        hashes[distinct_indices],
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    last_key = pa.array([b""])
    for batch_index, batch in enumerate(rebatch_by_size(batches, _SLICE_BYTES)):
        keys = batch["key"].cast(pa.binary())
        batch = batch.filter(
            pc.not_equal(keys, pa.concat_arrays([last_key, keys[:-1]]))
        )
        last_key = keys[-1:]
        if not batch.num_rows:
            continue
        block_id = TaskContext.get().partitionId() << 32 | batch_index
        sizes, hashes = _compute_shingle_sets(batch["text"], width)
        postings = np.sort(
            hashes >> 16 << 16 | sizes_to_segment_ids(sizes).view(np.uint64)
        )
        shingles = postings >> 16
        row_indices = postings.astype(np.uint16)
        run_bounds = run_offsets(shingles)
        is_shared = np.diff(run_bounds) > 1
        local_shared_counts = np.bincount(
            row_indices[np.repeat(is_shared, np.diff(run_bounds))], minlength=len(sizes)
        )
        shingles = shingles[run_bounds[:-1]]
        row_indices = np.where(is_shared, _ROW_SENTINEL, row_indices[run_bounds[:-1]])

        bucket_ids = ((shingles >> 16) * buckets >> 32).astype(np.int32)
        bucket_offsets = run_offsets(bucket_ids)
        # Append a block with no shingles to carry the per-text metadata (roster) through both shuffles.
        target_buckets = np.append(
            bucket_ids[bucket_offsets[:-1]],
            np.int32(hash((block_id, batch_index)) % buckets),
        )
        bucket_offsets = np.append(bucket_offsets, bucket_offsets[-1])
        text_metadata = struct_array(
            key=batch["key"], size=sizes, shared=local_shared_counts
        )
        yield pa.record_batch(
            {
                "bucket": target_buckets,
                "shingles": binary_array(bucket_offsets, shingles.astype(np.uint32)),
                "block": np.full(len(target_buckets), block_id),
                "rows": binary_array(bucket_offsets, row_indices),
                "roster": list_array(
                    np.append(np.zeros_like(target_buckets), len(text_metadata)),
                    text_metadata,
                ),
            }
        )


def _find_shared_shingle_rows(blocks: pa.Table) -> pa.Table:
    """Filter each block to the row indices whose shingle occurs more than once in the bucket."""
    offsets, data = get_binary_buffers(blocks["shingles"].combine_chunks())
    shingles = data.view(np.uint32).astype(np.uint64)
    postings = np.sort(shingles << 32 | np.arange(len(shingles), dtype=np.uint64))
    counts = np.diff(run_offsets(postings >> 32))
    shared_positions = np.sort(
        postings[np.repeat(counts > 1, counts)].astype(np.uint32)
    )
    row_indices = get_binary_buffers(blocks["rows"].combine_chunks())[1].view(np.uint16)
    shared_rows = binary_array(
        np.searchsorted(shared_positions, offsets // 4), row_indices[shared_positions]
    )
    return pa.table(
        {"block": blocks["block"], "rows": shared_rows, "roster": blocks["roster"]}
    )


def _sum_shared_counts(answers: pa.Table) -> pa.Table:
    text_metadata = answers["roster"].combine_chunks().flatten()
    row_indices = get_binary_buffers(answers["rows"].combine_chunks())[1].view(
        np.uint16
    )
    shared_counts = text_metadata.field("shared").to_numpy() + np.bincount(
        row_indices[row_indices != _ROW_SENTINEL], minlength=len(text_metadata)
    )
    return pa.table(
        {
            "key": text_metadata.field("key"),
            "size": text_metadata.field("size"),
            "shared": shared_counts,
        }
    )
