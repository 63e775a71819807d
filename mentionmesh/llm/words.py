"""Vectorized tokenization of Arrow text batches, and hashing of words and sliding word windows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from mentionmesh.llm.arrays import (
    get_binary_buffers,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    sliding_uint64_view,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Approximate bytes of text a task processes at a time, to bound its memory. A longer text gets its own slice.
SLICE_BYTES = 2**20
# Fixed overhead added per row, so that slices of empty texts are also bounded.
ROW_BYTES = 128

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_STRING_BYTES = 32


class Words:
    """The words of a batch of texts, split on ASCII whitespace. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        self.values: pa.Array = tokens.values
        self.offsets: np.ndarray = tokens.offsets.to_numpy().astype(np.int64)
        is_word = pc.binary_length(self.values).to_numpy() > 0
        if not is_word.all():
            self.values, self.offsets = (
                self.values.filter(is_word),
                sizes_to_offsets(is_word)[self.offsets],
            )
        self.counts: np.ndarray = np.diff(self.offsets)


def find_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and text index of each window of ``width`` words that fits within one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), sizes_to_segment_ids(counts)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit integers."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> 32
    mixed *= _MIXER
    mixed ^= mixed >> 32
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    offsets, data = get_binary_buffers(strings)
    starts, sizes = offsets[:-1], np.diff(offsets)
    chunks = sliding_uint64_view(np.concatenate((data, np.zeros(8, np.uint8))))
    hashes = combine(
        sizes.view(np.uint64) + 1, chunks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for pos in range(8, _SHORT_STRING_BYTES, 8):
        remaining = sizes[pending] - pos
        hashes[pending] = combine(
            hashes[pending],
            chunks[starts[pending] + pos] & _BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in pending],
        "u8",
    )
    return hashes


def reduce_windows(
    values: np.ndarray, width: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, by default to a hash, in ``log2(width)`` steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values


def plan_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return row slices that split a batch into chunks of about ``size`` bytes."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(run_offsets(ends // size).tolist())
    ]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches so that each holds about ``size`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in plan_slices(batch["text"], size)
    )


def sliced_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF that runs slice by slice. Its first argument must be the text column."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = plan_slices(columns[0]) or [slice(0, 0)]
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    # Mark the UDF nondeterministic, or the optimizer copies it into each pushed-down filter and evaluates it twice.
    return arrow_udf(apply, return_type).asNondeterministic()
