"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mentionmesh.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from mentionmesh.llm.words import Words, rebatch_by_size, plan_slices

# Approximate maximum number of words in each task's token id cache.
CACHED_WORDS = 1_000_000

_SLICE_BYTES = 4 * 2**20
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_SPACING_PROBE = " One  two,\tthree's\n\n4 5\r\nü \x0b\x0c. "


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. ``ids`` holds little-endian uint32 values, and
    ``start`` is the chunk's token offset in the document. Null or empty text yields only ``end_id``.
    Rows are chunked independently, even if they share an id. ``tokenizer_path`` defaults to
    ``$TOKENIZER_DIR/word_bpe_49k.json``; the file is broadcast, so executors need no local copy.
    """
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).read_text("utf-8")
    chunk_batches = partial(
        _cut,
        definition=docs.sparkSession.sparkContext.broadcast(definition),
        size=capacity,
        end_id=end_id,
    )
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        chunk_batches, schema
    )


class _Encoder:
    """Text encoder that caches token ids per word when the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = np.array_equal(
            self._each([_SPACING_PROBE])[1], self._each(_SPACING_PROBE.split())[1]
        )
        self._separator = self._each([_SEPARATOR])[1]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        if not self._by_words:
            encoded_slices = [
                self._each(texts[text_slice].fill_null("").to_pylist())
                for text_slice in plan_slices(texts, 2**18)
            ]
            return tuple(map(np.concatenate, zip(*encoded_slices)))
        if len(self._words) > CACHED_WORDS:
            self._forget()
        words, num_cached = Words(texts), len(self._words)
        encoded_words = pa.concat_arrays(
            [self._words, words.values.cast(pa.string())]
        ).dictionary_encode()
        self._words = encoded_words.dictionary
        batch_starts = range(num_cached, len(self._words), _WORDS_PER_CALL)
        new_entries = [
            self._together(self._words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        self._sizes, self._ids = map(
            np.concatenate, zip((self._sizes, self._ids), *new_entries)
        )
        codes = encoded_words.indices.to_numpy()[num_cached:]
        sizes = self._sizes[codes]
        return (
            np.diff(sizes_to_offsets(sizes)[words.offsets]),
            self._ids[concat_ranges(sizes_to_offsets(self._sizes)[codes], sizes)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._sizes, self._ids = self._each([])

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(map(len, ids), np.int64), np.fromiter(
            chain.from_iterable(ids), "<u4"
        )

    def _together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string (twice as fast), or individually if any yields the separator's id."""
        strings = words.to_numpy(zero_copy_only=False).tolist()
        if len(self._separator) == 1:
            ids = self._each([f" {_SEPARATOR} ".join([*strings, ""])])[1]
            separator_positions = np.flatnonzero(ids == self._separator)
            if len(separator_positions) == len(strings):
                return (
                    np.diff(separator_positions, prepend=-1) - 1,
                    ids[ids != self._separator],
                )
        return self._each(strings)


def _cut(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, size: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_size(batches, _SLICE_BYTES):
        encoder = encoder or _Encoder(definition.value)
        token_counts, ids = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        chunk_counts = token_counts // size + 1
        doc_indices = sizes_to_segment_ids(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(token_counts[doc_indices] + 1 - chunk_indices * size, size)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * size,
                "length": lengths,
                "ids": binary_array(sizes_to_offsets(lengths), ids),
            }
        )
