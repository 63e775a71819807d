"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units.

Windows of canonical tokens are hash-joined. A size-bounded Bloom filter of the benchmark windows
prunes nearly all corpus windows before the join; it can give false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from mentionmesh.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    struct_array,
)
from mentionmesh.llm.tables import annotate, text_key
from mentionmesh.llm.templates import LITERAL, NAME, Tokens
from mentionmesh.llm.words import combine, rebatch_by_size, reduce_windows
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import Snapshot, materialize

# Bloom filter size: bits per benchmark window, capped at 32 MB in total.
BITS_PER_WINDOW = 1024
MAX_TABLE_BITS = 2**28

# Tokenization modes (the ``reading`` column): verbatim, word-level slots and phrase-level slots.
_VERBATIM, _WORD_SLOTS, _PHRASE_SLOTS = range(3)

_WINDOWS = (
    "tokens INT, position INT, first_token INT, last_token INT, width INT, reading INT, window BIGINT, "
    "opening BIGINT, slots ARRAY<STRUCT<kind: TINYINT, value: BIGINT>>"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_match: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return ``(key, item_id, matched_tokens, item_tokens, is_verbatim)`` per distinct text and matched item.

    An item window matches if the text has the same tokens, ignoring case and punctuation, or the same
    template. Substituted names and numbers may differ in word count. A template window that is mostly
    slots is widened until it contains half a ``window`` of literals or spans the whole item. An item with
    fewer literals needs at least one and must not be mostly names, or it would match any row of numbers
    or heading. Template windows at the same alignment count only if their slots are consistent: values
    repeated in the item must repeat in the text, and distinct names must stay distinct. An item matches
    if such windows cover ``min_match`` of its tokens, or all tokens of a shorter item. Items shorter than
    ``min_item_tokens`` are skipped as too generic.
    """
    min_item_tokens = min(min_item_tokens, window)
    items = benchmark.select(
        col("item_id").cast("long"), text_key(col("text")).alias("item"), "text"
    )
    extract_windows = partial(
        _extract_item_windows, window=window, shortest=min_item_tokens
    )
    windows = items.mapInArrow(
        extract_windows, f"item_id BIGINT, item BINARY, {_WINDOWS}"
    )
    item_windows = Snapshot(windows, widths="collect_set(width)")
    extract_windows = partial(
        _extract_text_windows,
        window=window,
        widths=list(item_windows.measured["widths"] or []),
        bits=_broadcast_bloom_filter(item_windows),
    )
    doc_windows = docs.select(text_key(col("text")).alias("key"), "text").mapInArrow(
        extract_windows, f"key BINARY, {_WINDOWS}"
    )

    join_keys = ["window", "width", "reading"]
    doc_windows = materialize(
        doc_windows.selectExpr(
            "key", "position AS found_at", "slots AS found_slots", *join_keys
        ).distinct()
    )
    window_matches = doc_windows.join(
        item_windows.rows.hint("shuffle_hash"), join_keys
    ).selectExpr(
        "key",
        "struct(item_id, item, tokens) AS item",
        "reading",
        "found_at - position AS alignment",
        "sequence(first_token, last_token) AS places",
        "zip_with(slots, found_slots, (a, b) -> struct(a.kind AS kind, a.value AS was, b.value AS now)) AS changes",
    )
    # An alignment has at most one row for each window of its item.
    alignments = aggregate(
        window_matches,
        ["key", "item", "reading", "alignment"],
        places="array_distinct(flatten(collect_set(places)))",
        changes="array_distinct(flatten(collect_set(changes)))",
    )
    consistent = alignments.withColumn(
        "names", expr(f"filter(changes, change -> change.kind = {NAME})")
    ).filter(
        "size(array_distinct(changes.was)) = size(changes) AND size(array_distinct(names.now)) = size(names)"
    )
    coverage = aggregate(
        consistent.selectExpr("key", "item", "reading", "explode(places) AS place"),
        ["key", "item"],
        matched_tokens="size(collect_set(place))",
        verbatim_tokens=f"size(collect_set(IF(reading = {_VERBATIM}, place, NULL)))",
    )
    return coverage.filter(
        f"matched_tokens >= least({min_match}, item.tokens)"
    ).selectExpr(
        "key",
        "item.item_id",
        "matched_tokens",
        "item.tokens AS item_tokens",
        "verbatim_tokens = matched_tokens AS is_verbatim",
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the maximum ``matched_tokens`` of any item.

    ``options`` are passed to :func:`find_benchmark_matches`. The result depends only on a row's text, so
    duplicates get the same result. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. An item with a null id still flags the row, but is omitted from ``item_ids``.
    """
    matches = find_benchmark_matches(docs, benchmark, **options)
    summaries = aggregate(
        matches,
        ["key"],
        item_ids="sort_array(collect_set(item_id))",
        tokens="max(matched_tokens)",
    )
    return annotate(
        docs,
        text_key(col("text")),
        materialize(summaries),
        lambda summary: {
            "contaminated": summary.isNotNull(),
            "item_ids": coalesce(summary["item_ids"], array()),
            "matched_tokens": coalesce(summary["tokens"], lit(0)),
        },
    )


def _broadcast_bloom_filter(windows: Snapshot) -> Broadcast:
    """Broadcast a Bloom filter that sets two bits of one word per window and per prefix of a widened window."""
    num_words = max(1, min(windows.count * BITS_PER_WINDOW, MAX_TABLE_BITS) // 64)
    words = aggregate(
        windows.rows.selectExpr("explode(array(window, opening)) AS window"),
        [expr(f"shiftrightunsigned(window, 12) % {num_words} AS word")],
        bits="bit_or(shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63)))",
    ).toArrow()
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return windows.rows.sparkSession.sparkContext.broadcast(
        bloom_filter.view(np.uint64)
    )


def _iter_tokenizations(texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
    tokens = Tokens.read(texts)
    yield _VERBATIM, tokens.without_slots()
    # Phrase slots alone are not enough: a heading just before an item would merge with the item's leading name.
    yield _WORD_SLOTS, tokens
    yield _PHRASE_SLOTS, tokens.with_phrases()


def _hash_windows(template: np.ndarray, width: int) -> np.ndarray:
    return combine(reduce_windows(template, width), np.uint64(width))


def _hash_windows_at(
    template: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the windows at ``starts``, which must be ascending. Only their tokens are read, each once."""
    sizes = np.minimum(np.diff(starts, append=len(template)), width)
    return _hash_windows(template[concat_ranges(starts, sizes)], width)[
        sizes_to_offsets(sizes)[:-1]
    ]


def _compute_item_spans(tokens: Tokens, window: int, shortest: int) -> np.ndarray:
    """Return the starts and widths of item windows. Windows with too few literals are widened right, then left."""
    token_counts = np.diff(tokens.offsets)
    window_counts = np.where(
        token_counts >= shortest, np.maximum(token_counts - window, 0) + 1, 0
    )
    starts = concat_ranges(tokens.offsets[:-1], window_counts)
    item_indices = sizes_to_segment_ids(window_counts)
    item_starts = tokens.offsets[item_indices]
    item_ends = tokens.offsets[item_indices + 1]
    ends = np.minimum(starts + window, item_ends)
    literal_cumsum = sizes_to_offsets(tokens.kinds == LITERAL)
    min_literals = (ends - starts + 1) // 2
    # Skip windows inside a long run of slots; the adjacent widened windows already cover it.
    keep_mask = (
        (literal_cumsum[ends] > literal_cumsum[starts])
        | (starts == item_starts)
        | (ends == item_ends)
    )
    ends = np.clip(
        np.searchsorted(literal_cumsum, literal_cumsum[starts] + min_literals),
        ends,
        item_ends,
    )
    starts = np.clip(
        np.searchsorted(literal_cumsum, literal_cumsum[ends] - min_literals, "right")
        - 1,
        item_starts,
        starts,
    )
    return np.unique(np.stack([starts, ends - starts])[:, keep_mask], axis=1)


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], window: int, shortest: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        for reading, tokens in _iter_tokenizations(batch["text"]):
            build_batch = partial(
                _build_window_batch, batch, tokens, tokens.template(), reading, window
            )
            starts, widths = _compute_item_spans(tokens, window, shortest)
            for width in np.unique(widths).tolist():
                yield build_batch(starts[widths == width], width)


def _extract_text_windows(
    batches: Iterator[pa.RecordBatch], window: int, widths: list[int], bits: Broadcast
) -> Iterator[pa.RecordBatch]:
    bloom_filter = bits.value

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        words = bloom_filter[((hashes >> 12) % len(bloom_filter)).view(np.int64)]
        return (words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1 > 0

    for batch in rebatch_by_size(batches, 2 * 2**20):
        for reading, tokens in _iter_tokenizations(batch["text"]):
            template = tokens.template()
            build_batch = partial(
                _build_window_batch, batch, tokens, template, reading, window
            )
            prefix_widths = {min(width, window) for width in widths}
            candidate_starts = {
                width: np.flatnonzero(might_contain(_hash_windows(template, width)))
                for width in prefix_widths
            }
            for width in widths:
                starts = candidate_starts[min(width, window)]
                # Hash widened windows only where their prefix passed the filter, to avoid a pass over all tokens.
                if width > window:
                    starts = starts[starts + width <= len(template)]
                    starts = starts[
                        might_contain(_hash_windows_at(template, starts, width))
                    ]
                if len(starts):
                    yield build_batch(starts, width)


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    template: np.ndarray,
    reading: int,
    window: int,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build one row per window at ``starts``, skipping windows that span texts and overly generic templates."""
    row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[row_indices + 1]
    row_indices, positions = row_indices[in_bounds], starts[
        in_bounds, None
    ] + np.arange(width)
    is_slot = tokens.kinds[positions] != LITERAL
    slot_counts = is_slot.sum(axis=1)
    name_counts = (tokens.kinds[positions] == NAME).sum(axis=1)
    is_specific = (2 * (width - slot_counts) >= window) | (
        (slot_counts < width) & (2 * name_counts <= width)
    )
    keep_mask = (reading == _VERBATIM) | ((slot_counts > 0) & is_specific)
    row_indices, starts, slots = (
        row_indices[keep_mask],
        positions[keep_mask, 0],
        positions[keep_mask][is_slot[keep_mask]],
    )
    slot_values = struct_array(
        kind=tokens.kinds[slots].view(np.int8),
        value=tokens.values[slots].view(np.int64),
    )
    text_offsets = tokens.places[tokens.offsets]
    return pa.record_batch(
        {
            **{
                name: batch[name].take(row_indices)
                for name in batch.schema.names
                if name != "text"
            },
            "tokens": np.diff(text_offsets)[row_indices].astype(np.int32),
            "position": (starts - tokens.offsets[row_indices]).astype(np.int32),
            "first_token": (tokens.places[starts] - text_offsets[row_indices]).astype(
                np.int32
            ),
            "last_token": (
                tokens.places[starts + width] - 1 - text_offsets[row_indices]
            ).astype(np.int32),
            "width": np.full(len(starts), width, np.int32),
            "reading": np.full(len(starts), reading, np.int32),
            "window": _hash_windows_at(template, starts, width).view(np.int64),
            "opening": _hash_windows_at(template, starts, min(width, window)).view(
                np.int64
            ),
            "slots": list_array(sizes_to_offsets(slot_counts[keep_mask]), slot_values),
        }
    )
