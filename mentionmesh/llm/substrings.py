"""Remove long repeated passages by compacting the de Bruijn graph of a corpus.

Each word window is an edge from its prefix (all but the last word) to its suffix (all but the first).
Repeated edges that always occur consecutively are merged into paths, so a passage of any length
takes one row. Each path is then verified against the actual words at its source positions.

Most windows are pruned before they become rows. Identical windows share a minimizer (the subwindow
with the smallest hash), so a window with a unique minimizer cannot be a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from mentionmesh.llm.arrays import (
    interval_mask,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    struct_array,
)
from mentionmesh.llm.tables import annotate, text_key, with_struct_fields
from mentionmesh.llm.words import (
    Words,
    sliced_arrow_udf,
    hash_strings,
    rebatch_by_size,
    reduce_windows,
    find_window_starts,
)
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import Snapshot, materialize

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, size: INT>>"
_REGION_SCHEMA = "key BINARY, copies BIGINT, start INT, region BIGINT, edges ARRAY<BIGINT>, words STRING"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed regardless of id, including those within one text or in duplicate rows.
    The remaining words are joined with single spaces, and null text becomes an empty string. Adds
    ``n_words``, ``n_removed`` and ``removed``, the ``(start, size)`` of each removed span in words.
    """
    docs_with_spans = annotate(
        docs,
        text_key(col("text")),
        find_repeated_spans(docs, window),
        lambda match: {"removed": coalesce(match["spans"], array())},
    )
    remove_spans_udf = sliced_arrow_udf(
        _cut, f"text STRING, n_words BIGINT, n_removed BIGINT, removed {_SPANS_TYPE}"
    )
    return with_struct_fields(docs_with_spans, remove_spans_udf("text", "removed"))


def find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(key, spans)`` for each distinct text with repeated passages. Spans may overlap."""
    regions = find_candidate_regions(docs, window)
    paths = find_repeated_paths(regions.rows)
    occurrences = regions.rows.select(
        "region", posexplode("edges").alias("at", "head")
    ).join(paths, "head")
    occurrences = aggregate(
        occurrences,
        ["region"],
        visits=f"collect_list(struct(at, int(length) + {window - 1} AS size))",
    )
    # Window hashes only select candidates; verify each span using the actual words at its position.
    passages_expr = """inline(transform(array(split(words, ' ')), parts -> transform(visits, visit -> struct(
        struct(start + visit.at AS start, visit.size AS size) AS span,
        unhex(left(sha2(array_join(slice(parts, visit.at + 1, visit.size), ' '), 256), 32)) AS passage)))[0])"""
    spans = regions.advance(
        regions.rows.join(occurrences, "region").selectExpr(
            "key", "copies", passages_expr
        )
    )
    duplicate_passages = materialize(
        aggregate(spans.rows, ["passage"], n="sum(copies)")
        .filter("n > 1")
        .select("passage")
    )
    repeated_spans = spans.rows.join(duplicate_passages, "passage", "left_semi")
    return spans.advance(
        aggregate(repeated_spans, ["key"], spans="collect_list(span)")
    ).rows


def find_candidate_regions(docs: DataFrame, window: int) -> Snapshot:
    """For each distinct text, find the runs of windows whose minimizer occurs more than once.

    Each row holds the text's ``key`` and number of ``copies``, plus the run's ``start``, ``edges`` and ``words``.
    ``region`` is the global offset of its first edge; regions' offset ranges are never overlapping or adjacent.
    """
    texts = docs.select(text_key(col("text")).alias("key"), "text")
    minimizer_runs_udf = sliced_arrow_udf(
        partial(_find_minimizer_runs, window=window),
        "ARRAY<STRUCT<anchor: BIGINT, n: INT, start: INT, size: INT>>",
    )
    runs_snapshot = Snapshot(
        texts.select("key", minimizer_runs_udf("text").alias("stretches"))
    )
    minimizer_runs = runs_snapshot.rows.selectExpr("key", "inline(stretches)")
    repeated_minimizers = materialize(
        aggregate(minimizer_runs, ["anchor"], n="sum(n)")
        .filter("n > 1")
        .select("anchor")
    )
    candidate_runs = minimizer_runs.join(repeated_minimizers, "anchor", "left_semi")
    candidates = runs_snapshot.advance(
        aggregate(candidate_runs, ["key"], spans="collect_set(struct(start, size))")
    )
    candidate_texts = texts.join(candidates.rows, "key", "left_semi")
    distinct_texts = aggregate(
        candidate_texts, ["key"], text="first(text)", copies="count(*)"
    ).join(candidates.rows, "key")
    return candidates.advance(
        distinct_texts.mapInArrow(
            partial(_extract_regions, window=window), _REGION_SCHEMA
        )
    )


def find_repeated_paths(regions: DataFrame) -> DataFrame:
    """Return ``(head, length)``, the first edge and edge count of each maximal nonbranching repeated path.

    Two edges are merged if the second always follows the first and has the same frequency. The second
    then never occurs without the first, so every occurrence of a head edge starts the entire path.
    """
    transitions_expr = (
        "posexplode(arrays_zip(edges, slice(edges, 2, size(edges)))) AS (at, step)"
    )
    transitions = regions.selectExpr("region", "copies", transitions_expr).selectExpr(
        "region", "copies", "at", "step.edges AS edge", "coalesce(step.`1`, 0) AS next"
    )
    edge_stats = aggregate(
        transitions,
        ["edge"],
        n="sum(copies)",
        region="min(region)",
        source="min(region + at)",
        successor="IF(min(next) = max(next), min(next), 0)",
    )
    repeated_edges = Snapshot(edge_stats.filter("n > 1"))
    # The first occurrences of merged edges are adjacent, which makes the join key unique and prevents cycles.
    successors = repeated_edges.rows.selectExpr(
        "successor AS edge", "n", "region", "source + 1 AS source", "true AS is_reached"
    )
    edge_links = repeated_edges.rows.withColumn("goes_on", lit(True)).join(
        successors, ["source", "region", "edge", "n"], "full"
    )
    endpoints = edge_links.filter("is_reached IS NULL OR goes_on IS NULL")
    # Paths do not overlap in the region where they first occur, so the n-th head pairs with the n-th stop.
    endpoints_by_region = aggregate(
        endpoints,
        ["region"],
        heads="sort_array(collect_list(IF(goes_on, struct(source, edge), NULL)))",
        stops="sort_array(collect_list(IF(is_reached, source, NULL)))",
    )
    paths_expr = "inline(zip_with(heads, stops, (head, stop) -> struct(head.edge AS head, stop - head.source AS length)))"
    return repeated_edges.advance(endpoints_by_region.selectExpr(paths_expr)).rows


def _find_minimizer_runs(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's runs of windows sharing a minimizer. ``n`` is 2 if it repeats within the run, else 1."""
    words = Words(texts)
    minimizer_width = -(-window // 3)
    hashes = reduce_windows(hash_strings(words.values), minimizer_width)
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    starts, text_indices = find_window_starts(words.offsets, window)
    minimizer_positions = reduce_windows(
        sort_keys, window - minimizer_width + 1, np.minimum
    )[starts].astype(np.uint32)
    minimizers = hashes[minimizer_positions].view(np.int64)
    run_bounds = run_offsets(minimizers, text_indices)
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    minimizer_runs = struct_array(
        anchor=minimizers[first],
        n=np.where(
            minimizer_positions[first] == minimizer_positions[last], 1, 2
        ).astype(np.int32),
        start=(starts[first] - words.offsets[text_indices[first]]).astype(np.int32),
        size=np.diff(run_bounds).astype(np.int32),
    )
    return list_array(
        sizes_to_offsets(np.bincount(text_indices[first], minlength=len(texts))),
        minimizer_runs,
    )


def _merged(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per text; return their text indices, starts in ``words.values`` and sizes."""
    flat_spans = spans.flatten()
    starts = (
        words.offsets[sizes_to_segment_ids(spans.value_lengths().to_numpy())]
        + flat_spans.field("start").to_numpy()
    )
    positions = np.flatnonzero(
        interval_mask(
            starts, starts + flat_spans.field("size").to_numpy(), len(words.values)
        )
    )
    text_indices = sizes_to_segment_ids(words.counts)[positions]
    run_bounds = run_offsets(positions - np.arange(len(positions)), text_indices)
    return (
        text_indices[run_bounds[:-1]],
        positions[run_bounds[:-1]],
        np.diff(run_bounds),
    )


def _join_words(offsets: np.ndarray, words: pa.Array) -> pa.Array:
    return pc.binary_join(list_array(offsets, words), pa.scalar(" ", words.type))


def _extract_regions(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    next_offset = TaskContext.get().partitionId() << 38
    for batch in rebatch_by_size(batches):
        words = Words(batch["text"])
        text_indices, starts, sizes = _merged(words, batch["spans"])
        edges = reduce_windows(hash_strings(words.values), window)[
            concat_ranges(starts, sizes)
        ].view(np.int64)
        region_offsets = next_offset + sizes_to_offsets(sizes + 1)
        word_counts = sizes + window - 1
        next_offset = region_offsets[-1]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "copies": batch["copies"].take(text_indices),
                "start": (starts - words.offsets[text_indices]).astype(np.int32),
                "region": region_offsets[:-1],
                "edges": list_array(sizes_to_offsets(sizes), edges),
                "words": _join_words(
                    sizes_to_offsets(word_counts),
                    words.values.take(concat_ranges(starts, word_counts)),
                ),
            }
        )


def _cut(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = Words(texts)
    text_indices, starts, sizes = _merged(words, spans)
    keep_mask = np.ones(len(words.values), bool)
    keep_mask[concat_ranges(starts, sizes)] = False
    output_offsets = sizes_to_offsets(keep_mask)[words.offsets]
    removed_spans = struct_array(
        start=(starts - words.offsets[text_indices]).astype(np.int32),
        size=sizes.astype(np.int32),
    )
    return struct_array(
        text=_join_words(output_offsets, words.values.filter(keep_mask)),
        n_words=words.counts,
        n_removed=words.counts - np.diff(output_offsets),
        removed=list_array(
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            removed_spans,
        ),
    )
