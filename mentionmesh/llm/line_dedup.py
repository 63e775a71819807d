"""Deduplicate lines across documents, using an index that supports incremental inserts and deletes.

Exact tables track which documents contain each line and how many there are. Sharded cuckoo filters
hold the duplicate lines, so the many unique lines are filtered out before joining with those tables.
The exact counts determine when a line is added to or deleted from its filter, which makes deletion safe.
A small update scans the exact tables, but materializes only a patch of the changed rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from mentionmesh.llm.arrays import get_binary_buffers, list_array, run_offsets
from mentionmesh.llm.cuckoo import CuckooFilter
from mentionmesh.llm.patched import PatchedTable
from mentionmesh.llm.tables import annotate
from mentionmesh.llm.words import WHITE_SPACE, sliced_arrow_udf
from mentionmesh.operators.relational import aggregate, matching
from mentionmesh.scratch import Snapshot, materialize

# Target number of distinct lines per shard. Shards are rebuilt once they average over four times this size.
LINES_PER_SHARD = 1_000_000

_FILTER_SCHEMA = "shard INT, cells BINARY"
_REFERENCE_KEY_COLUMNS = ["key", "owner"]


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index.

    A line's key is its 128-bit hash after trimming whitespace and lowercasing A-Z. Lines shorter
    than ``min_length`` characters are not indexed. Rows with the same ``doc_id`` form one document, so
    inserts are idempotent; rows with a null id form a single document that sorts last.
    """

    references: PatchedTable
    """``(key, owner)`` for each line and each document that contains it."""
    counts: PatchedTable
    """``(key, documents, keeper)``: the number of documents containing the line, and their smallest id."""
    filters: DataFrame
    """``(shard, cells)``: cuckoo filters of the lines that occur in at least two documents."""
    shards: int
    lines: int
    """The number of distinct lines."""
    min_length: int

    @classmethod
    def build(cls, docs: DataFrame, min_length: int = 10) -> LineIndex:
        """Build an index from an initial batch of ``(doc_id, text)`` rows, which may be empty."""
        references = PatchedTable(
            materialize(
                _explode_line_keys(docs, min_length)
                .select(_REFERENCE_KEY_COLUMNS)
                .distinct()
            ),
            _REFERENCE_KEY_COLUMNS,
        )
        counts = Snapshot(_count_references(references.rows))
        filters, num_shards = _build_filters(counts.rows, counts.count)
        return cls(
            references,
            PatchedTable(counts.rows, ["key"]),
            filters,
            num_shards,
            counts.count,
            min_length,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        references, counts, filters, settings = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("references", "counts", "filters", "settings")
        )
        exact_tables = PatchedTable(references, _REFERENCE_KEY_COLUMNS), PatchedTable(
            counts, ["key"]
        )
        return cls(*exact_tables, filters, **settings.first().asDict())

    def save(self, folder: str) -> None:
        """Write the index to a new folder so that a later Spark application can load it."""
        self.references.rows.write.parquet(f"{folder}/references")
        self.counts.rows.write.parquet(f"{folder}/counts")
        self.filters.write.parquet(f"{folder}/filters")
        settings_query = f"SELECT {self.shards} AS shards, {self.lines} AS lines, {self.min_length} AS min_length"
        self.filters.sparkSession.sql(settings_query).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. A shared line is reassigned if a new document containing it has a smaller id."""
        new_references = Snapshot(
            _explode_line_keys(docs, self.min_length)
            .select(_REFERENCE_KEY_COLUMNS)
            .distinct()
        )
        return self._recounted(
            self.references.changed(new_references.rows, new_references.rows),
            new_references.rows,
        )

    def delete(self, docs: DataFrame) -> LineIndex:
        """Delete documents by ``doc_id``, ignoring unknown ids, and reassign their lines to the next smallest id."""
        deleted_ids = Snapshot(docs.select(_owner_id().alias("owner")).distinct())
        deleted_references = materialize(
            matching(self.references.rows, deleted_ids, ["owner"])
        )
        return self._recounted(
            self.references.changed(deleted_references, deleted_references.limit(0)),
            deleted_references,
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines assigned to another document from ``text``; add ``n_lines`` and ``n_dropped``.

        Lines are split on ``\\n``. A null or empty text counts as one empty line and is returned as an
        empty string. The ``keeper`` document retains every occurrence of its line. To restore dropped
        lines after an index update, pass the original texts again.
        """
        line_keys = materialize(_explode_line_keys(docs, self.min_length))
        candidate_keys = self._probe(line_keys.select("key").distinct())
        duplicate_keys = materialize(
            self.counts.rows.filter("documents > 1").join(
                candidate_keys, "key", "left_semi"
            )
        )
        lines_to_drop = line_keys.join(duplicate_keys, "key").filter("owner != keeper")
        dropped_by_doc = aggregate(
            lines_to_drop,
            [struct("owner", "version").alias("key")],
            numbers="collect_set(number)",
        )

        def build_output_columns(match: Column) -> dict[str, Column]:
            text = coalesce("text", lit(""))
            return {
                "text": when(match.isNull(), text).otherwise(
                    _remove_lines(text, match["numbers"])
                ),
                "n_lines": size(split(text, "\n")).cast("long"),
                "n_dropped": coalesce(array_size(match["numbers"]), lit(0)).cast(
                    "long"
                ),
            }

        return annotate(
            docs,
            struct(*_row_identity_columns()),
            materialize(dropped_by_doc),
            build_output_columns,
        )

    def _probe(self, keys: DataFrame) -> DataFrame:
        """Return the keys that may be in their shard's filter. Each filter row is sorted directly before its keys."""
        filters_and_keys = self.filters.unionByName(
            _assign_shards(keys, self.shards), allowMissingColumns=True
        )
        sorted_rows = filters_and_keys.repartitionById(
            self.shards, "shard"
        ).sortWithinPartitions("shard", isnull("cells"))
        return sorted_rows.mapInArrow(_probe_shards, "key BINARY")

    def _recounted(
        self, references: PatchedTable, changed_references: DataFrame
    ) -> LineIndex:
        """Recount the lines in ``changed_references`` and update the filters where their duplicate status changed."""
        changed_keys = Snapshot(changed_references.select("key").distinct())
        old_counts = Snapshot(matching(self.counts.rows, changed_keys, ["key"]))
        new_counts = Snapshot(
            _count_references(matching(references.rows, changed_keys, ["key"]))
        )
        counts = self.counts.changed(changed_keys.rows, new_counts.rows)
        num_lines = self.lines + new_counts.count - old_counts.count
        deltas = new_counts.rows.withColumn("move", lit(1)).unionByName(
            old_counts.rows.withColumn("move", lit(-1))
        )
        filter_updates = aggregate(
            deltas.filter("documents > 1"), ["key"], move="sum(move)"
        ).filter("move != 0")
        by_shard = self.filters.groupBy("shard").cogroup(
            _assign_shards(filter_updates, self.shards).groupBy("shard")
        )
        updated_filters = Snapshot(
            by_shard.applyInArrow(_apply_filter_updates, _FILTER_SCHEMA),
            full="count_if(cells IS NULL)",
        )
        needs_rebuild = (
            updated_filters.measured["full"]
            or num_lines > 4 * LINES_PER_SHARD * self.shards
        )
        filters, num_shards = (
            _build_filters(counts.rows, num_lines)
            if needs_rebuild
            else (updated_filters.rows, self.shards)
        )
        return LineIndex(
            references, counts, filters, num_shards, num_lines, self.min_length
        )


def deduplicate_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Keep each shared line only in the document with the smallest id; see :class:`LineIndex`."""
    return LineIndex.build(docs, min_length).deduplicate(docs)


def _owner_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def _row_identity_columns() -> list[Column]:
    """Return the document id and a text hash, which distinguishes rows that share an id."""
    return [_owner_id().alias("owner"), xxhash64("text").alias("version")]


def _explode_line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    keys = sliced_arrow_udf(
        partial(_hash_lines, min_length=min_length), "ARRAY<BINARY>"
    )("text")
    keyed_docs = docs.select(*_row_identity_columns(), keys.alias("keys"))
    return keyed_docs.select(
        "owner", "version", posexplode("keys").alias("number", "key")
    ).filter("key IS NOT NULL")


def _hash_lines(texts: pa.Array, min_length: int) -> pa.Array:
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    stripped = pc.ascii_trim(lines.values, WHITE_SPACE)
    offsets, data = get_binary_buffers(stripped)
    lengths = pc.utf8_length(stripped).to_numpy().tolist()
    keys = [
        xxhash.xxh3_128_digest(data[start:end]) if length >= min_length else None
        for (start, end), length in zip(pairwise(offsets.tolist()), lengths)
    ]
    return list_array(lines.offsets.to_numpy(), pa.array(keys, pa.binary()))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Passing the lines as a lambda's argument splits the text once, not once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _count_references(references: DataFrame) -> DataFrame:
    return aggregate(references, ["key"], documents="count(*)", keeper="min(owner)")


def _assign_shards(keys: DataFrame, num_shards: int) -> DataFrame:
    return keys.selectExpr(
        "*", f"int(pmod(crc32(key), {num_shards})) AS shard", "xxhash64(key) AS hash"
    )


def _build_filters(counts: DataFrame, num_lines: int) -> tuple[DataFrame, int]:
    num_shards = max(
        counts.sparkSession.sparkContext.defaultParallelism,
        -(-num_lines // LINES_PER_SHARD),
    )
    members = _assign_shards(counts.filter("documents > 1"), num_shards).select(
        "shard", "hash"
    )
    filters = (
        members.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard_filter, _FILTER_SCHEMA)
    )
    return materialize(filters), num_shards


def _make_filter_row(shard: pa.Scalar, filter_bytes: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": pa.repeat(shard, 1), "cells": pa.array([filter_bytes], pa.binary())}
    )


def _build_shard_filter(members: pa.Table) -> pa.Table:
    return _make_filter_row(
        members["shard"][0], CuckooFilter.holding(members["hash"].to_numpy()).to_bytes()
    )


def _apply_filter_updates(stored: pa.Table, moves: pa.Table) -> pa.Table:
    """Apply the inserts and deletes in ``moves`` to a shard's filter. ``cells`` is null if the filter overflows."""
    if not stored.num_rows:
        return _build_shard_filter(moves)
    shard_filter = CuckooFilter(stored["cells"][0].as_py())
    hashes = moves["hash"].to_numpy()
    is_insert = moves["move"].to_numpy() > 0
    shard_filter.delete(hashes[~is_insert])
    return _make_filter_row(
        stored["shard"][0],
        shard_filter.to_bytes() if shard_filter.insert(hashes[is_insert]) else None,
    )


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_shard, shard_filter = None, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_filter = np.asarray(batch["cells"].is_valid())
        for start, end in pairwise(run_offsets(shard_ids, is_filter).tolist()):
            if is_filter[start]:
                current_shard = shard_ids[start]
                shard_filter = CuckooFilter(batch["cells"][start].as_py())
            elif shard_ids[start] == current_shard:
                keys = batch[start:end]
                yield keys.select(["key"]).filter(
                    shard_filter.contains(keys["hash"].to_numpy())
                )
