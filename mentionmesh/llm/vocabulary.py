"""Assign word ids in descending order of frequency and encode documents as blocks of those ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from mentionmesh.llm.arrays import (
    list_array,
    pack_columns,
    struct_array,
    unpack_columns,
)
from mentionmesh.llm.words import Words, hash_strings, rebatch_by_size
from mentionmesh.operators.relational import aggregate, with_row_numbers
from mentionmesh.scratch import Snapshot

# Approximate amount of document text per block.
BLOCK_BYTES = 6 * 2**20
# Additive smoothing constant, which gives unknown words a nonzero probability.
PSEUDO_COUNT = 0.1

_END_WORD_HASH = 0
_DOCS_FIELD = "docs ARRAY<STRUCT<doc_id: BIGINT, is_training: BOOLEAN, size: BIGINT>>"


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts by word id. Id 0 is the unknown word, and ``end`` marks the boundary between texts.

    Ids are ordered by descending count, so only the first id of each distinct count is stored. N tokens
    have fewer than ``sqrt(2 N)`` distinct counts, so the table fits in each task's memory.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int
    end: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + PSEUDO_COUNT) / (self.tokens + PSEUDO_COUNT * (self.words + 1))


def tokenize(docs: DataFrame, is_training: Column) -> Snapshot:
    """Tokenize documents into dictionary-encoded blocks.

    Each block's dictionary holds the end token and the 64-bit hashes of its ASCII-lowercased words.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("trains"),
        "text",
    )
    blocks = texts.mapInArrow(
        _tokenize_batches,
        f"{_DOCS_FIELD}, words ARRAY<STRUCT<word: BIGINT, n: BIGINT>>, codes BINARY",
    )
    return Snapshot(blocks.withColumn("block", monotonically_increasing_id()))


def count_words(blocks: DataFrame) -> tuple[DataFrame, Unigrams]:
    """Return the ``(word, id)`` vocabulary and unigram counts of the training documents."""
    word_counts = Snapshot(
        aggregate(
            blocks.selectExpr("inline(words)").filter("n > 0"), ["word"], n="sum(n)"
        )
    )
    vocabulary = with_row_numbers(word_counts.rows, [desc("n"), "word"], "id", start=1)
    word_counts.discard()
    frequency_groups = aggregate(
        vocabulary,
        ["n"],
        first="min(id)",
        words="count(*)",
        end=f"max(IF(word = {_END_WORD_HASH}, id, 0))",
    )
    counts, first_ids, group_sizes, end_ids = (
        np.append(0, column.to_numpy())
        for column in frequency_groups.toArrow().sort_by("first").columns
    )
    return vocabulary.select("word", "id"), Unigrams(
        first_ids,
        counts,
        int(counts @ group_sizes),
        int(group_sizes.sum()),
        int(end_ids.max()),
    )


def encode(blocks: Snapshot, vocabulary: DataFrame) -> DataFrame:
    """Replace ``blocks`` with encoded ``(block, docs, tokens)`` rows, looking up each distinct word once per block."""
    block_words = blocks.rows.select(
        "block", posexplode("words.word").alias("code", "word")
    )
    matched_words = block_words.join(vocabulary, "word").select("block", "code", "id")
    id_maps = Snapshot(
        matched_words.groupBy("block").applyInArrow(
            _pack_ids, "block BIGINT, ids BINARY"
        )
    )
    cogrouped = (
        blocks.rows.drop("words")
        .groupBy("block")
        .cogroup(id_maps.rows.groupBy("block"))
    )
    encoded = blocks.advance(
        cogrouped.applyInArrow(
            _map_to_global_ids, f"block BIGINT, {_DOCS_FIELD}, tokens BINARY"
        )
    )
    id_maps.discard()
    return encoded.rows


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, BLOCK_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        encoded_words = words.values.dictionary_encode()
        codes = np.insert(encoded_words.indices.to_numpy() + 1, words.offsets[1:], 0)
        hashes = np.append(
            _END_WORD_HASH, hash_strings(encoded_words.dictionary).view(np.int64)
        )
        sizes = words.counts + 1
        training_counts = np.bincount(
            codes[np.repeat(np.asarray(batch["trains"]), sizes)], minlength=len(hashes)
        )
        docs = struct_array(
            doc_id=batch["doc_id"], is_training=batch["trains"], size=sizes
        )
        yield pa.record_batch(
            {
                "docs": list_array(np.array([0, len(docs)]), docs),
                "words": list_array(
                    np.array([0, len(hashes)]),
                    struct_array(word=hashes, n=training_counts),
                ),
                "codes": [pack_columns([codes])],
            }
        )


def _pack_ids(found: pa.Table) -> pa.Table:
    packed_map = pack_columns([found["code"].to_numpy(), found["id"].to_numpy()])
    return pa.table({"block": found["block"][:1], "ids": [packed_map]})


def _map_to_global_ids(block: pa.Table, maps: pa.Table) -> pa.Table:
    (codes,) = unpack_columns(block["codes"][0].as_py())
    code_to_id = np.zeros(codes.max() + 1, np.int64)
    for packed_map in maps["ids"].to_pylist():
        local_codes, global_ids = unpack_columns(packed_map)
        code_to_id[local_codes] = global_ids
    return pa.table(
        {
            "block": block["block"],
            "docs": block["docs"],
            "tokens": [pack_columns([code_to_id[codes]])],
        }
    )
