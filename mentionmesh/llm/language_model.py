"""Score texts with an unpruned trigram model that is stored as sharded Elias-Fano tries.

Trigrams are hash-partitioned by their first two words, which avoids skew from frequent words and lets
each shard smooth its contexts independently. The model is never broadcast: each document block's distinct
trigrams are shuffled to their shards and looked up in memory-mapped tries, which return one-byte codes.

    P(c | a b) = max(n(a b c) - D, 0) / n(a b) + D * distinct(a b .) / n(a b) * P(c | b)
    P(c | b)   = w(b) * n(b c) / n(b) + (1 - w(b)) * P(c),   w(b) = W * n(b) / (n(b) + K)
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from mentionmesh.files import HadoopPath
from mentionmesh.llm.arrays import (
    sizes_to_offsets,
    pack_columns,
    run_offsets,
    unpack_columns,
)
from mentionmesh.llm.elias_fano import ABSENT, NgramTrie
from mentionmesh.llm.task_files import create_empty_folder, read_file_buffer, published
from mentionmesh.llm.vocabulary import Unigrams, count_words, encode, tokenize
from mentionmesh.llm.words import combine
from mentionmesh.scratch import materialize, new_scratch_path

_CELL_SCHEMA = "shard INT, block BIGINT, packed BINARY"
_SCORE_SCHEMA = "doc_id BIGINT, is_training BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"

# Code c decodes to 10 ** -(c / 64) ** 2: resolution is finest for high probabilities, and the range extends to 1e-15.
_QUANTIZATION_SCALE = 64
_DEQUANTIZATION_TABLE = 10 ** -((np.arange(256) / _QUANTIZATION_SCALE) ** 2)


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters ``D``, ``W`` and ``K`` from the formulas in the module docstring."""

    discount: float = 0.9
    bigram_weight: float = 0.4
    bigram_prior: float = 20.0

    def weight(self, context_counts: np.ndarray) -> np.ndarray:
        return (
            self.bigram_weight * context_counts / (context_counts + self.bigram_prior)
        )


@dataclass(frozen=True)
class TrigramModel:
    """A trained model: the vocabulary, plus one trie file in ``folder`` per non-empty (``filled``) shard."""

    folder: str
    shards: int
    filled: frozenset[int]
    vocabulary: DataFrame
    unigrams: Unigrams
    smoothing: SmoothingParams
    corpus: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        """Load a saved model. The corpus is not saved, so documents must be passed to ``score`` explicitly."""
        num_shards, filled, unigrams, smoothing = json.loads(
            HadoopPath(spark, f"{folder}/model.json").read_text()
        )
        unigrams |= {name: np.array(unigrams[name]) for name in ("first_ids", "counts")}
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            folder,
            num_shards,
            frozenset(filled),
            vocabulary,
            Unigrams(**unigrams),
            SmoothingParams(**smoothing),
        )

    def save(self) -> None:
        """Write the vocabulary and metadata alongside the tries so that another application can load the model."""
        self.vocabulary.write.parquet(f"{self.folder}/vocabulary")
        metadata = [
            self.shards,
            sorted(self.filled),
            asdict(self.unigrams),
            asdict(self.smoothing),
        ]
        metadata_path = HadoopPath(
            self.vocabulary.sparkSession, f"{self.folder}/model.json"
        )
        metadata_path.claim(json.dumps(metadata, default=np.ndarray.tolist))

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, is_training, n_tokens, n_known, base_score, score)`` for each row of ``docs``.

        ``docs`` defaults to the corpus. ``n_tokens`` counts the words plus an end-of-text token, so it is 1
        for a null or empty text. ``n_known`` counts the tokens seen in training. ``score`` is the text's log10
        probability, and ``base_score`` is the unigram baseline. A model trained on no data scores every text 0.
        """
        blocks = (
            self.corpus
            if docs is None
            else encode(tokenize(docs, lit(False)), self.vocabulary)
        )
        unigrams = self.unigrams
        smoothing = self.smoothing
        num_shards = self.shards
        queries = _shard_trigrams(
            blocks, unigrams.end, num_shards, is_counting=False
        ).sortWithinPartitions("shard")
        lookup_results = materialize(
            queries.mapInArrow(
                partial(_lookup_trigrams, folder=self.folder, filled=self.filled),
                _CELL_SCHEMA,
            )
        )
        return (
            blocks.groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(
                lambda block, results: _score_block(
                    block, results, unigrams, smoothing, num_shards
                ),
                _SCORE_SCHEMA,
            )
        )


def train_trigram_model(
    docs: DataFrame,
    is_training: Column | None = None,
    folder: str | None = None,
    smoothing: SmoothingParams = SmoothingParams(),
    tokens_per_shard: int = 1_000_000,
) -> TrigramModel:
    """Train an unpruned model on the ``(doc_id, text)`` rows where ``is_training`` is true (default: all rows).

    Rows are not deduplicated. The tries are written to a new ``folder``, by default in the shared scratch directory.
    ``tokens_per_shard`` determines the shard count; it bounds memory per task and does not affect scores.
    """
    spark = docs.sparkSession
    folder = create_empty_folder(spark, folder or new_scratch_path(spark, "model"))
    blocks = tokenize(docs, lit(True) if is_training is None else is_training)
    vocabulary, unigrams = count_words(blocks.rows)
    corpus = encode(blocks, vocabulary)
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-unigrams.tokens // tokens_per_shard)
    )
    cells_by_shard = _shard_trigrams(
        corpus, unigrams.end, num_shards, is_counting=True
    ).groupBy("shard")
    written_shards = cells_by_shard.applyInArrow(
        lambda cells: _write_shard(cells, folder, unigrams, smoothing), "shard INT"
    )
    filled = frozenset(
        materialize(written_shards, num_shards).toArrow()["shard"].to_pylist()
    )
    return TrigramModel(
        folder, num_shards, filled, vocabulary, unigrams, smoothing, corpus
    )


def quantize(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(np.sqrt(np.abs(np.log10(probabilities))) * _QUANTIZATION_SCALE),
        ABSENT - 1,
    ).astype(np.uint8)


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06}.trie"


def _build_trigrams(
    tokens: np.ndarray, is_last: np.ndarray, end_token: int
) -> list[np.ndarray]:
    """Return previous, current and next token columns, padding each text with ``end_token`` before and 0 after."""
    return [
        np.append(end_token, tokens[:-1]),
        tokens,
        np.where(is_last, 0, np.roll(tokens, -1)),
    ]


def _argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort rows by a 63-bit composite key, replacing the partial key with its dense rank if it would overflow."""
    key = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    return np.argsort(key)


def _group_trigrams_by_shard(
    trigrams: list[np.ndarray], num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by shard and words, the offsets of runs of equal trigrams, and each run's shard ID."""
    shard_ids = (
        combine(trigrams[0].view(np.uint64), trigrams[1].view(np.uint64)) % num_shards
    ).view(np.int64)
    order = _argsort_rows([shard_ids, *trigrams])
    group_offsets = run_offsets(*(column[order] for column in trigrams))
    return order, group_offsets, shard_ids[order[group_offsets[:-1]]]


def _unpack_block_trigrams(
    docs: pa.StructArray, packed: pa.Scalar, end_token: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    (tokens,) = unpack_columns(packed.as_py())
    offsets = sizes_to_offsets(docs.field("size").to_numpy())
    is_last = np.zeros(len(tokens), bool)
    is_last[offsets[1:] - 1] = True
    return offsets, _build_trigrams(tokens, is_last, end_token)


def _shard_trigrams(
    blocks: DataFrame, end_token: int, num_shards: int, is_counting: bool
) -> DataFrame:
    """Partition each block's distinct trigrams by shard. If ``is_counting``, use training rows only and add counts."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, docs, packed in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            offsets, trigrams = _unpack_block_trigrams(docs.values, packed, end_token)
            if is_counting:
                training_mask = np.repeat(
                    np.asarray(docs.values.field("is_training")), np.diff(offsets)
                )
                trigrams = [column[training_mask] for column in trigrams]
            order, group_offsets, shard_ids = _group_trigrams_by_shard(
                trigrams, num_shards
            )
            columns = [column[order[group_offsets[:-1]]] for column in trigrams] + [
                np.diff(group_offsets)
            ] * is_counting
            shard_offsets = run_offsets(shard_ids)
            payloads = [
                pack_columns(
                    [
                        np.diff(columns[0][start:stop], prepend=0),
                        *(column[start:stop] for column in columns[1:]),
                    ]
                )
                for start, stop in pairwise(shard_offsets)
            ]
            key_columns = {
                "shard": shard_ids[shard_offsets[:-1]].astype(np.int32),
                "block": pa.repeat(block_id, len(payloads)),
            }
            yield pa.record_batch(
                {**key_columns, "packed": pa.array(payloads, pa.binary())}
            )

    return (
        blocks.select("block", "docs", "tokens")
        .mapInArrow(split_by_shard, _CELL_SCHEMA)
        .repartitionById(num_shards, "shard")
    )


def _unpack_cell(packed: pa.Scalar) -> list[np.ndarray]:
    deltas, *other_columns = unpack_columns(packed.as_py())
    return [np.cumsum(deltas), *other_columns]


def _write_shard(
    cells: pa.Table, folder: str, unigrams: Unigrams, smoothing: SmoothingParams
) -> pa.Table:
    *trigrams, counts = map(np.concatenate, zip(*map(_unpack_cell, cells["packed"])))
    order = _argsort_rows(trigrams)
    run_starts = run_offsets(*(column[order] for column in trigrams))[:-1]
    trigrams, counts = [
        column[order[run_starts]] for column in trigrams
    ], np.add.reduceat(counts[order], run_starts)

    context_offsets = run_offsets(trigrams[0], trigrams[1])
    context_counts = np.add.reduceat(counts, context_offsets[:-1])
    num_successors = np.diff(context_offsets)
    first_counts, second_counts = (
        unigrams.count(column[context_offsets[:-1]]) for column in trigrams[:2]
    )
    weight = smoothing.weight(first_counts)
    bigram_codes = quantize(
        weight * context_counts / first_counts
        + (1 - weight) * unigrams.probability(second_counts)
    )
    backoff_codes = quantize(smoothing.discount * num_successors / context_counts)
    trigram_codes = quantize(
        (counts - smoothing.discount) / np.repeat(context_counts, num_successors)
    )
    with published(_shard_path(folder, cells["shard"][0].as_py())) as file:
        file.write(
            NgramTrie.encode(
                trigrams, [[], [bigram_codes, backoff_codes], [trigram_codes]]
            )
        )
    return cells.select(["shard"]).slice(0, 1)


def _lookup_trigrams(
    batches: Iterator[pa.RecordBatch], folder: str, filled: frozenset[int]
) -> Iterator[pa.RecordBatch]:
    current_shard_id, trie = None, None
    for batch in batches:
        results = []
        for shard_id, packed in zip(batch["shard"].to_pylist(), batch["packed"]):
            if shard_id != current_shard_id:
                current_shard_id = shard_id
                trie = (
                    NgramTrie(read_file_buffer(_shard_path(folder, shard_id)))
                    if shard_id in filled
                    else None
                )
            trigrams = _unpack_cell(packed)
            results.append(
                pack_columns(
                    trie.lookup(trigrams)
                    if trie
                    else [np.full(len(trigrams[0]), ABSENT)] * 3
                )
            )
        yield batch.set_column(2, "packed", pa.array(results, pa.binary()))


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    unigrams: Unigrams,
    smoothing: SmoothingParams,
    num_shards: int,
) -> pa.Table:
    docs = block["docs"][0].values
    offsets, trigrams = _unpack_block_trigrams(docs, block["tokens"][0], unigrams.end)
    # Lookup results omit the trigram keys, so recompute this block's query order to align them.
    order, group_offsets, _ = _group_trigrams_by_shard(trigrams, num_shards)
    shard_codes = [
        np.array(unpack_columns(packed.as_py()), np.uint8)
        for packed in lookup_results.sort_by("shard")["packed"]
    ]
    codes = np.empty((3, len(order)), np.uint8)
    codes[:, order] = np.repeat(
        np.concatenate(shard_codes, axis=1), np.diff(group_offsets), axis=1
    )
    # A token's backoff and trigram codes come from the lookup at the previous position.
    codes[1:] = np.roll(codes[1:], 1, axis=1)
    codes[1:, offsets[:-1]] = ABSENT

    def dequantize(row: int, default: np.ndarray | float) -> np.ndarray:
        return np.where(
            codes[row] == ABSENT, default, _DEQUANTIZATION_TABLE[codes[row]]
        )

    counts = unigrams.count(trigrams[1])
    unigram_probs = unigrams.probability(counts)
    bigram_probs = dequantize(
        0, (1 - smoothing.weight(np.roll(counts, 1))) * unigram_probs
    )
    trigram_probs = np.minimum(
        dequantize(2, 0.0) + dequantize(1, 1.0) * bigram_probs, 1.0
    )
    return pa.table(
        {
            "doc_id": docs.field("doc_id"),
            "is_training": docs.field("is_training"),
            "n_tokens": docs.field("size"),
            "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
            "score": np.add.reduceat(np.log10(trigram_probs), offsets[:-1]),
        }
    )
