"""Test that chunks match the tokenizer output and are packed efficiently, without gaps or overflow."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mentionmesh.llm import queries, tokens
from mentionmesh.llm.packing import assemble_sequences, pack_pieces
from mentionmesh.llm.packing_plan import linear_groups, plan_packing
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, rows


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(docs, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(
                chunk := ids[start : start + capacity]
            ), chunk.tobytes()


def count_sequences(placements, capacity):
    """Count sequences, asserting that the ``(sequence_id, offset, length)`` placements have no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, num_groups, small_threshold):
    ranks, placements = defaultdict(list), []
    for length, start, end, seq_id, per_seq, offset in plan_packing(
        histogram, capacity, num_groups, small_threshold
    ):
        ranks[length] += range(start, end)
        placements += [
            (seq_id + i // per_seq, offset + i % per_seq * length, length)
            for i in range(end - start)
        ]
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    return count_sequences(placements, capacity)


def test_job_matches_tokenizer_and_packs_efficiently(spark, corpus_dir):
    result = queries.sequence_packing(spark, corpus_dir)
    chunks = list(
        expected_pieces(
            stored(corpus_dir, "documents", "doc_id", "text"), tokenizer_path(), 4096
        )
    )
    assert_rows(
        result.select(result.columns[:5]),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    num_sequences = count_sequences(
        rows(result.select("sequence_id", "offset", "length")), 4096
    )
    assert num_sequences <= sum(chunk[3] for chunk in chunks) / 4096 + 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_token_ids(spark, monkeypatch, configure, name):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [generate_text(i % 9, i) for i in range(30)]
    chunks = tokens.chunk_documents(
        documents(spark, texts).coalesce(2), tokenizer_path(name), capacity=64
    )
    actual = []
    for _, length, doc_ids, offsets, ids in rows(
        assemble_sequences(pack_pieces(chunks, capacity=64))
    ):
        actual += [
            (doc, ids[4 * start : 4 * end])
            for doc, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
        ]
    assert sorted(actual) == sorted(
        (c[0], c[4])
        for c in expected_pieces(enumerate(texts), tokenizer_path(name), 64)
    )


def test_packs_duplicate_chunks_and_leaves_invalid_lengths_unassigned(spark):
    chunks = make_df(
        spark, [(5,)] * 1000 + [(None,), (0,), (11,)], "length BIGINT"
    ).repartition(5)
    packed = pack_pieces(with_conflicting_columns(chunks), capacity=10)
    placements = rows(packed.select("sequence_id", "offset", "length"))
    assert placements[:3] == [(None, None, None), (None, None, 0), (None, None, 11)]
    assert count_sequences(placements[3:], 10) == 500
    assert_conflicting_columns_preserved(packed)


def test_linear_groups_have_equal_chunk_counts():
    assert linear_groups([1, 2, 3, 4, 5, 6], [2, 2, 4, 1, 1, 2], 3) == [
        [1, 2],
        [3],
        [4, 5, 6],
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 60)),
    st.integers(1, 40),
    st.integers(0, 30),
)
def test_plan_assigns_every_chunk_for_any_histogram(
    histogram, num_groups, small_threshold
):
    count_planned_sequences(histogram, 100, num_groups, small_threshold)


def test_plan_outperforms_greedy_packing():
    # Best fit needs 11/9 of the optimal sequence count in the first case; greedy maximal fill needs 7/6 in the second.
    assert (
        count_planned_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100, 16, 3)
        == 900
    )
    assert count_planned_sequences({44: 6000, 28: 6000, 27: 6000}, 100, 16, 3) == 6000


def test_long_tailed_corpus_packs_near_optimally():
    rng = random.Random(0)
    histogram = Counter(
        min(4096, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(60_000)
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        count_planned_sequences(histogram, 4096, 1024, 128)
        <= 1.003 * total_tokens / 4096
    )
    assert (
        len(
            plan_packing(
                {length: count * 10**7 for length, count in histogram.items()},
                4096,
                1024,
                128,
            )
        )
        < 50_000
    )
