"""Tests for exact substring deduplication and the compaction of repeated windows into paths."""

import random
from collections import Counter

import pytest

from mentionmesh.llm import queries, queries_sql
from mentionmesh.llm.substrings import (
    find_candidate_regions,
    remove_repeated_passages,
    find_repeated_paths,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    query_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows


def test_job_matches_sql(spark, corpus_dir):
    assert_rows(
        queries.substring_dedup(spark, corpus_dir),
        query_corpus(corpus_dir, queries_sql.SUBSTRING_DEDUP),
    )


@pytest.mark.parametrize(("window", "alphabet"), [(1, 3000), (7, 4), (13, 2)])
def test_matches_brute_force_on_branching_and_cyclic_graphs(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        [str(rng.randrange(alphabet)) for _ in range(rng.randrange(80))]
        for _ in range(60)
    ]
    texts += [
        (list(pattern) * 40)[: window + len(pattern) - i]
        for i, pattern in enumerate(["a", "bc", "def"])
    ]
    texts += [list("ghij") * 10, list("xy" * 20) + ["z"] + list("yx" * 3)]
    counts = Counter(
        tuple(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    expected = []
    for text in texts:
        starts = [
            pos
            for pos in range(len(text))
            if counts[tuple(text[pos : pos + window])] > 1
        ]
        removed = sorted({pos + offset for pos in starts for offset in range(window)})
        expected.append(
            (
                " ".join(word for pos, word in enumerate(text) if pos not in removed),
                removed,
            )
        )

    docs = with_conflicting_columns(
        documents(spark, list(map(" ".join, texts))).repartition(3)
    )
    result = remove_repeated_passages(docs, window)
    actual = rows(result.select("doc_id", "text", "removed"))
    assert [
        (text, [start + i for start, size in spans for i in range(size)])
        for _, text, spans in actual
    ] == expected
    assert_conflicting_columns_preserved(result)


def test_repeated_path_splits_only_where_documents_diverge(spark):
    passage = words(generate_text("passage", 500))
    texts = [
        " ".join([f"before{n}", *passage[: 500 if n else 200], f"after{n}"])
        for n in range(50)
    ]
    paths = find_repeated_paths(
        find_candidate_regions(documents(spark, texts), 35).rows
    )
    assert rows(paths.select("length")) == [(166,), (300,)]
