"""Fixtures that run each job on sample tables, edge-case rows with conflicting extra columns, and empty tables."""

import pytest

from tests.llm.corpora import (
    LEAKED_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_PAGES,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    benchmark_items = [
        (1, LEAKED_TEXT),
        (1, LEAKED_TEXT),
        (2, None),
        (3, ""),
        (4, "word"),
        (None, LEAKED_TEXT),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_PAGES,
        benchmark_items,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
