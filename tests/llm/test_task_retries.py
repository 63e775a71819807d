"""Test that results are unchanged when a task fails midway and is retried. The texts are synthetic.

Covers the operators whose tasks write files or assign their own row numbers.
"""

import pytest
from pyspark import TaskContext

from mentionmesh.llm.jaccard import near_duplicate_groups
from mentionmesh.llm.language_model import train_trigram_model
from mentionmesh.llm.packing import pack_pieces
from mentionmesh.llm.substrings import remove_repeated_passages
from mentionmesh.llm.tokens import chunk_documents
from mentionmesh.llm.warc import read_warc, write_warc
from mentionmesh.scratch import new_scratch_path
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows, rows


def archive(docs):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'http://example.org/' AS url", "text AS html"
    )
    return read_warc(write_warc(pages, new_scratch_path(docs.sparkSession, "warc")))


def pack(docs):
    return pack_pieces(chunk_documents(docs))


def score(docs):
    return train_trigram_model(docs).score()


def fail_first_task_attempt(docs):
    """Return the same rows, but make each task that reads them fail after yielding its batches on the first attempt."""

    def inject_failure(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise ConnectionError("This attempt is lost.")

    return docs.mapInArrow(inject_failure, docs.schema)


@pytest.mark.parametrize(
    "operator", [archive, pack, score, near_duplicate_groups, remove_repeated_passages]
)
def test_task_retries_do_not_change_results(spark, operator):
    if "," not in spark.sparkContext.master:
        pytest.skip("This session doesn't retry tasks.")
    docs = documents(
        spark, [generate_text(i % 5, 200) + " edited" * (i % 2) for i in range(14)]
    ).coalesce(2)
    expected = rows(operator(docs))
    assert len(expected) == 14
    assert_rows(operator(fail_first_task_attempt(docs)), expected)
