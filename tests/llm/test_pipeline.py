"""Test that each pipeline stage removes only the expected data from its input. Low-quality samples are synthetic."""

import corpus_pipeline
from mentionmesh.scratch import materialize
from tests.llm.corpora import (
    LEAKED_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    words,
    write_corpus,
)
from tests.support import rows


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    one_line = " ".join(words(generate_text(101, 200)))
    extra_docs = [
        (100, one_line),
        (101, f"{one_line} edited"),
        (102, generate_text(102, 200).replace(" ", "### ")),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        [*EDGE_CASE_DOCUMENTS, *((*doc, "en") for doc in extra_docs)],
        items=[(1, LEAKED_TEXT)],
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    _, filtered, line_deduped, doc_deduped, decontaminated, packed = (
        [row[0] for row in rows(df.select("doc_id"))] for df in stage_dfs
    )

    assert (
        filtered
        == line_deduped
        == [None, None, -8, 6, 6, 6, 7, 14, 100, 101, 2**62 + 1]
    )
    assert rows(
        stage_dfs[2]
        .filter("lower(text) LIKE '%a line that is shared%'")
        .select("doc_id")
    ) == [(-8,)]
    assert doc_deduped == [None, None, -8, 6, 6, 14, 100, 2**62 + 1]
    assert decontaminated == [None, None, -8, 6, 6, 100, 2**62 + 1] and set(
        packed
    ) == set(decontaminated)
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    assert rows(stage_dfs[4].select("kept", "n_lines", "is_first").distinct()) == [
        ("kept", "n_lines", "is_first")
    ]


def test_drop_shared_lines_updates_n_chars(spark):
    docs = documents(
        spark, ["a line that is shared\né", "a line that is shared\n😀 b", None]
    )
    docs = docs.selectExpr("bigint(length(text)) AS n_chars", "*")
    result = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert rows(result.select("doc_id", "n_chars")) == [(0, 23), (1, 3), (2, 0)]


def test_run_packs_most_of_a_sample_corpus(spark, small_dir):
    chunks = corpus_pipeline.run(spark, small_dir)
    assert 120 < chunks.select("doc_id").distinct().count() < 190
    assert chunks.filter(
        "length(ids) != 4 * length OR offset + length > 4096"
    ).isEmpty()


def test_run_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
