"""Test line deduplication against reference SQL, and incremental index updates against a full rebuild."""

import numpy as np

from mentionmesh.llm import patched, queries, queries_sql
from mentionmesh.llm.cuckoo import CuckooFilter
from mentionmesh.llm.line_dedup import LineIndex
from mentionmesh.scratch import owned_snapshots
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    query_corpus,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def test_job_matches_sql(spark, corpus_dir):
    assert_rows(
        queries.line_dedup(spark, corpus_dir),
        query_corpus(corpus_dir, queries_sql.LINE_DEDUP),
    )


def count_fingerprints(index):
    return sum(
        np.count_nonzero(np.frombuffer(filter_bytes, "<u2"))
        for _, filter_bytes in rows(index.filters)
    )


def test_deleting_first_occurrence_restores_lines_in_remaining_documents(
    spark, tmp_path
):
    first = "the first shared line"
    second = "the second shared line"
    docs = documents(
        spark, [f"{first}\n{second}", f"{first}\none", f"{first}\n{second}\ntwo"]
    )

    def dedup_texts(index):
        return [
            text
            for _, text in rows(
                index.deduplicate(docs.filter("doc_id > 0")).select("doc_id", "text")
            )
        ]

    LineIndex.build(docs.filter("doc_id > 0")).save(str(tmp_path / "index"))
    original = LineIndex.load(spark, str(tmp_path / "index"))
    after_insert = original.insert(docs)
    after_delete = after_insert.delete(
        docs.filter("doc_id = 0").union(spark.sql("SELECT 99L, '', ''"))
    )
    assert (
        dedup_texts(after_insert) == ["one", "two"]
        and count_fingerprints(after_insert) == 2
    )
    assert (
        dedup_texts(after_delete)
        == dedup_texts(original)
        == [f"{first}\none", f"{second}\ntwo"]
        and count_fingerprints(after_delete) == 1
    )
    assert rows(after_delete.counts.rows) == rows(original.counts.rows)


def test_insert_into_empty_index_then_delete_all(spark):
    docs = documents(
        spark,
        [
            "\n".join(f"line number {n}" for n in range(size))
            for size in (50, 50, 2000, 2000)
        ],
    )
    index = (
        LineIndex.build(docs.limit(0)).insert(docs.filter("doc_id < 2")).insert(docs)
    )
    result = index.deduplicate(with_conflicting_columns(docs))
    assert rows(result.select("doc_id", "n_dropped")) == [
        (0, 0),
        (1, 50),
        (2, 50),
        (3, 2000),
    ]
    assert_conflicting_columns_preserved(result)
    empty_index = index.delete(docs)
    assert (
        count_fingerprints(index),
        count_fingerprints(empty_index),
        empty_index.counts.rows.count(),
    ) == (2000, 0, 0)


def test_small_update_writes_only_a_patch_and_large_update_is_merged(
    spark, monkeypatch
):
    monkeypatch.setattr(patched, "MAX_PATCH_ROWS", 100)
    docs = documents(
        spark,
        ["\n".join(f"line number {n}" for n in range(size)) for size in (3000, 3, 5)],
    )
    index = LineIndex.build(docs.filter("doc_id < 2"))
    with owned_snapshots() as written_snapshots:
        index = index.insert(docs.filter("doc_id = 2"))
    assert max(snapshot.count for snapshot in written_snapshots) <= 5

    index = index.delete(docs.filter("doc_id = 0"))
    rebuilt = LineIndex.build(docs.filter("doc_id > 0"))
    assert (
        index.references.patch is None
        and index.counts.patch is None
        and index.lines == rebuilt.lines == 5
    )
    assert rows(index.references.rows) == rows(rebuilt.references.rows)
    assert (
        rows(index.counts.rows) == rows(rebuilt.counts.rows)
        and count_fingerprints(index) == 3
    )


def test_cuckoo_filter_has_no_false_negatives():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 30_000)
    )
    cuckoo = CuckooFilter.holding(members[:15_000])
    assert cuckoo.insert(members[15_000:]) and cuckoo.contains(members).all()
    assert cuckoo.contains(non_members).mean() < 0.001
    cuckoo.delete(members[::2])
    assert CuckooFilter(cuckoo.to_bytes()).contains(members[1::2]).all()
    assert cuckoo.contains(members[::2]).mean() < 0.001
    assert not cuckoo.insert(non_members)


def test_cuckoo_filter_deletes_colliding_fingerprints_individually():
    colliding_keys = np.array([7 << 48 | 1 << 30, 7 << 48 | 1 << 31, 7 << 48 | 1 << 32])
    cuckoo = CuckooFilter.holding(colliding_keys)
    cuckoo.delete(colliding_keys[:2])
    assert cuckoo.contains(colliding_keys[2:]).all()
    cuckoo.delete(colliding_keys[2:])
    assert not cuckoo.contains(colliding_keys).any()
