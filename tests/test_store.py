"""Tests for the ledger, graph store, archives and pipeline stages. Corrupt test data is synthetic."""

import logging
import math
import os
import re
import unicodedata
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from mentionmesh.files import HadoopPath
from mentionmesh.operators.edges import (
    limit_edges,
    is_incident_to,
    sample_edges_by_hash,
)
from mentionmesh.operators.relational import with_row_numbers
from mentionmesh.operators.vertices import seed_vertices
from mentionmesh.plans import loading, records, storage, storage_sql
from mentionmesh.scratch import Snapshot, owned_snapshots
from mentionmesh.sources import ledger
from mentionmesh.sources.archives import (
    damaged_archives,
    filter_valid_lines,
    unpack_archives,
)
from mentionmesh.sources.quarantine import MalformedRecordError, Quarantine
from mentionmesh.sources.store import GraphStore
from mentionmesh.sources.tables import SCHEMAS
from mentionmesh.stages import run_stage
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_record,
    rows,
    query_rows,
    read_table_rows,
    make_zip,
)


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "store"))


def edges(spark, *data):
    return make_df(spark, list(data), SCHEMAS["relations"])


def names(spark, *values):
    return make_df(spark, [(name,) for name in values], "name STRING")


def label(spark, name, community):
    return make_df(spark, [(name, community)], "name STRING, community STRING")


def test_upsert_updates_only_supplied_columns(spark, store):
    store.upsert_vertices(seed_vertices(names(spark, "Ann")))
    assert rows(store.vertices.read()) == [("Ann", "Ann", None, False)]
    store.write_labels(label(spark, "Ann", "X"))
    store.upsert_vertices(seed_vertices(names(spark, "Ann", "Bob"), "comm2"))
    assert rows(store.vertices.read()) == [
        ("Ann", "X", "Ann", False),
        ("Bob", None, "Bob", False),
    ]
    store.compact()
    store.write_labels(label(spark, "Ann", None))
    assert rows(store.vertices.read()) == [
        ("Ann", None, "Ann", True),
        ("Bob", None, "Bob", False),
    ]


def test_keyed_write_is_idempotent_after_compaction_and_reopen(spark, store):
    for key in ("one", "two", "one"):
        store.edges.append(edges(spark, ("a", "b", 1)), key)
    store.compact()
    reopened = GraphStore(spark, store.root)
    assert reopened.edges.append(edges(spark, ("a", "b", 1)), "two") is None
    reopened.edges.append(edges(spark, ("a", "c", 5)), "three")
    assert rows(store.edges.read()) == [("a", "b", 2), ("a", "c", 5)]
    assert len(store.edges.superseded_folders()) == 2


def test_failed_write_is_not_committed_and_can_be_retried(spark, store):
    with pytest.raises(PySparkException):
        store.edges.append(
            edges(spark, ("a", "b", 1)).withColumn("weight", raise_error("disk full")),
            "one",
        )
    assert rows(store.edges.read()) == []
    store.edges.append(edges(spark, ("a", "b", 1)), "one")
    assert rows(store.edges.read()) == [("a", "b", 1)]


def test_conflicting_concurrent_write_is_rejected(spark, store, monkeypatch):
    original_write = ledger.write_measured

    def write_with_conflict(*args):
        monkeypatch.undo()
        GraphStore(spark, store.root).edges.append(edges(spark, ("a", "b", 1)))
        return original_write(*args)

    monkeypatch.setattr(ledger, "write_measured", write_with_conflict)
    with pytest.raises(ledger.ConcurrentWriteError):
        store.edges.append(edges(spark, ("a", "b", 10)), "slow")
    store.edges.append(edges(spark, ("a", "b", 10)), "slow")
    assert rows(store.edges.read()) == [("a", "b", 11)]


def test_concurrent_writes_with_same_key_commit_once(spark, store, monkeypatch):
    original_claim = HadoopPath.claim

    def claim_with_conflict(marker, text):
        monkeypatch.undo()
        GraphStore(spark, store.root).edges.append(edges(spark, ("a", "b", 1)), "same")
        return original_claim(marker, text)

    monkeypatch.setattr(HadoopPath, "claim", claim_with_conflict)
    with pytest.raises(ledger.ConcurrentWriteError):
        store.edges.append(edges(spark, ("a", "b", 1)), "same")
    assert rows(store.edges.read()) == [("a", "b", 1)]


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        claimed = list(
            pool.map(HadoopPath(spark, str(tmp_path / "marker")).claim, "01234567")
        )
    assert sum(claimed) == 1 and (tmp_path / "marker").read_text() == str(
        claimed.index(True)
    )


def test_lookups_batches_and_compactions_prune_buckets(spark, store, small_dir):
    def get_buckets(files):
        return {
            re.search(r"bucket=\d+", file)[0] for file in files if store.root in file
        }

    storage.create_graph_tables(spark, small_dir, work_dir=store.root)
    run_stage(spark, "compact", store.root)
    base_files = set(store.edges.read().inputFiles())
    batch_df = edges(spark, (storage.DEFAULT_PERSON, "~", 1))
    store.edges.append(batch_df)
    batch_buckets = get_buckets(set(store.edges.read().inputFiles()) - base_files)
    result_df = storage.neighbor_lookup(spark, small_dir, work_dir=store.root)
    assert_rows(
        result_df,
        [*query_rows(small_dir, storage_sql.NEIGHBOR_LOOKUP), *rows(batch_df)],
    )
    assert (
        len(batch_buckets) == 1 and len(get_buckets(base_files)) == ledger.MIN_BUCKETS
    )
    assert (
        get_buckets(result_df.inputFiles())
        == get_buckets(store.edges.matching(Snapshot(batch_df)).inputFiles())
        == batch_buckets
    )
    assert (
        len(storage.vertex_lookup(spark, small_dir, work_dir=store.root).inputFiles())
        == 1
    )
    store.compact()
    assert (
        get_buckets(base_files ^ set(store.edges.read().inputFiles())) == batch_buckets
    )
    assert_rows(
        store.edges.read(), [*read_table_rows(small_dir, "relations"), *rows(batch_df)]
    )


def test_compaction_rebuckets_growing_table(spark, store, monkeypatch):
    monkeypatch.setattr(ledger, "ROWS_PER_BUCKET", 10)
    for size in (5, 400):
        store.edges.append(edges(spark, *((f"p{i}", "q", 1) for i in range(size))))
        store.compact()
    assert len(store.edges.read().inputFiles()) > 32 and rows(
        store.edges.get("p3")
    ) == [("p3", "q", 2)]


def test_sample_ids_are_stable_and_dangling_edge_loads_once_vertex_exists(spark, store):
    def load_sample_edges():
        return rows(
            store.load_sample().edges.select(
                "src_name", "dst_name", "src", "dst", "weight"
            )
        )

    store.upsert_vertices(seed_vertices(names(spark, "b", "c")))
    store.edges.append(edges(spark, ("a", "b", 5), ("a", "unknown", 1), ("b", "c", 1)))
    store.resample(3)
    assert load_sample_edges() == [("b", "c", 0, 1, 1)]
    store.upsert_vertices(seed_vertices(names(spark, "a")))
    for key in ("one", "one", "two"):
        store.add_to_sample(edges(spark, ("b", "c", 1)), key)
    assert load_sample_edges() == [("a", "b", 2, 0, 5), ("b", "c", 0, 1, 3)]


@pytest.mark.parametrize("failing", ["edges", "sample"])
def test_interrupted_reconciliation_does_not_double_count(
    spark, store, monkeypatch, failing
):
    store.add_to_sample(edges(spark, ("a", "b", 1)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(getattr(store, failing), "append", None)
        store.reconcile_sample()
    store.add_to_sample(edges(spark, ("a", "b", 10)))
    for _ in range(2):
        run_stage(spark, "reconcile", store.root)
    assert rows(store.edges.read()) == [("a", "b", 11)]


def test_erase_cascades_to_sample_and_returns_superseded_folders(spark, store):
    store.upsert_vertices(seed_vertices(names(spark, "a", "b", "gone")))
    store.edges.append(edges(spark, ("a", "b", 1), ("b", "gone", 1)))
    store.resample(2)
    superseded = store.erase(names(spark, "gone"))
    files = [
        os.path.join(folder, name)
        for folder, _, filenames in os.walk(store.root)
        for name in filenames
    ]
    active_files = [
        file
        for file in files
        if file.endswith(".parquet") and not file.startswith(tuple(superseded))
    ]
    assert active_files and not any(
        "gone" in str(pq.read_table(file).to_pylist()) for file in active_files
    )
    assert rows(store.load_sample().vertices.select("name")) == [("a",), ("b",)]


def test_name_variants_job(spark, data_dir):
    relations = read_table_rows(data_dir, "relations")
    graph = brute_force.build_adjacency(
        relations, [name for name, *_ in read_table_rows(data_dir, "entities")]
    )
    canonical_by_key, merged_weights = {}, Counter()
    canonical_names = {
        name: canonical_by_key.setdefault(
            re.sub("[\t-\r ]+", " ", unicodedata.normalize("NFKC", name).lower()).strip(
                " "
            ),
            name,
        )
        for name in sorted(graph, key=lambda name: (-sum(graph[name].values()), name))
    }
    for src, dst, weight in relations:
        merged_weights[
            tuple(sorted((canonical_names[src], canonical_names[dst])))
        ] += weight
    expected = [
        ("edge", *pair, weight)
        for pair, weight in merged_weights.items()
        if pair[0] != pair[1]
    ]
    expected += [("name", *pair, None) for pair in canonical_names.items()]
    assert_rows(storage.merge_name_variants(spark, data_dir), expected)


def test_stream_raises_on_missing_source_path(spark, store, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        run_stage(spark, "stream", store.root, packets=str(tmp_path / "nowhere"))


def test_append_auto_compacts_when_batches_exceed_limit(spark, store, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_BATCHES", 2)
    for _ in range(6):
        store.edges.append(edges(spark, ("a", "b", 1)))
    assert rows(store.edges.read()) == [("a", "b", 6)]
    assert len({os.path.dirname(file) for file in store.edges.read().inputFiles()}) <= 3


def test_large_changes_merge_without_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("mentionmesh.operators.relational.BROADCAST_ROWS", 1)
    assert_matches_sql(
        storage.accumulate_edges(spark, awkward_dir),
        awkward_dir,
        storage_sql.ACCUMULATE_EDGES,
    )


def test_write_key_rejects_path_traversal(spark, store):
    with pytest.raises(ValueError, match="write key"):
        store.edges.append(edges(spark), "../elsewhere")


@pytest.mark.parametrize(
    "job",
    [
        storage.accumulate_edges,
        storage.upsert_vertices,
        storage.persist_communities,
        storage.bulk_load_archives,
        storage.erase_people,
        loading.load_sample_graph,
        loading.append_graph,
        records.decode_records,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    def run_and_collect():
        result_df = job(spark, awkward_dir, work_dir=str(tmp_path))
        return rows(result_df), rows(Quarantine(spark, str(tmp_path)).records.read())

    assert run_and_collect() == run_and_collect()


@pytest.mark.parametrize("job", [records.decode_records, loading.append_graph])
def test_strict_job_raises_on_malformed_line(spark, awkward_dir, job):
    with pytest.raises(MalformedRecordError, match="such as line"):
        job(spark, awkward_dir, strict=True)


def test_rejected_lines_are_quarantined_with_id_value_and_reason(
    spark, awkward_dir, tmp_path
):
    records.decode_records(spark, awkward_dir, work_dir=str(tmp_path))
    rejects = rows(records.record_rejects(spark, awkward_dir))
    expected = [
        (f"line {line_id}", value, reason) for line_id, reason, _, value in rejects
    ]
    assert_rows(Quarantine(spark, str(tmp_path)).records.read(), expected)


def test_resample_overwrites_sample_and_load_logs_size(spark, store, empty_dir, caplog):
    store.upsert_vertices(seed_vertices(names(spark, "a", "b", "c", "d")))
    store.edges.append(edges(spark, ("b", "c", 1), ("a", "unknown", 1), ("a", "d", 1)))
    store.resample(3)
    with caplog.at_level(logging.INFO, "mentionmesh"):
        sample_df = loading.load_sample_graph(
            spark, empty_dir, budget=2, work_dir=store.root
        )
    assert "4 vertices and 2 edges" in caplog.text
    actual = rows(sample_df.select("src", "dst", "src_id", "dst_id"))
    assert actual == [("a", "a", 0, 0), ("a", "d", 0, 3), ("d", "d", 3, 3)]


def test_lookup_directions(spark, store):
    store.edges.append(edges(spark, ("a", "b", 1), ("b", "c", 1), ("c", "d", 3)))
    store.edges.append(edges(spark, ("b", "c", 1)))
    weights = {
        direction: [
            row[2] for row in rows(store.edges.find(is_incident_to("b", direction)))
        ]
        for direction in ("out", "in", "both")
    }
    assert weights == {"out": [2], "in": [1], "both": [1, 2]}


def test_row_numbers_and_edge_limits_are_global_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data = sorted(
        ("hub" if i % 3 else f"p{i}", f"q{i * 7 % 500}", 1) for i in range(500)
    )
    edges_df = edges(spark, *data).repartition(5)
    assert_rows(
        with_row_numbers(edges_df, ["src", "dst"], "id", 10),
        [(*edge, index + 10) for index, edge in enumerate(data)],
    )
    assert_rows(limit_edges(edges_df, 123), data[:123])
    assert_rows(limit_edges(edges_df, 0), [])


@pytest.mark.parametrize("budget", [1, 123_456])
def test_limit_edges_materializes_only_keys_near_cutoff(spark, budget):
    edges_df = spark.range(1_000_000).selectExpr(
        "IF(id % 3 = 0, 'hub', 'p' || id) AS src", "'q' || (1000000 + id) AS dst"
    )
    with owned_snapshots() as snapshots:
        limited_df = limit_edges(edges_df, budget)
    assert limited_df.selectExpr("count(*)", "max(src)", "max(dst)").first() == (
        budget,
        "hub",
        f"q{999_997 + 3 * budget}",
    )
    assert sum(snapshot.count for snapshot in snapshots) < 40_000


def test_random_sample_is_uniform_and_deterministic(spark, medium_dir):
    all_edges = read_table_rows(medium_dir, "relations")
    sample = set(rows(loading.random_edge_sample(spark, medium_dir)))
    hub = storage.DEFAULT_PERSON
    assert sample <= set(all_edges)
    for group in (
        all_edges,
        [e for e in all_edges if e[2] == 1],
        [e for e in all_edges if e[0] == hub],
    ):
        assert abs(
            len(sample.intersection(group)) - len(group) / 10
        ) <= 1.5 * math.sqrt(len(group))
    reweighted = [(src, dst, 7) for src, dst, _ in all_edges[::-2]]
    sampled_keys = {edge[:2] for edge in sample}
    assert_rows(
        sample_edges_by_hash(edges(spark, *reweighted), 0.1),
        [edge for edge in reweighted if edge[:2] in sampled_keys],
    )


def test_archive_lines_job(spark, data_dir):
    expected = brute_force.archive_lines(read_table_rows(data_dir, "news_archives"))
    assert_rows(records.archive_lines(spark, data_dir), expected)


def test_lines_split_only_on_lf_cr_or_crlf(spark):
    content = make_zip({"x": "a\r\nb\rc\n\nd\x0b\x0c\x1c\x85 e"})
    lines_df = filter_valid_lines(
        unpack_archives(
            make_df(spark, [("a.zip", content)], "path STRING, content BINARY")
        )
    )
    assert [row[-1] for row in rows(lines_df)] == [
        "a",
        "b",
        "c",
        "",
        "d\x0b\x0c\x1c\x85 e",
    ]


def test_corrupt_archives_do_not_raise_or_emit_corrupt_lines(spark):
    archives = []
    for compression in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        valid_zip = make_zip({"first": "one\ntwo", "second": "three"}, compression)
        archives += [
            valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :]
            for i in range(len(valid_zip))
        ]
        archives += [valid_zip[:i] for i in range(len(valid_zip))]
    unpacked_df = unpack_archives(
        make_df(
            spark,
            [(f"{n}.zip", a) for n, a in enumerate(archives)],
            "path STRING, content BINARY",
        )
    )
    corrupt_paths = {path for path, _ in rows(damaged_archives(unpacked_df))}
    lines = rows(filter_valid_lines(unpacked_df))
    assert {line[-1] for line in lines} == {"one", "two", "three"}
    assert len(corrupt_paths) > len(archives) / 2 and corrupt_paths.isdisjoint(
        line[0] for line in lines
    )


def test_backfill_loads_each_file_exactly_once(spark, store, tmp_path):
    folder = tmp_path / "old news"
    (folder / "2024").mkdir(parents=True)
    archive = make_zip({"day": f"{make_record('Ann,0;Bob,1')}\n{make_record('Ann')}"})
    (folder / "2024" / "first.zip").write_bytes(archive)
    (folder / "unfinished.zip.tmp").write_bytes(archive)
    (folder / "cut 100%.zip").write_bytes(archive[:-5])
    run_stage(spark, "backfill", store.root, archives=str(folder))
    (folder / "second.zip").write_bytes(archive)
    os.utime(folder / "second.zip", (10**9, 10**9))
    run_stage(spark, "backfill", store.root, archives=str(folder))

    quarantine = Quarantine(spark, store.root)
    assert rows(store.edges.read()) == [("Ann", "Bob", 2)]
    assert [row[0] for row in rows(quarantine.records.read())] == [
        "2024/first.zip:0:1",
        "second.zip:0:1",
    ]
    assert [row[0] for row in rows(quarantine.archives.read())] == ["cut 100%.zip"]


def test_archives_are_not_skipped_by_name_or_size(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr("mentionmesh.sources.archives._CHUNK_SIZE", 50)
    folder = tmp_path / "_news"
    valid_paths = [".b.zip", "_a.zip", "_old/c.zip", "folder.zip/d/e.zip", "ok.zip"]
    for path in [*valid_paths, "empty.zip", "_old/empty.zip"]:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            make_zip({"day": f"{make_record('Ann,0;Bob,1')}\r\n" * 3})
            if path in valid_paths
            else b""
        )
    lines_df = records.archive_lines(
        spark, "", archive_dir=str(folder), work_dir=str(tmp_path / "batch")
    )
    run_stage(spark, "backfill", store.root, archives=str(folder))

    assert rows(lines_df.select("path", "line_no")) == [
        (path, line_no) for path in valid_paths for line_no in range(3)
    ]
    assert rows(store.edges.read()) == [("Ann", "Bob", 15)]
    for root in (str(tmp_path / "batch"), store.root):
        assert [row[0] for row in rows(Quarantine(spark, root).archives.read())] == [
            "_old/empty.zip",
            "empty.zip",
        ]


def expected_tables(vertices, weights):
    return [
        ("vertex", name, name, None, *attributes)
        for name, attributes in vertices.items()
    ] + [("edge", *pair, weight, None, None, None) for pair, weight in weights.items()]


def read_archive_records(data_dir):
    return [
        line[-1]
        for line in brute_force.archive_lines(
            read_table_rows(data_dir, "news_archives")
        )
    ]


def test_bulk_load_job(spark, data_dir):
    vertices = {
        name: attributes for name, *attributes in read_table_rows(data_dir, "entities")
    }
    for name in brute_force.mention_counts(read_archive_records(data_dir)):
        vertices[name] = [name, vertices.get(name, [None] * 3)[1], False]
    weights = brute_force.pair_counts(read_archive_records(data_dir))
    weights.update(
        {
            (src, dst): weight
            for src, dst, weight in read_table_rows(data_dir, "relations")
        }
    )
    assert_rows(
        storage.bulk_load_archives(spark, data_dir), expected_tables(vertices, weights)
    )


def test_backfill_then_stream_job(spark, data_dir):
    backfill_records = read_archive_records(data_dir)
    stream_records = [row[-1] for row in read_table_rows(data_dir, "news_packets")]
    vertices = {
        name: [name, None, False]
        for name in brute_force.mention_counts(backfill_records)
    }
    vertices |= {
        name: [label, None, True]
        for name, label in query_rows(data_dir, storage_sql.LABEL_COMMUNITIES)
    }
    vertices |= {
        name: [vertices.get(name, [None])[0], name, False]
        for name in brute_force.mention_counts(stream_records)
    }
    expected = expected_tables(
        vertices, brute_force.pair_counts(backfill_records + stream_records)
    )
    assert_rows(storage.backfill_then_stream(spark, data_dir), expected)
