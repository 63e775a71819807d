"""Tests that streaming results are independent of arrival order, batching and restarts."""

import time
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from mentionmesh.plans import records, storage, streams, streams_sql
from mentionmesh.sources.store import GraphStore
from mentionmesh.sources.tables import SCHEMAS, stream_table, table_path
from mentionmesh.streaming import ingest
from mentionmesh.streaming.consumer import build_checkpointed_writer
from mentionmesh.streaming.monitors import (
    FrequentPersons,
    RecentEdges,
    sliding_window_edges,
)
from mentionmesh.streaming.originals import EarliestDuplicateTracker
from tests import awkward, brute_force
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    make_record,
    rows,
    read_table_rows,
)

STREAM_SOURCE_TABLES = {
    streams.stream_records: "news_packets",
    streams.stream_persist: "news_packets",
    streams.stream_increment_graph: "news_packets",
    streams.stream_store_and_reload: "news_packets",
    streams.stream_sliding_window: "news_packets",
    streams.stream_batch_counts: "news_packets",
    streams.stream_hourly_mentions: "news_packets",
    streams.stream_unique_edges: "news_packets",
    streams.stream_new_links: "news_packets",
    streams.stream_degrees: "news_packets",
    streams.stream_components: "relation_writes",
    streams.stream_near_duplicates: "article_texts",
}


@pytest.fixture
def feed(tmp_path):
    """Provide a function that appends one packet file built from person mentions and returns the data directory."""
    ids = count()
    seed_tables = {name: awkward.TABLES[name] for name in ("entities", "relations")}
    data_dir = append_rows(tmp_path / "data", **seed_tables)
    return lambda *texts: append_rows(
        data_dir,
        news_packets=[(next(ids), at(0), make_record(text).encode()) for text in texts],
    )


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES, ids=lambda job: job.__name__)
def test_result_matches_sql_after_each_batch_despite_restarts(
    spark, tmp_path, with_power_cuts, job
):
    table = STREAM_SOURCE_TABLES[job]
    data_dir = append_rows(
        tmp_path / "data",
        **{name: data for name, data in awkward.TABLES.items() if name != table},
    )

    def run():
        return job(spark, data_dir, work_dir=str(tmp_path / "work"))

    for offset in (1, 2, 0):
        append_rows(data_dir, **{table: awkward.TABLES[table][offset::3]})
        result_df = with_power_cuts(run) if offset == 2 else run()
        sql = getattr(streams_sql, job.__name__.upper())
        if job in (streams.stream_increment_graph, streams.stream_store_and_reload):
            # New vertices are assigned IDs in arrival order, so the exact IDs depend on batching.
            endpoints = set(
                rows(result_df.selectExpr("stack(2, src, src_id, dst, dst_id)"))
            )
            assert (
                len(endpoints)
                == len({name for name, _ in endpoints})
                == len({vertex_id for _, vertex_id in endpoints} - {None})
            )
            result_df = result_df.drop("src_id", "dst_id")
            sql = f"SELECT * EXCLUDE (src_id, dst_id) FROM ({sql})"
        assert_matches_sql(result_df, data_dir, sql)


@pytest.mark.parametrize(
    "job",
    [
        storage.backfill_then_stream,
        storage.accumulate_edges,
        storage.maintain_keyed_store,
        records.maintain_article_table,
        streams.stream_frequent_persons,
    ],
)
def test_restarts_do_not_change_result(
    spark, awkward_dir, tmp_path, with_power_cuts, job
):
    recovered_df = with_power_cuts(
        lambda: job(spark, awkward_dir, work_dir=str(tmp_path))
    )
    assert rows(recovered_df) == rows(job(spark, awkward_dir))


def test_components_merge_across_batches(spark, tmp_path):
    for src, dst in ["yz", "wx", "xy", "az"]:
        data_dir = append_rows(tmp_path / "data", relation_writes=[(1, src, dst, 1)])
        result_df = streams.stream_components(
            spark, data_dir, work_dir=str(tmp_path / "work")
        )
    assert_rows(result_df, [(name, "a", 5) for name in "awxyz"])


def test_correction_replaces_record_even_without_pairs(spark, tmp_path, feed):
    def process_batch(*texts):
        return rows(
            streams.stream_unique_edges(
                spark, feed(*texts), work_dir=str(tmp_path / "work")
            )
        )

    assert process_batch("Ann,0;Bob,1", "Ann,0;Cy,1") == [("Ann", "Cy", 1)]
    assert process_batch("malformed") == [("Ann", "Cy", 1)]
    assert process_batch("") == []


def test_running_stream_ingests_new_files_and_reports_non_empty_batches(
    spark, store, feed
):
    reports = []
    updater = ingest.StoreUpdater(store, on_batch=reports.append)
    query = updater.start(
        stream_table(spark, feed(), "news_packets"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert store.edges.is_new() and store.vertices.is_new() and not reports
        feed("Ann,0;Bob,1;Ann,2", "malformed", "")
        deadline = time.monotonic() + 120
        while not reports and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert [(r.records, r.rejected, r.mentions, r.pairs) for r in reports] == [
        (3, 1, 3, 2)
    ]
    assert reports[0].update_seconds > reports[0].reload_seconds >= 0
    assert rows(updater.quarantine.records.read()) == [
        ("packet 1", make_record("malformed"), "persons")
    ]


def test_finalized_and_recent_windows_cover_all_windows(spark, tmp_path):
    packet_rows = [
        (packet_id, at(second), make_record("Ann,0;Bob,1").encode())
        for packet_id, second in enumerate([0.5, 9.9, 3, 70])
    ]
    packets_df = stream_table(
        spark, append_rows(tmp_path / "data", news_packets=packet_rows), "news_packets"
    )
    view = RecentEdges(spark, str(tmp_path / "view")).follow(packets_df)
    writer = build_checkpointed_writer(
        sliding_window_edges(packets_df, "1 minute"), str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "closed")).awaitTermination()

    finalized_windows = rows(spark.read.parquet(str(tmp_path / "closed")))
    assert [row[-1] for row in finalized_windows] == [1, 1, 1, 2, 2, 2, 2, 2, 2, 3]
    assert finalized_windows + rows(view.read(since=at(1))) == rows(view.read())


def test_strict_stream_fails_before_writing(spark, store, feed):
    packets_df = stream_table(spark, feed("Ann,0;Bob,1", "malformed"), "news_packets")
    with pytest.raises(StreamingQueryException, match="MalformedRecordError"):
        ingest.StoreUpdater(store, strict=True).follow(packets_df)
    assert store.vertices.is_new()
    ingest.StoreUpdater(store).follow(packets_df)
    assert rows(store.edges.read()) == [("Ann", "Bob", 1)]


def test_working_graph_preserves_ids_and_does_not_modify_base_tables(
    spark, store, feed
):
    data_dir = feed("Zed,0;Ann,1")
    store.adopt(table_path(data_dir, "entities"), table_path(data_dir, "relations"))
    working_graph = ingest.WorkingGraph(store, budget=2)
    packets_df = stream_table(spark, data_dir, "news_packets")
    ids_before = dict(
        rows(working_graph.follow(packets_df).graph().vertices.select("name", "id"))
    )
    feed("Aaron,0;Zed,1")
    ids_after = dict(
        rows(working_graph.follow(packets_df).graph().vertices.select("name", "id"))
    )

    assert ids_before.keys() == {"", " ", "Ann", "Zed"} and ids_after == ids_before | {
        "Aaron": ids_before["Zed"] + 1
    }
    assert len(rows(store.sample.read())) == 2
    assert_rows(store.vertices.read(), awkward.TABLES["entities"])
    assert_rows(store.edges.read(), awkward.TABLES["relations"])


def test_sample_is_initialized_once_then_append_only(spark, store, feed):
    data_dir = feed()
    store.adopt(table_path(data_dir, "entities"), table_path(data_dir, "relations"))
    for _ in range(2):
        reloader = ingest.SampleReloader(store, budget=1).follow(
            stream_table(spark, feed("Y,0;Z,1"), "news_packets")
        )
    assert rows(reloader.graph().edges.select("src_name", "dst_name", "weight")) == [
        ("", " ", 2),
        ("Y", "Z", 2),
    ]
    assert_rows(store.edges.read(), awkward.TABLES["relations"])


def test_article_batch_shuffle_size_does_not_grow_with_history(spark, tmp_path):
    def get_total_shuffle_bytes():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark.sparkContext._jsc.sc()
            .statusStore()
            .executorSummary("driver")
            .totalShuffleWrite()
        )

    def measure_batch_shuffle(history_size):
        tracker = EarliestDuplicateTracker(spark, str(tmp_path / str(history_size)))
        history_df = spark.range(history_size).selectExpr(
            "hash(id) AS fingerprint", "struct(timestamp_seconds(id), id) AS first"
        )
        tracker._firsts.append(history_df.dropDuplicates(["fingerprint"]))
        bytes_before = get_total_shuffle_bytes()
        tracker.update(
            make_df(spark, awkward.TABLES["article_texts"], SCHEMAS["article_texts"]),
            "batch",
        )
        return get_total_shuffle_bytes() - bytes_before

    assert 0 < measure_batch_shuffle(200_000) < 1.2 * measure_batch_shuffle(20_000)


def assert_heavy_hitters(actual, exact_counts, share, error):
    total = exact_counts.total()
    assert {
        name for name, mentions in exact_counts.items() if mentions >= share * total
    } <= {row[0] for row in actual}
    for name, mentions, total_mentions in actual:
        assert total_mentions == total and exact_counts[name] >= (share - error) * total
        assert 0 <= exact_counts[name] - mentions <= error * total


def test_frequent_persons_job(spark, data_dir):
    exact_counts = brute_force.mention_counts(
        row[-1] for row in read_table_rows(data_dir, "news_packets")
    )
    assert_heavy_hitters(
        rows(streams.stream_frequent_persons(spark, data_dir)),
        exact_counts,
        0.002,
        0.0005,
    )


def test_frequent_persons_state_is_bounded_at_high_cardinality(spark, tmp_path, feed):
    tracker = FrequentPersons(spark, str(tmp_path / "work"), error=0.1)
    for batch, heavy_hitter_count in enumerate([0, 30, 5]):
        data_dir = feed(
            *(f"rare {batch} {i},0" for i in range(25)), *["Ann,0"] * heavy_hitter_count
        )
        tracker.follow(stream_table(spark, data_dir, "news_packets"))
        exact_counts = brute_force.mention_counts(
            row[-1] for row in read_table_rows(data_dir, "news_packets")
        )
        assert tracker.summary.read().count() <= 11
        assert_heavy_hitters(rows(tracker.read(share=0.3)), exact_counts, 0.3, 0.1)
