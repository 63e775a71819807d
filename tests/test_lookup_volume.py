"""Data skew tests: lookups and compaction must not process all of a hub's edges in a single task."""

from mentionmesh.scratch import Snapshot
from mentionmesh.sources import ledger
from mentionmesh.sources.store import GraphStore
from tests.support import assert_rows, make_df


def test_hub_edges_are_repartitioned_before_aggregation(spark, tmp_path, capsys):
    store = GraphStore(spark, str(tmp_path))
    hub_edges_df = spark.range(100).selectExpr(
        "'hub' AS src", "string(id) AS dst", "1L AS weight"
    )
    store.edges.replace(hub_edges_df, size=100)
    store.edges.append(hub_edges_df)
    lookup_keys = Snapshot(make_df(spark, [("hub",)], "src STRING"))
    for result_df in (
        store.edges.matching(lookup_keys),
        store.edges_of("hub"),
        store.edges_of("hub", "both"),
    ):
        result_df.explain()
        before_shuffle = capsys.readouterr().out.partition("Exchange hashpartitioning")[
            2
        ]
        assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle
        assert_rows(result_df, [("hub", str(dst), 2) for dst in range(100)])


def test_compaction_splits_skewed_bucket_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "ROWS_PER_BUCKET", 100)
    edges = GraphStore(spark, str(tmp_path)).edges
    hub_edges_df = spark.range(2000, numPartitions=1).selectExpr(
        "'hub' AS src", "string(id) AS dst", "1L AS weight"
    )
    for weight in (1, 2):
        edges.append(hub_edges_df)
        edges.compact()
        rows_per_file = (
            spark.read.parquet(*edges.read().inputFiles())
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        assert max(row_count for _, row_count in rows_per_file) < 700
        assert_rows(edges.read(), [("hub", str(dst), weight) for dst in range(2000)])
