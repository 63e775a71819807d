"""Tests for physical plan properties that affect cluster performance, and for the underlying scratch tables."""

import os
import re
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from mentionmesh import scratch
from mentionmesh.operators.duplicates import find_near_fingerprints
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.relational import with_group_aggregates
from mentionmesh.operators.triangles import list_triangles
from mentionmesh.plans import news, records, storage, structure, texts
from mentionmesh.session import TUNING_CONF, tuned
from tests.support import rows

# Make small tables behave like large ones: disable automatic broadcast joins and lower the AQE skew thresholds.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def exists(df):
    return all(os.path.exists(urlparse(file).path) for file in df.inputFiles())


@pytest.mark.parametrize(
    "job", [news.extract_graph, news.proximity_pairs, records.person_mentions]
)
def test_mentions_are_decoded_once_in_jvm_and_paired_without_join(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("RLIKE") == 1
    assert not re.search("Python|Arrow|Join|ENSURE_REQUIREMENTS", plan)


def test_text_is_fingerprinted_once(spark, small_dir, plan_of):
    assert (
        plan_of(texts.simhash_fingerprints(spark, small_dir)).count("fingerprints(")
        == 1
    )


def test_fingerprints_are_not_broadcast_after_mask_expansion(spark, plan_of):
    fingerprints_df = spark.range(100).selectExpr("int(id) AS fingerprint")
    assert "Broadcast" not in plan_of(
        find_near_fingerprints(fingerprints_df, fingerprints_df, 100)
    )


def test_top_neighbors_applies_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(structure.top_neighbors(spark, small_dir)),
    )


def test_lookup_filter_is_pushed_down_to_every_scan_of_updated_table(
    spark, small_dir, tmp_path, plan_of
):
    storage.accumulate_edges(spark, small_dir, work_dir=str(tmp_path))
    plan = plan_of(
        storage.neighbor_lookup(spark, small_dir, name="Ann", work_dir=str(tmp_path)),
        "formatted",
    )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        "EqualTo(src,Ann)" in filters for filters in pushed_filters
    )


def test_joins_on_hub_and_large_group_split_skewed_partitions(
    spark, configure, plan_of
):
    configure(CLUSTER_LIKE_CONF)
    vertices_df = spark.range(60_000, numPartitions=8)
    edges_df = vertices_df.selectExpr(
        "string(IF(id % 2 = 0, 0, id - 1)) AS src",
        "string(id) AS dst",
        "xxhash64(id) AS weight",
    )
    graph = Graph.from_tables(vertices_df.selectExpr("string(id) AS name"), edges_df)
    for result_df in (
        graph.edges,
        with_group_aggregates(edges_df, "src", size="count(*)"),
    ):
        assert len(result_df.collect()) == 60_000
        assert "skew=true" in plan_of(result_df)


def test_list_triangles_does_not_enumerate_hub_neighbor_pairs(spark):
    hub_degree = 400_000
    hub_edges_df = spark.range(1, hub_degree + 1).selectExpr("0L AS src", "id AS dst")
    assert (
        list_triangles(
            hub_edges_df.union(spark.range(1, hub_degree).selectExpr("id", "id + 1"))
        ).count()
        == hub_degree - 1
    )


def test_snapshots_remain_in_shared_dir_until_scope_exits(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner_snapshot = scratch.Snapshot(outer_df, total="sum(id)")
        assert inner_snapshot.measured == {"count": 3, "total": 3} and exists(
            inner_snapshot.rows
        )
    assert exists(outer_df) and not exists(inner_snapshot.rows)
    assert urlparse(outer_df.inputFiles()[0]).path.startswith(
        urlparse(scratch.get_shared_dir(spark)).path
    )


def test_job_retains_only_snapshots_referenced_by_its_result(spark):
    intermediate_dfs = []

    @scratch.frees_scratch
    def job():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return scratch.materialize(intermediate_dfs[0]).filter("id > 0")

    with scratch.scratch_scope():
        result_df = job()
        assert rows(result_df) == [(1,), (2,)] and not exists(intermediate_dfs[0])
    assert not exists(result_df)


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tuning_preserves_explicit_settings_and_restores_session_conf(spark, configure):
    explicit_key, unset_key = list(TUNING_CONF)[:2]
    configure({explicit_key: "false", unset_key: TUNING_CONF[unset_key]})
    spark.conf.unset(unset_key)
    with tuned(spark):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            "false",
            TUNING_CONF[unset_key],
        )
    assert spark.conf.get(unset_key, None) is None
