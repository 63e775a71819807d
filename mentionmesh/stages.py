"""Graph store lifecycle stages with a single entry point. Each is safe to rerun after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.operators.vertices import resolve_labels, union_with_table_counts
from mentionmesh.sources.store import GraphStore
from mentionmesh.sources.tables import SCHEMAS, stream_parquet
from mentionmesh.streaming.communities import CommunityUpdater
from mentionmesh.streaming.ingest import (
    ArchiveLoader,
    SampleReloader,
    StoreUpdater,
    WorkingGraph,
)

# Edge limits for the incrementally updated working graph and for the graph reloaded after each batch.
WORKING_GRAPH_EDGES = 87_500_000
RELOADED_GRAPH_EDGES = 78_500_000


def create(store: GraphStore) -> None:
    """Create the vertex, edge and sample tables if missing, as every other stage also does."""


def adopt(store: GraphStore, vertices: str, edges: str) -> None:
    """Bootstrap a new store from existing Parquet tables, without copying them."""
    store.adopt(vertices, edges)


def backfill(store: GraphStore, archives: str, strict: bool = False) -> None:
    """Ingest the zip archives in a directory that haven't been loaded yet."""
    ArchiveLoader(store, strict=strict).load(archives)


def label(store: GraphStore, members: str, labels: str, labelling: str) -> None:
    """Write community detection results to the store. Each named labelling run is applied only once."""
    members_df = store.spark.read.schema(SCHEMAS["community_members"]).parquet(members)
    labels_df = store.spark.read.schema(SCHEMAS["community_labels"]).parquet(labels)
    store.write_labels(resolve_labels(members_df, labels_df), f"labels-{labelling}")


def stream(
    store: GraphStore, packets: str, interval: str | None = None, strict: bool = False
) -> None:
    """Stream the live feed into the vertex and edge tables, preserving existing labels."""
    StoreUpdater(store, strict=strict).follow(
        _read_packet_stream(store, packets), interval
    )


def stream_communities(
    store: GraphStore,
    packets: str,
    min_change: float = 0.01,
    min_progress: float = 0.01,
    interval: str | None = None,
    strict: bool = False,
) -> None:
    """Like 'stream', and from the same checkpoint, but also update the communities after each batch."""
    updater = CommunityUpdater(
        store, min_change=min_change, min_progress=min_progress, strict=strict
    )
    updater.follow(_read_packet_stream(store, packets), interval)


def stream_sample(
    store: GraphStore,
    packets: str,
    budget: int = RELOADED_GRAPH_EDGES,
    interval: str | None = None,
    strict: bool = False,
) -> None:
    """Stream the live feed into the vertex and sample tables, reloading the sample graph after each batch."""
    SampleReloader(store, budget, strict=strict).follow(
        _read_packet_stream(store, packets), interval
    )


def stream_working_graph(
    store: GraphStore,
    packets: str,
    budget: int = WORKING_GRAPH_EDGES,
    interval: str | None = None,
    strict: bool = False,
) -> None:
    """Stream the live feed into a working copy of the graph, without modifying the vertex and edge tables."""
    WorkingGraph(store, budget, strict=strict).follow(
        _read_packet_stream(store, packets), interval
    )


def lookup(store: GraphStore, name: str, direction: str = "out") -> DataFrame:
    """Return the graph's vertex and edge counts, and one person's stored vertex and edges."""
    return union_with_table_counts(
        store.look_up(name, direction), store.vertices.read(), store.edges.read()
    )


def reconcile(store: GraphStore) -> None:
    """Apply the live feed's weight deltas from the sample table to the main edge table."""
    store.reconcile_sample()


def erase(store: GraphStore, people: str) -> None:
    """Delete the people listed in a Parquet table from the store, with their edges and labels named after them."""
    store.erase(store.spark.read.schema(SCHEMAS["watchlist"]).parquet(people))


def compact(store: GraphStore) -> None:
    """Bucket the tables by key; on later runs, compact only the modified buckets."""
    store.compact()


STAGES = {
    stage.__name__: stage
    for stage in (
        create,
        adopt,
        backfill,
        label,
        stream,
        stream_communities,
        stream_sample,
        stream_working_graph,
        lookup,
        reconcile,
        erase,
        compact,
    )
}


def run_stage(
    spark: SparkSession, stage: str, store_dir: str, **kwargs
) -> DataFrame | None:
    """Open the store at ``store_dir`` and run one of :data:`STAGES` on it."""
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {list(STAGES)}; got {stage!r}")
    return STAGES[stage](GraphStore(spark, store_dir), **kwargs)


def _read_packet_stream(store: GraphStore, path: str) -> DataFrame:
    return stream_parquet(store.spark, path, SCHEMAS["news_packets"])
