"""Jobs that read a table as a stream, process all available data, and return the resulting state.

Rerunning a job with the same ``work_dir`` processes only the files added since the last run. To consume
a feed continuously, start its consumer from :mod:`mentionmesh.streaming` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.plans.inputs import open_store, resolve_work_dir
from mentionmesh.sources.tables import read_table, stream_table
from mentionmesh.stages import RELOADED_GRAPH_EDGES, WORKING_GRAPH_EDGES
from mentionmesh.streaming import graph_views, ingest, monitors
from mentionmesh.streaming.communities import CommunityUpdater
from mentionmesh.streaming.originals import EarliestDuplicateTracker
from mentionmesh.streaming.packets import LANDED_SCHEMA, land_records


def stream_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Decode the live feed's binary packets into a landing table of text records."""
    output_dir = resolve_work_dir(spark, work_dir)
    land_records(
        _read_packet_stream(spark, data_dir),
        f"{output_dir}/records",
        f"{output_dir}/checkpoint",
    ).awaitTermination()
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{output_dir}/records")


def stream_persist(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest the live feed into the stored graph, preserving existing labels; return its vertex and edge rows."""
    store = open_store(spark, data_dir, work_dir)
    ingest.StoreUpdater(store, strict=strict).follow(
        _read_packet_stream(spark, data_dir)
    )
    return store.rows()


def stream_increment_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int = WORKING_GRAPH_EDGES,
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Load a working graph of at most ``budget`` edges once, append each micro-batch, and return the graph."""
    working_graph = ingest.WorkingGraph(
        open_store(spark, data_dir, work_dir), budget, strict=strict
    )
    return (
        working_graph.follow(_read_packet_stream(spark, data_dir))
        .graph()
        .rows(["community"])
    )


def stream_store_and_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int = RELOADED_GRAPH_EDGES,
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Write each micro-batch to the vertex and sample tables, and return the graph reloaded from them."""
    reloader = ingest.SampleReloader(
        open_store(spark, data_dir, work_dir), budget, strict=strict
    )
    return (
        reloader.follow(_read_packet_stream(spark, data_dir))
        .graph()
        .rows(["community", "fullrun"])
    )


def stream_incremental_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_change: float = 0.01,
    min_progress: float = 0.01,
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest the feed into the stored graph, update affected communities per micro-batch, and return the vertices."""
    store = open_store(spark, data_dir, work_dir)
    updater = CommunityUpdater(
        store, min_change=min_change, min_progress=min_progress, strict=strict
    )
    updater.follow(_read_packet_stream(spark, data_dir))
    return store.vertices.read()


def stream_sliding_window(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the feed's edges over a sliding window of length ``seconds`` with a one-second slide."""
    return (
        monitors.RecentEdges(spark, resolve_work_dir(spark, work_dir))
        .follow(_read_packet_stream(spark, data_dir))
        .read(seconds)
    )


def stream_batch_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count packets, rejected records, people and edges per second of arrival time."""
    return (
        monitors.ArrivalCounts(spark, resolve_work_dir(spark, work_dir))
        .follow(_read_packet_stream(spark, data_dir))
        .read()
    )


def stream_hourly_mentions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count each person's coverage per hour of event time, including late-arriving records."""
    return (
        monitors.HourlyMentions(spark, resolve_work_dir(spark, work_dir))
        .follow(_read_packet_stream(spark, data_dir))
        .read()
    )


def stream_frequent_persons(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.002,
    error: float = 0.0005,
    work_dir: str | None = None,
) -> DataFrame:
    """Track heavy hitters, the people with at least ``share`` of all mentions, without a counter for every name."""
    tracker = monitors.FrequentPersons(spark, resolve_work_dir(spark, work_dir), error)
    return tracker.follow(_read_packet_stream(spark, data_dir)).read(share)


def stream_unique_edges(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute edge weights from deduplicated records; a corrected record replaces its previous version."""
    return (
        graph_views.DeduplicatedEdges(spark, resolve_work_dir(spark, work_dir))
        .follow(_read_packet_stream(spark, data_dir))
        .read()
    )


def stream_new_links(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Flag co-mention pairs in the feed that have no edge in the stored graph."""
    links = graph_views.NewLinks(
        spark,
        resolve_work_dir(spark, work_dir),
        read_table(spark, data_dir, "relations"),
    )
    return links.follow(_read_packet_stream(spark, data_dir)).read(
        read_table(spark, data_dir, "watchlist")
    )


def stream_degrees(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update degree and strength as the feed adds to ``relations``; return them for the people paired in the feed."""
    degrees = graph_views.LiveDegrees(
        spark,
        resolve_work_dir(spark, work_dir),
        read_table(spark, data_dir, "relations"),
    )
    return (
        degrees.follow(_read_packet_stream(spark, data_dir))
        .read()
        .filter("new_neighbors IS NOT NULL")
    )


def stream_components(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the full graph's connected components as edges arrive from ``relation_writes``."""
    graph_tables = read_table(spark, data_dir, "entities"), read_table(
        spark, data_dir, "relations"
    )
    components = graph_views.LiveComponents(
        spark, resolve_work_dir(spark, work_dir), *graph_tables
    )
    return components.follow(stream_table(spark, data_dir, "relation_writes")).read()


def stream_near_duplicates(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Map each fetched article to its earliest near-duplicate by fingerprint."""
    tracker = EarliestDuplicateTracker(spark, resolve_work_dir(spark, work_dir))
    return tracker.follow(stream_table(spark, data_dir, "article_texts")).read()


def _read_packet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "news_packets")
