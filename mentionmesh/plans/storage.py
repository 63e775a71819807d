"""Jobs that load, update, query and audit the graph store."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from mentionmesh.operators import edges, vertices
from mentionmesh.operators.neighborhoods import neighbors
from mentionmesh.operators.relational import aggregate, union_all
from mentionmesh.plans.inputs import (
    deliveries,
    resolve_edge_limit,
    open_store,
    resolve_work_dir,
)
from mentionmesh.scratch import Snapshot
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.store import GraphStore, open_edge_table
from mentionmesh.sources.tables import read_table, stream_table, table_path
from mentionmesh.stages import backfill, run_stage
from mentionmesh.streaming.ingest import SampleReloader

log = logging.getLogger(__name__)

DEFAULT_PERSON = "Belzuvo Quarnith"


def create_graph_tables(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Create the vertex, edge and sample tables if they don't exist, and return their row counts."""
    tables = open_store(spark, data_dir, work_dir).tables
    return union_all(
        table.read().selectExpr(f"'{name}' AS table_name", "count(*) AS total")
        for name, table in tables.items()
    )


def scan_graph_tables(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Union the current graph tables into one DataFrame of ``vertex``, ``edge`` and ``sample`` rows."""
    store = open_store(spark, data_dir, work_dir)
    return union_all(
        [
            store.rows(),
            store.sample.read().selectExpr("'sample' AS kind", "src", "dst", "weight"),
        ]
    )


def bulk_load_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Load zip archives of records into the stored graph, and return its vertex and edge rows.

    Archives are read from ``archive_dir`` if set, otherwise from the ``news_archives`` table. Each mentioned
    person is upserted with their own name as community, and each pair increments its edge weight by 1.
    """
    store = open_store(spark, data_dir, work_dir)
    backfill(store, archive_dir or table_path(data_dir, "news_archives"), strict)
    return store.rows()


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Create an empty store, backfill it from archives, write community labels, then consume the live feed."""
    store_dir = resolve_work_dir(spark, work_dir)
    members_path = table_path(data_dir, "community_members")
    labels_path = table_path(data_dir, "community_labels")
    run_stage(spark, "create", store_dir)
    run_stage(
        spark,
        "backfill",
        store_dir,
        archives=archive_dir or table_path(data_dir, "news_archives"),
    )
    run_stage(
        spark,
        "label",
        store_dir,
        members=members_path,
        labels=labels_path,
        labelling="initial",
    )
    run_stage(spark, "stream", store_dir, packets=table_path(data_dir, "news_packets"))
    return GraphStore(spark, store_dir).rows()


def upsert_vertices(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the ``entity_writes`` change log into the vertex table, using last-write-wins per column."""
    store = open_store(spark, data_dir, work_dir)
    store.upsert_vertices(
        vertices.collapse_writes_to_upserts(
            read_table(spark, data_dir, "entity_writes")
        )
    )
    return store.vertices.read()


def accumulate_edges(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Append each batch of ``relation_writes`` to the edge table as a single idempotent write."""
    store = open_store(spark, data_dir, work_dir)
    for batch_no, batch in deliveries(spark, data_dir):
        store.edges.append(batch.drop("writes"), f"delivery-{batch_no}")
    return store.edges.read()


def maintain_keyed_store(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Bucket the store by key, apply all writes, and look up the watchlist after each edge batch.

    Lookups read only the buckets for the requested names. Modified buckets are compacted before the final
    lookups. Results are persisted, so a rerun still reports the state as of each batch.
    """
    store = open_store(spark, data_dir, work_dir)
    profile_ddl = "known BOOLEAN, community STRING, fullrun BOOLEAN, out_edges BIGINT, out_weight BIGINT, top_dst STRING"
    lookup_results = LogStructuredTable(
        spark, f"{store.root}/lookups", f"batch_no INT, name STRING, {profile_ddl}"
    )
    if not store.vertices.has("entity-writes"):
        store.compact()
        store.upsert_vertices(
            vertices.collapse_writes_to_upserts(
                read_table(spark, data_dir, "entity_writes")
            ),
            "entity-writes",
        )
    watchlist = Snapshot(
        read_table(spark, data_dir, "watchlist")
        .dropna()
        .distinct()
        .selectExpr("name", "name AS src")
    )
    batches = deliveries(spark, data_dir)
    for batch_no, batch in batches:
        store.edges.append(
            batch.drop("writes"), idempotency_key := f"delivery-{batch_no}"
        )
        if batch_no == batches[-1][0]:
            store.compact()
        start_time = time.perf_counter()
        profiles = vertices.build_vertex_profiles(
            watchlist.rows,
            store.vertices.matching(watchlist),
            store.edges.matching(watchlist),
        )
        lookup_results.append(
            profiles.withColumn("batch_no", lit(batch_no)), idempotency_key
        )
        log.info(
            "Lookups after delivery %s took %.2f s",
            batch_no,
            time.perf_counter() - start_time,
        )
    return lookup_results.read()


def reconcile_sample_table(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the live feed into the sample, append ``relation_writes`` to the edge table, then reconcile them.

    Reconciliation merges the sample's increments into the edge table. Returns each edge's ``main_weight``
    and ``sample_weight`` before the merge, and its final ``weight``.
    """
    store = open_store(spark, data_dir, work_dir)
    SampleReloader(store, resolve_edge_limit(store.edges.read(), budget)).follow(
        stream_table(spark, data_dir, "news_packets")
    )
    accumulate_edges(spark, data_dir, work_dir=store.root)
    main_edges = store.edges.uncombined()
    sample_edges = store.sample.uncombined()
    version = store.edges.version()
    store.reconcile_sample()
    weights = edges.align_edge_weights(
        main_weight=main_edges,
        sample_weight=sample_edges,
        added=store.edges.appended_since(version),
    )
    return weights.withColumn(
        "weight", expr("coalesce(main_weight + added, main_weight, added)")
    ).drop("added")


def erase_people(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Delete the people in ``watchlist``, their edges and the labels named after them; return the remaining rows."""
    store = open_store(spark, data_dir, work_dir)
    store.erase(read_table(spark, data_dir, "watchlist"))
    return store.rows()


def merge_name_variants(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate names that differ only in case, whitespace or Unicode form, and merge their edges.

    Writes the ``survivors`` and ``merged_edges`` tables under the store root, and returns their rows.
    """
    store = open_store(spark, data_dir, work_dir)
    name_mapping = LogStructuredTable(
        spark, f"{store.root}/survivors", "name STRING, survivor STRING"
    ).replace(
        vertices.resolve_canonical_names(store.vertices.read(), store.edges.read())
    )
    remapped_edges = edges.join_vertex_attributes(
        store.edges.read(), name_mapping
    ).select("src_survivor", "dst_survivor", "weight")
    remapped_edges = edges.canonicalize_edges(
        remapped_edges.toDF("src", "dst", "weight")
    )
    aggregated_edges = aggregate(remapped_edges, ["src", "dst"], weight="sum(weight)")
    merged_edges = open_edge_table(spark, f"{store.root}/merged_edges").replace(
        aggregated_edges
    )
    name_rows = name_mapping.selectExpr(
        "'name' AS kind", "name AS src", "survivor AS dst"
    )
    return union_all([name_rows, merged_edges.selectExpr("'edge' AS kind", "*")])


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize ``relation_writes``: drop incomplete rows and self-loops, and order endpoints so ``src < dst``."""
    return edges.edge_increments(read_table(spark, data_dir, "relation_writes"))


def union_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and incoming edges without aggregating them; stored edges have a null ``batch_no``."""
    return union_all(
        [read_table(spark, data_dir, "relations"), canonical_edges(spark, data_dir)]
    )


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the label for each member of a detected community, or null if the community has none."""
    members = read_table(spark, data_dir, "community_members")
    labels = read_table(spark, data_dir, "community_labels")
    return vertices.resolve_labels(members, labels)


def persist_communities(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write community labels to the vertex table, mark the members as labelled, and return the table."""
    store = open_store(spark, data_dir, work_dir)
    store.write_labels(label_communities(spark, data_dir))
    return store.vertices.read()


def graph_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = DEFAULT_PERSON,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the vertex and edge counts, plus one person's vertex and outgoing edges, as loaded for analysis."""
    store = open_store(spark, data_dir, work_dir)
    person_rows = (
        store.look_up(name)
        .drop("comm2")
        .withColumn("community", expr("IF(kind = 'vertex', src, NULL)"))
    )
    return vertices.union_with_table_counts(
        person_rows, store.vertices.read(), store.edges.read()
    )


def vertex_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = DEFAULT_PERSON,
    work_dir: str | None = None,
) -> DataFrame:
    """Look up a stored vertex by exact name. On a compacted store, this reads a single bucket."""
    return open_store(spark, data_dir, work_dir).vertices.get(name)


def neighbor_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = DEFAULT_PERSON,
    direction: str = "out",
    work_dir: str | None = None,
) -> DataFrame:
    """Look up one person's edges. Edges are stored with ``src < dst``, so only ``both`` returns them all."""
    return open_store(spark, data_dir, work_dir).edges_of(name, direction)


def watchlist_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming and outgoing neighbors of each person in ``watchlist``, with their stored community labels."""
    neighbor_rows = neighbors(
        read_table(spark, data_dir, "relations"),
        read_table(spark, data_dir, "watchlist"),
    )
    labels = read_table(spark, data_dir, "entities").selectExpr(
        "name AS neighbor", "community AS neighbor_community"
    )
    return neighbor_rows.join(labels, "neighbor", "left").select(
        *neighbor_rows.columns, "neighbor_community"
    )


def store_audit(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Report row counts and inconsistencies between the vertex and edge tables, which are written separately."""
    store = open_store(spark, data_dir, work_dir)
    return vertices.audit_graph_tables(store.vertices.read(), store.edges.read())
