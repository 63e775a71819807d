"""Consumers that ingest news records into a graph. They differ in where the graph is stored."""

from __future__ import annotations

import logging
import time
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mentionmesh.functions.proximity import MAX_PAIR_DISTANCE
from mentionmesh.operators.comentions import (
    distinct_mentioned_names,
    compute_pair_weights,
)
from mentionmesh.operators.graph import Graph, resolve_ids
from mentionmesh.operators.relational import repartition_if_needed
from mentionmesh.operators.vertices import seed_vertices
from mentionmesh.scratch import scratch_scope
from mentionmesh.sources.archives import stream_archives, unpack_archives
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.quarantine import Quarantine
from mentionmesh.sources.store import GraphStore
from mentionmesh.streaming.consumer import MicroBatchConsumer
from mentionmesh.streaming.packets import decode_packets

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one batch. ``pairs`` is None if the batch was replayed and its pairs were already stored.

    ``update_seconds`` is the time spent decoding and storing the batch. ``reload_seconds`` is the time
    spent reloading the graph from the tables, for consumers that do so.
    """

    key: str
    records: int
    rejected: int
    mentions: int
    pairs: int | None
    update_seconds: float
    reload_seconds: float


class GraphIngest(MicroBatchConsumer):
    """Validates each batch of records and passes its names and aggregated pair weights to :meth:`add`.

    ``name`` distinguishes streams that write to the same store. Malformed records go to the store's
    quarantine, or fail the stream if ``strict``. ``on_batch`` is called after every non-empty
    batch, when the graph is up to date and no other batch is running.
    """

    default_name: str

    def __init__(
        self,
        store: GraphStore,
        *,
        name: str | None = None,
        strict: bool = False,
        distance: int = MAX_PAIR_DISTANCE,
        on_batch: Callable[[BatchReport], None] | None = None,
    ):
        self.name = name or self.default_name
        super().__init__(store.spark, f"{store.root}/streams/{self.name}")
        self.store = store
        self.quarantine = Quarantine(store.spark, store.root, strict)
        self._distance = distance
        self._on_batch = on_batch

    def records(self, batch: DataFrame) -> DataFrame:
        """Decode the batch into ``(origin, value)`` rows."""
        return decode_packets(batch).selectExpr(
            "'packet ' || packet_id AS origin", "value"
        )

    @abstractmethod
    def add(self, names: DataFrame, edges: DataFrame, key: str) -> int | None:
        """Write vertices before edges to avoid dangling edges. Return the number of pairs added."""

    def reload(self) -> None:
        """Refresh any state loaded from the tables."""

    def update(self, batch: DataFrame, key: str) -> None:
        started_at = time.perf_counter()
        validated = self.quarantine.screen(self.records(batch), key)
        if not validated.record_count:
            return
        pair_count = 0
        if validated.mention_count:
            edges = compute_pair_weights(validated.records, distance=self._distance)
            pair_count = self.add(
                distinct_mentioned_names(validated.records), edges, key
            )
        stored_at = time.perf_counter()
        self.reload()
        counts = (
            validated.record_count,
            validated.rejected_count,
            validated.mention_count,
            pair_count,
        )
        report = BatchReport(
            key, *counts, stored_at - started_at, time.perf_counter() - stored_at
        )
        log.info("%s", report)
        if self._on_batch:
            self._on_batch(report)


class ArchiveLoader(GraphIngest):
    """Loads zip archives into the store and resets the community label of every vertex they mention.

    Rerunning it on the same folder resumes an interrupted load and adds only new archives.
    """

    default_name = "archives"

    def load(self, path: str) -> None:
        """Load the archives currently in the folder or table at ``path``."""
        self.follow(stream_archives(self.spark, path, f"{self.folder}/manifest"))

    def records(self, batch: DataFrame) -> DataFrame:
        lines = unpack_archives(repartition_if_needed(batch, "path"))
        return lines.selectExpr(
            "concat_ws(':', path, entry_no, line_no) AS origin", "value", "damage"
        )

    def add(self, names: DataFrame, edges: DataFrame, key: str) -> int | None:
        self.store.upsert_vertices(seed_vertices(names, "community"), key)
        return _add_weights(self.store.edges, edges, key)


class StoreUpdater(GraphIngest):
    """Ingests the live feed into the store. Sets only provisional labels, preserving existing community labels."""

    default_name = "feed"

    def add(self, names: DataFrame, edges: DataFrame, key: str) -> int | None:
        self.store.upsert_vertices(seed_vertices(names, "comm2"), key)
        return _add_weights(self.store.edges, edges, key)


class SampleReloader(GraphIngest):
    """Ingests the live feed into the vertex and sample tables, and reloads the sample graph after each batch.

    The sample table is seeded with the first ``budget`` edges once, before the stream first starts.
    """

    default_name = "sample-feed"

    def __init__(self, store: GraphStore, budget: int, **options):
        super().__init__(store, **options)
        with scratch_scope():
            store.resample(budget, key=f"before-{self.name}")
        self._graph: Graph | None = None

    def add(self, names: DataFrame, edges: DataFrame, key: str) -> int | None:
        self.store.upsert_vertices(seed_vertices(names, "community"), key)
        return self.store.add_to_sample(edges, key)

    def reload(self) -> None:
        self._graph = self.store.load_sample()

    def graph(self) -> Graph:
        """Return the most recently loaded graph snapshot. Later batches don't modify it."""
        return self._graph or self.store.load_sample()


class WorkingGraph(GraphIngest):
    """Seeds a graph with the first ``budget`` edges and extends it without modifying the store's vertex and edge tables.

    Vertex ids are stable. Each batch appends only its new vertices and its own edges, which avoids
    rewriting the graph, and the graph persists across restarts.
    """

    default_name = "working-graph"

    def __init__(self, store: GraphStore, budget: int, **options):
        super().__init__(store, **options)
        self._vertices = self.table(
            "vertices", "id BIGINT, name STRING, community STRING"
        )
        self._edges = self.table(
            "edges",
            "src BIGINT, dst BIGINT, src_name STRING, dst_name STRING, weight BIGINT",
            ["src", "dst", "src_name", "dst_name"],
            weight="sum(weight)",
        )
        if self._vertices.is_new():
            with scratch_scope():
                store.resample(budget)
                sample = store.load_sample()
                self._edges.replace(sample.edges)
                self._vertices.replace(sample.vertices.drop("fullrun"))

    def add(self, names: DataFrame, edges: DataFrame, key: str) -> int | None:
        existing_vertices, new_vertices = self.graph().identify(names)
        self._vertices.append(new_vertices, key)
        return _add_weights(
            self._edges,
            resolve_ids(edges, existing_vertices.unionByName(new_vertices)),
            key,
        )

    def graph(self) -> Graph:
        """Return the graph as of the last batch."""
        return Graph(self._vertices.read(), self._edges.read())


def _add_weights(table: LogStructuredTable, edges: DataFrame, key: str) -> int | None:
    metrics = table.append(edges, key, expr("coalesce(sum(weight), 0) AS pairs"))
    return metrics["pairs"] if metrics else None
