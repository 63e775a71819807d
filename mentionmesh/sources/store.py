"""The graph store: a vertex table, an edge table and a bounded sample of the edges, keyed by name."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from mentionmesh.operators.edges import (
    induced_edges,
    limit_edges,
    is_incident_to,
    strong_edges,
)
from mentionmesh.operators.graph import Graph, union_graph_tables
from mentionmesh.operators.relational import aggregate, with_row_numbers, union_all
from mentionmesh.operators.vertices import reset_communities, remove_people
from mentionmesh.scratch import Snapshot, materialize
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

VERTEX_ATTRIBUTES = ("community", "comm2", "fullrun")
_EDGE_KEYS = ["src", "dst"]


class GraphStore:
    """The graph tables under ``root``. Opening the store creates missing tables and preserves existing rows.

    ``community`` is a person's label and ``comm2`` a provisional one from the live feed; ``fullrun``
    is true after a labelling run and false once the person is mentioned again. Writes to ``edges`` and
    ``sample`` increment the stored weights. A write with an idempotency ``key`` is applied at most once.

    Each sample edge between two vertices stores their ids, which are stable until the sample is replaced,
    so loading the sample graph is a plain read. ``gain`` is the weight delta not yet applied to ``edges``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.vertices = LogStructuredTable(
            spark,
            f"{root}/vertices",
            ", ".join(
                [
                    SCHEMAS["entities"],
                    *(f"keeps_{name} BOOLEAN" for name in VERTEX_ATTRIBUTES),
                ]
            ),
            keys=["name"],
            combine={
                name: f"max_by({name}, IF(keeps_{name}, NULL, seq))"
                for name in VERTEX_ATTRIBUTES
            },
        )
        self.edges = open_edge_table(spark, f"{root}/edges")
        self.sample = LogStructuredTable(
            spark,
            f"{root}/sample",
            f"{SCHEMAS['relations']}, gain BIGINT, src_id BIGINT, dst_id BIGINT, was_dangling BOOLEAN",
            keys=_EDGE_KEYS,
            combine={"weight": "sum(weight)", "gain": "sum(gain)"}
            | {name: f"max({name})" for name in ("src_id", "dst_id", "was_dangling")},
            bucket_by=["src"],
        )

    @cached_property
    def _sample_ids(self) -> LogStructuredTable:
        return LogStructuredTable(
            self.spark, f"{self.root}/sample_ids", "name STRING, id BIGINT"
        )

    @cached_property
    def _handover(self) -> LogStructuredTable:
        return open_edge_table(self.spark, f"{self.root}/sample_handover")

    @property
    def tables(self) -> dict[str, LogStructuredTable]:
        return {"vertices": self.vertices, "edges": self.edges, "sample": self.sample}

    def adopt(self, vertices_path: str, edges_path: str) -> GraphStore:
        """Bootstrap from existing Parquet tables without copying them. Tables that already have commits are skipped."""
        for table, path in ((self.vertices, vertices_path), (self.edges, edges_path)):
            if table.is_new():
                table.link(path)
        return self

    def upsert_vertices(self, rows: DataFrame, key: str | None = None) -> None:
        """Upsert one row per ``name``. Only the attributes present in ``rows`` are updated, including to null.

        A row can preserve an attribute's stored value by setting ``keeps_<attribute>`` to true.
        """
        keep_flags = {
            f"keeps_{name}": lit(True)
            for name in VERTEX_ATTRIBUTES
            if name not in rows.columns
        }
        self.vertices.append(rows.withColumns(keep_flags), key)

    def write_labels(self, labels: DataFrame, key: str | None = None) -> None:
        """Upsert the ``(name, community)`` rows of a labelling run and mark those people as labelled."""
        self.upsert_vertices(
            labels.selectExpr("name", "community", "true AS fullrun"), key
        )

    def resample(self, max_edges: int, key: str | None = None) -> None:
        """Overwrite the sample table with the first ``max_edges`` edges ordered by ``(src, dst)``."""
        if key is not None and self._sample_ids.has(key):
            return
        self._finish_handover()
        ids = with_row_numbers(self.vertices.read().select("name"), ["name"], "id")
        edges = _with_endpoint_ids(
            limit_edges(self.edges.read(), max_edges), ids
        ).selectExpr("*", "src_id IS NULL AS was_dangling")
        # Cluster the few dangling edges so that scans for them can skip the other rows.
        sample_edges = self.sample.replace(edges.sortWithinPartitions("was_dangling"))
        endpoint_ids = (
            sample_edges.filter("src_id IS NOT NULL")
            .selectExpr("explode(array(src_id, dst_id)) AS id")
            .distinct()
        )
        self._sample_ids.replace(ids.join(endpoint_ids, "id", "left_semi"), key)

    def add_to_sample(self, edges: DataFrame, key: str | None = None) -> int | None:
        """Append aggregated ``(src, dst, weight)`` rows to the sample and return their total weight.

        Returns None if ``key`` is already committed. Ids are resolved only for these edges and for
        previously dangling ones.
        """
        if key is not None and self.sample.has(key):
            return None
        dangling = (
            self.sample.find(col("was_dangling"))
            .filter("src_id IS NULL")
            .select(*_EDGE_KEYS, "was_dangling")
        )
        candidates = aggregate(
            union_all([edges, dangling]),
            _EDGE_KEYS,
            gain="sum(weight)",
            waited="any(was_dangling)",
        )
        candidates = materialize(candidates)
        existing_vertices = materialize(
            self.vertices.matching(
                Snapshot(_distinct_endpoint_names(candidates))
            ).select("name")
        )
        existing_ids, new_ids = Graph(self._sample_ids.read(), edges).identify(
            _distinct_endpoint_names(induced_edges(candidates, existing_vertices))
        )
        if not new_ids.isEmpty():
            self._sample_ids.append(new_ids)
        updates = _with_endpoint_ids(
            candidates, existing_ids.unionByName(new_ids)
        ).filter("gain IS NOT NULL OR src_id IS NOT NULL")
        updates = updates.selectExpr(
            "*",
            "coalesce(gain, 0) AS weight",
            "waited OR src_id IS NULL AS was_dangling",
        )
        return (
            self.sample.append(
                updates.drop("waited"), key, F.sum("weight").alias("added")
            )["added"]
            or 0
        )

    def reconcile_sample(self) -> None:
        """Apply the sample's weight deltas since the last resample or reconciliation to the edge table."""
        self._finish_handover()
        self._handover.replace(
            self.sample.read()
            .filter("gain <> 0")
            .selectExpr(*_EDGE_KEYS, "gain AS weight")
        )
        self._finish_handover()

    def _finish_handover(self) -> None:
        """Apply the staged weight deltas. Staging ensures both tables get identical deltas after a restart."""
        if not self._handover.is_new():
            deltas = self._handover.read()
            key = f"handover-{self._handover.version()}"
            self.edges.append(deltas, key)
            self.sample.append(
                deltas.selectExpr(*_EDGE_KEYS, "0 AS weight", "-weight AS gain"), key
            )

    def erase(self, people: DataFrame) -> list[str]:
        """Rewrite the tables to delete the vertices, edges and labels of each ``name`` in ``people``.

        Anyone who loses an edge or their community is marked for relabelling. Returns the superseded
        directories, which are no longer read but still contain the deleted rows until they are expired.
        """
        self._finish_handover()
        people = materialize(people.select("name").dropna().distinct())
        # Rewrite the vertices first, because the edges are needed to identify who is affected.
        self.vertices.replace(
            remove_people(self.vertices.read(), self.edges.read(), people)
        )
        for table in (self.edges, self.sample):
            remaining_edges = table.read()
            for endpoint in _EDGE_KEYS:
                remaining_edges = remaining_edges.join(
                    people.toDF(endpoint), endpoint, "left_anti"
                )
            table.replace(remaining_edges)
        endpoints = self.sample.read().selectExpr(
            "stack(2, src, src_id, dst, dst_id) AS (name, id)"
        )
        self._sample_ids.replace(endpoints.dropna().distinct())
        self._handover.replace(self._handover.read().limit(0))
        tables = [*self.tables.values(), self._sample_ids, self._handover]
        if superseded := [
            folder for table in tables for folder in table.superseded_folders()
        ]:
            log.warning(
                "Expire these folders to be rid of the erased rows: %s",
                ", ".join(superseded),
            )
        return superseded

    def load_graph(self, threshold: int = 1) -> Graph:
        """Load every person as a singleton community, along with the edges of weight above ``threshold``."""
        return Graph.from_tables(
            reset_communities(self.vertices.read()),
            strong_edges(self.edges.read(), threshold),
        )

    def load_sample(self) -> Graph:
        """Load the sample's non-dangling edges, regardless of weight, and only their endpoint vertices."""
        vertices = reset_communities(self.vertices.read()).join(
            self._sample_ids.read(), "name"
        )
        columns = [
            "src_id AS src",
            "dst_id AS dst",
            "src AS src_name",
            "dst AS dst_name",
            "weight",
        ]
        return Graph(
            vertices,
            self.sample.read().filter("src_id IS NOT NULL").selectExpr(*columns),
        )

    def edges_of(self, name: str, direction: str = "out") -> DataFrame:
        """Return a person's edges. The table is bucketed by ``src``, so only ``out`` prunes to a single bucket."""
        return (
            self.edges.get(name)
            if direction == "out"
            else self.edges.find(is_incident_to(name, direction))
        )

    def look_up(self, name: str, direction: str = "out") -> DataFrame:
        """Return a person's ``vertex`` and ``edge`` rows."""
        return union_graph_tables(
            self.vertices.get(name), self.edges_of(name, direction)
        )

    def rows(self) -> DataFrame:
        """Union the vertex and edge tables into one DataFrame of ``vertex`` and ``edge`` rows."""
        return union_graph_tables(self.vertices.read(), self.edges.read())

    def compact(self) -> None:
        """Bucket the tables by ``name`` and ``src``; on later runs, compact the modified buckets."""
        for table in self.tables.values():
            table.compact()


def open_edge_table(spark: SparkSession, path: str) -> LogStructuredTable:
    """Open a ``(src, dst, weight)`` table that sums weights across writes."""
    return LogStructuredTable(
        spark,
        path,
        SCHEMAS["relations"],
        _EDGE_KEYS,
        {"weight": "sum(weight)"},
        bucket_by=["src"],
    )


def _distinct_endpoint_names(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS name").distinct()


def _with_endpoint_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``src_id`` and ``dst_id``; both are null unless both names have an id."""
    for endpoint in _EDGE_KEYS:
        edges = edges.join(
            ids.selectExpr(f"name AS {endpoint}", f"id AS {endpoint}_id"),
            endpoint,
            "left",
        )
    has_both_ids = col("src_id").isNotNull() & col("dst_id").isNotNull()
    return edges.withColumns(
        {name: when(has_both_ids, col(name)) for name in ("src_id", "dst_id")}
    )
