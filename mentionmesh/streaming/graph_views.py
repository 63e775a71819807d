"""Graph views that are maintained incrementally per batch, without recomputing from the full edge set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.functions.fields import FieldIndex, field
from mentionmesh.operators.comentions import (
    explode_pairs,
    compute_pair_weights,
    filter_valid_records,
)
from mentionmesh.operators.components import named_components
from mentionmesh.operators.edges import (
    canonicalize_edges,
    degrees,
    edge_increments,
    join_vertex_attributes,
)
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.relational import aggregate, union_all, with_group_aggregates
from mentionmesh.scratch import Snapshot, materialize, scratch_scope
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.store import open_edge_table
from mentionmesh.streaming.consumer import MicroBatchConsumer
from mentionmesh.streaming.packets import decode_packets

_EDGE_KEYS = ["src", "dst"]


class DeduplicatedEdges(MicroBatchConsumer):
    """Maintains edge weights from packets, counting only the latest version of each record id.

    When a version is superseded, its pairs are retracted. Records without an id are all counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = open_edge_table(spark, f"{folder}/edges")
        self._versions = self.table(
            "versions",
            "record_id STRING, "
            "version STRUCT<arrived_at TIMESTAMP, packet_id BIGINT, mentions ARRAY<STRUCT<name STRING, pos INT>>>",
            ["record_id"],
            version="max(version)",
        )

    def update(self, batch: DataFrame, key: str) -> None:
        records = filter_valid_records(
            decode_packets(batch), record_id=field("value", FieldIndex.RECORD_ID)
        )
        records = records.selectExpr(
            "*", "IF(record_id = '', packet_id, NULL) AS stand_in"
        )
        latest_versions = Snapshot(
            aggregate(
                records,
                ["record_id", "stand_in"],
                version="max(struct(arrived_at, packet_id, mentions))",
            )
        )
        stored_versions = self._versions.matching(latest_versions).withColumnRenamed(
            "version", "superseded"
        )
        newer_versions = latest_versions.rows.join(
            stored_versions, "record_id", "left"
        ).filter("superseded IS NULL OR version > superseded")
        signed_mentions = newer_versions.selectExpr(
            "stack(2, 1, version.mentions, -1, superseded.mentions) AS (sign, mentions)"
        )
        weight_deltas = aggregate(
            explode_pairs(signed_mentions, ["sign"]), _EDGE_KEYS, weight="sum(sign)"
        )
        self._edges.append(weight_deltas.filter("weight <> 0"), key)
        self._versions.append(
            latest_versions.rows.filter("record_id <> ''").drop("stand_in"), key
        )

    def read(self) -> DataFrame:
        return self._edges.read().filter("weight > 0")


class NewLinks(MicroBatchConsumer):
    """Tracks edges that appear in the packet stream but not in ``known_edges``."""

    def __init__(self, spark: SparkSession, folder: str, known_edges: DataFrame):
        super().__init__(spark, folder)
        self._known_edges = _init_edge_table(self, known_edges)
        self._links = self.table(
            "links",
            "src STRING, dst STRING, first STRUCT<arrived_at TIMESTAMP, packet_id BIGINT>, weight BIGINT",
            _EDGE_KEYS,
            first="min(first)",
            weight="sum(weight)",
        )

    def update(self, batch: DataFrame, key: str) -> None:
        pairs = explode_pairs(
            filter_valid_records(decode_packets(batch)), ["arrived_at", "packet_id"]
        )
        edges = Snapshot(
            aggregate(
                pairs,
                _EDGE_KEYS,
                first="min(struct(arrived_at, packet_id))",
                weight="count(*)",
            )
        )
        self._links.append(
            edges.rows.join(self._known_edges.matching(edges), _EDGE_KEYS, "left_anti"),
            key,
        )

    def read(self, watchlist: DataFrame) -> DataFrame:
        """Return each new edge with its first packet, its weight, and whether either endpoint is a ``name`` in ``watchlist``."""
        watched_names = watchlist.selectExpr("name", "true AS watched").distinct()
        edges = self._links.read()
        for endpoint in _EDGE_KEYS:
            edges = edges.join(
                watched_names.toDF(endpoint, f"{endpoint}_watched"), endpoint, "left"
            )
        return edges.selectExpr(
            *_EDGE_KEYS,
            "first.arrived_at AS first_seen",
            "first.packet_id AS packet_id",
            "weight",
            "coalesce(src_watched, dst_watched, false) AS watched",
        )


class LiveDegrees(MicroBatchConsumer):
    """Maintains each vertex's degree and strength (weighted degree) as packets add to ``known_edges``."""

    def __init__(self, spark: SparkSession, folder: str, known_edges: DataFrame):
        super().__init__(spark, folder)
        self._known_edges = _init_edge_table(self, known_edges)
        self._totals = self.table(
            "totals",
            "name STRING, degree BIGINT, strength BIGINT, new_neighbors BIGINT",
            ["name"],
            degree="sum(degree)",
            strength="sum(strength)",
            new_neighbors="sum(new_neighbors)",
        )
        if self._totals.is_new():
            self._totals.replace(
                degrees(known_edges).withColumnRenamed("vertex", "name")
            )

    def update(self, batch: DataFrame, key: str) -> None:
        edges = Snapshot(
            compute_pair_weights(filter_valid_records(decode_packets(batch)))
        )
        new_edges = materialize(
            edges.rows.select(*_EDGE_KEYS).join(
                self._known_edges.matching(edges), _EDGE_KEYS, "left_anti"
            )
        )
        endpoints = union_all([edges.rows, new_edges]).selectExpr(
            "explode(array(src, dst)) AS name", "weight"
        )
        deltas = aggregate(
            endpoints,
            ["name"],
            degree="count_if(weight IS NULL)",
            strength="sum(weight)",
        )
        self._totals.append(deltas.selectExpr("*", "degree AS new_neighbors"), key)
        self._known_edges.append(new_edges, key)

    def read(self) -> DataFrame:
        """Return ``(name, degree, strength, new_neighbors)``; ``new_neighbors`` is null for vertices in no streamed pair."""
        return self._totals.read()


class LiveComponents(MicroBatchConsumer):
    """Maintains the connected components of ``vertices`` and ``edges`` as ``(src, dst, weight)`` rows stream in.

    Each vertex is permanently assigned to a *block* (its initial component), and a batch only reassigns
    blocks. It runs connected components on the contracted graph of the components it touches, regardless
    of their size. Merges use union by size: the component with the most blocks is left unchanged, so a
    block is rewritten at most ``log n`` times.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vertices: DataFrame, edges: DataFrame
    ):
        super().__init__(spark, folder)
        self._blocks = self.table(
            "blocks", "name STRING, block STRING", ["name"], block="min(block)"
        )
        mapping_schema = "block STRING, component STRING"
        self._moves = self.table("moves", mapping_schema)
        self._mergers = self.table(
            "mergers", mapping_schema, ["block"], component="max_by(component, seq)"
        )
        self._absorbed = LogStructuredTable(
            spark,
            f"{folder}/absorbed",
            mapping_schema,
            ["component", "block"],
            bucket_by=["component"],
        )
        self._sizes = self.table(
            "sizes",
            "component STRING, blocks BIGINT",
            ["component"],
            blocks="sum(blocks)",
        )
        if self._blocks.is_new():
            with scratch_scope():
                graph = Graph.from_tables(
                    _explode_endpoints(edges).union(vertices.select("name")).distinct(),
                    edges,
                )
                blocks = named_components(graph).selectExpr(
                    "name", "component AS block"
                )
                self._blocks.replace(blocks, size=graph.vertices.count())

    def update(self, batch: DataFrame, key: str) -> None:
        edges = materialize(
            aggregate(edge_increments(batch), _EDGE_KEYS, weight="count(*)")
        )
        names = Snapshot(_explode_endpoints(edges).distinct())
        vertex_blocks = names.rows.join(self._blocks.matching(names), "name", "left")
        vertex_blocks = Snapshot(
            vertex_blocks.selectExpr(
                "name", "block IS NULL AS is_new", "coalesce(block, name) AS block"
            )
        )
        # Persist the reassignments first, because they are derived from the tables that they modify.
        if not self._moves.has(key):
            self._moves.replace(self._find_moves(edges, vertex_blocks), key)
        reassignments = self._moves.read()
        self._blocks.append(vertex_blocks.rows.filter("is_new").drop("is_new"), key)
        self._absorbed.append(reassignments, key)
        self._sizes.append(
            aggregate(reassignments, ["component"], blocks="count(*)"), key
        )
        self._mergers.append(reassignments, key)

    def _find_moves(self, edges: DataFrame, vertex_blocks: Snapshot) -> DataFrame:
        """Return ``(block, component)`` for each block that ``edges`` merge into another component."""
        vertex_components = materialize(
            _with_component(vertex_blocks.rows, self._mergers.matching(vertex_blocks))
        )
        component_edges = join_vertex_attributes(
            edges, vertex_components.select("name", "component")
        ).selectExpr("src_component AS src", "dst_component AS dst", "weight")
        merge_groups = named_components(
            Graph.from_edges(materialize(canonicalize_edges(component_edges)))
        )
        merge_groups = Snapshot(
            merge_groups.selectExpr("component AS merger", "name AS component")
        )
        with_sizes = materialize(
            merge_groups.rows.join(
                self._sizes.matching(merge_groups), "component", "left"
            )
        )
        with_targets = with_group_aggregates(
            with_sizes, "merger", winner="max(struct(blocks, component)).component"
        )
        merged_components = Snapshot(
            with_targets.filter("component <> winner").select("component", "winner")
        )
        child_blocks = (
            self._absorbed.matching(merged_components)
            .join(merged_components.rows, "component")
            .select("block", "winner")
        )
        return merged_components.rows.union(child_blocks).toDF("block", "component")

    def read(self) -> DataFrame:
        """Return ``(name, component, component_size)``, labelling each component with its smallest vertex name."""
        members = self._blocks.read()
        blocks = materialize(
            _with_component(
                aggregate(members, ["block"], size="count(*)"), self._mergers.read()
            )
        )
        blocks = materialize(
            with_group_aggregates(
                blocks, "component", first="min(block)", component_size="sum(size)"
            )
        )
        return members.join(blocks, "block").selectExpr(
            "name", "first AS component", "component_size"
        )


def _init_edge_table(
    consumer: MicroBatchConsumer, edges: DataFrame
) -> LogStructuredTable:
    """Open the consumer's known-edges table, seeding it with ``edges`` on first use.

    Bucketing by both endpoints avoids skew by spreading a hub's edges across all buckets.
    """
    table = consumer.table("known_edges", "src STRING, dst STRING", _EDGE_KEYS)
    if table.is_new():
        table.replace(edges.select(*_EDGE_KEYS), size=edges.count())
    return table


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS name")


def _with_component(df: DataFrame, block_components: DataFrame) -> DataFrame:
    return df.join(block_components, "block", "left").selectExpr(
        *df.columns, "coalesce(component, block) AS component"
    )
