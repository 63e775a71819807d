"""Incremental triangle-based community detection whose cost scales with the batch, not the graph.

Vertex statistics and their per-community aggregates are computed once. After that they are updated
only from the triangles that a batch closes, which are found by probing from the lower-degree endpoint
of each edge whose weight has just exceeded 1. Triangles are persisted once found, so refinement only
has to select those of the vertices it re-evaluates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from mentionmesh.operators.components import named_components
from mentionmesh.operators.edges import (
    symmetrize_edges,
    canonicalize_edges,
    induced_edges,
    strong_edges,
    join_vertex_attributes,
)
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.relabelling import (
    COUNTS,
    aggregate_community_stats,
    compute_triangle_stats,
    reassign_communities,
)
from mentionmesh.operators.relational import (
    aggregate,
    matching,
    prefilter_by_keys,
    union_all,
    with_group_aggregates,
)
from mentionmesh.operators.triangles import (
    TRIANGLE_VERTEX_COLUMNS,
    compute_edge_support,
    list_triangles,
)
from mentionmesh.scratch import Snapshot, materialize
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.store import GraphStore
from mentionmesh.streaming.ingest import StoreUpdater

_EDGE_KEYS = ["src", "dst"]
_STAT_COLUMNS = (*COUNTS, "degree", "news")
_VERTEX_STATS_SCHEMA = ", ".join(
    ["name STRING, community STRING", *(f"{name} BIGINT" for name in _STAT_COLUMNS)]
)
_COMMUNITY_STATS_SCHEMA = "outside BIGINT, members BIGINT, merit DOUBLE"
_TRIANGLE_SCHEMA = "a STRING, b STRING, c STRING"


class CommunityUpdater(StoreUpdater):
    """A :class:`StoreUpdater` that also reassigns each batch's vertices to their best-fitting communities.

    The ``news`` column counts a vertex's changes since it was last evaluated: new edges, new triangles,
    and one for each batch that mentions it. A mentioned vertex is re-evaluated once this count reaches
    the fraction ``min_change`` of its degree plus triangle count. Only vertices whose neighborhoods
    barely changed are deferred, and none are at 0. Refinement stops when progress falls below
    ``min_progress``. A community that is disconnected by a departing vertex is split: its largest
    component keeps the label, and each new community takes its smallest member name that isn't
    already a label.
    """

    def __init__(
        self,
        store: GraphStore,
        *,
        min_change: float = 0.01,
        min_progress: float = 0.01,
        **options,
    ):
        super().__init__(store, **options)
        self._min_change = min_change
        self._min_progress = min_progress
        self._arcs = LogStructuredTable(
            self.spark,
            f"{self.folder}/arcs",
            "src STRING, dst STRING",
            _EDGE_KEYS,
            bucket_by=["src"],
        )
        self._links = self.table(
            "links",
            "src STRING, dst STRING, is_side BOOLEAN",
            _EDGE_KEYS,
            is_side="any(is_side)",
        )
        latest_aggs = {
            name: f"max_by({name}, seq)" for name in ("community", *_STAT_COLUMNS)
        }
        self._tallies = self.table(
            "tallies", _VERTEX_STATS_SCHEMA, ["name"], **latest_aggs
        )
        sum_aggs = {"members": "sum(members)", "merit": "sum(merit)"}
        community_table_args = (
            f"{self.folder}/sums",
            f"community STRING, {_COMMUNITY_STATS_SCHEMA}",
            ["community", "outside"],
            sum_aggs,
        )
        self._sums = LogStructuredTable(
            self.spark, *community_table_args, bucket_by=["community"]
        )
        self._triangles = self.table("triangles", _TRIANGLE_SCHEMA)
        plan_schema = f"target STRING, src STRING, dst STRING, is_side BOOLEAN, {_VERTEX_STATS_SCHEMA}, {_COMMUNITY_STATS_SCHEMA}, {_TRIANGLE_SCHEMA}"
        self._plan = self.table("plan", plan_schema)
        self._in_step = self.table("in_step", "unused INT")

    def add(self, names: DataFrame, edges: DataFrame, key: str) -> int | None:
        names, edges = Snapshot(names), Snapshot(edges)
        # All changes are derived from the pre-batch state, so persist a write-ahead plan before applying any.
        if not self._plan.has(key):
            if self._triangles.is_new() or not self._in_step.has(self._store_version()):
                self._count_all()
            pending_edges = (
                edges.advance(edges.rows.limit(0))
                if self.store.edges.has(key)
                else edges
            )
            changes = self._changes(names, pending_edges).items()
            self._plan.replace(
                union_all(df.withColumn("target", lit(name)) for name, df in changes),
                key,
            )
        plan = self._plan.read()
        pair_count = super().add(names.rows, edges.rows, key)
        tables = {
            "arcs": self._arcs,
            "links": self._links,
            "tallies": self._tallies,
            "sums": self._sums,
        }
        # A stream resumed without its triangle table rebuilds it in full on the next batch.
        if not self._triangles.is_new():
            tables["triangles"] = self._triangles
        for name, table in tables.items():
            table.append(plan.filter(col("target") == name).select(table.columns), key)
        self.store.write_labels(plan.filter("target = 'labels'"), f"{key}-labels")
        self._in_step.replace(self._in_step.read(), self._store_version())
        return pair_count

    def tallies(self) -> DataFrame:
        """Return each vertex's community and its triangle and triangle-neighbor counts as of the last batch."""
        return self._tallies.read().select("name", "community", *COUNTS)

    def _store_version(self) -> str:
        return f"{self.store.vertices.version()}-{self.store.edges.version()}"

    def _count_all(self) -> None:
        """Recompute all state from the full graph, on first start or after another writer changes the store."""
        labels = Snapshot(self.store.vertices.read().select("name", "community"))
        strong_pairs = Snapshot(
            strong_edges(self.store.edges.read()).select(*_EDGE_KEYS)
        )
        edges = materialize(
            induced_edges(strong_pairs.rows, labels.rows.select("name"))
        )
        triangles = self._triangles.replace(list_triangles(edges))
        triangle_edges = materialize(compute_edge_support(triangles))
        vertex_stats = _sum_vertex_stats(
            labels.rows,
            compute_triangle_stats(triangles, triangle_edges, labels.rows),
            _degree_increments(edges),
        )
        self._arcs.replace(
            symmetrize_edges(strong_pairs.rows), size=2 * strong_pairs.count
        )
        self._links.replace(
            _flag_triangle_edges(edges, triangle_edges), size=strong_pairs.count
        )
        self._sums.replace(
            aggregate_community_stats(
                self._tallies.replace(vertex_stats, size=labels.count)
            ),
            size=labels.count,
        )

    def _changes(self, names: Snapshot, edges: Snapshot) -> dict[str, DataFrame]:
        """Compute the rows that a batch adds to each table, keyed by table name."""
        stored_weights = self.store.edges.matching(edges, _EDGE_KEYS).withColumnRenamed(
            "weight", "stored"
        )
        edge_weights = edges.rows.join(stored_weights, _EDGE_KEYS, "left").fillna(0)
        new_strong_edges = materialize(
            edge_weights.filter("stored <= 1 AND stored + weight > 1").select(
                *_EDGE_KEYS
            )
        )
        # A stored edge is only counted once both of its endpoints exist as vertices.
        new_vertices = names.rows.join(
            self._tallies.matching(names), "name", "left_anti"
        ).toDF("src")
        candidate_edges = materialize(
            new_strong_edges.union(
                canonicalize_edges(self._arcs.matching(Snapshot(new_vertices)))
            ).distinct()
        )
        deltas = [names.rows.withColumn("news", lit(1))]
        new_edges = materialize(
            induced_edges(
                candidate_edges, self._current(candidate_edges, deltas).select("name")
            )
        )
        deltas.append(_degree_increments(new_edges).withColumn("news", col("degree")))

        new_triangles = self._triangles_on(new_edges, deltas)
        triangle_edges = Snapshot(compute_edge_support(new_triangles))
        triangle_edges = materialize(
            triangle_edges.rows.join(
                self._links.matching(triangle_edges).filter("is_side"),
                _EDGE_KEYS,
                "left_anti",
            )
        )
        triangle_stats = materialize(
            compute_triangle_stats(
                new_triangles, triangle_edges, self._current(new_triangles, deltas)
            )
        )
        deltas.append(triangle_stats.withColumn("news", col("triangles")))
        flagged_edges = materialize(_flag_triangle_edges(new_edges, triangle_edges))

        candidate_filter = (
            f"triangles > 0 AND news >= {self._min_change} * (degree + triangles)"
        )
        candidates = Snapshot(
            self._current(names.rows, deltas).filter(candidate_filter).select("name")
        )
        refined_stats = (
            self._repair(candidates, new_triangles, new_edges, flagged_edges, deltas)
            if candidates.count
            else self._current(candidates.rows, deltas)
        )
        affected_vertices = Snapshot(
            union_all([refined_stats, *deltas]).select("name").distinct()
        )
        old_stats = materialize(self._tallies.matching(affected_vertices))
        new_stats = materialize(
            refined_stats.unionByName(
                _sum_vertex_stats(old_stats, *deltas).join(
                    refined_stats, "name", "left_anti"
                )
            )
        )
        with_old_labels = refined_stats.join(
            old_stats.selectExpr("name", "community AS old"), "name", "left"
        )
        return {
            "arcs": symmetrize_edges(new_strong_edges),
            "links": flagged_edges,
            "triangles": new_triangles,
            "tallies": new_stats,
            "sums": aggregate_community_stats(new_stats, old_stats),
            "labels": with_old_labels.filter("NOT community <=> old").select(
                "name", "community"
            ),
        }

    def _current(self, df: DataFrame, deltas: list[DataFrame]) -> DataFrame:
        """Return the stored statistics plus the batch's ``deltas`` for vertices named in any column of ``df``."""
        names = Snapshot(
            df.select(explode(array(*df.columns)).alias("name")).distinct()
        )
        return materialize(
            _sum_vertex_stats(
                self._tallies.matching(names),
                matching(union_all(deltas), names, ["name"]),
            )
        )

    def _arcs_from(self, sources: Snapshot, new_edges: DataFrame) -> DataFrame:
        return (
            self._arcs.matching(sources)
            .union(matching(symmetrize_edges(new_edges), sources, ["src"]))
            .distinct()
        )

    def _triangles_on(self, new_edges: DataFrame, deltas: list[DataFrame]) -> DataFrame:
        """Find triangles containing any of ``new_edges``, reading only the lower-degree endpoint's neighbors."""
        endpoints_expr = "IF(src_degree < dst_degree, array(src, dst), array(dst, src))"
        probes = join_vertex_attributes(
            new_edges, self._current(new_edges, deltas).select("name", "degree")
        )
        probes = Snapshot(
            probes.selectExpr(
                f"{endpoints_expr}[0] AS src", f"{endpoints_expr}[1] AS far"
            )
        )
        wedges = probes.rows.join(self._arcs_from(probes, new_edges), "src").toDF(
            "near", "src", "dst"
        )
        wedges = Snapshot(canonicalize_edges(wedges))
        # Few wedges are closed and few edges close one, so prefilter each side of the join by the other's keys.
        edges = self._links.candidates(wedges).select(*_EDGE_KEYS).union(new_edges)
        closed_wedges = matching(
            wedges.rows,
            Snapshot(
                prefilter_by_keys(edges, wedges.rows.select(*_EDGE_KEYS), wedges.count)
            ),
            _EDGE_KEYS,
        )
        triples = closed_wedges.selectExpr("sort_array(array(near, src, dst)) AS t")
        return materialize(
            triples.selectExpr("t[0] AS a", "t[1] AS b", "t[2] AS c").distinct()
        )

    def _triangles_of(self, vertices: Snapshot, new_triangles: DataFrame) -> DataFrame:
        """Return the stored and new triangles that contain any of ``vertices``."""
        vertex_triangles = (
            self._triangles.read()
            .union(new_triangles)
            .selectExpr("*", "explode(array(a, b, c)) AS name")
        )
        return materialize(
            matching(vertex_triangles, vertices, ["name"])
            .select(*TRIANGLE_VERTEX_COLUMNS)
            .distinct()
        )

    def _repair(
        self,
        candidates: Snapshot,
        new_triangles: DataFrame,
        new_edges: DataFrame,
        flagged_edges: DataFrame,
        deltas: list[DataFrame],
    ) -> DataFrame:
        """Refine the communities of ``candidates`` and return updated statistics for all affected vertices."""
        triangles = self._triangles_of(candidates, new_triangles)
        vertex_stats = Snapshot(self._current(triangles, deltas))
        changed_vertices = Snapshot(union_all(deltas).select("name").distinct())
        stored_stats = materialize(self._tallies.matching(changed_vertices))
        community_stats = aggregate_community_stats(
            _sum_vertex_stats(stored_stats, *deltas),
            stored_stats,
            self._sums.matching(vertex_stats),
        )
        refined_stats = reassign_communities(
            triangles,
            candidates.rows,
            vertex_stats.rows,
            community_stats,
            self._min_progress,
        )

        previous_stats = vertex_stats.rows.selectExpr(
            "name", "community AS old", "inside AS was_inside", "degree", "news"
        )
        refined_stats = refined_stats.join(previous_stats, "name").join(
            candidates.rows.withColumn("is_mover", lit(True)), "name", "left"
        )
        refined_stats = materialize(
            refined_stats.withColumn("news", expr("IF(is_mover, 0, news)"))
        )
        # A departing vertex can only disconnect a community if it had at least two triangle neighbors in it.
        departed_vertices = Snapshot(
            refined_stats.filter("was_inside > 1 AND NOT community <=> old").selectExpr(
                "name AS src", "old"
            )
        )
        if departed_vertices.count:
            neighbors = (
                symmetrize_edges(compute_edge_support(triangles))
                .join(departed_vertices.rows, "src")
                .selectExpr("dst AS name", "old")
            )
            split_stats = self._parted(
                neighbors.toDF("name", "community"),
                refined_stats,
                new_edges,
                flagged_edges,
                deltas,
            )
            refined_stats = materialize(
                union_all(
                    [split_stats, refined_stats.join(split_stats, "name", "left_anti")]
                )
            )
        return self._named(refined_stats)

    def _parted(
        self,
        neighbors: DataFrame,
        refined_stats: DataFrame,
        new_edges: DataFrame,
        flagged_edges: DataFrame,
        deltas: list[DataFrame],
    ) -> DataFrame:
        """Return statistics for vertices disconnected from their community, given the departed vertices' ``neighbors``."""
        neighbors = Snapshot(
            neighbors.join(refined_stats, ["name", "community"], "left_semi")
        )
        unchanged_members = matching(
            self._tallies.read(), neighbors, ["community"]
        ).join(refined_stats, "name", "left_anti")
        members = union_all(
            [unchanged_members, matching(refined_stats, neighbors, ["community"])]
        ).select("name", "community", "degree")
        members = materialize(
            with_group_aggregates(
                materialize(members), "community", hub="max_by(name, degree)"
            )
        )
        # Skip the highest-degree member's adjacency list; its intra-community edges are found from the other endpoint.
        adjacency = self._arcs_from(
            Snapshot(members.filter("name <> hub").selectExpr("name AS src")), new_edges
        )
        internal_edges = join_vertex_attributes(
            adjacency, members.select("name", "community")
        ).filter("src_community = dst_community")
        internal_edges = Snapshot(
            canonicalize_edges(internal_edges.select(*_EDGE_KEYS)).distinct()
        )
        triangle_edges = internal_edges.rows.join(
            self._links.matching(internal_edges)
            .unionByName(flagged_edges)
            .filter("is_side"),
            _EDGE_KEYS,
            "left_semi",
        )
        graph = Graph.from_tables(
            members.select("name"), triangle_edges.withColumn("weight", lit(1))
        )
        components = materialize(named_components(graph))
        neighbor_components = materialize(
            neighbors.rows.join(components, "name").drop("name").distinct()
        )
        neighbor_components = with_group_aggregates(
            neighbor_components,
            "community",
            heir="min(struct(-component_size, component)).component",
        )
        split_vertices = materialize(
            components.join(
                neighbor_components.filter("component <> heir"),
                "component",
                "left_semi",
            )
        )
        split_stats = self._current(split_vertices.select("name"), deltas).join(
            refined_stats, "name", "left_anti"
        )
        split_stats = union_all(
            [split_stats.withColumn("old", col("community")), refined_stats]
        ).join(split_vertices, "name")
        reset_label_exprs = [
            "string(NULL) AS community",
            "'part ' || component AS group",
        ]
        return materialize(
            split_stats.selectExpr("name", "old", *reset_label_exprs, *_STAT_COLUMNS)
        )

    def _named(self, refined_stats: DataFrame) -> DataFrame:
        """Label each ``group`` with its smallest member name not in use as a label, or else a version-suffixed name."""
        unlabelled = refined_stats.filter("community IS NULL")
        stored_sizes = self._sums.matching(
            Snapshot(unlabelled.selectExpr("name AS community"))
        ).select("community", "members")
        size_deltas = refined_stats.selectExpr(
            "stack(2, community, 1L, old, -1L) AS (label, members)"
        )
        label_usage = aggregate(
            stored_sizes.union(size_deltas),
            [col("community").alias("name")],
            is_used="sum(members) > 0",
        )
        labels = aggregate(
            unlabelled.join(label_usage, "name", "left"),
            ["group"],
            label=f"coalesce(min(IF(is_used, NULL, name)), min(name) || ' #{self.store.vertices.version()}')",
            is_unchanged="count(*) = 1 AND count(old) = 0",
        )
        labelled = refined_stats.join(
            materialize(labels.filter("NOT is_unchanged")), "group", "left"
        )
        return materialize(
            labelled.selectExpr(
                "name", "coalesce(community, label) AS community", *_STAT_COLUMNS
            )
        )


def _sum_vertex_stats(*dfs: DataFrame) -> DataFrame:
    """Sum vertex statistics by name. The first DataFrame supplies the labels; missing statistics count as 0."""
    combined = union_all(dfs)
    sum_aggs = {
        name: f"coalesce(sum({name}), 0)" if name in combined.columns else "0L"
        for name in _STAT_COLUMNS
    }
    return aggregate(combined, ["name"], community="max(community)", **sum_aggs)


def _degree_increments(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS name", "1 AS degree")


def _flag_triangle_edges(edges: DataFrame, triangle_edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, is_side)`` for edges in either input, where ``is_side`` flags ``triangle_edges``."""
    return aggregate(
        union_all([edges, triangle_edges]), _EDGE_KEYS, is_side="count(support) > 0"
    )
