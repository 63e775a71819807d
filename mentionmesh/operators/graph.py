"""The id-keyed graph used by analyses, with helpers to build it and append to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mentionmesh.operators.edges import degrees, join_vertex_attributes
from mentionmesh.operators.relational import (
    aggregate,
    matching,
    merge_changes,
    with_row_numbers,
    union_all,
    with_group_aggregates,
)
from mentionmesh.scratch import Snapshot, materialize


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` (``id``, ``name`` and any attributes) and ``edges`` (``src`` and ``dst`` ids).

    Edges also have ``weight``, ``src_name`` and ``dst_name``; the name columns are pruned when a job
    doesn't use them. A newly built graph assigns consecutive ids in name order, so ids and names sort
    identically and ``src < dst``. Appended names get ids after the existing ones, so only
    ``src_name < dst_name`` is guaranteed after an append.
    """

    vertices: DataFrame
    edges: DataFrame
    # Set by append(): the base edges and the aggregated delta of all edges appended since.
    _layers: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def from_tables(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        """Assign ids to name-keyed ``vertices`` and resolve ``edges``, dropping those with an unknown endpoint."""
        indexed_vertices = with_row_numbers(vertices, ["name"], "id")
        return cls(indexed_vertices, resolve_ids(edges, indexed_vertices))

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph of all names in ``edges``, with ``degree`` and ``strength`` as vertex attributes."""
        return cls.from_tables(
            degrees(edges).withColumnRenamed("vertex", "name"), edges
        )

    @cached_property
    def links(self) -> DataFrame:
        """The ``(src, dst, weight)`` edge columns, materialized on first use for algorithms that read them often."""
        return materialize(self.edges.select("src", "dst", "weight"))

    def without_isolated(self) -> Graph:
        """Drop vertices with no edges. The edges are materialized because they are used twice."""
        edges = materialize(self.edges)
        endpoints = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
        return Graph(
            self.vertices.join(endpoints, "id", "left_semi").select(
                *self.vertices.columns
            ),
            edges,
        )

    def identify(self, names: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split distinct ``names`` into existing and new ``(name, id)`` tables. New ids follow the current maximum.

        For a small batch of names the graph is only scanned, never shuffled.
        """
        batch = Snapshot(names.select("name"))
        existing = materialize(
            matching(self.vertices.select("name", "id"), batch, ["name"])
        )
        next_id = self.vertices.selectExpr("coalesce(max(id) + 1, 0)").first()[0]
        return existing, with_row_numbers(
            batch.rows.join(existing, "name", "left_anti"), ["name"], "id", next_id
        )

    def append(self, names: DataFrame, edges: DataFrame) -> Graph:
        """Add distinct ``names`` and upsert name-keyed ``edges`` among them, preserving ids and summing weights.

        New vertices have null attributes. Repeated appends accumulate into one delta, so the plan
        contains only one merge with the base edges.
        """
        existing_vertices, new_vertices = self.identify(names)
        vertices = union_all([self.vertices, new_vertices])
        added_edges = resolve_ids(edges, existing_vertices.unionByName(new_vertices))

        def sum_weights(df: DataFrame) -> DataFrame:
            return aggregate(
                df, ["src", "dst", "src_name", "dst_name"], weight="sum(weight)"
            )

        base_edges, prior_delta = self._layers or (self.edges, None)
        delta = Snapshot(
            added_edges
            if prior_delta is None
            else sum_weights(prior_delta.unionByName(added_edges))
        )
        merged_edges = merge_changes(
            base_edges, delta.rows, ["src", "dst"], sum_weights, delta.count
        )
        return Graph(vertices, merged_edges, (base_edges, delta.rows))

    def ids_of(self, names: DataFrame) -> DataFrame:
        """Look up the ``id`` of each vertex in ``names``, ignoring duplicates, nulls and unknown names."""
        return self.vertices.join(names, "name", "left_semi").select("id")

    def with_names(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Replace id columns with names: ``with_names(df, person="id")`` replaces ``id`` with ``person``."""
        for name_col, id_col in column_mapping.items():
            lookup = self.vertices.select("id", "name").toDF(id_col, "_name")
            df = (
                df.join(lookup, id_col, "left")
                .drop(id_col)
                .withColumnRenamed("_name", name_col)
            )
        return df

    def per_vertex(self, metrics: DataFrame) -> DataFrame:
        """Return every vertex's ``name`` with its ``id``-keyed ``metrics``, filling missing numeric values with 0."""
        return (
            self.vertices.select("id", "name")
            .join(metrics, "id", "left")
            .drop("id")
            .fillna(0)
        )

    def named_groups(self, groups: DataFrame, column: str) -> DataFrame:
        """Return every vertex's ``name``, its group's smallest name as ``column``, and ``<column>_size``.

        ``groups`` maps ``id`` to an arbitrary group key in ``column``. Unmapped vertices form singleton groups.
        """
        assignments = (
            self.vertices.select("id", "name")
            .join(groups, "id", "left")
            .select("name", column)
        )
        grouped = assignments.filter(col(column).isNotNull())
        members = with_group_aggregates(
            grouped, column, _first="min(name)", _size="count(*)"
        )
        members = union_all([members, assignments.filter(col(column).isNull())])
        return members.selectExpr(
            "name",
            f"coalesce(_first, name) AS {column}",
            f"coalesce(_size, 1) AS {column}_size",
        )

    def rows(self, attributes: Sequence[str] = ()) -> DataFrame:
        """Return the graph as one table of ``vertex`` and ``edge`` rows with both names and ids."""
        vertices = self.vertices.selectExpr(
            "'vertex' AS kind",
            "name AS src",
            "name AS dst",
            "id AS src_id",
            "id AS dst_id",
            *attributes,
        )
        edges = self.edges.selectExpr(
            "'edge' AS kind",
            "src_name AS src",
            "dst_name AS dst",
            "src AS src_id",
            "dst AS dst_id",
            "weight",
        )
        return union_all([edges, vertices])


def resolve_ids(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Resolve endpoint names to vertex ids, dropping edges with an unknown endpoint."""
    resolved = join_vertex_attributes(edges, vertices.select("name", "id"))
    return resolved.selectExpr(
        "src_id AS src", "dst_id AS dst", "src AS src_name", "dst AS dst_name", "weight"
    )


def union_graph_tables(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Union name-keyed vertex and edge tables into one table of ``vertex`` and ``edge`` rows."""
    vertex_rows = vertices.selectExpr(
        "'vertex' AS kind", "name AS src", "name AS dst", "*"
    ).drop("name")
    return union_all(
        [edges.select(lit("edge").alias("kind"), "src", "dst", "weight"), vertex_rows]
    )
