"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mentionmesh.operators.edges import edge_increments, induced_edges, strong_edges
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.relational import aggregate, repartition_if_needed
from mentionmesh.scratch import materialize, new_scratch_path
from mentionmesh.sources.store import GraphStore
from mentionmesh.sources.tables import read_table, read_text_table, table_path


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return the directory for a job's tables: ``work_dir``, or a new path in the shared scratch directory."""
    return work_dir or new_scratch_path(spark, "job")


def open_store(spark: SparkSession, data_dir: str, work_dir: str | None) -> GraphStore:
    """Open the store in ``work_dir``, initializing it from ``entities`` and ``relations`` if it is new."""
    store = GraphStore(spark, resolve_work_dir(spark, work_dir))
    return store.adopt(
        table_path(data_dir, "entities"), table_path(data_dir, "relations")
    )


def deliveries(spark: SparkSession, data_dir: str) -> list[tuple[int, DataFrame]]:
    """Split ``relation_writes`` into ``(batch_no, DataFrame)`` pairs, ordered by batch number.

    Each batch's valid rows are aggregated to ``(src, dst, weight, writes)``.
    """
    writes = read_table(spark, data_dir, "relation_writes")
    edge_totals = aggregate(
        edge_increments(writes),
        ["batch_no", "src", "dst"],
        weight="sum(weight)",
        writes="count(*)",
    )
    materialized_totals = materialize(edge_totals.sortWithinPartitions("batch_no"))
    batch_numbers = writes.select("batch_no").distinct().orderBy("batch_no").collect()
    return [
        (
            batch_no,
            materialized_totals.filter(col("batch_no").eqNullSafe(batch_no)).drop(
                "batch_no"
            ),
        )
        for (batch_no,) in batch_numbers
    ]


def resolve_edge_limit(edges: DataFrame, limit: int | None) -> int:
    """Return ``limit``, defaulting to 7/8 of the edge count."""
    return edges.count() * 7 // 8 if limit is None else limit


def news_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "news_lines")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "article_texts")


def read_strong_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return strong_edges(read_table(spark, data_dir, "relations"))


def build_strong_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph from all ``vertices`` and the ``edges`` between them with weight above 1."""
    return Graph.from_tables(vertices, strong_edges(edges))


def load_analysis_graph(spark: SparkSession, data_dir: str, *attributes: str) -> Graph:
    """Load ``entities`` and ``relations`` with :func:`build_strong_graph`, keeping the given vertex ``attributes``."""
    vertices = read_table(spark, data_dir, "entities").select("name", *attributes)
    return build_strong_graph(
        vertices,
        repartition_if_needed(read_table(spark, data_dir, "relations"), "src", "dst"),
    )


def load_analysis_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edges of :func:`load_analysis_graph` keyed by name, for jobs too short to justify assigning ids."""
    names = read_table(spark, data_dir, "entities").select("name")
    return materialize(induced_edges(read_strong_relations(spark, data_dir), names))


def load_unfiltered_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load a graph of all relations regardless of weight, including endpoints missing from ``entities``."""
    return Graph.from_edges(
        repartition_if_needed(read_table(spark, data_dir, "relations"), "src", "dst")
    )
