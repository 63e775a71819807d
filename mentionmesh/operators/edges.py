"""Operators on an undirected edge table ``(src, dst, weight)`` with one row per edge.

Endpoints may be names or ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
)

from mentionmesh.operators.relational import aggregate, top_per_group, union_all
from mentionmesh.scratch import Snapshot

# Keys sampled per iteration of the cutoff search, which stops once at most this many candidates remain.
CUTOFF_SAMPLE_SIZE = 20_000
# Number of name-keyed edges a task can aggregate without spilling.
EDGES_PER_TASK = 1_000_000


def canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Drop self-loops and pairs with a null endpoint, then order endpoints so that ``src < dst``."""
    return pairs.filter("src <> dst").withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def edge_increments(increments: DataFrame) -> DataFrame:
    """Return the valid rows of a weight increment log, canonicalized but not aggregated."""
    return canonicalize_edges(increments.filter("weight IS NOT NULL")).withColumn(
        "weight", col("weight").cast("bigint")
    )


def strong_edges(edges: DataFrame, threshold: int = 1) -> DataFrame:
    """Keep edges with weight strictly above ``threshold``, since a single co-mention is often noise."""
    return edges.filter(col("weight") > threshold)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs, one per direction, in a single pass."""
    extra_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *extra_cols)


def join_vertex_attributes(
    df: DataFrame, vertices: DataFrame, endpoints: Sequence[str] = ("src", "dst")
) -> DataFrame:
    """Join ``vertices``, keyed by its first column, to each endpoint, adding attributes as ``<endpoint>_<column>``.

    Rows with an unknown endpoint are dropped. Pass a materialized table so that the joins can split
    partitions skewed by a hub.
    """
    for endpoint in endpoints:
        df = df.join(
            vertices.toDF(
                endpoint, *(f"{endpoint}_{name}" for name in vertices.columns[1:])
            ),
            endpoint,
        )
    return df


def induced_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the single-column table ``vertices``."""
    induced = edges.join(vertices.toDF("src"), "src", "left_semi").join(
        vertices.toDF("dst"), "dst", "left_semi"
    )
    return induced.select(*edges.columns)


def align_edge_weights(**tables: DataFrame) -> DataFrame:
    """Sum weights by ``(src, dst)`` into one column per materialized table, with null where the edge is absent."""
    combined = union_all(
        tables[name].selectExpr("src", "dst", "weight", f"{i} AS at")
        for i, name in enumerate(tables)
    )
    num_partitions = max(
        combined.sparkSession.sparkContext.defaultParallelism,
        combined.count() // EDGES_PER_TASK + 1,
    )
    agg_exprs = {
        name: f"sum(IF(at = {i}, weight, NULL))" for i, name in enumerate(tables)
    }
    # Edges are unique within a file, so map-side aggregation would only consume memory and widen the rows.
    return aggregate(
        combined.repartition(num_partitions, "src", "dst"), ["src", "dst"], **agg_exprs
    )


def is_incident_to(name: str, direction: str = "out") -> Column:
    """Return a predicate for edges with ``name`` as ``src`` (``out``), ``dst`` (``in``) or either (``both``)."""
    outgoing = col("src") == name
    incoming = col("dst") == name
    conditions = {"out": outgoing, "in": incoming, "both": outgoing | incoming}
    if direction not in conditions:
        raise ValueError(
            f"direction must be one of {sorted(conditions)}; got {direction!r}"
        )
    return conditions[direction]


def limit_edges(edges: DataFrame, limit: int) -> DataFrame:
    """Filter to the first ``limit`` edges by ``(src, dst)`` without sorting or shuffling ``edges``.

    The cutoff key is found by selection (Floyd and Rivest, 1975). Each iteration estimates its bounds from
    a sample, counts the rows below that range, and materializes only the rows within it for further search.
    """
    keys = edges.select("src", "dst")
    key_count = edges.count()
    cutoff_index = limit - 1
    if not 0 < limit < key_count:
        return edges if limit > 0 else edges.limit(0)
    for seed in count():
        sample = sample_edges_by_hash(
            keys, min(1, CUTOFF_SAMPLE_SIZE / key_count), seed
        ).toArrow()
        sample = sorted(zip(sample["src"].to_pylist(), sample["dst"].to_pylist()))
        if key_count <= CUTOFF_SAMPLE_SIZE:
            return edges.filter(_is_at_or_before(sample, cutoff_index))
        sample_index = cutoff_index * len(sample) // key_count
        margin = 2 * isqrt(len(sample))
        is_below = _is_at_or_before(sample, sample_index - margin)
        below_count = keys.filter(is_below).count()
        candidates = Snapshot(
            keys.filter(~is_below & _is_at_or_before(sample, sample_index + margin))
        )
        if below_count <= cutoff_index < below_count + candidates.count:
            keys = candidates.rows
            key_count = candidates.count
            cutoff_index = cutoff_index - below_count


def _is_at_or_before(keys: list[tuple], index: int) -> Column:
    """Return the predicate ``(src, dst) <= keys[index]``: false for a negative index, true for one past the end."""
    if not 0 <= index < len(keys):
        return lit(index >= 0)
    src, dst = keys[index]
    return (col("src") < src) | ((col("src") == src) & (col("dst") <= dst))


def sample_edges_by_hash(edges: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each edge with probability ``fraction`` using a seeded hash of its endpoints.

    The sample is independent of row order and remains valid as the graph grows.
    """
    num_buckets = 2**40
    return edges.filter(
        pmod(xxhash64(lit(seed), "src", "dst"), lit(num_buckets))
        < int(fraction * num_buckets)
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's edge count and total edge weight as ``(vertex, degree, strength)``."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS vertex", "weight")
    return aggregate(endpoints, ["vertex"], degree="count(*)", strength="sum(weight)")


def top_neighbors_by_weight(edges: DataFrame, limit: int) -> DataFrame:
    """Return each name's top ``limit`` edges by weight, with each edge's ``share`` of that name's total weight."""
    arcs = symmetrize_edges(edges).selectExpr(
        "src AS name", "dst AS neighbor", "weight"
    )
    top = top_per_group(arcs, ["name"], [desc("weight"), "neighbor"], limit)
    strengths = aggregate(arcs, ["name"], strength="sum(weight)")
    return top.join(strengths, "name").selectExpr(
        "name", "place", "neighbor", "weight", "weight / strength AS share"
    )


def compute_edge_lift(edges: DataFrame, threshold: int = 1) -> DataFrame:
    """Compute each strong edge's ``expected`` weight from its endpoint strengths, and its ``lift`` over that."""
    strengths = Snapshot(degrees(edges).drop("degree"), total="sum(strength)")
    expected = (
        col("src_strength").cast("double")
        * col("dst_strength")
        / (strengths.measured["total"] or 1)
    )
    scored = join_vertex_attributes(
        strong_edges(edges, threshold), strengths.rows
    ).withColumn("expected", expected)
    return scored.selectExpr(
        "src", "dst", "weight", "expected", "weight / expected AS lift"
    )


def compute_graph_quantiles(
    edges: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate weight, degree and strength percentiles using mergeable sketches with rank error 1 / ``accuracy``."""
    values = union_all(
        [
            edges.selectExpr("'weight' AS measure", "weight AS value"),
            degrees(edges).unpivot([], ["degree", "strength"], "measure", "value"),
        ]
    )
    summary = values.groupBy("measure").agg(
        F.count("*").alias("population"),
        percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("values"),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "percentile", "value"
    )
    return summary.select("*", by_percentile).select(
        "measure", "percentile", "population", "value"
    )
