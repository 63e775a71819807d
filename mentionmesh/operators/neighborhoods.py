"""Neighborhood analysis over one to three hops: ego networks, link suggestions, reach and similarity."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    hll_union,
    lit,
    pmod,
)

from mentionmesh.operators.edges import symmetrize_edges, join_vertex_attributes
from mentionmesh.operators.relational import (
    aggregate,
    matching,
    top_per_group,
    union_all,
)
from mentionmesh.scratch import Snapshot, materialize

# Vertices above this degree are hubs, whose sketches are broadcast; only the top MAX_PROMINENT by degree qualify.
# All other sketches are sent along the arcs, so neither setting affects which vertices are counted.
PROMINENT_DEGREE = 48
MAX_PROMINENT = 30_000
# Approximate number of sketches a task can merge without spilling, and the lower target per salt bucket (lane) of a hub.
SKETCHES_PER_TASK = 250_000
SKETCHES_PER_LANE = 25_000

_PASSED_ON = ("neighbors", "rest", "shadowed", "references")


def neighbors(edges: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``(name, neighbor, weight, direction)`` for each person's incoming and outgoing edges."""
    arcs = edges.selectExpr(
        "stack(2, src, dst, 'out', dst, src, 'in') AS (name, neighbor, direction)",
        "weight",
    )
    return arcs.join(people, "name", "left_semi").select(
        "name", "neighbor", "weight", "direction"
    )


def ego_networks(edges: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``(ego, src, dst, weight)`` for the subgraph induced by each person and their neighbors."""
    ego_arcs = materialize(neighbors(edges, people).withColumnRenamed("name", "ego"))
    alters = ego_arcs.select("ego", "neighbor")
    alter_edges = edges.join(alters.toDF("ego", "src"), "src").join(
        alters.toDF("ego", "dst"), ["ego", "dst"], "left_semi"
    )
    ego_edges = ego_arcs.selectExpr(
        "ego", "least(ego, neighbor) AS src", "greatest(ego, neighbor) AS dst", "weight"
    )
    return ego_edges.unionByName(alter_edges)


def suggest_links(edges: DataFrame, people: DataFrame, limit: int) -> DataFrame:
    """Return each person's top ``limit`` non-neighbors by ``shared`` neighbors, the smallest of which is ``via``."""
    one_hop = materialize(neighbors(edges, people).select("name", "neighbor"))
    two_hop = one_hop.join(
        symmetrize_edges(edges).selectExpr("src AS neighbor", "dst AS candidate"),
        "neighbor",
    )
    candidates = two_hop.filter("candidate <> name")
    shared_counts = aggregate(
        candidates, ["name", "candidate"], shared="count(*)", via="min(neighbor)"
    )
    non_neighbors = shared_counts.join(
        one_hop.toDF("name", "candidate"), ["name", "candidate"], "left_anti"
    )
    top = top_per_group(non_neighbors, ["name"], [desc("shared"), "candidate"], limit)
    return top.select("name", "place", "candidate", "shared", "via")


def estimate_reach(
    edges: DataFrame, max_hops: int = 3, precision: int = 10
) -> DataFrame:
    """Estimate how many other vertices are within k hops of each non-isolated vertex: ``(id, degree, reach_2, ...)``.

    Neighbors exchange HyperLogLog sketches of ``2 ** precision`` registers (Boldi, Rosa and Vigna,
    WWW 2011), so a hop costs the same whether or not it passes through a hub. Each ball (k-hop
    neighborhood) is sent in three parts, whose union has the same registers as the full sketch:

    - ``references`` to the balls of hubs, which would otherwise fill the sketches of all nearby vertices;
    - ``shadowed`` members, which don't change the sketch of the highest-degree vertex's neighbors, so
      the last hop sends them only to vertices that don't reach all of those neighbors;
    - ``rest``, the remaining members.
    """
    arcs = symmetrize_edges(edges.select("src", "dst")).toDF("id", "sender")
    degrees = Snapshot(
        aggregate(arcs, ["id"], degree="count(*)"), arcs="coalesce(sum(degree), 0)"
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        degrees.measured["arcs"] // SKETCHES_PER_TASK,
    )
    by_degree = [desc("degree"), "id"]
    hubs = materialize(
        degrees.rows.filter(f"degree > {PROMINENT_DEGREE}")
        .orderBy(*by_degree)
        .limit(MAX_PROMINENT)
    )
    salt_counts = hubs.selectExpr("id", f"ceil(degree / {SKETCHES_PER_LANE}) AS lanes")
    near_top_hub = Snapshot(
        _get_neighbor_ids(arcs, Snapshot(hubs.orderBy(*by_degree).limit(1)))
    )

    def repartition_with_salt(messages: DataFrame, *drop_cols: str) -> DataFrame:
        # Each task has too few messages per vertex to benefit from map-side aggregation.
        salted = messages.join(broadcast(salt_counts), "id", "left").withColumn(
            "lane", pmod(F.hash("sender"), "lanes")
        )
        return salted.drop("lanes", *drop_cols).repartition(
            num_partitions, "id", "lane"
        )

    counts, hub_sketches = [degrees.rows], []
    merged = _build_one_hop_balls(
        repartition_with_salt(
            _flag_sketch_changes(arcs, degrees.rows, near_top_hub.rows, precision)
        ),
        precision,
    )
    for hops in range(1, max_hops + 1):
        # Only hubs have a non-null salt (``lane``), with one row per salt value.
        part_exprs = [
            f"nvl2(lane, NULL, {name}) AS {name}"
            for name in _PASSED_ON
            if hops < max_hops
        ]
        size_exprs = [
            "nvl2(lane, ball, NULL) AS ball",
            "nvl2(lane, NULL, hll_sketch_estimate(ball)) AS size",
        ]
        balls = materialize(merged.selectExpr("id", *size_exprs, *part_exprs))
        hub_balls = materialize(
            aggregate(
                balls.filter("ball IS NOT NULL"), ["id"], ball="hll_union_agg(ball)"
            )
        )
        hub_sketches.append(
            hub_balls.selectExpr(f"struct(id, {hops} AS hops) AS reference", "ball")
        )
        if hops > 1:
            sizes = (
                balls.select("id", "size")
                .dropna()
                .union(hub_balls.selectExpr("id", "hll_sketch_estimate(ball)"))
            )
            counts.append(sizes.selectExpr("id", f"size - 1 AS reach_{hops}"))
        if hops + 1 < max_hops:
            merged = _merge_balls(
                repartition_with_salt(_build_messages(balls, arcs, salt_counts, hops)),
                union_all(hub_sketches),
            )
            near_top_hub = Snapshot(
                near_top_hub.rows.union(
                    _get_neighbor_ids(arcs, near_top_hub)
                ).distinct()
            )
        elif hops < max_hops:
            messages = _build_last_hop_messages(
                _build_messages(balls, arcs, salt_counts, hops),
                balls,
                arcs,
                near_top_hub.rows,
            )
            merged = _merge_balls(
                repartition_with_salt(messages, "sender"), union_all(hub_sketches)
            )
    columns = [table.columns[1] for table in counts]
    reach = aggregate(
        union_all(counts), ["id"], **{name: f"max({name})" for name in columns}
    )
    for prev_col, next_col in pairwise(columns):
        reach = reach.withColumn(next_col, greatest(prev_col, next_col))
    return reach


def _get_neighbor_ids(arcs: DataFrame, vertices: Snapshot) -> DataFrame:
    """Return the neighbor ``id`` for each arc of ``vertices``, without deduplicating."""
    return matching(arcs, vertices, ["id"]).selectExpr("sender AS id")


def _flag_sketch_changes(
    arcs: DataFrame, vertices: DataFrame, crowd: DataFrame, precision: int
) -> DataFrame:
    """Add ``<endpoint>_stands_out``: true if the endpoint would change the sketch of ``crowd``, otherwise null."""
    sketch_expr = f"hll_sketch_agg(id, {precision})"
    base_sketch, member_sketch = (
        lit(aggregate(df, [], sketch=sketch_expr).first()[0])
        for df in (crowd, crowd.limit(1))
    )
    changes_sketch = hll_union(base_sketch, col("sketch")) != hll_union(
        base_sketch, member_sketch
    )
    flags = materialize(
        aggregate(vertices, ["id"], sketch=sketch_expr)
        .filter(changes_sketch)
        .selectExpr("id", "true")
    )
    for endpoint in ("sender", "id"):
        arcs = arcs.join(
            flags.toDF(endpoint, f"{endpoint}_stands_out"), endpoint, "left"
        )
    return arcs


def _build_one_hop_balls(arcs: DataFrame, precision: int) -> DataFrame:
    """Build the one-hop neighborhood sketches and the parts to forward on the next hop."""
    members_expr = "stack(2, sender, sender_stands_out, true, id, id_stands_out, false) AS (member, stands_out, is_other)"
    balls = aggregate(
        arcs.selectExpr("id", "lane", members_expr),
        ["id", "lane"],
        ball=f"hll_sketch_agg(member, {precision})",
        rest=f"IF(any(stands_out), hll_sketch_agg(IF(stands_out, member, NULL), {precision}), NULL)",
        shadowed=f"IF(any(stands_out IS NULL), hll_sketch_agg(IF(stands_out, NULL, member), {precision}), NULL)",
        neighbors="collect_set(IF(lane IS NULL AND is_other, member, NULL))",
    )
    return balls.selectExpr(
        "*", "slice(array(struct(id, 0 AS hops)), 1, 0) AS references"
    )


def _build_messages(
    balls: DataFrame, arcs: DataFrame, hubs: DataFrame, hops: int
) -> DataFrame:
    """Build messages carrying the parts of each ``sender``'s ball of radius ``hops`` to each neighboring ``id``."""
    non_hub_messages = balls.selectExpr(
        "explode(neighbors) AS id", "id AS sender", "rest", "shadowed", "references"
    )
    hub_arcs = arcs.join(
        broadcast(hubs.selectExpr("id AS sender")), "sender", "left_semi"
    )
    return union_all(
        [
            non_hub_messages,
            hub_arcs.selectExpr(
                "*", f"array(struct(sender AS id, {hops} AS hops)) AS references"
            ),
        ]
    )


def _build_last_hop_messages(
    messages: DataFrame, balls: DataFrame, arcs: DataFrame, near_top_hub: DataFrame
) -> DataFrame:
    """Drop ``shadowed`` sketches from ``messages`` and send them as ``rest`` to vertices not in ``near_top_hub``."""
    shadowed = balls.selectExpr("id AS sender", "shadowed AS rest").dropna()
    shadowed_messages = arcs.join(near_top_hub, "id", "left_anti").join(
        shadowed, "sender"
    )
    return union_all(
        [
            messages.drop("shadowed").filter(
                "rest IS NOT NULL OR size(references) > 0"
            ),
            shadowed_messages,
        ]
    )


def _merge_balls(messages: DataFrame, shared: DataFrame) -> DataFrame:
    """Merge ``messages`` into the next hop's neighborhood sketches, resolving hub references against ``shared``.

    If ``messages`` has a ``sender`` column, also compute the parts to forward on the following hop.
    """
    sketch_cols = [name for name in ("rest", "shadowed") if name in messages.columns]
    parts = messages.selectExpr(
        "*", "explode(array_prepend(coalesce(references, array()), NULL)) AS reference"
    )
    parts = parts.withColumns(
        {name: expr(f"nvl2(reference, NULL, {name})") for name in sketch_cols}
    )
    agg_exprs = {"ball": "hll_union_agg(coalesce(ball, rest))"}
    if "sender" in messages.columns:
        agg_exprs = {
            "ball": "hll_union_agg(coalesce(ball, hll_union(rest, shadowed), rest, shadowed))",
            "neighbors": "collect_set(nvl2(lane, NULL, sender))",
            "references": "collect_set(nvl2(lane, NULL, reference))",
        } | {
            name: f"IF(count({name}) > 0, hll_union_agg({name}), NULL)"
            for name in sketch_cols
        }
    return aggregate(
        parts.join(broadcast(shared), "reference", "left"), ["id", "lane"], **agg_exprs
    )


def similar_neighborhoods(
    edges: DataFrame,
    degrees: DataFrame,
    min_similarity: float = 0.7,
    min_shared: int = 5,
) -> DataFrame:
    """Return all ``(a, b, shared, similarity)``, ``a < b``, meeting the neighbor overlap and Jaccard thresholds.

    ``degrees`` is a materialized ``(id, degree)`` table. Similar sets must overlap in their rarest
    members (prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008), so only those are used as join keys
    to generate candidates, and hubs sort last. The result is exact, and no neighbor set is ever collected.
    """
    threshold = Fraction(str(min_similarity))
    num = threshold.numerator
    den = threshold.denominator

    def meets_thresholds(shared: str) -> str:
        return f"{shared} >= {min_shared} AND ({shared}) * {num + den} >= (a_degree + b_degree) * {num}"

    arcs = join_vertex_attributes(
        symmetrize_edges(edges.select("src", "dst")), degrees
    ).filter(f"src_degree >= {min_shared}")
    arcs = materialize(
        arcs.selectExpr(
            "src AS id", "src_degree AS degree", "dst AS neighbor", "dst_degree AS fame"
        )
    )

    # A vertex's prefix contains the neighbors with degree (``fame``) at most ``cut``; ``rest`` counts the others.
    # The window runs over distinct neighbor degrees, so partitions stay small even for hubs.
    degree_counts = aggregate(
        arcs, ["id", "degree", "fame"], size="count(*)"
    ).selectExpr(
        "*",
        "degree - sum(size) OVER (PARTITION BY id ORDER BY fame ROWS UNBOUNDED PRECEDING) AS rest",
    )
    suffix_too_small = f"rest < {min_shared} OR rest * {den} < degree * {num}"
    cutoffs = materialize(
        aggregate(
            degree_counts.filter(suffix_too_small),
            ["id"],
            cut="min(fame)",
            rest="max(rest)",
        )
    )
    prefixes = materialize(
        arcs.join(cutoffs, "id")
        .filter("fame <= cut")
        .select("neighbor", "id", "degree", "cut", "rest")
    )

    left, right = (
        prefixes.toDF("neighbor", side, f"{side}_degree", f"{side}_cut", f"{side}_rest")
        for side in "ab"
    )
    prefix_matches = left.join(right, "neighbor").filter(
        f"a < b AND {meets_thresholds('least(a_degree, b_degree)')}"
    )
    pair_cols = ["a", "b", "a_degree", "b_degree"]
    upper_bounds = aggregate(
        prefix_matches,
        pair_cols,
        at_most="count(*) + min(IF(a_cut <= b_cut, a_rest, b_rest))",
    )
    candidates = materialize(upper_bounds.filter(meets_thresholds("at_most")))

    adjacency = arcs.select("id", "neighbor")
    a_neighbors = candidates.join(adjacency.toDF("a", "neighbor"), "a")
    common_neighbors = a_neighbors.join(
        adjacency.toDF("b", "neighbor"), ["b", "neighbor"], "left_semi"
    )
    similar = aggregate(common_neighbors, pair_cols, shared="count(*)").filter(
        meets_thresholds("shared")
    )
    return similar.selectExpr(
        "a", "b", "shared", "shared / (a_degree + b_degree - shared) AS similarity"
    )
