"""Temporal graph analysis over records with ``mentions`` and ``day`` columns.

Pairs are first aggregated by edge and day, so each window partition has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lead, lit, unix_date

from mentionmesh.operators.comentions import (
    explode_mentions,
    explode_pairs,
    compute_pair_weights,
)
from mentionmesh.operators.graph import Graph
from mentionmesh.operators.labelling import propagate_labels
from mentionmesh.operators.relational import aggregate, top_per_group, union_all
from mentionmesh.scratch import Snapshot, materialize


def daily_weights(records: DataFrame) -> DataFrame:
    """Return each edge's daily ``weight``, cumulative ``total_weight``, and the ``next_day`` that total changes."""
    edge_window = Window.partitionBy("src", "dst").orderBy("day")
    return compute_pair_weights(records, ["day"]).select(
        "src",
        "dst",
        "day",
        "weight",
        F.sum("weight").over(edge_window).alias("total_weight"),
        lead("day").over(edge_window).alias("next_day"),
    )


def find_trending_edges(
    records: DataFrame, limit: int, lookback_days: int
) -> DataFrame:
    """Return each day's top ``limit`` edges by weight increase over their daily mean in the prior ``lookback_days``."""
    lookback_window = (
        Window.partitionBy("src", "dst")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_weight = coalesce(F.sum("weight").over(lookback_window), lit(0))
    daily = compute_pair_weights(records, ["day"]).withColumn(
        "prior_weight", prior_weight
    )
    trending = daily.withColumn(
        "rise", lookback_days * col("weight") - col("prior_weight")
    ).filter("rise > 0")
    top = top_per_group(trending, ["day"], [desc("rise"), "src", "dst"], limit)
    return top.select("day", "place", "src", "dst", "weight", "prior_weight")


def compute_daily_growth(
    records: DataFrame, vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count records, new vertices and new edges per day, with running totals that include the existing graph."""
    records = materialize(records.select("day", "mentions"))

    def find_new_keys(
        df: DataFrame, existing: DataFrame, key_cols: list[str]
    ) -> DataFrame:
        return aggregate(df, key_cols, day="min(day)").join(
            existing, key_cols, "left_anti"
        )

    # Existing rows have a null day. Nulls sort first, so they form the baseline of the running totals.
    events = union_all(
        [
            records.selectExpr("day", "'record' AS kind"),
            find_new_keys(
                explode_mentions(records, ["day"]), vertices, ["name"]
            ).selectExpr("day", "'vertex' AS kind"),
            find_new_keys(
                explode_pairs(records, ["day"]), edges, ["src", "dst"]
            ).selectExpr("day", "'edge' AS kind"),
            vertices.selectExpr("'vertex' AS kind"),
            edges.selectExpr("'edge' AS kind"),
        ]
    )
    daily = aggregate(
        events,
        ["day"],
        records="count_if(kind = 'record')",
        new_vertices="count_if(kind = 'vertex')",
        new_edges="count_if(kind = 'edge')",
    )
    running_totals = daily.selectExpr(
        "*",
        "sum(new_vertices) OVER (ORDER BY day) AS vertices",
        "sum(new_edges) OVER (ORDER BY day) AS edges",
    )
    return running_totals.filter("day IS NOT NULL")


def community_timeline(edges: DataFrame) -> DataFrame:
    """Compute ``(week, community, members, predecessor, shared, first_week)`` from ``(week, src, dst, weight)``.

    Weekly communities are detected by label propagation. A community's predecessor is the previous week's
    community with the most ``shared`` members. All weeks are labelled at once, as disjoint subgraphs.
    """
    endpoint_exprs = (
        f"struct(week, {endpoint} AS person) AS {endpoint}"
        for endpoint in ("src", "dst")
    )
    graph = Graph.from_edges(materialize(edges.selectExpr(*endpoint_exprs, "weight")))
    members = materialize(
        graph.vertices.join(propagate_labels(graph.links), "id").select(
            "name.*", "community"
        )
    )
    prior = members.selectExpr(
        "date_add(week, 7) AS week", "person", "community AS earlier"
    )
    overlaps = aggregate(
        members.join(prior, ["week", "person"], "left"),
        ["community", "earlier"],
        people="count(*)",
    )
    communities = aggregate(
        overlaps,
        ["community"],
        members="sum(people)",
        earlier="min(nvl2(earlier, struct(-people, earlier), NULL)).earlier",
        shared="max(nvl2(earlier, people, 0))",
    )
    # Pointer jumping: each pass doubles how far back ``root`` points along the predecessor chain.
    chains = Snapshot(
        communities.selectExpr("*", "coalesce(earlier, community) AS root"),
        moved="count(earlier)",
    )
    while chains.measured["moved"]:
        next_roots = chains.rows.drop("old").join(
            chains.rows.selectExpr("community AS root", "root AS next"), "root"
        )
        updated = next_roots.withColumnRenamed("root", "old").withColumnRenamed(
            "next", "root"
        )
        chains = chains.advance(updated, moved="count_if(root <> old)")
    return graph.with_names(
        chains.rows, own="community", before="earlier", first="root"
    ).selectExpr(
        "own.week",
        "own.person AS community",
        "members",
        "before.person AS predecessor",
        "shared",
        "first.week AS first_week",
    )
