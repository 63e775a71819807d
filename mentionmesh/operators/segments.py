"""k-means clustering of people's theme profiles.

Profiles and centers stay in long format, one row per theme, so the vocabulary can be arbitrarily
large and no center is ever collected onto a single node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from mentionmesh.operators.relational import (
    aggregate,
    top_per_group,
    top_rows,
    with_group_aggregates,
)
from mentionmesh.scratch import Snapshot, materialize

# Squared distances below this are floating-point noise.
_EPSILON = 1e-14


def count_themes(records: DataFrame) -> DataFrame:
    """Return ``(name, theme, records)`` counts from ``mentions`` and ``themes``, deduplicated within each record."""
    person_themes = records.selectExpr(
        "array_distinct(themes) AS themes",
        "explode(array_distinct(mentions.name)) AS name",
    )
    return aggregate(
        person_themes.selectExpr("name", "explode(themes) AS theme"),
        ["name", "theme"],
        records="count(*)",
    )


def segment_people(
    counts: DataFrame, num_segments: int, tolerance: float = 0.008
) -> DataFrame:
    """Run k-means and return ``(name, theme_total, segment, distance)``, with squared distances to segment centers.

    Converges when reassigning everyone to their nearest center would reduce the total distance by at most
    the fraction ``tolerance``. No segment is left empty while another contains two distinct profiles.
    """
    counts = materialize(counts)
    profiles = with_group_aggregates(counts, "name", theme_total="sum(records)")
    profiles = materialize(
        profiles.selectExpr(
            "name", "theme_total", "theme", "records / theme_total AS share"
        )
    )
    assignments = _select_initial_centers(profiles, num_segments)
    while True:
        distances = Snapshot(
            _compute_center_distances(profiles, assignments, num_segments),
            unplaced="count_if(segment IS NULL)",
            total="coalesce(sum(distance), 0)",
            attainable="coalesce(sum(nearest_distance), 0)",
            **{
                f"size_{segment}": f"count_if(segment = {segment})"
                for segment in range(num_segments)
            },
        )
        inertia = distances.measured["total"]
        empty_segments = [
            segment
            for segment in range(num_segments)
            if not distances.measured[f"size_{segment}"]
        ]
        if (
            distances.measured["unplaced"]
            or distances.measured["attainable"] < (1 - tolerance) * inertia
        ):
            assignments = distances.rows.selectExpr("name", "nearest AS segment")
        elif empty_segments and inertia > 0:
            outlier = distances.rows.orderBy(desc("distance"), "name").first()["name"]
            new_segment = when(col("name") == outlier, empty_segments[0]).otherwise(
                col("segment")
            )
            assignments = distances.rows.select("name", new_segment.alias("segment"))
        else:
            return distances.rows.select("name", "theme_total", "segment", "distance")


def _select_initial_centers(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Seed segments from the most common top themes, picking the person with the highest ``theme_total`` for each."""
    top_themes = top_per_group(profiles, ["name"], [desc("share"), "theme"], 1)
    candidates = aggregate(
        top_themes,
        ["theme"],
        people="count(*)",
        name="max(struct(theme_total, name)).name",
    )
    seeds = top_rows(candidates, [desc("people"), "theme"], num_segments)
    return materialize(seeds.selectExpr("name", "place - 1 AS segment"))


def _compute_center_distances(
    profiles: DataFrame, assignments: DataFrame, num_segments: int
) -> DataFrame:
    """Compute each person's squared ``distance`` to their ``segment`` center and find their ``nearest`` center."""
    segments = range(num_segments)
    # Each profile sums to 1, so the sum of a segment's shares equals its size.
    theme_sums = Snapshot(
        aggregate(
            profiles.join(assignments, "name"),
            ["theme"],
            **{
                f"sum_{segment}": f"sum(IF(segment = {segment}, share, 0))"
                for segment in segments
            },
        ),
        **{f"size_{segment}": f"round(sum(sum_{segment}))" for segment in segments},
        **{
            f"square_{segment}": f"sum(sum_{segment} * sum_{segment})"
            for segment in segments
        },
    )

    def build_distance_expr(segment: int) -> str:
        size = theme_sums.measured[f"size_{segment}"]
        if not size:
            return "double('inf')"
        center_squared_norm = theme_sums.measured[f"square_{segment}"] / size**2
        return f"sum(share * share) - {2 / size}D * sum(share * sum_{segment}) + {center_squared_norm}D"

    distances = aggregate(
        profiles.join(theme_sums.rows, "theme", "left").fillna(0.0),
        ["name", "theme_total"],
        distances=f"transform(array({', '.join(map(build_distance_expr, segments))}), d -> IF(d < {_EPSILON}, 0, d))",
    )
    return distances.join(assignments, "name", "left").selectExpr(
        "name",
        "theme_total",
        "segment",
        "distances[segment] AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS nearest",
        "array_min(distances) AS nearest_distance",
    )
