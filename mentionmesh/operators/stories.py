"""Cluster articles into stories: connected components of verified near-duplicates.

Two articles are near-duplicates if their fingerprints are close and their shingle sets meet a Jaccard
similarity threshold. The result is exact, but avoids an all-pairs comparison within large stories:

1. Articles with the same fingerprint and shingle set are deduplicated into one *variant*.
2. While many candidate pairs remain, each variant is compared with a few pivots. This merges most of
   every large story, and pairs within a story need no comparison.
3. All remaining candidate pairs are compared.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, explode, size, when

from mentionmesh.functions.fingerprints import has_words, simhash_with_shingles
from mentionmesh.operators.components import connected_components
from mentionmesh.operators.duplicates import (
    MAX_DISTANCE,
    fingerprint_matches,
    expand_member_pairs,
)
from mentionmesh.operators.edges import join_vertex_attributes
from mentionmesh.operators.relational import aggregate, with_group_aggregates
from mentionmesh.scratch import Snapshot, materialize

# Up to this many candidate pairs per variant, comparing them all is cheaper than another pivot iteration.
OPEN_PAIRS_PER_VARIANT = 16


def cluster_stories(
    articles: DataFrame, max_distance: int = MAX_DISTANCE, min_overlap: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, story_id, story_size)`` for every article. A story's ID is its smallest ``doc_id``.

    ``min_overlap`` is the minimum Jaccard similarity for near-duplicates. Null and blank texts remain singletons.
    """
    text = when(has_words("text"), col("text"))
    shingled = articles.select(
        "doc_id", simhash_with_shingles(text).alias("hashed")
    ).selectExpr(
        "doc_id",
        "hashed.fingerprint",
        "sort_array(array_distinct(hashed.shingles)) AS shingles",
    )
    digest_expr = "unhex(sha2(coalesce(fingerprint || string(shingles), string(doc_id)), 256)) AS digest"
    documents = materialize(shingled.selectExpr("*", digest_expr))
    variants = Snapshot(
        aggregate(
            documents,
            ["digest"],
            id="min(doc_id)",
            fingerprint="min(fingerprint)",
            copies="count(*)",
        )
    )

    assignments = variants.rows.filter("fingerprint IS NOT NULL").selectExpr(
        "id", "fingerprint", "id AS story"
    )
    matches = materialize(
        fingerprint_matches(assignments, max_distance).drop("distance")
    )
    shingles = documents.select("doc_id", "shingles")
    overlap = Fraction(str(min_overlap))
    previous_pair_count = float("inf")
    for seed in count():
        members, candidate_cells = _find_candidate_cells(assignments, matches)
        pair_count = candidate_cells.measured["pairs"] or 0
        if (
            pair_count <= OPEN_PAIRS_PER_VARIANT * variants.count
            or pair_count > 0.75 * previous_pair_count
        ):
            break
        assignments = _join_copies(
            assignments,
            _sample_pivot_pairs(assignments, matches, seed),
            shingles,
            overlap,
        )
        previous_pair_count = pair_count
    assignments = _join_copies(
        assignments,
        expand_member_pairs(candidate_cells.rows.select("src", "dst"), members),
        shingles,
        overlap,
    )

    labeled = variants.rows.join(assignments.select("id", "story"), "id", "left")
    labeled = labeled.selectExpr(
        "digest", "id", "copies", "coalesce(story, id) AS story"
    )
    stories = materialize(
        with_group_aggregates(
            labeled, "story", story_id="min(id)", story_size="sum(copies)"
        )
    )
    return documents.join(stories, "digest").select("doc_id", "story_id", "story_size")


def count_republications(articles: DataFrame) -> DataFrame:
    """Count the ``(doc_id, fetched_at, source, story_id)`` articles that republish another source's story.

    A story is attributed to the source of its earliest article, ordered by ``(fetched_at, doc_id)``.
    """
    per_source = materialize(
        aggregate(
            articles,
            ["story_id", "source"],
            articles="count(*)",
            first="min(struct(fetched_at, doc_id))",
        )
    )
    attributed = with_group_aggregates(
        per_source, "story_id", first_source="min_by(source, first)"
    )
    republished = attributed.filter("source <> first_source").withColumnRenamed(
        "source", "copy_source"
    )
    return aggregate(
        republished,
        ["first_source", "copy_source"],
        articles="sum(articles)",
        stories="count(*)",
    )


def _find_candidate_cells(
    variants: DataFrame, matches: DataFrame
) -> tuple[DataFrame, Snapshot]:
    """Return ``(cell, id)`` memberships and the cell pairs that may contain near-duplicates in different stories.

    Each fingerprint has up to two cells: one for the variants in its largest story and one for the rest.
    """
    story_sizes = aggregate(variants, ["fingerprint", "story"], size="count(*)")
    largest_stories = materialize(
        aggregate(
            story_sizes,
            ["fingerprint"],
            main="max(struct(size, story))",
            total="sum(size)",
        )
    )
    members = variants.join(largest_stories, "fingerprint").selectExpr(
        "2L * fingerprint + IF(story = main.story, 0, 1) AS cell", "id"
    )
    cells = largest_stories.selectExpr(
        "fingerprint",
        """stack(2, 2L * fingerprint, main.story, main.size,
                    2L * fingerprint + 1, CAST(NULL AS BIGINT), total - main.size) AS (cell, story, size)""",
    ).filter("size > 0")
    candidate_cells = join_vertex_attributes(matches, cells).filter(
        "src_cell <= dst_cell AND (src_story = dst_story) IS NOT TRUE"
    )
    pair_counts = candidate_cells.selectExpr(
        "src_cell AS src", "dst_cell AS dst", "double(src_size) * dst_size AS pairs"
    )
    return members, Snapshot(pair_counts, pairs="sum(pairs)")


def _sample_pivot_pairs(
    variants: DataFrame, matches: DataFrame, seed: int
) -> DataFrame:
    """Pair each variant with up to three random pivots.

    Pivots are sampled from its own fingerprint, the most common matching one and a random matching one.
    """
    pivots = aggregate(
        variants,
        ["fingerprint"],
        pivot=f"min_by(id, xxhash64(id, {seed}))",
        size="count(*)",
    )
    selected_pivots = aggregate(
        join_vertex_attributes(matches, materialize(pivots), ["dst"]),
        ["src"],
        pivots=f"""array_distinct(array(max(IF(src = dst, dst_pivot, NULL)),
                                        max_by(dst_pivot, dst_size),
                                        min_by(dst_pivot, xxhash64(src, dst, {seed}))))""",
    )
    with_pivots = variants.join(
        materialize(selected_pivots.withColumnRenamed("src", "fingerprint")),
        "fingerprint",
    )
    return with_pivots.select("id", explode("pivots"))


def _join_copies(
    variants: DataFrame, pairs: DataFrame, shingles: DataFrame, overlap: Fraction
) -> DataFrame:
    """Merge the stories of variant ID ``pairs`` whose Jaccard similarity is at least ``overlap``."""
    cross_story_pairs = join_vertex_attributes(
        pairs.toDF("src", "dst"), variants.select("id", "story")
    ).filter("src_story <> dst_story")
    intersection_size = size(array_intersect("src_shingles", "dst_shingles")).cast(
        "bigint"
    )
    total_size = size("src_shingles").cast("bigint") + size("dst_shingles")
    is_duplicate = (
        intersection_size * (overlap.numerator + overlap.denominator)
        >= total_size * overlap.numerator
    )
    story_edges = (
        join_vertex_attributes(cross_story_pairs, shingles)
        .filter(is_duplicate)
        .selectExpr("src_story AS src", "dst_story AS dst")
    )
    merged = variants.join(
        connected_components(story_edges).withColumnRenamed("id", "story"),
        "story",
        "left",
    )
    return materialize(
        merged.selectExpr("id", "fingerprint", "coalesce(component, story) AS story")
    )
