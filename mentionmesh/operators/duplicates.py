"""Near-duplicate detection for ``(doc_id, text)`` articles using SimHash fingerprints.

Fingerprints are deduplicated before the search, so a million copies of a text contribute only one row.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, count_if

from mentionmesh.functions.fingerprints import (
    FINGERPRINT_BITS,
    hamming_distance,
    has_bit,
    has_words,
    simhash,
)
from mentionmesh.operators.edges import join_vertex_attributes
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import Snapshot, materialize

MAX_DISTANCE = 3

# Approximate number of group members per tile. Tiling spreads pair generation for a large group across tasks.
TILE_SIZE = 256

# Maximum number of bucket rows to broadcast for a batch, at 12 bytes each.
BROADCAST_BUCKETS = 4_000_000

# Approximate per-row costs of a shuffle and a hash table lookup, relative to one fingerprint comparison.
_SHUFFLE_COST = 50
_PROBE_COST = 4


def fingerprint_articles(articles: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``. Null and blank texts should never match, so they are dropped."""
    return (
        articles.filter(has_words("text"))
        .withColumn("fingerprint", simhash("text"))
        .drop("text")
    )


def count_set_bits(fingerprints: DataFrame) -> DataFrame:
    """Count the non-null ``fingerprint`` values that have each of the 32 bits set."""
    counts = array(
        *(
            count_if(has_bit(col("fingerprint"), bit_no))
            for bit_no in range(FINGERPRINT_BITS)
        )
    )
    totals = fingerprints.agg(
        count("fingerprint").alias("articles"), counts.alias("counts")
    )
    by_bit = totals.selectExpr(
        "articles", "posexplode(counts) AS (bit_no, articles_set)"
    )
    return by_bit.select("bit_no", "articles", "articles_set")


def block_masks(
    fingerprint_count: int, max_distance: int, row_cost: int = _SHUFFLE_COST
) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Bits are assigned to blocks round-robin, and each mask omits ``max_distance`` blocks (Manku, Jain
    and Das Sarma, WWW 2007). More blocks mean more masks but smaller buckets, so the block count is
    chosen to minimize the estimated cost for ``fingerprint_count`` fingerprints.
    """

    def estimate_cost(block_count: int) -> float:
        bucket_size = fingerprint_count / 2 ** (
            FINGERPRINT_BITS * (1 - max_distance / block_count)
        )
        return comb(block_count, max_distance) * (row_cost + bucket_size)

    block_count = min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, block_count))
        for offset in range(block_count)
    ]
    return [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, block_count - max_distance)
    ]


def find_near_fingerprints(
    queries: DataFrame,
    known: DataFrame,
    known_count: int,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(src, dst, distance)`` matches from ``queries`` to ``known`` within ``max_distance``.

    Exact matches are excluded. Both tables must contain distinct ``fingerprint`` values. A bucket
    key fixes most of the bits, so bucket size is bounded regardless of skew in the texts.
    """
    probes, targets = _assign_buckets(
        queries, known, block_masks(known_count, max_distance)
    )
    # Force a sort-merge join: the planner ignores that the masks multiply the rows and might broadcast them.
    return _filter_by_distance(
        probes.join(targets.hint("merge"), "bucket"), max_distance
    )


def find_near_fingerprints_for_batch(
    batch: Snapshot, known: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Match a batch as in :func:`find_near_fingerprints`, broadcasting small batches to avoid shuffling ``known``."""
    masks = block_masks(batch.count, max_distance, row_cost=_PROBE_COST)
    if batch.count * len(masks) > BROADCAST_BUCKETS:
        return find_near_fingerprints(batch.rows, known, known.count(), max_distance)
    probes, targets = _assign_buckets(batch.rows, known, masks)
    return _filter_by_distance(targets.join(broadcast(probes), "bucket"), max_distance)


def _assign_buckets(
    queries: DataFrame, known: DataFrame, masks: list[int]
) -> tuple[DataFrame, DataFrame]:
    keys = ", ".join(
        f"{index << FINGERPRINT_BITS}L | (fingerprint & {mask}L)"
        for index, mask in enumerate(masks)
    )
    bucket_expr = f"explode(array({keys})) AS bucket"
    return queries.selectExpr("fingerprint AS src", bucket_expr), known.selectExpr(
        "fingerprint AS dst", bucket_expr
    )


def _filter_by_distance(candidates: DataFrame, max_distance: int) -> DataFrame:
    distances = candidates.select(
        "src", "dst", hamming_distance(col("src"), col("dst")).alias("distance")
    )
    return distances.filter(col("distance").between(1, max_distance)).distinct()


def fingerprint_matches(rows: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``(src, dst, distance)`` fingerprint matches within ``rows``, including both orders and self-matches."""
    unique = Snapshot(rows.select("fingerprint").distinct())
    self_matches = unique.rows.selectExpr(
        "fingerprint AS src", "fingerprint AS dst", "0 AS distance"
    )
    return find_near_fingerprints(
        unique.rows, unique.rows, unique.count, max_distance
    ).union(self_matches)


def near_duplicate_pairs(
    articles: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all article pairs ``(id_a, id_b, distance)``, ``id_a < id_b``, within ``max_distance`` bits."""
    fingerprints = materialize(fingerprint_articles(articles.select("doc_id", "text")))
    matches = fingerprint_matches(fingerprints, max_distance).filter("src <= dst")
    return expand_member_pairs(
        matches, fingerprints.selectExpr("fingerprint AS cell", "doc_id AS id")
    )


def expand_member_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand cell ``matches`` (``src <= dst``) into pairs (``id_a < id_b``) of their ``(cell, id)`` members.

    Extra columns in ``matches`` are preserved. Work is split by tile pair rather than by whole cell.
    """
    extra_cols = [name for name in matches.columns if name not in ("src", "dst")]
    cells = materialize(
        aggregate(
            members, ["cell"], size="count(*)", tiles=f"ceil(count(*) / {TILE_SIZE})"
        )
    )
    salted = members.join(cells, "cell").selectExpr(
        "struct(cell, pmod(xxhash64(id), tiles) AS number) AS tile", "id"
    )
    tiles = materialize(aggregate(salted, ["tile"], ids="collect_list(id)"))

    num_partitions = matches.sparkSession.sparkContext.defaultParallelism
    tile_pairs = join_vertex_attributes(matches, cells).filter(
        "src < dst OR src_size > 1"
    )
    tile_pairs = tile_pairs.selectExpr(
        "*", "explode(sequence(0, src_tiles - 1)) AS across"
    )
    tile_pairs = tile_pairs.repartition(num_partitions, "src", "dst", "across")
    tile_pairs = tile_pairs.selectExpr(
        "*", "explode(sequence(0, dst_tiles - 1)) AS down"
    )
    tile_pairs = tile_pairs.filter("src < dst OR across <= down").selectExpr(
        "struct(src AS cell, across AS number) AS src",
        "struct(dst AS cell, down AS number) AS dst",
        *extra_cols,
    )
    src_members = join_vertex_attributes(tile_pairs, tiles).selectExpr(
        "src = dst AS same", "explode(src_ids) AS a", "dst_ids", *extra_cols
    )
    pairs = src_members.selectExpr(
        "same", "a", "explode(dst_ids) AS b", *extra_cols
    ).filter("a < b OR NOT same")
    return pairs.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", *extra_cols
    )
