"""Cluster near duplicates with an exact, size-aware join on the Jaccard similarity of word shingles.

The join uses prefix filtering: similar sets share two shingles in their prefixes, the rarest few
shingles of each. Following Deng, Tao and Li (SIGMOD 2018), small sets are joined on the two-element
subsets of their prefixes, large sets scan the posting list of each prefix shingle, and the size cutoff
between them minimizes the estimated cost. Sets in the same connected component are not compared, so a
large cluster of near duplicates costs about one comparison per member.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
    when,
)

from mentionmesh.llm.shingles import count_shared_shingles, shingle_set
from mentionmesh.llm.tables import annotate, text_key
from mentionmesh.operators.components import connected_components
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import Snapshot, materialize

# Run up to LEADER_PASSES leader passes, as long as more than OPEN_PAIRS_PER_POSTING pairs per posting
# are unresolved and each pass halves their number. The remaining pairs are scanned exhaustively.
LEADER_PASSES = 4
OPEN_PAIRS_PER_POSTING = 2
# Long posting lists are scanned in tiles of about this many postings.
TILE_SIZE = 256
# Approximate cost of shuffling and storing a posting, relative to scanning one posting list entry.
POSTING_COST = 250


@dataclass(frozen=True)
class _JaccardThreshold:
    """Builds SQL for the similarity threshold using integer arithmetic, so that boundary cases are exact."""

    ratio: Fraction

    def least_overlap(self, size: str) -> str:
        return f"(({size}) * {self.ratio.numerator} + {self.ratio.denominator - 1}) DIV {self.ratio.denominator}"

    def suffices(self, overlap: str, size: str, other_size: str) -> str:
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator}L >= ({size} + {other_size}) * {numerator}L"


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_first`` to rows with ``doc_id`` and ``text``.

    Two rows are connected if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, or null if all ids are
    null. A text without words matches nothing and keeps its own id. ``is_first`` marks the component's row
    with that id; if several rows share the id, one text is chosen and only those with that text are marked.
    Sets of up to ``boundary`` shingles are treated as small. This cutoff defaults to a cost-based
    choice and never affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    bound = _JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(text_key(col("text")).alias("key"), "text", "doc_id")
    shingle_counts = count_shared_shingles(texts.select("key", "text"), width)
    sizes = Snapshot(
        aggregate(shingle_counts, ["key"], size="max(size)", shared="max(shared)")
    )
    candidates = sizes.rows.filter(
        f"size > 0 AND shared >= {bound.least_overlap('size')}"
    )
    candidate_texts = (
        texts.select("key", "text").dropDuplicates(["key"]).join(candidates, "key")
    )
    shingled = candidate_texts.select(
        "key", shingle_set(col("text"), width).alias("shingles")
    )
    sets = materialize(shingled.withColumn("id", monotonically_increasing_id()))
    components = (
        sets.select("key", "id")
        .join(_cluster_similar_sets(sets, bound, boundary), "id")
        .drop("id")
    )

    # Find the smallest doc_id per distinct text, then take the minimum per component as its representative.
    first_docs = (
        aggregate(texts, ["key"], doc_id="min(doc_id)")
        .join(sizes.rows, "key")
        .join(components, "key", "left")
    )
    sort_key = "struct(doc_id IS NULL AS is_unnamed, doc_id, key) AS first"
    first_docs = materialize(
        first_docs.selectExpr("key", "size", "component", sort_key), sizes.count
    )
    clustered = first_docs.filter("component IS NOT NULL")
    representatives = materialize(
        aggregate(clustered, ["component"], first="min(first)"), sizes.count
    )
    groups = (
        clustered.drop("first")
        .join(representatives, "component")
        .unionByName(first_docs.filter("component IS NULL"))
    )
    groups = groups.selectExpr(
        "key", "size", "first.doc_id AS first_id", "first.key = key AS leads"
    )
    return annotate(
        docs,
        text_key(col("text")),
        materialize(groups, sizes.count),
        lambda group: {
            "n_shingles": group["size"],
            "component_id": when(group["size"] > 0, group["first_id"]).otherwise(
                col("doc_id")
            ),
            "is_first": (group["size"] == 0)
            | (group["leads"] & group["first_id"].eqNullSafe(col("doc_id"))),
        },
    )


def choose_size_cutoff(prefixes: DataFrame) -> int:
    """Return the set size up to which enumerating subsets is cheaper than scanning posting lists.

    Collects up to four rows to the driver per doubling of the set size.
    """
    costs = aggregate(
        prefixes,
        [expr("int(4 * log2(size)) AS band")],
        largest="max(size)",
        subsets=f"sum({POSTING_COST}D * size(prefix) * (size(prefix) - 1) / 2)",
        scans=f"sum(aggregate(prefix.strangers, 0D, (total, strangers) -> total + {POSTING_COST} + strangers))",
    ).collect()
    costs.sort()
    cumulative_extra_costs = accumulate(row.subsets - row.scans for row in costs)
    return min([(0, 0), *zip(cumulative_extra_costs, (row.largest for row in costs))])[
        1
    ]


def _cluster_similar_sets(
    sets: DataFrame, bound: _JaccardThreshold, boundary: int | None
) -> DataFrame:
    """Return ``(id, component)`` for each set that is similar to at least one other."""
    prefixes = _build_prefixes(sets, bound)
    boundary = choose_size_cutoff(prefixes) if boundary is None else boundary
    postings = Snapshot(
        _build_postings(prefixes, bound, boundary).withColumn("component", col("id"))
    )
    num_postings = postings.count
    unresolved_pairs = math.inf
    edges = sets.selectExpr("id AS src", "id AS dst").limit(0)

    # Compare each posting list's leader with all its members, then remove it from the list. The first
    # leader has the lowest fraction of unique shingles, as the original of near duplicates does; later
    # leaders are chosen pseudorandomly.
    for pass_index in range(LEADER_PASSES):
        priority = f"xxhash64(id, {pass_index})" if pass_index else "shared / size"
        leaders = aggregate(
            postings.rows,
            ["signature"],
            other=f"max(struct({priority}, id, size, reach, component))",
        )
        candidates = postings.rows.join(
            materialize(leaders, num_postings), "signature"
        ).filter("id != other.id")
        candidates = postings.advance(candidates, num_postings)
        edges = materialize(
            edges.unionByName(_verified(candidates.rows, sets, bound, num_postings)),
            num_postings,
        )
        components = connected_components(edges)
        labelled = candidates.rows.select(
            "id", "size", "shared", "signature", "reach"
        ).join(components, "id", "left")
        postings = candidates.advance(
            labelled.withColumn("component", coalesce("component", "id")), num_postings
        )
        unresolved_lists = Snapshot(
            _find_unresolved_posting_lists(postings.rows),
            num_postings,
            pairs="sum(double(members) * outsiders)",
        )
        if not unresolved_lists.count:
            return components
        # Prune postings whose overlap bound is too low to match even the smallest set in their list.
        members = postings.rows.join(unresolved_lists.rows, "signature").filter(
            bound.suffices("reach", "size", "smallest")
        )
        postings = postings.advance(members, num_postings)
        if (
            not OPEN_PAIRS_PER_POSTING * num_postings
            < unresolved_lists.measured["pairs"]
            <= unresolved_pairs / 2
        ):
            break
        unresolved_pairs = unresolved_lists.measured["pairs"]

    remaining_edges = Snapshot(_verified(_scan(postings.rows), sets, bound))
    return (
        connected_components(edges.unionByName(remaining_edges.rows))
        if remaining_edges.count
        else components
    )


def _build_prefixes(sets: DataFrame, bound: _JaccardThreshold) -> DataFrame:
    """Return ``(id, size, shared, prefix)``. Shingles unique to a set sort first but are omitted from ``prefix``.

    Each prefix shingle carries its document frequency (``holders``) and an estimate of how many of those
    sets are dissimilar to a typical one (``strangers``), since only those must be scanned. Near duplicates
    usually share their minimum hash and thus the sign derived from it, so the squared sum of the signs
    estimates the number of near-duplicate pairs.
    """
    sign_expr = "1 - 2 * (array_min(shingles) & 1) AS sign"
    postings = sets.selectExpr(
        "id", "bigint(size(shingles)) AS size", sign_expr, "shingles"
    )
    postings = postings.selectExpr("id", "size", "sign", "explode(shingles) AS shingle")
    count_exprs = {
        "holders": "count(*)",
        "strangers": "bigint(count(*) - pow(sum(sign), 2) / count(*))",
    }
    shared_shingles = Snapshot(
        aggregate(postings, ["shingle"], **count_exprs).filter("holders > 1")
    )
    sorted_sets = aggregate(
        postings.join(shared_shingles.rows, "shingle").repartition("id"),
        ["id", "size"],
        shared="count(*)",
        rarest="sort_array(collect_list(struct(holders, shingle, strangers)))",
    )
    slack_expr = f"shared - {bound.least_overlap('size')}"
    prefix_expr = f"slice(rarest, 1, int({slack_expr} + 2)) AS prefix"
    return shared_shingles.advance(
        sorted_sets.filter(f"{slack_expr} >= 0").selectExpr(
            "id", "size", "shared", prefix_expr
        )
    ).rows


def _build_postings(
    prefixes: DataFrame, bound: _JaccardThreshold, boundary: int
) -> DataFrame:
    """Return postings as ``(id, size, shared, signature, reach)``.

    ``reach`` is an upper bound on the overlap of sets whose first common signature is this one.
    """
    entries = prefixes.selectExpr("id", "size", "shared", "prefix.shingle AS prefix")
    entries = entries.select("*", posexplode("prefix").alias("at", "shingle"))
    # Large sets find candidates through single-shingle postings, so also index small sets that are big
    # enough to match them, as well as sets for which a single shared shingle can meet the threshold.
    needs_singles = f"size >= {bound.least_overlap(f'{boundary + 1}L')} OR {bound.least_overlap('size')} < 2"
    single_postings = entries.filter(
        f"({needs_singles}) AND shared - at >= {bound.least_overlap('size')}"
    )
    single_postings = single_postings.selectExpr(
        "id", "size", "shared", "shingle AS signature", "shared - at AS reach"
    )
    second_shingle = posexplode(expr("slice(prefix, at + 2, size(prefix))")).alias(
        "gap", "second"
    )
    pair_postings = entries.filter(f"size <= {boundary}").select(
        "id", "size", "shared", "at", "shingle", second_shingle
    )
    pair_postings = pair_postings.selectExpr(
        "id", "size", "shared", "xxhash64(shingle, second)", "shared - at - gap"
    )
    return single_postings.union(pair_postings)


def _find_unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Return posting lists that span several components, with the largest one and the member count outside it."""
    component_stats = aggregate(
        postings, ["signature", "component"], members="count(*)", smallest="min(size)"
    )
    return aggregate(
        component_stats,
        ["signature"],
        majority="max_by(component, members)",
        members="sum(members)",
        outsiders="sum(members) - max(members)",
        smallest="min(smallest)",
    ).filter("outsiders > 0")


def _scan(members: DataFrame) -> DataFrame:
    """Pair each member outside a posting list's largest component with the others, salting the join by tile."""
    members = members.withColumn("tiles", expr(f"members DIV {TILE_SIZE} + 1"))
    minority_members = members.filter("component != majority").selectExpr(
        "signature",
        "struct(id, size, reach, component) AS other",
        "explode(sequence(0L, tiles - 1)) AS tile",
    )
    tiled = members.withColumn("tile", expr("pmod(xxhash64(id), tiles)"))
    # Force a sort-merge join: the planner ignores the row fan-out from the tiles and might broadcast this side.
    return tiled.join(minority_members.hint("merge"), ["signature", "tile"]).filter(
        "component = majority OR id < other.id"
    )


def _verified(
    meetings: DataFrame,
    sets: DataFrame,
    bound: _JaccardThreshold,
    at_most: int | None = None,
) -> DataFrame:
    """Return ``(src, dst)`` for the candidate pairs in ``meetings`` that are similar and not yet connected."""
    can_meet_threshold = bound.suffices(
        "least(reach, other.reach)", "size", "other.size"
    )
    pairs = meetings.filter(f"component != other.component AND {can_meet_threshold}")
    pairs = pairs.selectExpr(
        "least(id, other.id) AS src", "greatest(id, other.id) AS dst"
    )
    pairs = materialize(pairs.distinct(), at_most)
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            sets.selectExpr(f"id AS {endpoint}", f"shingles AS {endpoint}_set"),
            endpoint,
        )
    is_similar = bound.suffices(
        "size(array_intersect(src_set, dst_set))", "size(src_set)", "size(dst_set)"
    )
    return pairs.filter(is_similar).select("src", "dst")
