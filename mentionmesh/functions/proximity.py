"""Expressions over one record's array of ``(name, pos)`` mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    sort_array,
    struct,
    transform,
    when,
)

from mentionmesh.functions.fields import let

# Maximum distance in characters between co-occurring mentions, about one paragraph.
MAX_PAIR_DISTANCE = 1000


def sort_mentions_by_offset(mentions: Column | str) -> Column:
    """Return ``(pos, item_no, name)`` structs by ascending offset; the input index ``item_no`` breaks ties."""

    def add_sort_key(mention: Column, item_no: Column) -> Column:
        return struct(
            mention["pos"].alias("pos"),
            item_no.alias("item_no"),
            mention["name"].alias("name"),
        )

    return sort_array(transform(mentions, add_sort_key))


def count_offsets_up_to(offsets: Column, origins: Column, distance: int) -> Column:
    """For each of the ascending ``origins``, count the ``offsets`` that are at most ``origin + distance``.

    Offsets and upper bounds are encoded as even and odd numbers and sorted into one array. The count
    for a bound is its index minus the number of preceding bounds. Runs in O(n log n) for n mentions.
    """
    merged = sort_array(
        concat(
            transform(offsets, lambda offset: offset.cast("bigint") * 2),
            transform(
                origins, lambda origin: origin.cast("bigint") * 2 + (2 * distance + 1)
            ),
        )
    )
    bound_indices = F.filter(
        transform(merged, lambda value, index: when(value % 2 != 0, index)), isnotnull
    )
    return transform(
        bound_indices, lambda index, num_preceding_bounds: index - num_preceding_bounds
    )


def build_mention_pairs(
    sorted_mentions: Column, distance: int = MAX_PAIR_DISTANCE
) -> Column:
    """Return a sorted array with one ``(src, dst)`` per pair of differently named mentions within ``distance``.

    ``sorted_mentions`` must be sorted by ascending offset.
    """

    def build_all_pairs(names: Column) -> Column:
        def pair_with_following(end: Column, index: Column) -> Column:
            name = get(names, index)
            nearby_names = array_remove(
                F.slice(names, index + 2, end - index - 1), name
            )
            return transform(
                nearby_names,
                lambda other: struct(
                    least(name, other).alias("src"), greatest(name, other).alias("dst")
                ),
            )

        return flatten(
            transform(
                count_offsets_up_to(
                    sorted_mentions["pos"], sorted_mentions["pos"], distance
                ),
                pair_with_following,
            )
        )

    return sort_array(let(sorted_mentions["name"], build_all_pairs))
