"""Iterative pruning (peeling) of low-support items, with cost driven by removals rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from mentionmesh.operators.relational import aggregate, matching, union_all
from mentionmesh.scratch import Snapshot

# The newest parts are compacted when an append would exceed this limit.
MAX_PARTS = 6


class AppendOnlyTable:
    """A table of appended snapshots. Small parts are compacted to keep the query plan short."""

    def __init__(self, *parts: Snapshot):
        self.parts = list(parts)

    @property
    def rows(self) -> DataFrame:
        return union_all(part.rows for part in self.parts)

    def add(self, part: Snapshot) -> None:
        """Append ``part`` and take ownership of it. It stays readable until the next append."""
        if len(self.parts) >= MAX_PARTS:
            to_compact = [self.parts.pop(), self.parts.pop()]
            while self.parts and self.parts[-1].count <= sum(
                snapshot.count for snapshot in to_compact
            ):
                to_compact.append(self.parts.pop())
            merged = union_all(snapshot.rows for snapshot in to_compact)
            self.parts.append(
                Snapshot(
                    merged.coalesce(
                        sum(snapshot.count for snapshot in to_compact) // 100_000 + 1
                    )
                )
            )
            for snapshot in to_compact:
                snapshot.discard()
        self.parts.append(part)


def prune_by_support(
    items: DataFrame,
    keys: list[str],
    min_support: str,
    get_lost_support: Callable[[Snapshot], DataFrame],
) -> DataFrame:
    """Iteratively remove items below ``min_support``, a SQL expression, and return the remaining ``(*keys, support)``.

    ``get_lost_support`` takes the items removed in an iteration and returns one row of ``keys`` per unit of
    support lost. Only these deltas are materialized, and only the affected items are re-aggregated.
    """
    support_log = AppendOnlyTable(Snapshot(items))
    removed = Snapshot(
        support_log.rows.filter(f"support < {min_support}").select(*keys)
    )
    while removed.count:
        deltas = Snapshot(
            aggregate(get_lost_support(removed), keys, support="-count(*)")
        )
        previous = matching(support_log.rows, deltas, keys).selectExpr(
            "*", "support AS before"
        )
        updated = aggregate(
            union_all([previous, deltas.rows]),
            keys,
            support="sum(support)",
            before="sum(before)",
        )
        removed = removed.advance(
            updated.filter(
                f"before >= {min_support} AND support < {min_support}"
            ).select(*keys)
        )
        support_log.add(deltas)
    removed.discard()
    return aggregate(support_log.rows, keys, support="sum(support)").filter(
        f"support >= {min_support}"
    )
