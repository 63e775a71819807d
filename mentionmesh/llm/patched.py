"""A large merge-on-read table that supports small upserts and deletes without a full rewrite."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from mentionmesh.operators.relational import BROADCAST_ROWS
from mentionmesh.scratch import Snapshot

# The patch is broadcast on read, and compacted into the base table once it exceeds this many rows.
MAX_PATCH_ROWS = BROADCAST_ROWS


@dataclass(frozen=True)
class PatchedTable:
    """A ``base`` table with unique, non-null ``keys``, plus one ``patch`` of all changes since it was materialized."""

    base: DataFrame
    keys: list[str]
    patch: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The current rows, with the patch applied. Reading them never shuffles the base table."""
        if self.patch is None:
            return self.base
        unchanged_rows = self.base.join(
            broadcast(self.patch.select(self.keys)), self.keys, "left_anti"
        )
        return unchanged_rows.unionByName(
            self.patch.filter("is_present").drop("is_present")
        )

    def changed(self, changed_keys: DataFrame, new_rows: DataFrame) -> PatchedTable:
        """Return a table with the distinct ``changed_keys`` upserted from ``new_rows``, or deleted if absent there."""
        patch = changed_keys.select(self.keys).join(
            new_rows.withColumn("is_present", lit(True)), self.keys, "left"
        )
        if self.patch is not None:
            patch = self.patch.join(changed_keys, self.keys, "left_anti").unionByName(
                patch
            )
        patch_snapshot = Snapshot(patch)
        if patch_snapshot.count <= MAX_PATCH_ROWS:
            return replace(self, patch=patch_snapshot.rows)
        unchanged_rows = self.base.join(patch_snapshot.rows, self.keys, "left_anti")
        merged_rows = unchanged_rows.unionByName(
            patch_snapshot.rows.filter("is_present").drop("is_present")
        )
        return PatchedTable(patch_snapshot.advance(merged_rows).rows, self.keys)
