"""Quarantine tables for invalid input, so a malformed record neither fails a load nor is silently dropped."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mentionmesh.operators.comentions import with_mentions
from mentionmesh.scratch import Snapshot
from mentionmesh.sources.ledger import LogStructuredTable

log = logging.getLogger(__name__)


class MalformedRecordError(ValueError):
    """Raised in strict mode when a record can't be decoded."""


@dataclass(frozen=True)
class ValidatedBatch:
    """The materialized ``mentions`` arrays of a batch's valid ``records``, plus batch-level counts."""

    records: DataFrame
    record_count: int
    rejected_count: int
    mention_count: int


class Quarantine:
    """Quarantine tables ``records`` and ``archives`` under ``root``. With ``strict``, a bad record raises instead."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self.strict = strict
        self.records = LogStructuredTable(
            spark,
            f"{root}/rejected_records",
            "origin STRING, value STRING, reason STRING",
        )
        self.archives = LogStructuredTable(
            spark, f"{root}/damaged_archives", "path STRING, damage STRING"
        )

    def reject_records(
        self, rejected: DataFrame, count: int, key: str | None = None
    ) -> None:
        """Quarantine ``count`` rows of ``(origin, value, reason)``, or raise in strict mode."""
        if not count:
            return
        if self.strict:
            origin, reason = rejected.select("origin", "reason").first()
            raise MalformedRecordError(
                f"{count} malformed records, such as {origin} ({reason})"
            )
        _append_idempotently(
            self.records, rejected.select("origin", "value", "reason"), key
        )
        log.warning("%d malformed records set aside in %s", count, self.records.path)

    def report_archives(
        self, corrupt_archives: DataFrame, count: int, key: str | None = None
    ) -> None:
        """Record ``count`` corrupt archives as ``(path, damage)`` rows."""
        if count:
            _append_idempotently(self.archives, corrupt_archives, key)
            log.warning(
                "%d archives aren't intact; their paths are in %s",
                count,
                self.archives.path,
            )

    def screen(self, records: DataFrame, key: str | None = None) -> ValidatedBatch:
        """Decode the person mentions of ``(origin, value)`` rows and quarantine the malformed ones.

        Rows from archives also have ``damage``; where it is set, ``origin`` is the archive's path.
        Only the mentions of valid records are kept, so downstream steps read a fraction of the input.
        """
        if "damage" not in records.columns:
            records = records.withColumn("damage", lit(None).cast("string"))
        batch = Snapshot(
            with_mentions(records).selectExpr(
                "mentions",
                "IF(mentions IS NULL, struct(origin, value, damage), NULL) AS unusable",
            ),
            rejected="count(unusable.value)",
            damaged="count(unusable.damage)",
            mentions="coalesce(sum(array_size(mentions)), 0)",
        )
        rejected_count = batch.measured["rejected"]
        corrupt_count = batch.measured["damaged"]
        invalid_df = batch.rows.selectExpr("unusable.*", "'persons' AS reason")
        self.reject_records(invalid_df.filter("value IS NOT NULL"), rejected_count, key)
        self.report_archives(
            invalid_df.filter("damage IS NOT NULL").selectExpr(
                "origin AS path", "damage"
            ),
            corrupt_count,
            key,
        )
        valid_df = batch.rows.select("mentions").filter("mentions IS NOT NULL")
        return ValidatedBatch(
            valid_df,
            batch.count - corrupt_count,
            rejected_count,
            batch.measured["mentions"],
        )


def _append_idempotently(
    table: LogStructuredTable, rows: DataFrame, key: str | None
) -> None:
    """Append ``rows``, deduplicating reruns by idempotency ``key`` if given and otherwise against stored rows."""
    table.append(rows if key or table.is_new() else rows.subtract(table.read()), key)
