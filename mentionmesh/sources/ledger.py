"""A log-structured Parquet table with exactly-once batch writes and merge-on-read.

Every write goes to its own directory and becomes visible only once a numbered commit marker
references it. Data files are never modified or deleted, so an interruption exposes no partial
write, and the cost of an update scales with the batch rather than the table. Supports a single
writer and any number of concurrent readers.

Once a table is bucketed, every write is partitioned by a hash bucket of its key, and lookups and
compactions scan only the relevant buckets.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from mentionmesh.files import HadoopPath
from mentionmesh.operators.relational import aggregate, matching, merge_changes
from mentionmesh.scratch import Snapshot, write_measured

# A bucket is compacted after this many batches, which bounds read amplification.
MAX_BATCHES = 100
# Target bucket size. The table is rebucketed once its buckets have grown fourfold.
ROWS_PER_BUCKET = 500_000
MIN_BUCKETS = 8

# Limit each lookup task to merging this many buckets' worth of rows, however many rows match.
_BUCKETS_PER_LOOKUP_TASK = 4
_KEY = re.compile(r"[A-Za-z0-9_-]{1,128}")


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. The failed write was not applied and is safe to retry."""


class _Commit(NamedTuple):
    """A commit log entry. ``buckets`` is the bucket count and ``filled`` lists the buckets written.

    A ``batch`` commit appends to those buckets and a ``merged`` commit overwrites them. ``full``,
    ``layout`` and ``link`` overwrite the table; ``link`` references the external table at ``source``.
    """

    seq: int
    kind: str
    key: str
    folder: str
    buckets: int = 1
    filled: Sequence[int] = (0,)
    rows: int = 0
    source: str | None = None


class LogStructuredTable:
    """A merge-on-read table at ``path``, created if it does not exist.

    Without ``keys`` it is a plain log. With them, keys must be non-null and unique within each write,
    and ``combine`` maps each non-key output column to the SQL aggregate that merges it across
    commits. The aggregates may use ``seq``, the increasing commit sequence number. The table is
    bucketed by the keys in ``bucket_by``, which defaults to all keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        combine: Mapping[str, str] | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, seq BIGINT")
        self._keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._combine = dict(combine or {})
        self.columns = [*keys, *self._combine] if keys else self._schema.names[:-1]
        HadoopPath(spark, f"{path}/_commits").make_folder()
        self._seen: list[_Commit] = []
        self._known_keys: set[str] = set()
        self._current: dict[int, list[_Commit]] = {}

    def is_new(self) -> bool:
        """Return whether the table has no commits. An empty batch counts as a commit."""
        return not self._writes()

    def has(self, key: str) -> bool:
        return bool(self._writes()) and key in self._known_keys

    def version(self) -> int:
        """Return the sequence number of the latest commit that may have changed the data, or 0 if none."""
        return next(
            (
                commit.seq
                for commit in reversed(self._writes())
                if commit.kind not in ("merged", "layout")
            ),
            0,
        )

    def append(
        self, rows: DataFrame, key: str | None = None, *metric_exprs: Column
    ) -> dict[str, Any] | None:
        """Append a batch and return its ``count`` and metrics, or None if ``key`` is already committed."""
        if key is not None and self.has(key):
            return None
        pieces = self._pieces()
        to_compact = sorted(
            (bucket for bucket in pieces if len(pieces[bucket]) > MAX_BATCHES),
            key=pieces.get,
        )
        if to_compact:
            # Compacting a few buckets per batch keeps pace without blocking on a full-table compaction.
            self.compact(to_compact[: 2 * len(pieces) // MAX_BATCHES + 1])
        return self._write(
            self._next_write("batch", key, self._buckets()), rows, *metric_exprs
        )

    def replace(
        self, rows: DataFrame, key: str | None = None, size: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``, unless ``key`` is already committed, and return its contents.

        Earlier idempotency keys are retained. Given an estimated row count as ``size``, the table is
        bucketed immediately; otherwise the bucket count is unchanged.
        """
        if key is None or not self.has(key):
            self._write(
                self._next_write(
                    "full",
                    key,
                    self._buckets() if size is None else _compute_bucket_count(size),
                ),
                rows,
            )
        return self.read()

    def link(self, path: str) -> None:
        """Replace the contents with a zero-copy reference to the Parquet table at ``path``, which must not change."""
        self._commit(
            self._next_write("link")._replace(
                source=HadoopPath(self._spark, path).qualified()
            )
        )

    def compact(self, buckets: Collection[int] | None = None) -> None:
        """Compact the given ``buckets`` (all by default), skipping those with no unmerged batches.

        A keyed table that is not bucketed yet, or has outgrown its bucket count, is fully rebucketed.
        """
        if self._keys and not self.is_new():
            target_buckets = _compute_bucket_count(self._size())
            if self._buckets() == 1 or target_buckets >= 4 * self._buckets():
                self._write(
                    self._next_write("layout", None, target_buckets),
                    self.read(),
                    like=self.uncombined(),
                )
                return
        commit = self._next_write("merged", None, self._buckets())
        if uncompacted := {
            bucket: commits
            for bucket, commits in self._pieces(buckets).items()
            if len(commits) > 1
        }:
            self._write(
                commit, self._merged(uncompacted), like=self._scan_buckets(uncompacted)
            )

    def read(self) -> DataFrame:
        """Return the current contents. Only buckets with unmerged batches may require a shuffle."""
        pieces = self._pieces()
        uncompacted = {
            bucket: commits for bucket, commits in pieces.items() if len(commits) > 1
        }
        compacted_df = self._scan_buckets(pieces.keys() - uncompacted.keys()).select(
            *self.columns
        )
        return (
            compacted_df.unionByName(self._merged(uncompacted))
            if uncompacted
            else compacted_df
        )

    def uncombined(self) -> DataFrame:
        """Return the stored rows without merging or shuffling. The result may contain duplicate keys."""
        return self._scan_buckets(None).select(*self.columns)

    def appended_since(self, version: int) -> DataFrame:
        """Return the unmerged rows (see :meth:`uncombined`) appended after the given :meth:`version`."""
        batches = (
            commit for commit in self._writes()[version:] if commit.kind == "batch"
        )
        return self._scan(
            (commit, bucket) for commit in batches for bucket in commit.filled
        ).select(*self.columns)

    def find(self, condition: Column) -> DataFrame:
        """Merge the stored rows that match ``condition``, which is pushed down to the scan of every bucket."""
        return self._spread_and_combined(self._scan_buckets(None).filter(condition))

    def get(self, value: str) -> DataFrame:
        """Return the rows whose single ``bucket_by`` column equals ``value``, scanning only that bucket."""
        [column] = self._bucket_by
        buckets = self._buckets_of(
            self._spark.range(0, 1, 1, 1).select(lit(value).alias(column))
        )
        return self._spread_and_combined(
            self._scan_buckets(buckets).filter(col(column) == value)
        )

    def matching(self, batch: Snapshot, keys: list[str] | None = None) -> DataFrame:
        """Semi-join with ``batch`` using bucket pruning. ``keys`` defaults to ``bucket_by`` and must include it."""
        keys = keys or self._bucket_by
        matched = matching(self.candidates(batch), batch, keys)
        return (
            self._combined(matched)
            if set(self._keys) <= set(keys)
            else self._spread_and_combined(matched)
        )

    def candidates(self, batch: Snapshot) -> DataFrame:
        """Return the unmerged rows of the buckets that may contain the keys in ``batch``."""
        # Bucket pruning isn't worth the extra job once the batch has hundreds of rows per bucket.
        return self._scan_buckets(
            self._buckets_of(batch.rows)
            if batch.count < 200 * self._buckets()
            else None
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories that new reads no longer need, for a retention policy to expire."""
        active = {
            (commit.seq, bucket)
            for bucket, commits in self._pieces().items()
            for commit in commits
        }
        managed_commits = (commit for commit in self._writes() if not commit.source)
        pieces = (
            (commit, bucket) for commit in managed_commits for bucket in commit.filled
        )
        return self._paths(
            (commit, bucket)
            for commit, bucket in pieces
            if (commit.seq, bucket) not in active
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        # A linked table has no ``seq`` and predates every commit that is read with it.
        return aggregate(rows.fillna(0, ["seq"]), self._keys, **self._combine)

    def _spread_and_combined(self, rows: DataFrame) -> DataFrame:
        # Repartition first: a hot bucket key's rows are co-located, so partial aggregation would
        # buffer them all in one task without finding any duplicate keys.
        num_tasks = self._buckets() // _BUCKETS_PER_LOOKUP_TASK
        is_large = num_tasks > self._spark.sparkContext.defaultParallelism
        return self._combined(
            rows.repartition(num_tasks, *self._keys)
            if is_large
            else rows.repartition(*self._keys)
        )

    def _merged(self, pieces: Mapping[int, list[_Commit]]) -> DataFrame:
        if not self._keys:
            return self._scan_buckets(pieces).select(*self.columns)
        base = self._scan((commits[0], bucket) for bucket, commits in pieces.items())
        deltas = [
            (commit, bucket)
            for bucket, commits in pieces.items()
            for commit in commits[1:]
        ]
        change_count = sum({commit.seq: commit.rows for commit, _ in deltas}.values())
        return merge_changes(
            base, self._scan(deltas), self._keys, self._combined, change_count
        )

    def _size(self) -> int:
        """Estimate the stored row count from commit metadata, falling back to a count for a linked table."""
        active_commits = [
            commit for commits in self._pieces().values() for commit in commits
        ]
        if any(commit.source for commit in active_commits):
            return self.uncombined().count()
        return round(sum(commit.rows / len(commit.filled) for commit in active_commits))

    def _buckets(self) -> int:
        return 1 if self.is_new() else self._seen[-1].buckets

    def _bucket(self, buckets: int) -> Column:
        typed_columns = (
            col(name).cast(self._schema[name].dataType) for name in self._bucket_by
        )
        return pmod(xxhash64(*typed_columns), lit(buckets)).alias("bucket")

    def _buckets_of(self, rows: DataFrame) -> list[int] | None:
        if self._buckets() == 1:
            return None
        return (
            rows.select(self._bucket(self._buckets()))
            .agg(collect_set("bucket"))
            .collect()[0][0]
        )

    def _writes(self) -> list[_Commit]:
        """Return all commits in order. Each commit marker is read once and cached."""
        while (marker := self._marker(len(self._seen) + 1)).is_file():
            commit = _Commit(**json.loads(marker.read_text()))
            self._seen.append(commit)
            self._known_keys.add(commit.key)
            if commit.kind not in ("batch", "merged"):
                self._current = {}
            for bucket in commit.filled:
                self._current[bucket] = (
                    [*self._current.get(bucket, ()), commit]
                    if commit.kind == "batch"
                    else [commit]
                )
        return self._seen

    def _pieces(
        self, buckets: Collection[int] | None = None
    ) -> dict[int, list[_Commit]]:
        """Return the active commits for each bucket, oldest first."""
        self._writes()
        requested_buckets = self._current if buckets is None else buckets
        return {
            bucket: self._current[bucket]
            for bucket in requested_buckets
            if bucket in self._current
        }

    def _marker(self, seq: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/_commits/{seq:010d}")

    def _next_write(
        self, kind: str, key: str | None = None, buckets: int = 1
    ) -> _Commit:
        if key is not None and not _KEY.fullmatch(key):
            raise ValueError(
                f"A write key has up to 128 letters, digits, '-' and '_'; got {key!r}."
            )
        seq = len(self._writes()) + 1
        attempt_id = uuid.uuid4().hex[:16]
        return _Commit(
            seq, kind, key or attempt_id, f"{seq:010d}.{kind}.{attempt_id}", buckets
        )

    def _write(
        self,
        commit: _Commit,
        rows: DataFrame,
        *metric_exprs: Column,
        like: DataFrame | None = None,
    ) -> dict[str, Any]:
        casts = [
            f"CAST({name} AS {self._schema[name].dataType.simpleString()}) AS {name}"
            for name in rows.columns
        ]
        rows_with_seq = rows.selectExpr(*casts, f"{commit.seq}L AS seq")
        folder = f"{self.path}/{commit.folder}"
        if commit.buckets == 1:
            metrics = write_measured(rows_with_seq, folder, *metric_exprs)
        else:
            bucketed = self._dealt(rows_with_seq, commit.buckets, like)
            sorted_rows = bucketed.sortWithinPartitions("bucket", *self._keys)
            written_buckets = collect_set("bucket").alias("filled")
            metrics = write_measured(
                sorted_rows,
                folder,
                *metric_exprs,
                written_buckets,
                partition_by=["bucket"],
            )
            commit = commit._replace(filled=sorted(metrics["filled"] or ()))
        self._commit(commit._replace(rows=metrics["count"]))
        return metrics

    def _dealt(
        self, rows: DataFrame, buckets: int, like: DataFrame | None
    ) -> DataFrame:
        """Repartition ``rows`` by ``bucket``, splitting skewed buckets across several tasks and files.

        Rebalancing can't split one map task's output, and a hot key's stored rows are co-located. So when
        ``like`` provides stored rows with a similar distribution, their per-bucket counts are used to
        salt each bucket into partitions of the target size.
        """
        rows = rows.select("*", self._bucket(buckets))
        if like is None or self._size() <= ROWS_PER_BUCKET:
            return rows.hint("rebalance", "bucket")
        bucket_sizes = dict(like.groupBy(self._bucket(buckets)).count().collect())
        salt_counts = {
            bucket: max(1, round(size / ROWS_PER_BUCKET))
            for bucket, size in bucket_sizes.items()
        }
        salt_counts_sql = ", ".join(
            str(salt_counts.get(bucket, 1)) for bucket in range(buckets)
        )
        salt = pmod(F.hash(*self._keys), expr(f"array({salt_counts_sql})[int(bucket)]"))
        return rows.repartition(sum(salt_counts.values()) or 1, "bucket", salt)

    def _commit(self, commit: _Commit) -> None:
        if commit.key in self._known_keys or not self._marker(commit.seq).claim(
            json.dumps(commit._asdict())
        ):
            raise ConcurrentWriteError(
                f"Another writer changed {self.path}; this write was not applied."
            )

    def _paths(self, pieces: Iterable[tuple[_Commit, int]]) -> list[str]:
        buckets_by_seq = defaultdict(list)
        for commit, bucket in pieces:
            buckets_by_seq[commit.seq].append(bucket)
        paths = []
        for seq, buckets in buckets_by_seq.items():
            commit = self._seen[seq - 1]
            folder = commit.source or f"{self.path}/{commit.folder}"
            paths += (
                [folder]
                if len(buckets) == len(commit.filled)
                else [f"{folder}/bucket={b}" for b in buckets]
            )
        return paths

    def _scan_buckets(self, buckets: Collection[int] | None) -> DataFrame:
        return self._scan(
            (commit, bucket)
            for bucket, commits in self._pieces(buckets).items()
            for commit in commits
        )

    def _scan(self, pieces: Iterable[tuple[_Commit, int]]) -> DataFrame:
        if paths := self._paths(pieces):
            return (
                self._spark.read.schema(self._schema)
                .option("recursiveFileLookup", "true")
                .parquet(*paths)
            )
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._schema
        )
        return self._spark.range(0).selectExpr(*null_exprs).limit(0)


def _compute_bucket_count(rows: int) -> int:
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))
