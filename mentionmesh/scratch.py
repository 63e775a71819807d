"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet and reading it back. Such a table survives the loss of any
executor, and the planner sees its true size: it is broadcast only while it is small, and beyond
that it enters joins through a plain shuffle, which adaptive execution can split on a hot key.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from mentionmesh.files import HadoopPath
from mentionmesh.session import tuned

P = ParamSpec("P")

# Snapshots are short-lived and mostly contain IDs, so optimize for write speed.
_SNAPSHOT_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_ROWS_PER_FILE = 100_000
# Upstream shuffle files are no longer needed once the table is written.
_WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scope: ContextVar[list[Snapshot] | None] = ContextVar("scratch_scope", default=None)
_snapshot_dirs: dict[str, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory for the session.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="mentionmesh-")
    HadoopPath(spark, checkpoint_dir).make_folder(temporary=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/mentionmesh/{purpose}-{uuid.uuid4().hex}"


def _get_snapshot_dir(spark: SparkSession) -> str:
    """Get or create this process's snapshot directory, which is deleted on JVM exit."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _snapshot_dirs:
        snapshot_dir = new_scratch_path(spark, "snapshots")
        HadoopPath(spark, snapshot_dir).make_folder(temporary=True)
        _snapshot_dirs[shared_dir] = snapshot_dir
    return _snapshot_dirs[shared_dir]


def write_measured(
    rows: DataFrame,
    path: str,
    *measures: Column,
    partition_by: list[str] | None = None,
    **options: str,
) -> dict[str, Any]:
    """Write a new Parquet table and return its row ``count`` and the aliased aggregates in ``measures``.

    The metrics are collected in the write stage, so they need no second pass and retries don't inflate them.
    """
    observation = Observation()
    with tuned(rows.sparkSession, _WHILE_WRITING):
        observed_df = rows.observe(observation, expr("count(*) AS count"), *measures)
        observed_df.write.options(**options).parquet(path, partitionBy=partition_by)
    return observation.get


class Snapshot:
    """A DataFrame materialized to Parquet, exposing its ``rows``, row ``count`` and ``measured`` metrics."""

    def __init__(self, rows: DataFrame, at_most: int | None = None, **measures: str):
        """Materialize ``rows`` and evaluate the SQL aggregates in ``measures`` over all rows.

        ``at_most`` is an optional upper bound on the row count, used to avoid writing one file per
        shuffle partition for a small table.
        """
        spark = rows.sparkSession
        if at_most is not None:
            num_files = at_most // _ROWS_PER_FILE + 1
            rows = (
                rows.repartition(num_files)
                if 16 * num_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
                else rows
            )
        self.name = f"snapshot-{uuid.uuid4().hex}"
        self._folder = f"{_get_snapshot_dir(spark)}/{self.name}"
        self.measured = write_measured(
            rows,
            self._folder,
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in measures.items()),
            **_SNAPSHOT_OPTIONS,
        )
        self.count: int = self.measured["count"]
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        if (snapshots := _scope.get()) is not None:
            snapshots.append(self)

    def discard(self) -> None:
        """Delete the snapshot's files. DataFrames that depend on ``rows`` must not be evaluated afterwards."""
        HadoopPath(self.rows.sparkSession, self._folder).remove()

    def advance(
        self, rows: DataFrame, at_most: int | None = None, **measures: str
    ) -> Snapshot:
        """Materialize the next iteration's state, then discard this snapshot."""
        next_snapshot = Snapshot(rows, at_most, **measures)
        self.discard()
        return next_snapshot


def materialize(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Eagerly evaluate ``rows`` and return a DataFrame with truncated lineage."""
    return Snapshot(rows, at_most).rows


@contextmanager
def owned_snapshots() -> Iterator[list[Snapshot]]:
    """Track the snapshots this thread creates inside the block. The caller is responsible for discarding them."""
    snapshots: list[Snapshot] = []
    token = _scope.set(snapshots)
    try:
        yield snapshots
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, discard every snapshot this thread created inside the block."""
    with owned_snapshots() as snapshots:
        try:
            yield
        finally:
            for snapshot in snapshots:
                snapshot.discard()


def frees_scratch(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to discard its snapshots on return, except those its result reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with owned_snapshots() as snapshots:
            result_df = job(*args, **kwargs)
        referenced_names = {file.split("/")[-2] for file in result_df.inputFiles()}
        for snapshot in snapshots:
            if snapshot.name not in referenced_names:
                snapshot.discard()
            elif (outer_scope := _scope.get()) is not None:
                outer_scope.append(snapshot)
        return result_df

    return wrapper
