"""Shared infrastructure for stream consumers: checkpointing, exactly-once tables, and the micro-batch loop.

Consumers must not drop late rows, so they cannot use watermarks, and Spark's state store would grow
unbounded on the executors. State is kept in log-structured tables instead. A batch that is replayed
after a restart has the same idempotency key, so any writes it already committed are skipped.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mentionmesh.files import HadoopPath
from mentionmesh.scratch import scratch_scope
from mentionmesh.session import tuned
from mentionmesh.sources.ledger import LogStructuredTable


class MicroBatchConsumer(ABC):
    """Applies a stream's micro-batches to tables. Reusing the same ``folder`` resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def update(self, batch: DataFrame, key: str) -> None:
        """Apply one batch, passing the idempotency ``key`` to every write.

        A table must be written only after all writes that read from it.
        """

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 second"``); if omitted, process the available input and stop."""
        return (
            build_checkpointed_writer(stream, f"{self.folder}/checkpoint", interval)
            .foreachBatch(self._run_batch)
            .start()
        )

    def follow(self, stream: DataFrame, interval: str | None = None) -> Self:
        """Call :meth:`start` and block until the query finishes or is stopped."""
        with tuned(self.spark):
            self.start(stream, interval).awaitTermination()
        return self

    def table(
        self, name: str, schema: str, keys: Sequence[str] = (), /, **combine: str
    ) -> LogStructuredTable:
        """Open a state table in this consumer's folder."""
        return LogStructuredTable(
            self.spark, f"{self.folder}/{name}", schema, keys, combine
        )

    @cached_property
    def _stream_id(self) -> str:
        # Batch ids restart with a new checkpoint, so its query id is needed to keep idempotency keys unique.
        return json.loads(
            HadoopPath(self.spark, f"{self.folder}/checkpoint/metadata").read_text()
        )["id"]

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.update(batch, f"{self._stream_id}-{batch_id}")


def build_checkpointed_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that triggers every ``interval``, or runs once over the available input."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
