"""Streaming ingestion of ``(packet_id, arrived_at, value)`` rows, where each binary ``value`` is one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, is_valid_utf8, lit, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from mentionmesh.operators.relational import repartition_if_needed
from mentionmesh.streaming.consumer import build_checkpointed_writer

LANDED_SCHEMA = "packet_id BIGINT, arrived_at TIMESTAMP, value STRING, repaired BOOLEAN"


def decode_packets(packets: DataFrame) -> DataFrame:
    """Decode ``value`` as UTF-8, preserving line breaks; set ``repaired`` if invalid bytes were replaced with U+FFFD."""
    if not packets.isStreaming:
        packets = repartition_if_needed(packets, "packet_id")
    text = col("value").cast("string")
    repaired = coalesce(~is_valid_utf8(text), lit(False))
    return packets.withColumns({"value": make_valid_utf8(text), "repaired": repaired})


def land_records(
    packets: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Decode packets and append them to the Parquet table at ``table_path`` with exactly-once semantics."""
    return (
        build_checkpointed_writer(
            decode_packets(packets), checkpoint_path, trigger_interval
        )
        .format("parquet")
        .start(table_path)
    )
