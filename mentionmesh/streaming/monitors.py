"""Monitoring views over the live packet stream.

Each batch is reduced to mergeable partial aggregates. A view therefore doesn't depend on packet
order or batch boundaries, and late packets are counted in the correct time window.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    date_trunc,
    desc,
    expr,
    lit,
    when,
    window,
)

from mentionmesh.functions.fields import FieldIndex, field, to_time
from mentionmesh.operators.comentions import (
    explode_mentions,
    explode_pairs,
    compute_pair_weights,
    filter_valid_records,
    with_mentions,
)
from mentionmesh.operators.relational import aggregate, union_all
from mentionmesh.scratch import materialize
from mentionmesh.streaming.consumer import MicroBatchConsumer
from mentionmesh.streaming.packets import decode_packets


def sliding_window_edges(
    packets: DataFrame, watermark_delay: str, window_seconds: int = 10
) -> DataFrame:
    """Return the windows of :class:`RecentEdges` as a streaming DataFrame for any sink, such as a dashboard.

    Spark keeps state only for open windows, so a packet that is more than ``watermark_delay`` out of
    order is dropped. :class:`RecentEdges` never drops late packets.
    """
    records = filter_valid_records(
        decode_packets(packets).withWatermark("arrived_at", watermark_delay)
    )
    return _aggregate_sliding_windows(
        explode_pairs(records, ["arrived_at"]).withColumn("weight", lit(1)),
        "arrived_at",
        window_seconds,
    )


class RecentEdges(MicroBatchConsumer):
    """Maintains edge weights over arrival-time windows with a one-second slide."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seconds = self.table(
            "edges_by_second",
            "arrival_second TIMESTAMP, src STRING, dst STRING, weight BIGINT",
            ["arrival_second", "src", "dst"],
            weight="sum(weight)",
        )

    def update(self, batch: DataFrame, key: str) -> None:
        records = filter_valid_records(
            decode_packets(batch), arrival_second=_arrival_second()
        )
        self._seconds.append(compute_pair_weights(records, ["arrival_second"]), key)

    def read(
        self, window_seconds: int = 10, since: datetime | None = None
    ) -> DataFrame:
        """Return ``(window_start, window_end, src, dst, weight)``.

        Weights are stored once per second and support any window length. With ``since``, only windows
        that start at or after that time are built, and older data isn't read.
        """
        if since is None:
            return _aggregate_sliding_windows(
                self._seconds.read(), "arrival_second", window_seconds
            )
        recent_edges = self._seconds.find(col("arrival_second") >= since)
        return _aggregate_sliding_windows(
            recent_edges, "arrival_second", window_seconds
        ).filter(col("window_start") >= since)


class ArrivalCounts(MicroBatchConsumer):
    """Counts packets, rejected records, mentions, pairs, and distinct names and edges per second of arrival time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # A second can span batches, so exact distinct counts require storing the names, not just their counts.
        self._seen = self.table(
            "seen_by_second",
            "arrival_second TIMESTAMP, kind STRING, src STRING, dst STRING, times BIGINT",
            ["arrival_second", "kind", "src", "dst"],
            times="sum(times)",
        )

    def update(self, batch: DataFrame, key: str) -> None:
        kind = expr(
            "IF(value IS NOT NULL AND mentions IS NULL, 'rejected', 'accepted') AS kind"
        )
        arrival_second = _arrival_second().alias("arrival_second")
        packets = materialize(
            with_mentions(decode_packets(batch)).select(
                arrival_second, kind, "mentions"
            )
        )
        events = union_all(
            [
                packets.drop("mentions"),
                explode_mentions(packets, ["arrival_second"]).selectExpr(
                    "arrival_second", "'name' AS kind", "name AS src"
                ),
                explode_pairs(packets, ["arrival_second"]).selectExpr(
                    "*", "'pair' AS kind"
                ),
            ]
        )
        self._seen.append(
            aggregate(events.fillna(""), events.columns, times="count(*)"), key
        )

    def read(self) -> DataFrame:
        return aggregate(
            self._seen.read(),
            ["arrival_second"],
            packets="sum(IF(kind IN ('accepted', 'rejected'), times, 0))",
            rejected="sum(IF(kind = 'rejected', times, 0))",
            mentions="sum(IF(kind = 'name', times, 0))",
            vertices="count_if(kind = 'name')",
            pairs="sum(IF(kind = 'pair', times, 0))",
            edges="count_if(kind = 'pair')",
        )


class HourlyMentions(MicroBatchConsumer):
    """Counts each person's mentions, records, and records over an hour late, per UTC hour of event time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = self.table(
            "mentions_by_hour",
            "hour_start TIMESTAMP, name STRING, mentions BIGINT, records BIGINT, late_records BIGINT",
            ["hour_start", "name"],
            mentions="sum(mentions)",
            records="sum(records)",
            late_records="sum(late_records)",
        )

    def update(self, batch: DataFrame, key: str) -> None:
        records = filter_valid_records(
            decode_packets(batch), written_at=to_time(field("value", FieldIndex.TIME))
        ).selectExpr(
            "timestamp_seconds(unix_seconds(written_at) - pmod(unix_seconds(written_at), 3600)) AS hour_start",
            "unix_micros(arrived_at) - unix_micros(written_at) > 3600000000 AS is_late",
            "sort_array(mentions.name) AS names",
        )
        # Flag each name's first occurrence in the sorted array, so that a record counts once per name.
        mentions = records.selectExpr(
            "*", "posexplode(names) AS (at, name)"
        ).selectExpr(
            "hour_start",
            "name",
            "is_late",
            "NOT name <=> get(names, at - 1) AS is_first",
        )
        counts = aggregate(
            mentions,
            ["hour_start", "name"],
            mentions="count(*)",
            records="count_if(is_first)",
            late_records="count_if(is_first AND is_late)",
        )
        self._hours.append(counts, key)

    def read(self) -> DataFrame:
        return self._hours.read()


class FrequentPersons(MicroBatchConsumer):
    """Tracks the most mentioned people (heavy hitters) using a summary of at most ``1 / error`` counters.

    Each batch is counted in parallel and merged into a Misra-Gries summary (Agarwal et al., PODS
    2012). Counts never overestimate, and underestimate by at most the fraction ``error`` of all mentions.
    """

    def __init__(self, spark: SparkSession, folder: str, error: float = 0.0005):
        super().__init__(spark, folder)
        self._counters = math.ceil(1 / error)
        # The row with a null name holds the total mention count.
        self.summary = self.table("summary", "name STRING, mentions BIGINT")

    def update(self, batch: DataFrame, key: str) -> None:
        mentions = explode_mentions(filter_valid_records(decode_packets(batch)))
        increments = mentions.selectExpr(
            "explode(array(name, NULL)) AS name", "1L AS mentions"
        )
        merged_counts = aggregate(
            increments.union(self.summary.read()), ["name"], mentions="sum(mentions)"
        )
        # Keep the total, the top k counters, and the next-ranked name, whose count is subtracted from the counters.
        row_limit = self._counters + 2
        top_counts = merged_counts.orderBy(
            desc("mentions"), asc_nulls_first("name")
        ).limit(row_limit)
        global_window = Window.partitionBy()
        decrement = when(
            count("*").over(global_window) == row_limit,
            F.min("mentions").over(global_window),
        ).otherwise(0)
        reduced_counts = top_counts.withColumn(
            "mentions",
            col("mentions") - when(col("name").isNull(), 0).otherwise(decrement),
        )
        self.summary.replace(reduced_counts.filter("mentions > 0"), key)

    def read(self, share: float = 0.002) -> DataFrame:
        """Return ``(name, mentions, all_mentions)`` for the most frequent names.

        Includes every name with at least ``share`` of all mentions, and none below ``share - error``.
        """
        summary = self.summary.read().selectExpr(
            "*",
            "max(IF(name IS NULL, mentions, 0)) OVER () AS all_mentions",
            f"sum(IF(name IS NULL, mentions, -mentions)) OVER () / {self._counters + 1} AS most_missed",
        )
        heavy_hitters = summary.filter(
            f"name IS NOT NULL AND (mentions + most_missed) / all_mentions >= {share}D"
        )
        return heavy_hitters.drop("most_missed")


def _aggregate_sliding_windows(
    edges: DataFrame, time_column: str, window_seconds: int
) -> DataFrame:
    weights = aggregate(
        edges,
        [window(time_column, f"{window_seconds} seconds", "1 second"), "src", "dst"],
        weight="sum(weight)",
    )
    return weights.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "src",
        "dst",
        "weight",
    )


def _arrival_second() -> Column:
    return date_trunc("second", "arrived_at")
