"""Bin-pack document pieces into training sequences using linear grouping.

Only the length histogram, which has at most ``capacity`` rows, is collected to the driver. The resulting
plan maps the n-th piece of each length to a position, so Spark ranks the pieces and joins them to the plan.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, when

from mentionmesh.llm.packing_plan import Placement, plan_packing
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    max_groups: int = 1024,
    small_fraction: float = 1 / 32,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and ``offset`` to rows with a ``length``.

    Pieces longer than ``small_fraction`` of the capacity are rounded to at most ``max_groups`` sizes; see
    :func:`plan_packing`. Pieces of equal length are interchangeable, and duplicate rows each get their own
    position. A row whose length is null, below 1 or above ``capacity`` cannot be packed and gets nulls.
    """
    input_pieces = pieces.drop("sequence_id", "offset")
    size = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
    )
    # Pieces of equal length have consecutive ids within a materialized partition, which avoids a global sort.
    indexed_pieces = materialize(
        input_pieces.select(struct("*").alias("piece"), size.alias("size"))
        .sortWithinPartitions("size")
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    partition_stats = aggregate(
        indexed_pieces, ["size", "part"], first_place="min(place)", pieces="count(*)"
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("size").orderBy("part")
    ) - col("pieces")
    partition_stats = materialize(
        partition_stats.withColumn("shift", preceding_count - col("first_place"))
    )
    histogram = dict(
        aggregate(
            partition_stats.filter("size > 0"), ["size"], pieces="sum(pieces)"
        ).collect()
    )

    placements = plan_packing(
        histogram, capacity, max_groups, int(small_fraction * capacity)
    )
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in placements], schema)
    )
    ranked_pieces = indexed_pieces.join(partition_stats, ["size", "part"]).selectExpr(
        "piece", "size", "place + shift AS rank"
    )
    # Safe to broadcast: the plan's size depends on the capacity and the number of groups, not on the number of pieces.
    placed_pieces = ranked_pieces.join(
        broadcast(plan),
        expr("size = length AND rank >= first_rank AND rank < end_rank"),
        "left",
    )
    return placed_pieces.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * size AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, length, doc_ids, offsets, ids)`` rows that record their boundaries."""
    sequence_parts = aggregate(
        packed_pieces.filter("sequence_id IS NOT NULL"),
        ["sequence_id"],
        length="sum(length)",
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
    )
    return sequence_parts.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        concat_ids_expr,
    )
