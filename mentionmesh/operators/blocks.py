"""Iterative message passing as block matrix products, where each vertex receives one value per neighbor.

Vertices are hash-partitioned into blocks, and the arcs between two blocks are packed once into a tile.
Arcs are symmetric, so both blocks know their boundary vertices and the order of those vertices. Each
iteration therefore shuffles plain numeric arrays: no ids, and one value per vertex and adjacent block.
Hash partitioning alone would spread a vertex's neighbors over more blocks as the graph grows, so large
graphs are first repartitioned to co-locate neighbors.

Hubs are not assigned to a block. Their arcs are stored with the other endpoint. Messages to hubs are
partitioned by value, partially reduced in the next iteration, and merged in the one after, when first needed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, when, xxhash64

from mentionmesh.operators.messaging import hub_size, iterate
from mentionmesh.operators.parcels import (
    HUB_BLOCK_ID,
    PACKET_SCHEMA,
    Block,
    VertexColumns,
    process_block_packets,
    empty_packets,
    deserialize_packets,
    pack_rows,
    run_starts,
    serialize_packets,
)
from mentionmesh.operators.placement import BlockPartitioner
from mentionmesh.operators.relational import aggregate, union_all
from mentionmesh.scratch import Snapshot, materialize

# Approximate number of arcs a task holds in memory at a time, regardless of graph size.
ARCS_PER_BLOCK = 1_000_000
# Each iteration adds only one step to the plan, so many iterations can reuse one shuffle of the tiles.
PASSES_PER_SNAPSHOT = 11


class Messages(NamedTuple):
    """Messages as parallel arrays of target vertex indices (``places``), ``values`` and ``weights``."""

    places: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    def take(self, selection: np.ndarray) -> Messages:
        return Messages(*(column[selection] for column in self))


class VertexProgram(ABC):
    """Defines how to compute vertex values of SQL type ``value_type``, given one numeric array per attribute."""

    value_type: str

    @abstractmethod
    def pool(self, messages: Messages) -> Messages:
        """Combine messages into a smaller set that stays equivalent when any other messages are added."""

    def settle(self, messages: Messages) -> Messages:
        """Reduce to one message per vertex, which stays equivalent as long as added messages have other values."""
        return self.pool(messages)

    @abstractmethod
    def update(
        self, members: VertexColumns, messages: Messages, number: int
    ) -> np.ndarray:
        """Return the values after iteration ``number``. Iteration 0 has no messages and sets the initial values."""


def iterate_in_blocks(
    arcs: DataFrame, vertices: DataFrame, program: VertexProgram, times: int
) -> DataFrame:
    """Run ``program`` for ``times`` iterations and return the materialized ``(id, value)``.

    ``arcs`` must be symmetric ``(src, dst, weight)`` rows. ``vertices`` must be materialized and have
    ``id``, ``degree`` and any additional numeric columns, all non-null.
    """
    spark = arcs.sparkSession
    attributes = vertices.columns
    arc_count, mean_degree = vertices.selectExpr(
        "coalesce(sum(degree), 0)", "avg(nullif(degree, 0))"
    ).first()
    num_blocks = max(
        spark.sparkContext.defaultParallelism, -(-arc_count // ARCS_PER_BLOCK)
    )
    hubs = _to_numpy_columns(
        vertices.filter(col("degree") > hub_size(arc_count, num_blocks))
        .toArrow()
        .sort_by("id")
    )

    def is_hub(id_col: str) -> Column:
        return col(id_col).isin(hubs["id"].tolist())

    def assign_block(id_col: str) -> Column:
        return (
            when(is_hub(id_col), HUB_BLOCK_ID)
            .otherwise(pmod(xxhash64(col(id_col).cast("bigint")), num_blocks))
            .cast("int")
        )

    hub_arcs = aggregate(
        arcs.filter(is_hub("src") & is_hub("dst")), ["src", "dst"], weight="sum(weight)"
    )
    *endpoints, weights = _to_numpy_columns(hub_arcs.toArrow()).values()
    worker = _BlockWorker(
        program,
        times,
        num_blocks,
        hubs,
        (*(np.searchsorted(hubs["id"], ids) for ids in endpoints), weights),
    )

    members = (
        vertices.dropna(subset="id")
        .filter(~is_hub("id"))
        .withColumn("block", assign_block("id"))
    )
    hub_index = (
        array_position(lit(hubs["id"].tolist()).cast("array<bigint>"), col("dst")) - 1
    )
    encoded_dst = when(is_hub("dst"), hub_index).otherwise(col("dst"))
    block_arcs = arcs.select("src", "dst", "weight").filter(~is_hub("src"))
    block_arcs = block_arcs.withColumns(
        {"other": assign_block("dst"), "dst": encoded_dst}
    ).withColumn("block", assign_block("src"))
    packets = union_all([pack_rows(members, "members"), pack_rows(block_arcs, "arcs")])
    if arc_count > ARCS_PER_BLOCK:
        packets = BlockPartitioner(attributes, num_blocks, mean_degree).regroup(packets)
    # Empty blocks must still reduce their partition of the messages to hubs.
    placeholders = spark.range(0, num_blocks, 1, 1).selectExpr(
        "int(id) AS block", "0 AS other", "'' AS kind", "X'' AS arrays"
    )
    by_block = union_all([packets, placeholders]).groupBy("block")
    tiles = Snapshot(
        by_block.applyInArrow(lambda own: _build_tiles(own, attributes), PACKET_SCHEMA)
    )

    def step(inbox: DataFrame, number: int) -> DataFrame:
        return process_block_packets(
            tiles.rows, inbox, partial(worker.run, number=number - 1)
        )

    final_packets = iterate(empty_packets(spark), step, times + 1, PASSES_PER_SNAPSHOT)
    cogrouped = (
        tiles.rows.filter("kind = 'members'")
        .groupBy("block")
        .cogroup(final_packets.groupBy("block"))
    )
    schema = f"id BIGINT, value {program.value_type}"
    result = materialize(
        cogrouped.applyInArrow(lambda own, inbox: worker.finish(own, inbox), schema)
    )
    tiles.discard()
    return result


@dataclass(frozen=True)
class _BlockWorker:
    """Processes one of ``count`` blocks. There are fewer ``hubs`` than blocks; ``among`` is the hub-to-hub tile."""

    rule: VertexProgram
    times: int
    count: int
    hubs: VertexColumns
    among: tuple[np.ndarray, ...]

    def run(self, own: pa.Table, inbox: pa.Table, number: int) -> Iterator[tuple]:
        """Yield the packets that a block sends in iteration ``number``."""
        block = own["block"][0].as_py()
        packets = deserialize_packets(own, inbox)
        members = dict(zip(self.hubs, packets["members"][block]))
        tiles = packets["tile"]
        messages = []
        if number:
            received = {other: values for other, (values,) in packets["values"].items()}
            received[HUB_BLOCK_ID] = self._updated(
                self.hubs, packets["settled"].values(), number - 1
            )
            messages = [
                (local, received[other][remote], weights)
                for other, (local, remote, weights) in tiles.items()
            ]
            local, remote, weights = self.among
            hub_messages = self._share(
                Messages(local, received[HUB_BLOCK_ID][remote], weights), block
            )
            reduced = self.rule.settle(
                _concat_messages([hub_messages, *packets["votes"].values()])
            )
            if reduced.places.size:
                yield from (
                    (other, block, "settled", reduced) for other in range(self.count)
                )
        values = self._updated(members, messages, number)
        if number == self.times:
            yield block, block, "values", [values]
            return
        for other, (local, remote, weights) in tiles.items():
            if other == HUB_BLOCK_ID:
                combined = self.rule.pool(Messages(remote, values[local], weights))
                shards = (
                    (target, self._share(combined, target))
                    for target in range(self.count)
                )
                yield from (
                    (target, block, "votes", shard)
                    for target, shard in shards
                    if shard.places.size
                )
            else:
                yield other, block, "values", [values[local[run_starts(local)]]]

    def finish(self, own: pa.Table, inbox: pa.Table) -> pa.Table:
        """Return a block's vertex ids and final values. Block 0 also emits the hubs."""
        block = own["block"][0].as_py()
        packets = deserialize_packets(own, inbox)
        ids, (values,) = (
            dict(zip(self.hubs, packets["members"][block]))["id"],
            packets["values"][block],
        )
        if block == 0:
            ids = np.concatenate((ids, self.hubs["id"]))
            values = np.concatenate(
                (
                    values,
                    self._updated(self.hubs, packets["settled"].values(), self.times),
                )
            )
        return pa.table({"id": ids, "value": values})

    def _updated(
        self, members: VertexColumns, messages: Iterable, number: int
    ) -> np.ndarray:
        return self.rule.update(
            members, self.rule.settle(_concat_messages(messages)), number
        )

    def _share(self, messages: Messages, block: int) -> Messages:
        return messages.take(messages.values.astype(np.int64) % self.count == block)


def _build_tiles(packets: pa.Table, attributes: list[str]) -> pa.Table:
    """Serialize a block's vertices and one tile of arcs per adjacent block.

    Each arc is stored as a local vertex index and an index into the values that the adjacent block sends.
    """
    block = Block(packets, attributes)
    tiles = [
        (block.number, other, "tile", (tile.near, tile.far, tile.weights))
        for other, tile in block.tiles.items()
    ]
    return serialize_packets(
        [(block.number, block.number, "members", block.members.values()), *tiles]
    )


def _to_numpy_columns(table: pa.Table) -> VertexColumns:
    return {name: table[name].to_numpy() for name in table.column_names}


def _concat_messages(messages: Iterable) -> Messages:
    return Messages(*map(np.concatenate, zip([np.empty(0, np.int64)] * 3, *messages)))
