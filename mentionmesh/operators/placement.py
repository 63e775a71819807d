"""Co-locate neighboring vertices so that each is adjacent to few blocks, regardless of the block count.

A few iterations of label propagation find clusters, and each cluster's label determines its new block.
Transfers between blocks are capped near an even share, so a very large cluster stays spread across
all blocks. Vertex placement never affects results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mentionmesh.operators.parcels import (
    HUB_BLOCK_ID,
    Block,
    process_block_packets,
    partition_by_block,
    empty_packets,
    deserialize_packets,
    run_starts,
    split,
)

LABEL_PROPAGATION_ITERATIONS = 5
# Labels are sampled from a small range. A collision only assigns two clusters to the same block.
LABELS_PER_BLOCK = 256
# Vertices above this multiple of the mean degree don't vote, as their labels would dominate nearby clusters.
HUB_FACTOR = 10
# Cap on the vertices and edges one block sends to another, as a multiple of an even share.
BLOCK_CAPACITY_FACTOR = 1.25

_NO_VOTE = 0


@dataclass(frozen=True)
class BlockPartitioner:
    """Repartitions vertices with the given ``attributes`` across ``count`` blocks."""

    attributes: list[str]
    count: int
    mean_degree: float

    def regroup(self, packets: DataFrame) -> DataFrame:
        """Repartition vertices and edges by cluster, returning packets that :class:`Block` can load."""
        messages = empty_packets(packets.sparkSession)
        for iteration in range(LABEL_PROPAGATION_ITERATIONS + 1):
            messages = process_block_packets(
                packets, messages, partial(self._vote, number=iteration)
            )
        return process_block_packets(packets, messages, self._move)

    def _vote(
        self, packets: pa.Table, messages: pa.Table, number: int
    ) -> Iterator[tuple]:
        """Run iteration ``number``, sending neighbors each vertex's label or, in the last iteration, its new block."""
        block = Block(packets, self.attributes)
        num_labels = self.count * LABELS_PER_BLOCK
        degrees = block.members["degree"]
        if number:
            local_labels, neighbor_labels = _read_messages(block, messages)
            indices = np.concatenate(
                [
                    np.arange(local_labels.size),
                    *(block.tiles[dst_block].near for dst_block in neighbor_labels),
                ]
            )
            values = _most_frequent_labels(
                indices,
                np.concatenate([local_labels, *neighbor_labels.values()]),
                num_labels,
            )
        else:
            values = np.random.default_rng(block.number).integers(
                _NO_VOTE + 1, num_labels, degrees.size
            )
        if number < LABEL_PROPAGATION_ITERATIONS:
            outgoing = np.where(
                degrees > HUB_FACTOR * self.mean_degree, _NO_VOTE, values
            )
        else:
            outgoing = values = self._targets(block, values)
        yield block.number, block.number, "own", [values]
        for dst_block, tile in block.tiles.items():
            if dst_block != HUB_BLOCK_ID:
                yield dst_block, block.number, "values", [
                    outgoing[tile.near[run_starts(tile.near)]]
                ]

    def _targets(self, block: Block, labels: np.ndarray) -> np.ndarray:
        """Return each vertex's target block. Low-load clusters move first, and vertices over the quota stay."""
        loads = block.members["degree"] + 1
        targets = np.full(labels.size, block.number)
        quota = BLOCK_CAPACITY_FACTOR * loads.sum() / self.count
        cluster_loads = np.bincount(labels, loads)[labels]
        for target, (_, indices) in split(
            [cluster_loads, np.arange(labels.size)], labels % self.count
        ):
            targets[indices[np.cumsum(loads[indices]) <= quota]] = target
        return targets

    def _move(self, packets: pa.Table, messages: pa.Table) -> Iterator[tuple]:
        block = Block(packets, self.attributes)
        targets, neighbor_targets = _read_messages(block, messages)
        yield from partition_by_block(list(block.members.values()), targets, "members")
        if block.tiles:
            edges = [
                (
                    tile.near,
                    tile.dst,
                    tile.weights,
                    (
                        np.full(tile.dst.size, HUB_BLOCK_ID)
                        if dst_block == HUB_BLOCK_ID
                        else neighbor_targets[dst_block]
                    ),
                )
                for dst_block, tile in block.tiles.items()
            ]
            src_indices, *edge_columns = map(np.concatenate, zip(*edges))
            yield from partition_by_block(
                [block.members["id"][src_indices], *edge_columns],
                targets[src_indices],
                "arcs",
            )


def _read_messages(
    block: Block, messages: pa.Table
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the block's own vertex values and, for each tile, the value at each edge's destination."""
    payloads = deserialize_packets(messages)
    (local_values,) = payloads["own"][block.number]
    return local_values, {
        dst_block: values[block.tiles[dst_block].far]
        for dst_block, (values,) in payloads["values"].items()
    }


def _most_frequent_labels(
    indices: np.ndarray, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    """Return the most frequent label per vertex index, or the smallest if tied. Labels must be below ``num_labels``."""
    pairs, votes = np.unique(
        (indices * num_labels + labels)[labels != _NO_VOTE], return_counts=True
    )
    return (
        np.minimum.reduceat(
            pairs % num_labels - votes * num_labels, run_starts(pairs // num_labels)
        )
        % num_labels
    )
