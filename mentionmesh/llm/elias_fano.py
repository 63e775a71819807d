"""An n-gram trie of Elias-Fano sequences (Pibiri and Venturini, SIGIR 2017), queried in place from a file.

Each level stores the children of the previous level's nodes, in order. A child's word id is offset by
the value at which the previous context's children ended. This makes the whole level one monotonic
sequence, like the child pointers, and both take about ``2 + log2(mean gap)`` bits per entry.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from mentionmesh.llm.arrays import sizes_to_offsets, run_offsets, sliding_uint64_view

ABSENT = 255


class EliasFano:
    """A non-decreasing sequence of non-negative integers, stored as packed low bits and unary-coded high bits."""

    def __init__(self, sections: Iterator[np.ndarray]):
        """Read the sequence from the next three ``sections`` without copying them."""
        self._low_bits = int(next(sections)[0])
        self._lows = sliding_uint64_view(next(sections))
        self._highs = next(sections)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode a non-empty sequence as three sections: low bit width, low bits and high bits."""
        low_bits = min(max(int(values[-1] // len(values)).bit_length() - 1, 0), 56)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        lows = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little"),
            bitorder="little",
        )
        highs = np.zeros(len(values) + (int(values[-1]) >> low_bits) + 1, bool)
        highs[(values >> low_bits) + np.arange(len(values))] = True
        return [
            np.array([low_bits], np.uint8),
            np.pad(lows, (0, 8)),
            np.packbits(highs),
        ]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones[places] - places) << self._low_bits | self._low(places)

    def __len__(self) -> int:
        return len(self._ones)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        buckets = targets >> self._low_bits
        last = len(self._bucket_starts) - 1
        low = self._bucket_starts[np.minimum(buckets, last)]
        high = self._bucket_starts[np.minimum(buckets + 1, last)]
        target_lows = targets & ((1 << self._low_bits) - 1)
        active = np.flatnonzero(low < high)
        while len(active):
            left, right = low[active], high[active]
            middle = (left + right) >> 1
            is_below = self._low(middle) < target_lows[active]
            low[active] = left = np.where(is_below, middle + 1, left)
            high[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return low

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._low_bits
        return self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7) & (
            (1 << self._low_bits) - 1
        )

    # The two select indexes are not serialized; they are built lazily from the high bits.
    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._highs).view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(np.unpackbits(~self._highs).view(bool))
        return np.concatenate(([0], zero_positions - np.arange(len(zero_positions))))


class NgramTrie:
    """A trie of fixed-length n-grams. Each node can store one-byte codes."""

    def __init__(self, buffer):
        """Open an encoded trie from any buffer, such as a memory-mapped file."""
        data = np.frombuffer(buffer, np.uint8)
        num_sections = int(data[:8].view("<i8")[0])
        section_sizes = data[8 : 8 + 8 * num_sections].view("<i8")
        sections = iter(
            np.split(
                data[8 + 8 * num_sections :], sizes_to_offsets(section_sizes)[1:-1]
            )
        )
        self._levels = [
            (
                EliasFano(sections),
                EliasFano(sections),
                [next(sections) for _ in range(num_columns)],
            )
            for num_columns in next(sections)
        ]

    @staticmethod
    def encode(
        ngrams: Sequence[np.ndarray], codes: Sequence[Sequence[np.ndarray]]
    ) -> bytes:
        """Serialize distinct, sorted ``ngrams``, given as columns. ``codes`` holds each level's per-node columns."""
        sections = [np.array([len(columns) for columns in codes], np.uint8)]
        parent_offsets = np.array([0, len(ngrams[0])])
        for depth, columns in enumerate(codes):
            node_offsets = run_offsets(*ngrams[: depth + 1])
            word_ids = ngrams[depth][node_offsets[:-1]]
            pointers = np.searchsorted(node_offsets, parent_offsets)
            bases = sizes_to_offsets(word_ids[pointers[1:] - 1] + 1)[:-1]
            sections += EliasFano.encode(pointers) + EliasFano.encode(
                word_ids + np.repeat(bases, np.diff(pointers))
            )
            sections += columns
            parent_offsets = node_offsets
        header = np.array([len(sections), *map(len, sections)], "<i8")
        return b"".join(part.tobytes() for part in (header, *sections))

    def lookup(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the codes along each n-gram's path by level, with ``ABSENT`` from the first missing node onward."""
        codes = []
        active = np.arange(len(ngrams[0]))
        nodes = np.zeros_like(active)
        for word_ids, (pointers, children, columns) in zip(ngrams, self._levels):
            # Sorted input often has runs of the same (node, word) pair, so look up each run only once.
            word_ids = word_ids[active]
            runs = run_offsets(nodes, word_ids)
            nodes = nodes[runs[:-1]]
            word_ids = word_ids[runs[:-1]]
            begin, end = pointers[nodes], pointers[nodes + 1]
            targets = (
                np.where(begin > 0, children[np.maximum(begin - 1, 0)] + 1, 0)
                + word_ids
            )
            positions = np.minimum(children.successor(targets), end - 1)
            nodes = np.repeat(
                np.where(children[positions] == targets, positions, -1), np.diff(runs)
            )
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            for column in columns:
                codes.append(np.full(len(ngrams[0]), ABSENT, np.uint8))
                codes[-1][active] = column[nodes]
        return codes
