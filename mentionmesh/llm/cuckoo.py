"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) vectorized over arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints, with no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, cells: bytes):
        self._table = np.frombuffer(bytearray(cells), "<u2").reshape(
            -1, SLOTS_PER_BUCKET
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with capacity for at least twice as many."""
        buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * buckets))).insert(
            hashes
        ):
            buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return self._find(hashes) >= 0

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes not yet present. Return False if full; the filter has then lost entries and must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not 0 < len(fingerprints) <= self._table.size:
                break
            # Insert one fingerprint per bucket, using a free slot or evicting an entry to its alternate bucket.
            target_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = self._table[target_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(first_indices)),
            )
            self._table[target_buckets, slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self._table[target_buckets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                self._other_bucket(fingerprints, buckets)[fingerprints > 0],
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other hash could remove a colliding entry's fingerprint."""
        while len(hashes):
            cells, first_indices = np.unique(self._find(hashes), return_index=True)
            if cells[0] < 0:
                raise KeyError("The filter doesn't hold a hash that is to be removed.")
            self._table.reshape(-1)[cells] = 0
            hashes = np.delete(hashes, first_indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(hashes >> 48 & 0xFFFF, 1), hashes & (len(self._table) - 1)

    def _other_bucket(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        return (buckets ^ (fingerprints * 0x9E3779B1 >> 11)) & (len(self._table) - 1)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the flat table index of a slot matching each hash's fingerprint, or -1 if there is none."""
        fingerprints, primary_buckets = self._locate(hashes)
        cells = np.full(len(hashes), -1)
        for buckets in (
            primary_buckets,
            self._other_bucket(fingerprints, primary_buckets),
        ):
            rows, slots = np.nonzero(self._table[buckets] == fingerprints[:, None])
            cells[rows] = buckets[rows] * SLOTS_PER_BUCKET + slots
        return cells
