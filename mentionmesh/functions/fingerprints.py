"""32-bit SimHash fingerprints (Charikar, STOC 2002) over the two-word shingles of a text.

Words are separated by ASCII white space; leading white space makes an empty first word. A shingle
is two adjacent words joined by a space, or the only word, and is hashed like a Java string. Null
text gives null everywhere.

Spark has no such hash and would interpret a fold over characters step by step, so hashing and
voting run in NumPy on Arrow batches. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_get,
    lit,
    lpad,
    regexp_replace,
    rlike,
)

FINGERPRINT_BITS = 32
_FINGERPRINT_MASK = 2**FINGERPRINT_BITS - 1
_HASH_BASE = 31
_SLICE_BYTES = 2**19

# Java's \s matches exactly ASCII whitespace. Single spaces don't need replacing.
_IRREGULAR_SPACE_PATTERN = r"\s{2,}|[\t-\r]"


def has_words(text: Column | str) -> Column:
    """Return whether the text contains a character other than ASCII whitespace."""
    return rlike(text, lit(r"\S"))


def shingle_hashes(text: Column | str) -> Column:
    """Return the text's shingle hashes in order, including duplicates."""
    return _apply_shingle_udf(text, "ARRAY<INT>", _ShingleHashes.as_lists)


def simhash(text: Column | str) -> Column:
    """Compute the SimHash fingerprint, setting each bit that is set in more than half of the shingle hashes."""
    return _apply_shingle_udf(text, "INT", _ShingleHashes.majority)


def weighted_simhash(text: Column | str) -> Column:
    """Compute a position-weighted SimHash, where shingle ``i`` of ``n`` has weight ``1 - i / n``."""
    return _apply_shingle_udf(text, "INT", _ShingleHashes.early_majority)


def simhash_with_shingles(text: Column | str) -> Column:
    """Return a struct of the :func:`simhash` ``fingerprint`` and the ``shingles``, hashing the text only once."""

    def build_struct(shingles: _ShingleHashes) -> pa.Array:
        return pa.StructArray.from_arrays(
            [shingles.majority(), shingles.as_lists()], ["fingerprint", "shingles"]
        )

    return _apply_shingle_udf(
        text, "fingerprint INT, shingles ARRAY<INT>", build_struct
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(_to_unsigned(left.bitwiseXOR(right)))


def to_binary_string(fingerprint: Column) -> Column:
    """Format the fingerprint as a 32-bit two's complement string, most significant bit first."""
    return lpad(F.bin(_to_unsigned(fingerprint)), FINGERPRINT_BITS, "0")


def has_bit(fingerprint: Column, bit_index: int | Column) -> Column:
    """Return whether a bit is set; bit 0 is the least significant."""
    return bit_get(fingerprint, lit(bit_index)) == 1


def _to_unsigned(fingerprint: Column) -> Column:
    return fingerprint.cast("bigint").bitwiseAND(_FINGERPRINT_MASK)


def _collapse_whitespace(text: Column | str) -> Column:
    return regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " ")


class _ShingleHashes:
    """Shingle hashes for a batch of whitespace-normalized texts, computed over one flat buffer.

    The base is invertible modulo 2**32. Given prefix sums of ``code_units[k] / base**(k + 1)``, the
    hash of any substring is therefore the difference of two prefix sums times a power of the base.
    """

    def __init__(self, texts: pa.Array):
        self._is_null = texts.is_null()
        texts = texts.fill_null("").cast(pa.string())
        # Normalized text contains no newlines, so a newline is a safe row terminator.
        lines = pc.binary_join_element_wise(pc.ascii_rtrim(texts, " "), "", "\n")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")[
            0
        ].as_py()
        code_units = np.frombuffer(joined.encode("utf-16-le"), "<u2")
        ends = np.flatnonzero((code_units == ord(" ")) | (code_units == ord("\n")))
        starts = np.append(0, ends + 1)[:-1]
        is_last_word = code_units[ends] == ord("\n")
        row_ids = np.cumsum(is_last_word) - is_last_word
        is_only_word = (
            is_last_word
            & np.roll(is_last_word, 1)
            & np.asarray(pc.not_equal(texts, " "))[row_ids]
        )
        first_words = np.flatnonzero(~is_last_word | is_only_word)
        starts = starts[first_words]
        ends = ends[first_words + ~is_last_word[first_words]]
        self._owners = row_ids[first_words]

        prefix_sums = np.zeros(len(code_units) + 1, np.uint32)
        np.cumsum(
            code_units
            * _powers(pow(_HASH_BASE, -1, 2**FINGERPRINT_BITS), len(code_units))[1:],
            dtype=np.uint32,
            out=prefix_sums[1:],
        )
        self._hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
            _HASH_BASE, len(code_units)
        )[ends]
        self._offsets = np.searchsorted(self._owners, np.arange(len(texts) + 1)).astype(
            np.int32
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self._offsets, self._hashes.view(np.int32), mask=self._is_null
        )

    def majority(self) -> pa.Array:
        counts = np.diff(self._offsets)
        padded = np.append(self._hashes, np.uint32(0))
        starts = self._offsets[:-1]
        min_votes = np.where(counts > 0, counts // 2 + 1, np.inf)
        return self._elect(
            lambda bit: np.add.reduceat(padded >> bit & 1, starts) >= min_votes
        )

    def early_majority(self) -> pa.Array:
        counts = np.diff(self._offsets)
        row_ids = self._owners
        weights = (
            1.0 - (np.arange(len(row_ids)) - self._offsets[row_ids]) / counts[row_ids]
        )
        # Rounding decides exact ties, so summation order matters: bincount preserves it and sum does not.
        return self._elect(
            lambda bit: np.bincount(
                row_ids,
                np.where(self._hashes >> bit & 1, weights, -weights),
                len(counts),
            )
            > 0
        )

    def _elect(self, is_bit_set: Callable[[int], np.ndarray]) -> pa.Array:
        fingerprints = sum(
            is_bit_set(bit).astype(np.uint32) << bit for bit in range(FINGERPRINT_BITS)
        )
        return pa.array(fingerprints.view(np.int32), mask=np.asarray(self._is_null))


def _apply_shingle_udf(
    text: Column | str,
    return_type: str,
    build_result: Callable[[_ShingleHashes], pa.Array],
) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        slice_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _SLICE_BYTES
        )
        boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        return pa.concat_arrays(
            [
                build_result(_ShingleHashes(texts[start:end]))
                for start, end in pairwise(boundaries)
            ]
        )

    return arrow_udf(hash_batch, return_type)(_collapse_whitespace(text))


def _powers(base: int, max_exponent: int) -> np.ndarray:
    factors = np.full(max_exponent + 1, base, np.uint32)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint32)
