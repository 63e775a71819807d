"""Normalize text into lowercase tokens, tagging numbers, names and units as typed slots."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mentionmesh.llm.arrays import sizes_to_offsets, concat_ranges
from mentionmesh.llm.words import Words, hash_strings

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of currency, length, mass, volume, time, etc.: symbols and irregular forms, then nouns with regular plurals.
CURRENCY_SIGNS = "$ € £ ¥".split()
UNIT_SYMBOLS = "% ° percent mm cm m km ft foot feet inch inches mph mg g kg lb lbs oz ml l sec min hr".split()
UNIT_NOUNS = """
    cent dollar euro pound millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ounce ton
    milliliter liter litre cup pint quart gallon second minute hour day week month year degree watt volt
""".split()
UNITS = CURRENCY_SIGNS + UNIT_SYMBOLS + UNIT_NOUNS + [f"{noun}s" for noun in UNIT_NOUNS]

# Common English, German, French and Spanish sentence openers, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at be before but by calculate can compute do does each every explain find for from given
    he her his how i if in is it its let no not of on or our she so solve suppose that the their then there these they
    this to was we were what when where which while who why will with write you
    auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von wenn wie zu
    au avec combien dans de du elle en est et il la le les par pas pour que quel qui si sur un une
    al con cuántos del el las los para por qué se su una y
""".split()

_TOKEN_OR_OTHER_PATTERN = r"(\p{Nd}+(?:[.,/:]\p{Nd}+)*|[\p{L}\p{M}]+|[$€£¥%°])|."


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts, with text boundaries in ``offsets``.

    ``values`` holds the hash of each lowercased token, and ``kinds`` its slot type or ``LITERAL``. ``places``
    holds each token's start offset in the original token sequence, followed by the final end offset.
    """

    offsets: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts into letter sequences, numbers and unit symbols. Other characters are delimiters.

        A name is a capitalized word that is not a common sentence opener. Tokens are classified
        independently of context, so a passage has the same template wherever it appears.
        """
        words = Words(texts)
        encoded_words = words.values.dictionary_encode()
        word_tokens = Words(_separate_tokens(encoded_words.dictionary))
        lowercased = pc.utf8_lower(word_tokens.values)
        kinds = np.select(
            [
                _to_numpy_mask(
                    pc.utf8_is_decimal(pc.utf8_slice_codeunits(lowercased, 0, 1))
                )
                | _is_in_vocabulary(lowercased, NUMBER_WORDS),
                _is_in_vocabulary(lowercased, UNITS),
                _to_numpy_mask(pc.utf8_is_title(word_tokens.values))
                & ~_is_in_vocabulary(lowercased, SENTENCE_OPENERS),
            ],
            [NUMBER, UNIT, NAME],
            LITERAL,
        ).astype(np.uint8)
        codes = encoded_words.indices.to_numpy()
        token_counts = word_tokens.counts[codes]
        token_indices = concat_ranges(word_tokens.offsets[codes], token_counts)
        offsets = sizes_to_offsets(token_counts)[words.offsets]
        return cls(
            offsets,
            kinds[token_indices],
            hash_strings(lowercased)[token_indices],
            np.arange(len(token_indices) + 1),
        )

    def template(self) -> np.ndarray:
        """Return ``values`` with each slot replaced by its kind."""
        return np.where(self.kinds == LITERAL, self.values, self.kinds)

    def without_slots(self) -> Tokens:
        return Tokens(
            self.offsets, np.full_like(self.kinds, LITERAL), self.values, self.places
        )

    def with_phrases(self) -> Tokens:
        """Merge adjacent slots of the same kind (e.g. Mary Ann, twenty-five) and normalize ``$12`` to ``12 $``."""
        is_run_start = np.ones(len(self.kinds) + 1, bool)
        is_run_start[1:-1] = (self.kinds[1:] == LITERAL) | (
            self.kinds[1:] != self.kinds[:-1]
        )
        is_run_start[self.offsets] = True
        run_bounds = np.flatnonzero(is_run_start)
        offsets = np.searchsorted(run_bounds, self.offsets)
        kinds = self.kinds[run_bounds[:-1]]
        values = np.add.reduceat(self.values, run_bounds[:-1])
        sizes = np.diff(self.places[run_bounds])

        sign_indices = np.flatnonzero((kinds[:-1] == UNIT) & (kinds[1:] == NUMBER))
        sign_indices = sign_indices[
            np.isin(values[sign_indices], hash_strings(pa.array(CURRENCY_SIGNS)))
            & ~np.isin(sign_indices + 1, offsets)
        ]
        for column in (kinds, values, sizes):
            column[sign_indices], column[sign_indices + 1] = (
                column[sign_indices + 1],
                column[sign_indices],
            )
        return Tokens(offsets, kinds, values, sizes_to_offsets(sizes))


def _separate_tokens(words: pa.Array) -> pa.Array:
    """Insert spaces between each word's tokens. Purely alphabetic words, the common case, skip the regex."""
    words = pc.ascii_trim(pc.utf8_normalize(words, "NFKC"), ".,;:!?\"'()")
    needs_split = pc.invert(pc.utf8_is_alpha(words))
    separated = pc.replace_substring_regex(
        words.filter(needs_split), _TOKEN_OR_OTHER_PATTERN, r"\1 "
    )
    return pc.replace_with_mask(words, needs_split, separated)


def _is_in_vocabulary(words: pa.Array, vocabulary: list[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, pa.array(vocabulary, words.type)))


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
