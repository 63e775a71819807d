"""Reject documents whose character or common-word distribution diverges from that of their language.

Each document's two histograms are compared with a language reference by Jensen-Shannon distance,
which ranges from 0 to 1. Short texts have noisy histograms, so they get a looser threshold,
and the comparison is skipped below a minimum length.

References use a median-of-means estimate. Documents are hashed into a few folds, with duplicates and most
near-duplicates in the same fold, and each bin takes its median frequency across folds. A spam text that
makes up a third of the corpus therefore skews only one fold, not the reference.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit, sort_array

from mentionmesh.llm.arrays import (
    interval_mask,
    get_binary_buffers,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_offsets,
    struct_array,
)
from mentionmesh.llm.tables import with_struct_fields
from mentionmesh.llm.words import (
    WHITE_SPACE,
    Words,
    sliced_arrow_udf,
    combine,
    hash_strings,
    rebatch_by_size,
    plan_slices,
    reduce_windows,
    find_window_starts,
)
from mentionmesh.operators.relational import aggregate, top_per_group
from mentionmesh.scratch import materialize

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
# The median of seven folds is robust to three duplicate clusters of any size per language.
NUM_FOLDS = 7

_LETTER, _SPACE, _SYMBOL = map(CHARACTER_CLASSES.index, ("letter", "space", "symbol"))
_WORD_TRIM_CHARS = ".,;:!?\"'()[]«»“”„‘’¿¡"
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, kept BOOLEAN, reference_lang STRING, character_distance DOUBLE, word_distance DOUBLE"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's relative frequencies of character classes and ``common_words``, with a last bin for other words."""

    character_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated
    trigrams. Otherwise its distances must not exceed the two maximums, which are relaxed by ``noise_allowance``
    times the divergence expected from sampling noise at its length. The character and word comparisons are
    skipped for texts shorter than ``guard_characters`` and ``guard_words`` respectively.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.27
    max_word_distance: float = 0.36
    noise_allowance: float = 0.5
    guard_characters: int = 100
    guard_words: int = 50


def build_language_references(
    docs: DataFrame, num_common_words: int = 24, min_words: int = 2000
) -> dict[str, LanguageReference]:
    """Build a reference for each ``lang`` with at least ``min_words`` words in ``docs``; null is treated as ``""``."""
    texts = docs.select(coalesce("lang", lit("")).alias("lang"), "text")
    counts = texts.mapInArrow(
        _count_features, "lang STRING, kind STRING, item STRING, counts ARRAY<BIGINT>"
    )
    sum_exprs = [f"sum(counts[{fold}])" for fold in range(NUM_FOLDS)]
    totals = aggregate(
        counts,
        ["lang", "kind", "item"],
        by_panel=f"array({', '.join(sum_exprs)})",
        n=" + ".join(sum_exprs),
    )
    totals = totals.withColumn("typical", sort_array("by_panel")[NUM_FOLDS // 2])
    limit = max(num_common_words, len(CHARACTER_CLASSES))
    top_features = materialize(
        top_per_group(
            totals, ["lang", "kind"], [desc("typical"), desc("n"), "item"], limit
        )
    )
    eligible_langs = top_features.filter(f"kind = 'total' AND n >= {max(min_words, 1)}")
    rows = (
        top_features.join(eligible_langs.select("lang"), "lang")
        .orderBy("lang", "place")
        .collect()
    )
    counts_by_lang: dict[str, dict[str, dict[str, np.ndarray]]] = {}
    for row in rows:
        counts_by_lang.setdefault(row.lang, {}).setdefault(row.kind, {})[row.item] = (
            np.array(row.by_panel)
        )
    references = {}
    for lang, counts_by_kind in counts_by_lang.items():
        word_counts = dict(
            list(counts_by_kind.get("word", {}).items())[:num_common_words]
        )
        references[lang] = LanguageReference(
            _median_frequencies(
                [counts_by_kind["class"][name] for name in CHARACTER_CLASSES]
            ),
            tuple(word_counts),
            _median_frequencies(
                [
                    *word_counts.values(),
                    counts_by_kind["total"][""] - sum(word_counts.values()),
                ]
            ),
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the ``kept`` flag and its underlying quality metrics to rows with ``text`` and ``lang``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` count words, their
    characters, ``SYMBOLS``, duplicates of earlier lines, and words in repeated trigrams.
    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    ``character_distance`` and ``word_distance`` are measured against ``reference_lang``: the row's language
    or, if that is null or has no reference, the one with the nearest word distribution. A distance is null,
    and its check passes, if the text is too short to compare or there are no references. By default the
    references are built from ``docs``.

    If a row's language is set but has no reference, differences in vocabulary and word length are ignored:
    its ``word_distance`` is null, and its ``character_distance`` counts spaces as letters.
    """
    references = build_language_references(docs) if references is None else references
    metrics_udf = sliced_arrow_udf(
        partial(_compute_quality_metrics, references=dict(references), rules=rules),
        _METRICS_SCHEMA,
    )
    return with_struct_fields(docs, metrics_udf("text", "lang"))


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the square root of the base-2 Jensen-Shannon divergence between each row of ``counts`` and ``reference``."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = reference / reference.sum()

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    return np.sqrt(
        np.maximum(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
        )
    )


def _classify_character(code_point: int) -> int:
    character = chr(code_point)
    if character in WHITE_SPACE:
        return _SPACE
    if character in SYMBOLS:
        return _SYMBOL
    major_class = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}.get(
        unicodedata.category(character)[0]
    )
    return CHARACTER_CLASSES.index(
        "capital" if character.isupper() else major_class or "other"
    )


def _segment_histograms(
    segment_sizes: np.ndarray, bin_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a histogram with ``width`` bins for each consecutive segment of ``bin_ids``."""
    flat_indexes = (
        np.repeat(np.arange(len(segment_sizes)) * width, segment_sizes) + bin_ids
    )
    return np.bincount(flat_indexes, minlength=len(segment_sizes) * width).reshape(
        -1, width
    )


def _character_histograms(texts: pa.Array) -> np.ndarray:
    texts = texts.fill_null("")
    code_points = np.frombuffer(
        str(get_binary_buffers(texts)[1], "utf-8").encode("utf-32-le"), "<u4"
    )
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_character(code_point) for code_point in distinct_code_points.tolist()
    ]
    return _segment_histograms(
        pc.utf8_length(texts).to_numpy(),
        class_lookup.astype(np.uint8)[code_points],
        len(CHARACTER_CLASSES),
    )


def _count_spaces_as_letters(histograms: np.ndarray) -> np.ndarray:
    """Return a copy of the character histograms with the space bin merged into the letter bin."""
    merged = histograms.copy()
    merged[..., _LETTER] += merged[..., _SPACE]
    merged[..., _SPACE] = 0
    return merged


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _WORD_TRIM_CHARS))


def _assign_folds(words: Words) -> np.ndarray:
    """Assign each text to a fold by the MinHash of its word trigrams, so similar texts tend to share a fold."""
    starts, text_indexes = find_window_starts(words.offsets, 3)
    run_starts = run_offsets(text_indexes)[:-1]
    folds = np.zeros(len(words.counts), np.int64)
    folds[text_indexes[run_starts]] = (
        np.minimum.reduceat(
            reduce_windows(hash_strings(words.values), 3)[starts], run_starts
        )
        % NUM_FOLDS
    )
    return folds


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's per-word, per-character-class and total word counts, by language and fold."""
    for batch in rebatch_by_size(batches, 4 * 2**20):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            words = Words(texts)
            folds = _assign_folds(words)
            encoded_words = _normalize_words(words.values).dictionary_encode()
            flat_indexes = encoded_words.indices.to_numpy().astype(
                np.int64
            ) * NUM_FOLDS + np.repeat(folds, words.counts)
            word_counts = np.bincount(
                flat_indexes, minlength=len(encoded_words.dictionary) * NUM_FOLDS
            ).reshape(-1, NUM_FOLDS)
            is_word = pc.binary_length(encoded_words.dictionary).to_numpy() > 0
            char_counts = np.concatenate(
                [
                    _character_histograms(texts[text_slice])
                    for text_slice in plan_slices(texts)
                ]
            )
            one_hot_folds = np.eye(NUM_FOLDS, dtype=np.int64)[folds]
            for kind, items, counts in (
                (
                    "word",
                    encoded_words.dictionary.filter(is_word),
                    word_counts[is_word],
                ),
                ("class", pa.array(CHARACTER_CLASSES), char_counts.T @ one_hot_folds),
                ("total", pa.array([""]), words.counts @ one_hot_folds),
            ):
                labels = {
                    "lang": pa.repeat(lang, len(items)),
                    "kind": pa.repeat(kind, len(items)),
                }
                fold_counts = list_array(
                    np.arange(len(items) + 1) * NUM_FOLDS, counts.ravel()
                )
                yield pa.record_batch({**labels, "item": items, "counts": fold_counts})


def _median_frequencies(fold_counts: list[np.ndarray]) -> tuple[float, ...]:
    """Return each bin's median relative frequency across non-empty folds, normalized to sum to 1."""
    counts = np.array(fold_counts)
    counts = counts[:, counts.any(axis=0)]
    frequencies = np.median(counts / counts.sum(axis=0), axis=1)
    # If the folds have no bins in common, every median can be zero; fall back to the total counts.
    frequencies = frequencies if frequencies.any() else counts.sum(axis=1)
    return tuple((frequencies / frequencies.sum()).tolist())


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.binary_length(pc.ascii_trim(lines.values, WHITE_SPACE)).to_numpy() > 0
    text_indexes = sizes_to_segment_ids(lines.value_lengths().to_numpy())
    packed_keys = np.sort(
        (text_indexes << 32 | lines.values.dictionary_encode().indices.to_numpy())[
            has_word
        ]
    )
    return np.bincount(
        packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, text_indexes = find_window_starts(words.offsets, 3)
    trigram_hashes = combine(
        reduce_windows(hash_strings(words.values), 3)[starts],
        text_indexes.view(np.uint64),
    )
    order = np.argsort(trigram_hashes)
    run_lengths = np.diff(run_offsets(trigram_hashes[order]))
    repeat_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    return np.diff(
        sizes_to_offsets(
            interval_mask(repeat_starts, repeat_starts + 3, len(words.values))
        )[words.offsets]
    )


def _compute_quality_metrics(
    texts: pa.Array,
    langs: pa.Array,
    references: dict[str, LanguageReference],
    rules: QualityRules,
) -> pa.Array:
    words = Words(texts)
    char_counts = _character_histograms(texts)
    lengths = char_counts.sum(axis=1)
    repeat_counts = _count_repeated_words(words)
    normalized_words = _normalize_words(words.values)
    reference_langs = pa.array(list(references), pa.string())
    lang_indexes = (
        pc.index_in(langs.cast(pa.string()), reference_langs).fill_null(-1).to_numpy()
    )
    is_unsupported_lang = (lang_indexes < 0) & (
        pc.binary_length(langs.cast(pa.string())).fill_null(0).to_numpy() > 0
    )

    best_reference = np.full(len(texts), -1)
    num_word_bins = np.ones(len(texts))
    character_distance, word_distance = np.full((2, len(texts)), np.inf)
    for reference_index, reference in enumerate(references.values()):
        is_candidate = (lang_indexes == reference_index) | (lang_indexes < 0)
        if not is_candidate.any():
            continue
        common_words = pa.array(reference.common_words, normalized_words.type)
        bin_ids = pc.index_in(
            normalized_words.filter(np.repeat(is_candidate, words.counts)), common_words
        ).fill_null(len(common_words))
        counts = _segment_histograms(
            words.counts[is_candidate], bin_ids.to_numpy(), len(common_words) + 1
        )
        distance = jensen_shannon_distance(counts, np.array(reference.word_shares))
        is_nearer = distance < word_distance[is_candidate]
        rows = np.flatnonzero(is_candidate)[is_nearer]
        best_reference[rows], word_distance[rows], num_word_bins[rows] = (
            reference_index,
            distance[is_nearer],
            len(common_words) + 1,
        )
        char_frequencies = np.array(reference.character_shares)
        unsupported_rows = rows[is_unsupported_lang[rows]]
        character_distance[rows] = jensen_shannon_distance(
            char_counts[rows], char_frequencies
        )
        character_distance[unsupported_rows] = jensen_shannon_distance(
            _count_spaces_as_letters(char_counts[unsupported_rows]),
            _count_spaces_as_letters(char_frequencies),
        )

    def exceeds_threshold(
        distance: np.ndarray,
        threshold: float,
        num_bins: np.ndarray | int,
        sample_size: np.ndarray,
    ) -> np.ndarray:
        noise = (num_bins - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))
        return distance**2 > threshold**2 + rules.noise_allowance * noise

    check_characters = (best_reference >= 0) & (
        lengths >= max(rules.guard_characters, 1)
    )
    check_words = (
        (best_reference >= 0)
        & ~is_unsupported_lang
        & (words.counts >= max(rules.guard_words, 1))
    )
    is_outlier = check_words & exceeds_threshold(
        word_distance, rules.max_word_distance, num_word_bins, words.counts
    )
    is_outlier |= check_characters & exceeds_threshold(
        character_distance, rules.max_character_distance, char_counts.shape[1], lengths
    )
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * words.counts
    )
    return struct_array(
        n_words=words.counts,
        word_chars=lengths - char_counts[:, _SPACE],
        n_symbols=char_counts[:, _SYMBOL],
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=repeat_counts,
        base_failed=base_failed,
        kept=~(base_failed | is_outlier),
        reference_lang=reference_langs.take(
            pa.array(best_reference, mask=~(check_characters | check_words))
        ),
        character_distance=pa.array(character_distance, mask=~check_characters),
        word_distance=pa.array(word_distance, mask=~check_words),
    )
