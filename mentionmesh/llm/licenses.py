"""Detect each file's license from its own text, or from the license file in its nearest ancestor folder.

Passages that contain licensing keywords or quote a template are scored against the templates by TF-IDF cosine
similarity, using a join on shared terms. Inherited licenses are resolved by joining folders to their ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from mentionmesh.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from mentionmesh.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from mentionmesh.llm.tables import annotate, text_key
from mentionmesh.llm.words import (
    Words,
    sliced_arrow_udf,
    hash_strings,
    reduce_windows,
    find_window_starts,
)
from mentionmesh.operators.relational import aggregate
from mentionmesh.scratch import materialize

UNRECOGNIZED_LICENSE = "NOASSERTION"

# A text quotes a template if it contains this many consecutive template words, or all of a shorter template. Fewer
# gives false positives: by cosine similarity alone, "Komm mit" matches MIT and "Divide by 4" matches CC BY 4.0.
_QUOTE_NGRAM_SIZE = 3
_STOP_WORDS = ["the", "a", "an", "version", "v"]
# Keywords that mark a line as license-related even if it does not quote a template.
_KEYWORD_PATTERN = (
    r"(?:licen[cs]|copyright|rights reserved|permission|redistribut|warrant|commercial|public domain|unencumbered"
    r"|\b(?:cc[ -]by|cc0|[al]?gpl))"
)
_KEYWORD_LINE_PATTERN = rf".*?{_KEYWORD_PATTERN}.*+"
# A header continues as long as keyword lines are separated by at most four other lines.
_HEADER_PATTERN = rf"(?idm)^{_KEYWORD_LINE_PATTERN}(?>(?:\n.*+){{0,4}}?\n{_KEYWORD_LINE_PATTERN}){{0,100}}"
_TITLE_PATTERN = r"(?d)\A\s*+.*+(?:\s++.*+)?"
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?i)copyright\s+(?:\(c\)|©|\d{4}).*?(?=\.\s|all rights|\n|\z)"
)
_DATE_PATTERN = (
    r"(?:\d\d? )?\b(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]* \d{4}"
)
_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+)?(?:\.(?:txt|md|rst|lesser))?\z"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.55,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``is_inherited`` and ``license_path`` to rows with ``path`` and ``text``.

    A file's own license comes from the ``(license, text)`` template most similar to any of its passages, with
    a cosine similarity of at least ``threshold``; ties are broken by license name. Otherwise the file inherits
    from the nearest folder with a license file, such as ``LICENSE`` or ``COPYING.md``. An unrecognized license
    file propagates ``NOASSERTION``, overriding licenses in higher folders. The columns are null if no license
    is found. A row with null text has no license of its own, and a row with a null path cannot inherit one.
    """
    path = col("path")
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    join_key = struct(
        text_key(col("text")).alias("text"), is_license_file.alias("is_license_file")
    )
    templates = standard_templates() if templates is None else templates
    texts = files.select(join_key.alias("key"), "text")
    passages = materialize(
        _extract_passages(texts)
        .union(_find_template_quotes(texts, templates))
        .distinct()
    )
    matches = match_templates(passages.select("passage").distinct(), templates).filter(
        col("similarity") >= threshold
    )
    best_matches = _select_best_license(
        passages.join(materialize(matches), "passage"), "key"
    )

    def build_license_columns(match: Column) -> dict[str, Column]:
        return {
            "license": coalesce(
                match["license"], when(is_license_file, UNRECOGNIZED_LICENSE)
            ),
            "similarity": match["similarity"],
        }

    license_files = annotate(
        files.select("path", "text").filter(is_license_file),
        join_key,
        best_matches,
        build_license_columns,
    )
    folder_licenses = _select_best_license(
        license_files.withColumn("ancestor", _folder(path)), "ancestor", "path"
    )
    folders = (
        files.filter(path.isNotNull()).select(_folder(path).alias("key")).distinct()
    )
    ancestors_expr = "transform(sequence(1, size(split(key, '/'))), depth -> substring_index(key, '/', depth))"
    ancestor_licenses = folders.selectExpr(
        "key", f"posexplode({ancestors_expr}) AS (depth, ancestor)"
    ).join(folder_licenses, "ancestor")
    nearest_licenses = aggregate(
        ancestor_licenses,
        ["key"],
        source="max(struct(depth, license, similarity, path))",
    )

    def resolve_inheritance(ancestor_match: Column) -> dict[str, Column]:
        has_own_license = col("license").isNotNull()
        source = ancestor_match["source"]
        return {
            "license": coalesce("license", source["license"]),
            "similarity": when(has_own_license, col("similarity")).otherwise(
                source["similarity"]
            ),
            "is_inherited": when(has_own_license, False).when(
                ancestor_match.isNotNull(), True
            ),
            "license_path": when(has_own_license, path).otherwise(source["path"]),
        }

    return annotate(
        annotate(files, join_key, best_matches, build_license_columns),
        _folder(path),
        materialize(nearest_licenses),
        resolve_inheritance,
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Return ``(passage, license, similarity)`` for each distinct passage and each template sharing a term with it.

    Terms are unigrams and bigrams weighted by ``(1 + ln tf) * idf``, where ``idf`` decreases with the
    number of licenses that use the term. Out-of-vocabulary terms contribute only to the vector norm.
    """
    templates = standard_templates() if templates is None else templates
    template_table = pa.Table.from_pylist(
        [
            {"template": index, "license": name, "passage": text}
            for index, (name, text) in enumerate(templates)
        ],
        pa.schema(
            {"template": pa.int32(), "license": pa.string(), "passage": pa.string()}
        ),
    )
    template_tf = _compute_term_frequencies(
        passages.sparkSession.createDataFrame(template_table), ["template", "license"]
    )
    num_licenses = len({name for name, _ in templates})
    term_idf = aggregate(
        template_tf, ["term"], idf=f"1 + ln({num_licenses} / count(DISTINCT license))"
    )
    template_vectors = materialize(
        template_tf.join(term_idf, "term").selectExpr(
            "template", "license", "term", "idf", "tf * idf AS w"
        )
    )
    template_norms = aggregate(template_vectors, ["template"], norm="sqrt(sum(w * w))")
    unit_vectors = template_vectors.join(template_norms, "template").selectExpr(
        "template", "license", "term", "w / norm AS unit"
    )

    # The templates come from an in-memory list, which bounds the size of the broadcasts.
    keyed_passages = materialize(
        passages.select(text_key(col("passage")).alias("id"), "passage")
    )
    passage_vectors = _compute_term_frequencies(keyed_passages, ["id"]).join(
        broadcast(template_vectors.select("term", "idf").distinct()), "term", "left"
    )
    passage_vectors = materialize(
        passage_vectors.selectExpr("id", "term", "tf * coalesce(idf, 2) AS w")
    )
    dot_products = aggregate(
        passage_vectors.join(broadcast(unit_vectors), "term"),
        ["id", "template", "license"],
        dot="sum(w * unit)",
    )
    passage_norms = aggregate(passage_vectors, ["id"], norm="sqrt(sum(w * w))").join(
        keyed_passages, "id"
    )
    return dot_products.join(passage_norms, "id").selectExpr(
        "passage", "license", "round(dot / norm, 9) AS similarity"
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Extract license headers and their sentences from anywhere in a text, plus a license file's title and full text."""
    text = col("text")
    headers = regexp_extract_all(text, lit(_HEADER_PATTERN), 0)
    sentences = flatten(
        transform("headers", lambda header: split(header, r"\n|(?<=[.!?;])\s"))
    )
    text_and_title = when(
        col("key.is_license_file"), array(text, regexp_extract(text, _TITLE_PATTERN, 0))
    ).otherwise(array())
    passages = concat(
        "headers",
        F.filter(sentences, lambda sentence: sentence.rlike(f"(?i){_KEYWORD_PATTERN}")),
        text_and_title,
    )
    candidates = texts.filter(
        col("key.is_license_file") | text.rlike(f"(?i){_KEYWORD_PATTERN}")
    ).withColumn("headers", headers)
    return candidates.select("key", explode(passages).alias("passage")).filter(
        "passage IS NOT NULL"
    )


def _find_template_quotes(
    texts: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the sentences that quote any of the ``templates``, both individually and merged into runs."""
    offsets, hashes = _hash_normalized_words(
        pa.array([text for _, text in templates], pa.string())
    )
    phrases = {}
    for ngram_size in range(1, _QUOTE_NGRAM_SIZE + 1):
        starts, template_indices = find_window_starts(offsets, ngram_size)
        starts = starts[
            np.minimum(np.diff(offsets)[template_indices], _QUOTE_NGRAM_SIZE)
            == ngram_size
        ]
        if len(starts):
            phrases[ngram_size] = np.unique(reduce_windows(hashes, ngram_size)[starts])
    find_runs_udf = sliced_arrow_udf(
        partial(_find_matching_sentence_runs, phrases=phrases), "ARRAY<STRING>"
    )
    return texts.select("key", find_runs_udf("text").alias("runs")).select(
        "key", explode("runs").alias("passage")
    )


def _find_matching_sentence_runs(
    texts: pa.Array, phrases: dict[int, np.ndarray]
) -> pa.Array:
    """Return each text's runs of sentences that match an n-gram hash in ``phrases``. N-grams may span sentences."""
    lines = pc.split_pattern(
        pc.replace_substring_regex(texts.fill_null(""), r"([.!?;])\s", "\\1\n"), "\n"
    )
    line_offsets, (word_offsets, hashes) = (
        lines.offsets.to_numpy(),
        _hash_normalized_words(lines.values),
    )
    is_quoted = np.zeros(len(hashes), bool)
    for ngram_size, template_hashes in phrases.items():
        starts, _ = find_window_starts(word_offsets[line_offsets], ngram_size)
        is_match = pc.is_in(
            pa.array(reduce_windows(hashes, ngram_size)[starts]),
            pa.array(template_hashes),
        ).to_numpy(zero_copy_only=False)
        is_quoted[starts[is_match, None] + np.arange(ngram_size)] = True
    matched_lines = np.unique(sizes_to_segment_ids(np.diff(word_offsets))[is_quoted])
    text_indices = np.searchsorted(line_offsets, matched_lines, "right") - 1
    runs = []
    # Emit matching sentences individually, merged when adjacent, and merged across gaps of up to four, as in a header.
    for max_distance in (0, 1, 5):
        is_boundary = np.ones(len(matched_lines) + 1, bool)
        is_boundary[1:-1] = (np.diff(matched_lines) > max_distance) | (
            np.diff(text_indices) > 0
        )
        runs.append(
            np.stack(
                [
                    text_indices[is_boundary[:-1]],
                    matched_lines[is_boundary[:-1]],
                    matched_lines[is_boundary[1:]],
                ]
            )
        )
    text_indices, first_lines, last_lines = np.unique(np.hstack(runs), axis=1)
    run_lengths = last_lines - first_lines + 1
    sentences = list_array(
        sizes_to_offsets(run_lengths),
        lines.values.take(concat_ranges(first_lines, run_lengths)).cast(pa.string()),
    )
    return list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        pc.binary_join(sentences, "\n"),
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and word hashes, ignoring case, punctuation, stop words and a trailing ``.0``."""
    words = Words(texts)
    encoded = words.values.dictionary_encode()
    normalized = pc.ascii_trim(
        pc.replace_substring(pc.utf8_lower(encoded.dictionary), "licenc", "licens"),
        ".,;:!?",
    )
    is_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    replacements = pc.replace_substring_regex(
        normalized.filter(is_non_alpha),
        r"(\d+)\.0\b|(\p{L}+|\d+(?:\.\d+)?)|.",
        r"\1\2 ",
    )
    tokens = Words(pc.replace_with_mask(normalized, is_non_alpha, replacements))
    is_term = ~pc.is_in(
        tokens.values, pa.array(_STOP_WORDS, tokens.values.type)
    ).to_numpy(zero_copy_only=False)
    offsets = sizes_to_offsets(is_term)[tokens.offsets]
    word_ids = encoded.indices.to_numpy()
    counts = np.diff(offsets)[word_ids]
    return (
        sizes_to_offsets(counts)[words.offsets],
        hash_strings(tokens.values)[is_term][concat_ranges(offsets[word_ids], counts)],
    )


def _compute_term_frequencies(passages: DataFrame, key_cols: list[str]) -> DataFrame:
    """Compute ``tf`` per term, dropping copyright holders, dates and articles. ``v2`` and ``2.0`` normalize to ``2``."""
    text = replace(
        lower(
            regexp_replace(
                "passage", f"{_COPYRIGHT_HOLDER_PATTERN}|{_DATE_PATTERN}", " "
            )
        ),
        lit("licenc"),
        lit("licens"),
    )
    text = regexp_replace(
        text, r"\b(?:the|an?|version)\b|v\.? ?(?=\d)|(?<=\d)\.0\b", " "
    )
    tokenized = passages.select(
        *key_cols,
        regexp_extract_all(text, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias("words"),
    )
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    terms = tokenized.selectExpr(
        *key_cols, f"explode(concat(words, {bigrams_expr})) AS term"
    ).filter("term IS NOT NULL")
    return aggregate(terms, [*key_cols, "term"], tf="1 + ln(count(*))")


def _select_best_license(
    matches: DataFrame, group_col: str, *extra_cols: str
) -> DataFrame:
    """Select the most similar license per group, ranking all-rights-reserved and unrecognized licenses last."""
    fallback_rank = f"array_position(array('{ALL_RIGHTS_RESERVED}', '{UNRECOGNIZED_LICENSE}'), license)"
    fields = ["license", "similarity", *extra_cols]
    best_matches = aggregate(
        matches,
        [group_col],
        best=f"min(struct({fallback_rank}, -similarity, {', '.join(fields)}))",
    )
    return materialize(
        best_matches.select(group_col, *(f"best.{field}" for field in fields))
    )


def _folder(path: Column) -> Column:
    """Return the normalized parent folder: ``/a/b`` for ``a/b/file`` or ``/a//b/file``, and ``""`` for the root."""
    return regexp_replace(
        regexp_replace(concat(lit("/"), path), r"/(?:\.?/)+", "/"), r"/[^/]*\z", ""
    )
