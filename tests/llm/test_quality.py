"""Tests for document quality counts and distance-based filtering. Low-quality samples are synthetic."""

import math

import numpy as np
import pytest

from mentionmesh.llm import queries, queries_sql
from mentionmesh.llm.quality import (
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    query_corpus,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, rows

GERMAN_STOP_WORDS = "der die und das ist nicht mit von"


@pytest.fixture(scope="module")
def references(spark):
    corpus = [
        (1, generate_text(1, 9000), "en"),
        (2, generate_text(2, 9000, GERMAN_STOP_WORDS), "de"),
        (3, generate_text(3, 100), "rare"),
    ]
    return build_language_references(make_df(spark, corpus, DOCUMENTS_SCHEMA))


def test_counts_match_sql(spark, corpus_dir):
    result = queries.document_quality(spark, corpus_dir)
    assert_rows(
        result.select(result.columns[:7]),
        query_corpus(corpus_dir, queries_sql.QUALITY_COUNTS),
    )
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels = dict(stored(medium_dir, "labels", "doc_id", "quality"))
    predictions = rows(
        queries.document_quality(spark, medium_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    kept == quality
                    for doc_id, kept in predictions
                    if labels.get(doc_id) == quality
                ]
            )
            >= 0.98
        )


def test_jensen_shannon_distance_matches_definition():
    actual = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 5], [4, 0, 0]]), np.array([1, 1, 0])
    )
    divergence = (
        math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25)
    ) / 2
    assert actual == pytest.approx([0, 1, math.sqrt(divergence)])


def test_character_and_word_histograms_reject_outliers(spark, references):
    english = generate_text(4, 300)
    german = generate_text(5, 300, GERMAN_STOP_WORDS)
    cases = [
        (english, "en", True, "en"),
        (german, None, True, "de"),
        (german, "rare", True, "de"),
        (german, "en", False, "en"),
        (english.upper(), "en", False, "en"),
        (
            " ".join(word for word in english.split() if len(word) > 5),
            "en",
            False,
            "en",
        ),
    ]
    docs = make_df(
        spark,
        [(doc_id, text, lang) for doc_id, (text, lang, *_) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    result = evaluate_quality(with_conflicting_columns(docs), references)
    assert references.keys() == {"en", "de"} and set(
        references["de"].common_words[:8]
    ) == set(GERMAN_STOP_WORDS.split())
    assert [
        row[1:] for row in rows(result.select("doc_id", "kept", "reference_lang"))
    ] == [case[2:] for case in cases]
    assert_conflicting_columns_preserved(result)


def test_skips_word_distance_for_language_without_reference(spark, references):
    finnish = generate_text(7, 300, "ja on ei se että hän oli mutta")
    chinese = "\n".join(
        "".join(chr(0x4E00 + 60 * line + n) for n in range(60)) + "、山川。" * 3
        for line in range(60)
    )
    cases = [
        (finnish, "fi", True, False),
        (chinese, "zh", True, False),
        (finnish.upper(), "fi", False, False),
        (" ".join(f"#{i}% ${i}" for i in range(100)), "fi", False, False),
        (finnish, None, False, True),
    ]
    docs = make_df(
        spark,
        [(doc_id, text, lang) for doc_id, (text, lang, *_) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    result = evaluate_quality(docs, references).selectExpr(
        "doc_id", "kept", "word_distance IS NOT NULL"
    )
    assert [row[1:] for row in rows(result)] == [case[2:] for case in cases]


def test_builds_reference_for_every_language_meeting_min_words(spark):
    docs = make_df(
        spark, [(i, "a b c", f"lang-{i}") for i in range(1001)], DOCUMENTS_SCHEMA
    )
    assert len(build_language_references(docs, min_words=3)) == 1001


def test_low_quality_near_duplicates_do_not_skew_reference(spark):
    noise = " ".join(f"#{i % 29}% ${i}" for i in range(600))
    texts = [generate_text(i, 300) for i in range(80)] + [
        f"{noise} {i}" for i in range(40)
    ]
    assert rows(
        evaluate_quality(documents(spark, texts)).filter("kept").select("doc_id")
    ) == [(n,) for n in range(80)]


def test_skips_distances_for_short_text_or_empty_references(spark, references):
    docs = make_df(
        spark,
        [(1, "1234 5678 ###", "en"), (2, generate_text(6, 300).upper(), "en")],
        DOCUMENTS_SCHEMA,
    )
    columns = ["kept", "character_distance", "word_distance"]
    short_result = evaluate_quality(
        docs.filter("doc_id = 1"), references, QualityRules(min_words=1)
    )
    assert rows(short_result.select(columns)) == rows(
        evaluate_quality(docs.filter("doc_id = 2"), {}).select(columns)
    )
    assert rows(short_result.select(columns)) == [(True, None, None)]
