"""Test that re-parameterized benchmark leaks are flagged and near misses are not. All questions are synthetic."""

import re

from mentionmesh.llm import decontamination, queries
from mentionmesh.llm.decontamination import mark_contamination
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, rows

QUESTION_TEMPLATE = "{0} gives {1} {2} {3} of flour, then {4} asks {5} for {6} {3} and {0} thanks {1} for it."
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Mara", "Olin", 12, "kg", "Mara", "Olin", 12)),
    (2, "Name the largest moon of that planet."),
    (3, "Who said so?"),
]
CASES = {
    BENCHMARK_ITEMS[0][1]: (1,),
    BENCHMARK_ITEMS[0][1].upper().replace(",", " -").replace(" ", "\n"): (1,),
    QUESTION_TEMPLATE.format("Zoë", "Ed", "3.5", "pounds", "Zoë", "Ed", "3.5"): (1,),
    QUESTION_TEMPLATE.format(
        "Olin", "Mara", "seven", "cups", "Olin", "Mara", "seven"
    ): (1,),
    f"{BENCHMARK_ITEMS[1][1]} {QUESTION_TEMPLATE.format('Ida', 'Bo', '1,000', '%', 'Ida', 'Bo', '1,000')}": (
        1,
        2,
    ),
    # Multi-word names and numbers, a leading currency symbol, and a heading directly before the first name.
    QUESTION_TEMPLATE.format(
        "Mary Ann", "Ed Lee", "twenty-five", "kg", "Mary Ann", "Ed Lee", "twenty five"
    ): (1,),
    "Ida Roe gives Bo $40 of flour, then Ida Roe asks Bo for $40 and Ida Roe thanks Bo for it.": (
        1,
    ),
    "Exercise\n" + QUESTION_TEMPLATE.format("Zoë", "Ed", 3, "kg", "Zoë", "Ed", 3): (1,),
    # Non-matches: roles swapped midway, one name for two people, inconsistent amounts, mismatched slot types.
    QUESTION_TEMPLATE.format("Zoë", "Ed", 3, "kg", "Ed", "Zoë", 3): (),
    QUESTION_TEMPLATE.format("Ed", "Ed", 3, "kg", "Ed", "Ed", 3): (),
    QUESTION_TEMPLATE.format("Zoë", "Ed", 3, "kg", "Zoë", "Ed", 4): (),
    QUESTION_TEMPLATE.format(1, 2, "Ed", "kg", 1, 2, "Ed"): (),
    QUESTION_TEMPLATE.format(
        "Mary Ann", "Ed Lee", "twenty five", "kg", "Mary Ann", "Ed Lee", "twenty six"
    ): (),
    "Mara gives Olin 12 kg of flour, then leaves.": (),
    BENCHMARK_ITEMS[2][1]: (),
}


def test_job_detects_leaked_benchmark_items(spark, corpus_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "

    items = {
        (item_id, normalize(text))
        for item_id, text in stored(corpus_dir, "benchmark", "item_id", "text")
    }
    expected = []
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text"):
        text = normalize(text)
        matched_ids = [
            item_id
            for item_id, passage in items
            if passage.count(" ") > 5 and passage in text
        ]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                sorted(item_id for item_id in matched_ids if item_id is not None),
            )
        )
    assert_rows(
        queries.benchmark_contamination(spark, corpus_dir).drop("matched_tokens"),
        expected,
    )


def test_templates_match_only_with_consistent_slots(spark):
    texts = [
        f"{generate_text(i, 20)} {case} {generate_text(-i, 20)}"
        for i, case in enumerate(CASES)
    ]
    result_df = mark_contamination(
        with_conflicting_columns(documents(spark, texts)),
        make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert rows(result_df.select("doc_id", "item_ids")) == list(
        enumerate(CASES.values())
    )
    assert_conflicting_columns_preserved(result_df)


def test_multi_word_slots_match_single_word_values(spark):
    item = QUESTION_TEMPLATE.format(
        "Mary Ann", "Ed Lee", "two hundred", "kg", "Mary Ann", "Ed Lee", "two hundred"
    )
    result_df = mark_contamination(
        documents(spark, [BENCHMARK_ITEMS[0][1]]),
        make_df(spark, [(1, item)], BENCHMARK_SCHEMA),
    )
    assert rows(result_df.select("item_ids", "matched_tokens")) == [
        ((1,), len(item.split()))
    ]


def test_slot_heavy_items_match_with_different_values(spark):
    shopping_template = "{} bought {} kg at ${}, {} bought {} kg at ${} and {} bought {} kg at ${}. Who paid most?"
    original_numbers, substituted_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (10, 50)
    )
    items = [
        shopping_template.format("Tom", 3, 2, "Ann", 5, 4, "Bob", 7, 6),
        f"Find the median of {original_numbers}",
        f"{original_numbers}: which of these is prime?",
        "What is 3 kg plus 5 kg?",
        "1 2 3 4 5 6 7 8 9",
        "Describe the French Revolution in France.",
    ]
    cases = {
        shopping_template.format("Ida", 11, 9, "Ed", 8, 12, "Zoë", 2, 30): ((0,), 25),
        shopping_template.format(
            "Mary Ann", "twenty-five", 9, "Ed Lee", 8, 12, "Zoë", 2, 30
        ): ((0,), 25),
        f"Find the median of {substituted_numbers}": ((1,), 34),
        f"{substituted_numbers}: which of these is prime?": ((2,), 35),
        "What is 8 cups plus 2 cups?": ((3,), 7),
        items[4]: ((4,), 9),
        shopping_template.format("Ed", 11, 9, "Ed", 8, 12, "Ed", 2, 30): ((), 0),
        shopping_template.format("Ida", 11, 9, "Ed", 8, 12, "Zoë", 2, 30).replace(
            "bought", "sold"
        ): ((), 0),
        substituted_numbers: ((), 0),
        "Visit the Eiffel Tower in Paris.": ((), 0),
    }
    texts = [
        f"{generate_text(i, 20)} {case} {generate_text(-i, 20)}"
        for i, case in enumerate(cases)
    ] + list(cases)
    result_df = mark_contamination(
        documents(spark, texts),
        make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
    )
    assert [
        row[1:]
        for row in rows(result_df.select("doc_id", "item_ids", "matched_tokens"))
    ] == [*cases.values()] * 2


def test_saturated_bit_table_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_TABLE_BITS", 64)
    result_df = mark_contamination(
        documents(spark, list(CASES)), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert rows(result_df.select("doc_id", "item_ids")) == list(
        enumerate(CASES.values())
    )


def test_no_matches_across_documents_or_with_empty_benchmark(spark):
    split_item_df = documents(
        spark, ["Name the largest", "moon of that planet."]
    ).coalesce(1)
    for items in (BENCHMARK_ITEMS, []):
        assert (
            rows(
                mark_contamination(
                    split_item_df, make_df(spark, items, BENCHMARK_SCHEMA)
                ).select("contaminated")
            )
            == [(False,)] * 2
        )
