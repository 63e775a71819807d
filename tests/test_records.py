"""Tests for record decoding and mention pairing against hand-computed cases and brute-force results."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from mentionmesh.functions import decoders
from mentionmesh.functions.fields import (
    field,
    plain_list,
    to_day,
    to_float,
    to_integer,
    to_time,
)
from mentionmesh.operators import comentions, records
from mentionmesh.plans import news, news_sql
from tests import brute_force
from tests.support import (
    assert_rows,
    make_df,
    make_record,
    rows,
    query_rows,
    read_table_rows,
)

CASES = {
    to_integer: {
        "+7": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 5": None,
        "5\n": None,
        "": None,
    },
    to_float: {
        "-1.5e1": -15.0,
        ".5": 0.5,
        "5.": 5.0,
        "NaN": None,
        "1f": None,
        "1 ": None,
        ".": None,
        "": None,
    },
    plain_list: {"": [""], ";": [], "A;;B;": ["A", "", "B"], ";A": ["", "A"]},
    decoders.mentions: {
        ";Ann,0,x;;,5;": [("Ann", 0), ("", 5)],
        "": [],
        "Ann,0;Bob": None,
        "Smith, Jr,5": None,
    },
    decoders.locations: {
        "1#X#FR#F1###id": [(1, "X", "FR", "F1", 0.0, 0.0, "id")],
        "1#X#FR#F1#46#2#": None,
    },
    decoders.counts: {
        "ARREST#5##0######": [("ARREST", 5, "", None)],
        "A#5#men#1#X#FR#F1#46#2#id": [
            ("A", 5, "men", (1, "X", "FR", "F1", 46.0, 2.0, "id"))
        ],
        "ARREST#5##": None,
        "ARREST#5#people#1#France": None,
    },
    decoders.tones: {
        "1#2#3#4#5": [(1.0, 2.0, 3.0, 4.0, 5.0, None, None)],
        "1#2#3#4": None,
        "1#2#3#4#5##7": None,
    },
    decoders.all_names: {"12|3|Ann;Bob;x|": ["Ann", "Bob", ""]},
}


def lines(spark, values):
    return make_df(spark, list(enumerate(values)), "line_id BIGINT, value STRING")


def assert_decodes(spark, decoder, expected):
    decoded_df = lines(spark, expected).select(
        "value", decoder(col("value")).alias("decoded")
    )
    assert_rows(decoded_df, expected.items())


def serialize_mentions(mentions):
    return ";".join(f"{name},{offset}" for name, offset in mentions)


@pytest.mark.parametrize("decoder", CASES, ids=lambda decoder: decoder.__name__)
def test_decoder_returns_expected_values(spark, decoder):
    assert_decodes(spark, decoder, CASES[decoder])


def test_missing_field_returns_empty_string(spark):
    assert_decodes(
        spark,
        lambda value: field(value, 2),
        {"a\tb\tc\td": "c", "a\tb\tc": "c", "a\tb": "", "": ""},
    )
    assert_decodes(
        spark, lambda value: field(value, 0), {"a\tb": "a", "a": "a", "\tb": ""}
    )


def test_record_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    # DST starts on 2024-03-10 in the session time zone, so local time skips from 02:00 to 03:00.
    timestamps = {
        "20240310023000": datetime(2024, 3, 10, 2, 30),
        "20230229000000": None,
        "20240101000060": None,
    }
    assert_decodes(spark, to_time, timestamps)
    assert_decodes(
        spark, to_day, {"20240310023000": date(2024, 3, 10), "20240310": None}
    )


def test_tone_field_and_separator_are_configurable(spark):
    layout = records.FeedLayout(15, ",")
    decoded_df = records.decode(
        lines(spark, [make_record(fields={15: "1,2,3,4,5,6,7", 16: "other"})]), layout
    )
    assert_rows(
        decoded_df.select("reason", "tones"),
        [(None, [(1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)])],
    )


def test_example_record_yields_expected_pairs_and_names(spark):
    valid_df = comentions.filter_valid_records(
        lines(spark, [make_record("Bob,1000;Ann,0;Cy,1001;Ann,500;Dee,2500")])
    )
    assert_rows(
        comentions.compute_pair_weights(valid_df),
        [("Ann", "Bob", 2), ("Ann", "Cy", 1), ("Bob", "Cy", 1)],
    )
    assert_rows(
        comentions.distinct_mentioned_names(valid_df),
        [("Ann",), ("Bob",), ("Cy",), ("Dee",)],
    )


_OFFSETS = st.integers(-12, 12) | st.sampled_from([-(2**31), 2**31 - 3, 2**31 - 1])
_MENTIONS = st.lists(
    st.tuples(st.sampled_from(["", "a", "A", "b", "ｱ", "😀"]), _OFFSETS), max_size=12
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(_MENTIONS, _MENTIONS), min_size=10, max_size=20),
    st.integers(0, 8),
)
def test_pairs_and_links_match_brute_force(spark, record_mentions, distance):
    values = [
        make_record(serialize_mentions(persons), {14: serialize_mentions(others)})
        for persons, others in record_mentions
    ]
    valid_df = comentions.filter_valid_records(
        lines(spark, values), others=decoders.mentions(field("value", 14))
    )
    pairs = list(brute_force.pair_counts(values, distance).elements())
    links = [
        (a, b)
        for persons, others in record_mentions
        for a, x in persons
        for b, y in others
        if abs(x - y) <= distance
    ]

    assert_rows(comentions.explode_pairs(valid_df, distance=distance), pairs)
    assert_rows(
        comentions.extract_mentions_and_pairs(valid_df, distance=distance).select(
            inline("pairs")
        ),
        pairs,
    )
    assert_rows(comentions.explode_links(valid_df, "others", distance=distance), links)


def test_pairing_large_record_scales_with_output_pair_count(spark):
    mentions = [(f"p{index % 3}", 600 * index) for index in range(150_001)]
    random.Random(0).shuffle(mentions)
    weights_df = comentions.compute_pair_weights(
        comentions.filter_valid_records(
            lines(spark, [make_record(serialize_mentions(mentions))])
        )
    )
    assert_rows(
        weights_df, [("p0", "p1", 50_000), ("p0", "p2", 50_000), ("p1", "p2", 50_000)]
    )


def test_top_pairs_counts_all_three_feeds(spark, data_dir):
    feeds = [
        read_table_rows(data_dir, "news_lines"),
        read_table_rows(data_dir, "news_packets"),
    ]
    feeds.append(brute_force.archive_lines(read_table_rows(data_dir, "news_archives")))
    weights: Counter = brute_force.pair_counts(
        row[-1] for feed in feeds for row in feed
    )
    ranked = sorted(weights, key=lambda pair: (-weights[pair], pair))[:20]
    assert_rows(
        news.top_pairs(spark, data_dir),
        [(index + 1, *pair, weights[pair]) for index, pair in enumerate(ranked)],
    )


def test_approx_contacts_are_within_tolerance(spark, data_dir):
    expected = sorted(query_rows(data_dir, news_sql.EXACT_CONTACTS))
    actual = rows(news.approx_contacts(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05)
