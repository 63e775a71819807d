"""Decoders that parse the text of one field into a typed array.

Each returns one element per item, in input order. If any item is missing a required subfield or has
an invalid number, the field is malformed and the whole array is null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    forall,
    get,
    isnotnull,
    lit,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from mentionmesh.functions.fields import items, let, to_float, to_integer

TONE_MEASURES = (
    "score",
    "positive_score",
    "negative_score",
    "polarity",
    "activity_density",
    "self_density",
    "word_count",
)
_REQUIRED_TONE_MEASURES = 5


def mentions(text: Column | str) -> Column:
    """Parse ``name,offset`` items into ``(name, pos)`` structs."""

    def parse_mention(pieces: Column) -> Column:
        return struct(
            get(pieces, 0).alias("name"), to_integer(get(pieces, 1)).alias("pos")
        )

    decoded = transform(
        transform(items(text), lambda item: split(item, ",")), parse_mention
    )
    return _null_unless_all(decoded, lambda item: item["pos"].isNotNull())


def locations(text: Column | str) -> Column:
    """Parse ``type#name#country#adm1#latitude#longitude#feature id`` items. Empty coordinates default to 0."""
    return _null_unless_all(
        transform(_split_item_fields(text), _parse_location), isnotnull
    )


def counts(text: Column | str) -> Column:
    """Parse ``type#number#object`` items. With five or more subfields, a location starts at the fourth."""

    def parse_count(pieces: Column) -> Column:
        decoded = struct(
            get(pieces, 0).alias("count_type"),
            to_integer(get(pieces, 1), "bigint").alias("num"),
            get(pieces, 2).alias("object_type"),
            let(F.slice(pieces, 4, 7), _parse_location).alias("location"),
        )

        def is_complete(item: Column) -> Column:
            is_location_valid = (size(pieces) <= 4) | item["location"].isNotNull()
            return _has_fields(item, "num", "object_type") & is_location_valid

        return _null_unless(decoded, is_complete)

    return _null_unless_all(transform(_split_item_fields(text), parse_count), isnotnull)


def tones(text: Column | str, separator: str = "#", data_type: str = "float") -> Column:
    """Parse items of five to seven numbers into structs with the fields in :data:`TONE_MEASURES`."""

    def parse_numbers(pieces: Column) -> Column:
        return transform(
            F.slice(pieces, 1, len(TONE_MEASURES)),
            lambda piece: to_float(piece, data_type),
        )

    def build_tone(values: Column) -> Column:
        is_complete = (size(values) >= _REQUIRED_TONE_MEASURES) & forall(
            values, isnotnull
        )
        return when(
            is_complete,
            struct(
                *(get(values, i).alias(name) for i, name in enumerate(TONE_MEASURES))
            ),
        )

    return _null_unless_all(
        transform(
            transform(_split_item_fields(text, separator), parse_numbers), build_tone
        ),
        isnotnull,
    )


def all_names(text: Column | str) -> Column:
    """Extract the text after the last ``|`` of each item. This field is never malformed."""
    return transform(items(text), lambda item: substring_index(item, "|", -1))


def _parse_location(pieces: Column) -> Column:
    def parse_coordinate(piece: Column) -> Column:
        return when(piece == "", lit(0).cast("float")).otherwise(to_float(piece))

    decoded = struct(
        to_integer(get(pieces, 0)).alias("location_type"),
        get(pieces, 1).alias("name"),
        get(pieces, 2).alias("country_code"),
        get(pieces, 3).alias("adm1_code"),
        parse_coordinate(get(pieces, 4)).alias("latitude"),
        parse_coordinate(get(pieces, 5)).alias("longitude"),
        get(pieces, 6).alias("feature_id"),
    )
    return _null_unless(
        decoded,
        lambda location: _has_fields(
            location, "location_type", "latitude", "longitude", "feature_id"
        ),
    )


def _split_item_fields(text: Column | str, separator: str = "#") -> Column:
    """Split each item on a single-character separator, dropping trailing empty subfields."""
    pattern = separator if separator.isalnum() else f"\\{separator}"
    return transform(
        items(text), lambda item: split(rtrim(item, lit(separator)), pattern)
    )


def _has_fields(item: Column, first_field: str, *other_fields: str) -> Column:
    is_present = item[first_field].isNotNull()
    return is_present & _has_fields(item, *other_fields) if other_fields else is_present


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    return let(value, lambda bound: when(predicate(bound), bound))


def _null_unless_all(array: Column, predicate: Callable[[Column], Column]) -> Column:
    return _null_unless(array, lambda bound: forall(bound, predicate))
