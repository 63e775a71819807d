"""Parsing primitives for raw records: tab-separated fields, ``;``-separated items, subfields and numbers.

Invalid input never raises. Unparseable values become null, and callers decide how to handle them.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    lit,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)


class FieldIndex(IntEnum):
    """Zero-based indices of the decoded fields."""

    RECORD_ID = 0
    TIME = 1
    COLLECTION = 2
    SOURCE = 3
    DOCUMENT = 4
    COUNTS = 5
    THEMES = 7
    LOCATIONS = 9
    PERSONS = 11
    PERSON_MENTIONS = 12
    ORGANIZATIONS = 13
    ORGANIZATION_MENTIONS = 14
    TONES = 16
    ALL_NAMES = 22


FIELD_COUNT = 27

# Spark casts accept whitespace, "NaN", "1f" and similar input that the record format doesn't allow.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])\z"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``; Spark doesn't eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def field(record: Column | str, number: int) -> Column:
    """Extract one field without splitting the whole record. Return ``''`` if the field is missing."""
    padded = concat(record, lit("\t" * number))
    return substring_index(substring_index(padded, "\t", number + 1), "\t", -1)


def items(text: Column | str) -> Column:
    """Split a field on ``;`` and drop empty strings."""
    return array_remove(split(text, ";"), "")


def plain_list(text: Column) -> Column:
    """Split a field on ``;`` and drop only trailing empty strings; ``''`` yields ``['']``."""
    trimmed = rtrim(text, lit(";"))
    return when((trimmed != "") | (text == ""), split(trimmed, ";")).otherwise(array())


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer within the range of ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_float(text: Column, data_type: str = "float") -> Column:
    """Parse a decimal number with an optional sign and exponent."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def to_time(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` timestamp as UTC, regardless of the session time zone."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        regexp_replace(text, _TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z").try_cast(
            "timestamp"
        ),
    )


def to_day(text: Column) -> Column:
    """Extract the date from a ``yyyyMMddHHmmss`` timestamp."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        regexp_replace(text, _TIMESTAMP_PATTERN, "$1-$2-$3").try_cast("date"),
    )
