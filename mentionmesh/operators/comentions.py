"""Extract mentioned names, and pairs of names mentioned near each other, from records.

Each record keeps its mentions in a ``mentions`` array, so pairing needs no join and works the same
in batch and streaming. Mentions are paired only within the distance limit, and pairs are streamed
into a map-side aggregation, so even a record with thousands of mentions costs no more than its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, struct, transform

from mentionmesh.functions import decoders
from mentionmesh.functions.fields import FieldIndex, field
from mentionmesh.functions.proximity import (
    MAX_PAIR_DISTANCE,
    count_offsets_up_to,
    sort_mentions_by_offset,
    build_mention_pairs,
)
from mentionmesh.operators.edges import canonicalize_edges
from mentionmesh.operators.records import with_decoded_columns
from mentionmesh.operators.relational import aggregate


def with_mentions(records: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` and the person ``mentions`` parsed from ``value`` (null for null or malformed records)."""
    return with_decoded_columns(
        records,
        mentions=decoders.mentions(field("value", FieldIndex.PERSON_MENTIONS)),
        **columns,
    )


def filter_valid_records(records: DataFrame, **required: Column) -> DataFrame:
    """Replace ``value`` with ``mentions`` and the ``required`` columns, dropping records where any is null."""
    return (
        with_mentions(records, **required)
        .drop("value")
        .dropna(subset=["mentions", *required])
    )


def explode_mentions(records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one ``name`` row per mention, along with the record's ``keep_cols``."""
    return records.select(*keep_cols, explode("mentions.name").alias("name"))


def distinct_mentioned_names(records: DataFrame) -> DataFrame:
    """Return each distinct mentioned ``name``, including names that are not in any pair."""
    return explode_mentions(records).distinct()


def explode_pairs(
    records: DataFrame, keep_cols: Sequence[str] = (), distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return one row, with ``src < dst``, per pair of mentions of different names at most ``distance`` apart."""
    ordered = records.filter("size(mentions) > 1").select(
        *keep_cols, sort_mentions_by_offset("mentions").alias("_ordered")
    )
    offsets = col("_ordered.pos")
    bounds = with_decoded_columns(
        ordered,
        _names=col("_ordered.name"),
        _ends=count_offsets_up_to(offsets, offsets, distance),
    )
    spans = bounds.selectExpr(*keep_cols, "_names", "posexplode(_ends) AS (_at, _end)")
    pairs = spans.selectExpr(
        *keep_cols,
        "_names[_at] AS src",
        "explode(slice(_names, _at + 2, _end - _at - 1)) AS dst",
    )
    return canonicalize_edges(pairs)


def explode_links(
    records: DataFrame,
    other_col: str,
    keep_cols: Sequence[str] = (),
    distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return ``(name, other)`` rows pairing each mention with the nearby mentions in the ``other_col`` array."""
    ordered = records.filter(f"size(mentions) > 0 AND size({other_col}) > 0").select(
        *keep_cols,
        sort_mentions_by_offset("mentions").alias("_own"),
        sort_mentions_by_offset(other_col).alias("_other"),
    )
    mention_offsets = col("_own.pos")
    other_offsets = col("_other.pos")
    bounds = with_decoded_columns(
        ordered,
        _names=col("_own.name"),
        _others=col("_other.name"),
        _starts=count_offsets_up_to(other_offsets, mention_offsets, -distance - 1),
        _ends=count_offsets_up_to(other_offsets, mention_offsets, distance),
    )
    spans = bounds.selectExpr(
        *keep_cols,
        "_others",
        "inline(arrays_zip(_names, _starts, _ends)) AS (name, _start, _end)",
    )
    return spans.selectExpr(
        *keep_cols,
        "name",
        "explode(slice(_others, _start + 1, _end - _start)) AS other",
    )


def compute_pair_weights(
    records: DataFrame, by: Sequence[str] = (), distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return ``(src, dst, weight)`` for each ``by`` group, where ``weight`` is the number of pairs."""
    return aggregate(
        explode_pairs(records, by, distance), [*by, "src", "dst"], weight="count(*)"
    )


def extract_mentions_and_pairs(
    records: DataFrame, keep_cols: Sequence[str] = (), distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return each record's ``mentions`` ordered by offset, and a sorted array of its ``pairs``."""
    ordered = with_decoded_columns(
        records, _ordered=sort_mentions_by_offset("mentions")
    )
    mentions = transform(
        "_ordered",
        lambda item: struct(item["name"].alias("name"), item["pos"].alias("pos")),
    )
    return ordered.select(
        *keep_cols,
        mentions.alias("mentions"),
        build_mention_pairs(col("_ordered"), distance).alias("pairs"),
    )
