"""Parse raw records in a ``value`` column into typed columns and child tables.

All operators except :func:`profile_fields` are shuffle-free and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    posexplode,
    split,
    struct,
)

from mentionmesh.functions import decoders
from mentionmesh.functions.fields import (
    FIELD_COUNT,
    FieldIndex,
    field,
    plain_list,
    to_integer,
)
from mentionmesh.functions.proximity import sort_mentions_by_offset
from mentionmesh.operators.relational import aggregate

LIST_FIELDS = {
    "themes": FieldIndex.THEMES,
    "persons": FieldIndex.PERSONS,
    "organizations": FieldIndex.ORGANIZATIONS,
}

RECORD_COLUMNS = (
    "record_id",
    "record_date",
    "collection",
    "source",
    "document",
    "counts",
    "themes",
    "locations",
    "persons",
    "person_mentions",
    "organizations",
    "organization_mentions",
    "tones",
    "all_names",
)

# Rejection reason for a record that fails full decoding; the first matching reason is reported.
_REJECT_REASON = """
    CASE WHEN value IS NULL THEN 'null'
         WHEN size(_fields) <= {last_field} THEN 'short'
         WHEN collection IS NULL THEN 'collection'
         WHEN counts IS NULL THEN 'counts'
         WHEN locations IS NULL THEN 'locations'
         WHEN person_mentions IS NULL THEN 'persons'
         WHEN organization_mentions IS NULL THEN 'organizations'
         WHEN tones IS NULL THEN 'tone'
    END
"""


class FeedLayout(NamedTuple):
    """Settings that vary by feed: the tone field's index and separator, and the all-names field's index."""

    tone_field: int = int(FieldIndex.TONES)
    tone_separator: str = "#"
    names_field: int = int(FieldIndex.ALL_NAMES)

    def __str__(self) -> str:
        return ":".join(map(str, self))

    @classmethod
    def parse(cls, text: str) -> FeedLayout:
        """Parse a layout string such as ``15:,:23``."""
        tone_field, _, rest = text.partition(":")
        tone_separator, _, names_field = rest.rpartition(":")
        return cls(int(tone_field), tone_separator, int(names_field))


def with_decoded_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once.

    Predicate pushdown inlines a plain projection into every filter on its result. The optimizer
    can't do that through a generator, so the columns come from one that yields exactly one row.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def decode(lines: DataFrame, layout: FeedLayout = FeedLayout()) -> DataFrame:
    """Add :data:`RECORD_COLUMNS` and ``reason``, which is null if the whole record could be decoded."""

    def get_field(number: int) -> Column:
        return coalesce(get("_fields", int(number)), lit(""))

    last_field = max(
        int(FieldIndex.ORGANIZATION_MENTIONS), layout.tone_field, layout.names_field
    )
    parsed = with_decoded_columns(
        lines.withColumn("_fields", split("value", "\t")),
        collection=to_integer(get_field(FieldIndex.COLLECTION)),
        counts=decoders.counts(get_field(FieldIndex.COUNTS)),
        locations=decoders.locations(get_field(FieldIndex.LOCATIONS)),
        person_mentions=decoders.mentions(get_field(FieldIndex.PERSON_MENTIONS)),
        organization_mentions=decoders.mentions(
            get_field(FieldIndex.ORGANIZATION_MENTIONS)
        ),
        tones=decoders.tones(get_field(layout.tone_field), layout.tone_separator),
    )
    decoded = parsed.withColumns(
        {
            "record_id": get_field(FieldIndex.RECORD_ID),
            "record_date": get_field(FieldIndex.TIME),
            "source": get_field(FieldIndex.SOURCE),
            "document": get_field(FieldIndex.DOCUMENT),
            "all_names": decoders.all_names(get_field(layout.names_field)),
            **{
                name: plain_list(get_field(number))
                for name, number in LIST_FIELDS.items()
            },
            "reason": expr(_REJECT_REASON.format(last_field=last_field)),
        }
    )
    return decoded.select(*lines.columns, *RECORD_COLUMNS, "reason")


def explode_field_items(
    lines: DataFrame, key: str, number: int, decoder: Callable[[Column], Column]
) -> DataFrame:
    """Explode one field into ``(key, item_no, item)`` rows. A malformed field produces no rows."""
    return lines.select(
        key, posexplode(decoder(field("value", number))).alias("item_no", "item")
    )


def explode_mentions(lines: DataFrame, key: str, number: int) -> DataFrame:
    """Explode mentions into ``(key, item_no, name, pos, reading_no)`` rows.

    ``item_no`` is the mention's index in the raw field, and ``reading_no`` its index when sorted by offset.
    """
    sorted_mentions = sort_mentions_by_offset(decoders.mentions(field("value", number)))
    exploded = lines.select(
        key, posexplode(sorted_mentions).alias("reading_no", "mention")
    )
    return exploded.select(
        key, "mention.item_no", "mention.name", "mention.pos", "reading_no"
    )


def explode_list_fields(lines: DataFrame, key: str) -> DataFrame:
    """Explode the plain lists in :data:`LIST_FIELDS` into ``(key, list_name, item_no, item)`` rows."""
    list_structs = (
        struct(lit(name).alias("list_name"), field("value", number).alias("text"))
        for name, number in LIST_FIELDS.items()
    )
    raw_lists = lines.select(key, inline(array(*list_structs)))
    return raw_lists.select(
        key, "list_name", posexplode(plain_list(col("text"))).alias("item_no", "item")
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute non-empty counts and length statistics for each raw field, grouped by source."""
    fields = lines.filter("value IS NOT NULL").select(
        split("value", "\t", FIELD_COUNT + 1).alias("fields")
    )
    lengths = fields.selectExpr(
        f"coalesce(get(fields, {int(FieldIndex.SOURCE)}), '') AS source",
        f"explode(sequence(0, {FIELD_COUNT - 1})) AS field_no",
        "fields",
    ).selectExpr(
        "source", "field_no", "coalesce(length(get(fields, field_no)), 0) AS length"
    )
    return aggregate(
        lengths,
        ["source", "field_no"],
        records="count(*)",
        filled="count_if(length > 0)",
        max_length="max(length)",
        total_length="sum(length)",
    )
