"""Jobs that unpack raw news records and decode them into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.functions import decoders
from mentionmesh.functions.fields import FieldIndex, field
from mentionmesh.operators import records
from mentionmesh.operators.records import FeedLayout
from mentionmesh.plans.inputs import news_lines, resolve_work_dir
from mentionmesh.scratch import Snapshot
from mentionmesh.sources.archives import (
    damaged_archives,
    filter_valid_lines,
    read_archives,
    unpack_archives,
)
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.quarantine import Quarantine
from mentionmesh.sources.tables import read_table, stream_table, table_path
from mentionmesh.streaming.articles import ArticleTable


def archive_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Unpack zip archives into lines tagged with their source archive and entry.

    Archives are read from ``archive_dir`` if set, otherwise from the ``news_archives`` table. Corrupt
    archives produce no lines and are recorded in the quarantine under ``work_dir``.
    """
    archives = read_archives(
        spark, archive_dir or table_path(data_dir, "news_archives")
    )
    unpacked = Snapshot(unpack_archives(archives), damaged="count(damage)")
    quarantine = Quarantine(spark, resolve_work_dir(spark, work_dir))
    quarantine.report_archives(
        damaged_archives(unpacked.rows), unpacked.measured["damaged"]
    )
    return filter_valid_lines(unpacked.rows)


def decode_records(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: FeedLayout = FeedLayout(),
    strict: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Decode ``news_lines`` into the nested table ``records`` under ``work_dir``, and return that table.

    Malformed lines are quarantined with a rejection reason, or fail the job if ``strict`` is set.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    lines = records.decode(news_lines(spark, data_dir), layout)
    columns = ["line_id", *records.RECORD_COLUMNS]
    lines = lines.selectExpr(*columns, "reason", "nvl2(reason, value, NULL) AS value")
    decoded = Snapshot(lines, faulty="count(reason)")
    rejected = decoded.rows.filter("reason IS NOT NULL").selectExpr(
        "'line ' || line_id AS origin", "value", "reason"
    )
    Quarantine(spark, output_dir, strict).reject_records(
        rejected, decoded.measured["faulty"]
    )
    accepted = decoded.rows.filter("reason IS NULL").select(columns)
    table = LogStructuredTable(
        spark, f"{output_dir}/records", accepted.schema.toDDL()
    ).replace(accepted)
    decoded.discard()
    return table


def maintain_article_table(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    archive_layout: FeedLayout = FeedLayout(),
    lines_layout: FeedLayout = FeedLayout(),
    stream_layout: FeedLayout = FeedLayout(),
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert decoded records from the archives, ``news_lines`` and the live feed, keeping the last received per id."""
    table = ArticleTable(spark, resolve_work_dir(spark, work_dir))
    table.add_archives(
        archive_dir or table_path(data_dir, "news_archives"), archive_layout
    )
    table.add_lines(stream_table(spark, data_dir, "news_lines"), lines_layout)
    table.add_packets(stream_table(spark, data_dir, "news_packets"), stream_layout)
    base_columns = [
        "record_id",
        "deliveries",
        "feed",
        "record_time",
        "source",
        "document",
        "person_mentions",
    ]
    return table.read().selectExpr(
        *base_columns, "get(tones, 0).score AS tone", "all_names"
    )


def record_rejects(
    spark: SparkSession, data_dir: str, *, layout: FeedLayout = FeedLayout()
) -> DataFrame:
    """List the lines that fail full decoding, with the reason and whether they are also excluded from the graph."""
    rejected = records.decode(news_lines(spark, data_dir), layout).filter(
        "reason IS NOT NULL"
    )
    return rejected.selectExpr(
        "line_id", "reason", "person_mentions IS NULL AS breaks_graph", "value"
    )


def record_field(
    spark: SparkSession, data_dir: str, *, number: int = FieldIndex.SOURCE
) -> DataFrame:
    """Extract one raw field from each line without decoding the rest; a missing field yields ``''``."""
    return read_table(spark, data_dir, "news_lines").select(
        "line_id", field("value", number).alias("field")
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and length of each raw field by source, to detect schema drift."""
    return records.profile_fields(news_lines(spark, data_dir))


def person_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every person mention with its offset and reading-order index."""
    return records.explode_mentions(
        news_lines(spark, data_dir), "line_id", FieldIndex.PERSON_MENTIONS
    )


def organization_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every organization mention with its offset and reading-order index."""
    return records.explode_mentions(
        news_lines(spark, data_dir), "line_id", FieldIndex.ORGANIZATION_MENTIONS
    )


def record_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's themes, persons and organizations into one long-format table."""
    return records.explode_list_fields(news_lines(spark, data_dir), "line_id")


def record_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's locations with their codes and coordinates."""
    items = records.explode_field_items(
        news_lines(spark, data_dir), "line_id", FieldIndex.LOCATIONS, decoders.locations
    )
    return items.select("line_id", "item_no", "item.*")


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's event counts, with their location if present."""
    items = records.explode_field_items(
        news_lines(spark, data_dir), "line_id", FieldIndex.COUNTS, decoders.counts
    )
    flattened = items.select(
        "line_id",
        "item_no",
        "item.count_type",
        "item.num",
        "item.object_type",
        "item.location.*",
    )
    return flattened.withColumnRenamed("name", "location_name")


def record_tones(
    spark: SparkSession, data_dir: str, *, layout: FeedLayout = FeedLayout()
) -> DataFrame:
    """List each record's tone metrics."""
    decode_tones = partial(decoders.tones, separator=layout.tone_separator)
    items = records.explode_field_items(
        news_lines(spark, data_dir), "line_id", layout.tone_field, decode_tones
    )
    return items.select("line_id", "item_no", "item.*")


def record_all_names(
    spark: SparkSession, data_dir: str, *, layout: FeedLayout = FeedLayout()
) -> DataFrame:
    """List all proper names in each record."""
    items = records.explode_field_items(
        news_lines(spark, data_dir), "line_id", layout.names_field, decoders.all_names
    )
    return items.withColumnRenamed("item", "name")
