"""Jobs that extract co-mentions from news records and track them over time.

A *pair* is two mentions of different people in one record, at most 1,000 characters apart.
Records with malformed person mentions are skipped, and records are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, get, trunc

from mentionmesh.functions import decoders
from mentionmesh.functions.fields import FieldIndex, field, to_day
from mentionmesh.functions.proximity import MAX_PAIR_DISTANCE
from mentionmesh.operators import comentions, coverage, history, vertices
from mentionmesh.operators.records import FeedLayout, with_decoded_columns
from mentionmesh.operators.relational import aggregate, top_rows, union_all
from mentionmesh.plans.inputs import news_lines
from mentionmesh.scratch import frees_scratch
from mentionmesh.sources.archives import (
    filter_valid_lines,
    read_archives,
    unpack_archives,
)
from mentionmesh.sources.tables import read_table, table_path
from mentionmesh.streaming.packets import decode_packets


def extract_graph(
    spark: SparkSession, data_dir: str, *, distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Extract each record's mentions in reading order and its sorted pairs."""
    return comentions.extract_mentions_and_pairs(
        _read_usable_records(spark, data_dir), ["line_id"], distance
    )


def proximity_pairs(
    spark: SparkSession, data_dir: str, *, distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return one row per pair of nearby mentions; the same two names can repeat within a record."""
    return comentions.explode_pairs(
        _read_usable_records(spark, data_dir), ["line_id"], distance
    )


def seed_vertices(
    spark: SparkSession, data_dir: str, *, label: str = "community"
) -> DataFrame:
    """Return the initial vertex row that a load would write for each mentioned person, paired or not."""
    return vertices.seed_vertices(
        comentions.distinct_mentioned_names(_read_usable_records(spark, data_dir)),
        label,
    )


def edge_weights(
    spark: SparkSession, data_dir: str, *, distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Aggregate pairs into edges, with the pair count as ``weight`` and the distinct line count as ``records``."""
    return _aggregate_edge_counts(
        comentions.explode_pairs(
            _read_usable_records(spark, data_dir), ["line_id"], distance
        ),
        "src",
        "dst",
    )


def top_pairs(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """Rank the most frequent co-mention pairs across the archives, ``news_lines`` and the live feed."""
    feeds = [
        filter_valid_lines(
            unpack_archives(read_archives(spark, table_path(data_dir, "news_archives")))
        ),
        news_lines(spark, data_dir),
        decode_packets(read_table(spark, data_dir, "news_packets")),
    ]
    records = comentions.filter_valid_records(
        union_all(feed.select("value") for feed in feeds)
    )
    ranked_pairs = top_rows(
        comentions.compute_pair_weights(records), [desc("weight"), "src", "dst"], limit
    )
    return ranked_pairs.select("place", "src", "dst", "weight")


def person_organization_edges(
    spark: SparkSession, data_dir: str, *, distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Build person-organization edges from nearby mentions, with link and distinct line counts."""
    records = _read_usable_records(
        spark,
        data_dir,
        organizations=decoders.mentions(
            field("value", FieldIndex.ORGANIZATION_MENTIONS)
        ),
    )
    links = comentions.explode_links(records, "organizations", ["line_id"], distance)
    return _aggregate_edge_counts(
        links.toDF("line_id", "person", "organization"), "person", "organization"
    )


def edge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's daily weight and running total, for point-in-time queries of the graph."""
    return history.daily_weights(
        _read_usable_records(spark, data_dir, day=_record_day())
    )


@frees_scratch
def community_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track communities across weeks, reporting which continue an earlier community and when they first appeared."""
    records = _read_usable_records(spark, data_dir, week=trunc(_record_day(), "week"))
    return history.community_timeline(
        comentions.compute_pair_weights(records, ["week"])
    )


def graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges that each day of news adds to the stored graph."""
    graph_tables = read_table(spark, data_dir, "entities"), read_table(
        spark, data_dir, "relations"
    )
    return history.compute_daily_growth(
        _read_usable_records(spark, data_dir, day=_record_day()), *graph_tables
    )


def trending_pairs(
    spark: SparkSession, data_dir: str, *, limit: int = 10, days: int = 7
) -> DataFrame:
    """Find each day's pairs with the largest weight increase relative to the preceding ``days`` days."""
    return history.find_trending_edges(
        _read_usable_records(spark, data_dir, day=_record_day()), limit, days
    )


def person_tone(
    spark: SparkSession, data_dir: str, *, layout: FeedLayout = FeedLayout()
) -> DataFrame:
    """Aggregate coverage and sentiment per person, using the first tone of each record."""
    tone = get(
        decoders.tones(
            field("value", layout.tone_field), layout.tone_separator, data_type="double"
        ),
        0,
    )
    return coverage.tone_by_person(
        _read_usable_records(
            spark, data_dir, source=field("value", FieldIndex.SOURCE), tone=tone
        )
    )


def approx_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of co-mentioned people and sources for each person."""
    return coverage.estimate_contacts(
        _read_usable_records(spark, data_dir, source=field("value", FieldIndex.SOURCE))
    )


def country_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported counts by day, country and event type, using ``''`` for a missing country."""
    counts = decoders.counts(field("value", FieldIndex.COUNTS))
    records = with_decoded_columns(
        news_lines(spark, data_dir), day=_record_day(), counts=counts
    )
    reports = records.filter("day IS NOT NULL").selectExpr("day", "inline(counts)")
    return aggregate(
        reports.selectExpr("*", "coalesce(location.country_code, '') AS country_code"),
        ["day", "country_code", "count_type"],
        reports="count(*)",
        total="sum(CAST(num AS DECIMAL(38, 0)))",
        largest="max(num)",
    )


def _read_usable_records(
    spark: SparkSession, data_dir: str, **required: Column
) -> DataFrame:
    return comentions.filter_valid_records(news_lines(spark, data_dir), **required)


def _record_day() -> Column:
    return to_day(field("value", FieldIndex.TIME))


def _aggregate_edge_counts(pairs: DataFrame, *endpoint_columns: str) -> DataFrame:
    return aggregate(
        pairs, endpoint_columns, weight="count(*)", records="count(DISTINCT line_id)"
    )
