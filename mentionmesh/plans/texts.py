"""Jobs that fingerprint article texts, detect near-duplicates, and measure their effect on the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, sha2, unhex

from mentionmesh.functions.fields import FieldIndex, field
from mentionmesh.functions.fingerprints import (
    to_binary_string,
    shingle_hashes,
    simhash,
    weighted_simhash,
)
from mentionmesh.operators import duplicates, stories
from mentionmesh.operators.comentions import explode_pairs, filter_valid_records
from mentionmesh.operators.relational import aggregate
from mentionmesh.plans.inputs import articles, news_lines
from mentionmesh.scratch import frees_scratch
from mentionmesh.sources.tables import read_table


def text_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each article into its sequence of hashed two-word shingles."""
    shingles = posexplode(shingle_hashes("text")).alias("shingle_no", "shingle_hash")
    return articles(spark, data_dir).select("doc_id", shingles)


def simhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's 32-bit SimHash fingerprint, as an integer and as a binary string."""
    fingerprints_df = articles(spark, data_dir).select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    return fingerprints_df.withColumn("bits", to_binary_string(col("fingerprint")))


def weighted_simhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's position-weighted SimHash fingerprint, giving earlier shingles more weight."""
    return articles(spark, data_dir).select(
        "doc_id", weighted_simhash("text").alias("fingerprint")
    )


def fingerprint_bit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles with each fingerprint bit set. A heavily biased bit distinguishes few texts."""
    return duplicates.count_set_bits(simhash_fingerprints(spark, data_dir))


def near_duplicate_pairs(
    spark: SparkSession, data_dir: str, *, max_distance: int = duplicates.MAX_DISTANCE
) -> DataFrame:
    """Find all pairs of articles whose fingerprints are within Hamming distance ``max_distance``."""
    return duplicates.near_duplicate_pairs(articles(spark, data_dir), max_distance)


@frees_scratch
def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster verified near-duplicate articles into stories, ignoring false-positive fingerprint matches."""
    return stories.cluster_stories(articles(spark, data_dir))


def edge_weights_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's total ``weight`` and its deduplicated ``original_weight``.

    ``original_weight`` excludes duplicate lines and near-duplicate articles.
    """
    # Deduplicate on a SHA-256 digest so that the mentions are shuffled without the full line text.
    records_df = filter_valid_records(
        news_lines(spark, data_dir), digest=unhex(sha2("value", 256))
    )
    deduplicated_df = aggregate(
        records_df, ["digest", "mentions"], doc_id="min(line_id)", repeats="count(*)"
    )
    copies_df = (
        story_clusters(spark, data_dir)
        .filter("doc_id <> story_id")
        .selectExpr("doc_id", "true AS retold")
    )
    pairs_df = explode_pairs(
        deduplicated_df.join(copies_df, "doc_id", "left"), ["repeats", "retold"]
    )
    return aggregate(
        pairs_df,
        ["src", "dst"],
        weight="sum(repeats)",
        original_weight="count_if(retold IS NULL)",
    )


def source_syndication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source republishes a story first fetched from another source."""
    lines_df = read_table(spark, data_dir, "news_lines")
    sources_df = lines_df.select(
        col("line_id").alias("doc_id"),
        field("value", FieldIndex.SOURCE).alias("source"),
    )
    fetch_times_df = read_table(spark, data_dir, "article_texts").select(
        "doc_id", "fetched_at"
    )
    clusters_df = story_clusters(spark, data_dir).filter("story_size > 1")
    return stories.count_republications(
        clusters_df.join(fetch_times_df, "doc_id").join(
            sources_df.filter("source <> ''"), "doc_id"
        )
    )
