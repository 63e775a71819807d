"""Maps each fetched article to its earliest near-duplicate by fingerprint distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.operators.duplicates import (
    MAX_DISTANCE,
    fingerprint_articles,
    find_near_fingerprints_for_batch,
)
from mentionmesh.operators.edges import join_vertex_attributes
from mentionmesh.operators.relational import aggregate, repartition_if_needed
from mentionmesh.scratch import Snapshot, materialize
from mentionmesh.streaming.consumer import MicroBatchConsumer

_ARTICLE_TYPE = "STRUCT<fetched_at TIMESTAMP, doc_id BIGINT>"


class EarliestDuplicateTracker(MicroBatchConsumer):
    """Tracks each article's earliest near-duplicate in a stream of ``(doc_id, fetched_at, text)`` rows.

    The earliest matching article is stored per fingerprint, so a late-arriving article corrects all
    its later duplicates with one row per fingerprint. Historical fingerprints are only scanned;
    just the batch and its matches are shuffled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_distance: int = MAX_DISTANCE
    ):
        super().__init__(spark, folder)
        self._max_distance = max_distance
        self._articles = self.table("articles", "doc_id BIGINT, fingerprint INT")
        self._firsts = self.table(
            "firsts",
            f"fingerprint INT, first {_ARTICLE_TYPE}",
            ["fingerprint"],
            first="min(first)",
        )
        self._earliest = self.table(
            "earliest",
            f"fingerprint INT, earliest STRUCT<first {_ARTICLE_TYPE}, distance INT>",
            ["fingerprint"],
            earliest="min(earliest)",
        )

    def update(self, batch: DataFrame, key: str) -> None:
        articles = materialize(
            fingerprint_articles(repartition_if_needed(batch, "doc_id"))
        )
        batch_fingerprints = Snapshot(
            aggregate(
                articles, ["fingerprint"], first="min(struct(fetched_at, doc_id))"
            )
        )
        self._firsts.append(batch_fingerprints.rows, key)

        similar_pairs = materialize(
            find_near_fingerprints_for_batch(
                batch_fingerprints, self._firsts.uncombined(), self._max_distance
            )
        )
        matched_fingerprints = materialize(
            self._firsts.matching(
                Snapshot(similar_pairs.selectExpr("dst AS fingerprint").distinct())
            )
        )
        similar_pairs = join_vertex_attributes(
            join_vertex_attributes(similar_pairs, batch_fingerprints.rows, ["src"]),
            matched_fingerprints,
            ["dst"],
        )
        candidates = similar_pairs.selectExpr(
            "stack(2, src, dst_first, dst, src_first) AS (fingerprint, first)",
            "distance",
        )
        candidates = candidates.union(
            batch_fingerprints.rows.selectExpr("fingerprint", "first", "0")
        )
        self._earliest.append(
            aggregate(
                candidates, ["fingerprint"], earliest="min(struct(first, distance))"
            ),
            key,
        )
        self._articles.append(articles.select("doc_id", "fingerprint"), key)

    def read(self) -> DataFrame:
        """Return ``(doc_id, earlier_id, distance)``; the last two are null for an article with no earlier duplicate."""
        with_earliest = self._articles.read().join(
            materialize(self._earliest.read()), "fingerprint"
        )
        matches = with_earliest.selectExpr(
            "doc_id", "IF(earliest.first.doc_id = doc_id, NULL, earliest) AS earlier"
        )
        return matches.selectExpr(
            "doc_id",
            "earlier.first.doc_id AS earlier_id",
            "earlier.distance AS distance",
        )
