"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage
except the last preserves its input columns, regardless of their names. Each result is materialized
before the next stage reads it, so losing an executor only reruns that executor's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, crc32, struct, xxhash64

from mentionmesh.llm.decontamination import mark_contamination
from mentionmesh.llm.jaccard import near_duplicate_groups
from mentionmesh.llm.line_dedup import deduplicate_lines
from mentionmesh.llm.packing import pack_pieces
from mentionmesh.llm.quality import evaluate_quality
from mentionmesh.llm.tables import read_corpus
from mentionmesh.llm.tokens import chunk_documents
from mentionmesh.scratch import Snapshot, frees_scratch, owned_snapshots


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of their language. Null text counts as short."""
    return (
        evaluate_quality(_select_with_row_struct(docs, "text", "lang"))
        .filter("kept")
        .select("row.*")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    Documents are retained even if they become empty. If present, ``n_chars`` is set to the new text length.
    """
    deduped_df = deduplicate_lines(
        docs.select(
            "doc_id", "text", struct(*_quoted_columns(docs.drop("text"))).alias("row")
        )
    )
    deduped_df = deduped_df.select("text", "row.*")
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", char_length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(*_quoted_columns(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold 0.8, five-word shingles).

    Rows with the same id and text are deduplicated. Text without words has no near duplicates and is kept.
    """
    groups_df = near_duplicate_groups(
        _select_with_row_struct(docs, "doc_id", "text"), width=5, threshold=0.8
    )
    canonical_df = groups_df.filter("is_first").select(
        "doc_id", xxhash64("text").alias("version"), "row"
    )
    return canonical_df.dropDuplicates(["doc_id", "version"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = mark_contamination(
        _select_with_row_struct(docs, "text"), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, their checksum and its sequence position."""
    return pack_pieces(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous_snapshots = []
    for _, stage in STAGES:
        with owned_snapshots() as intermediate_snapshots:
            result_df = stage(spark, docs, sf_dir)
        stage_snapshot = Snapshot(result_df)
        for snapshot in previous_snapshots + intermediate_snapshots:
            snapshot.discard()
        docs = stage_snapshot.rows
        previous_snapshots = [stage_snapshot]
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, so operator output can't overwrite them."""
    return docs.select(*columns, struct("*").alias("row"))


def _quoted_columns(docs: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in docs.columns]
