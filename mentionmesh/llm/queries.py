"""Jobs that run each corpus operator on a directory of tables and return one row per page, document or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from mentionmesh.llm.decontamination import mark_contamination
from mentionmesh.llm.html_extraction import extract_main_text
from mentionmesh.llm.jaccard import near_duplicate_groups
from mentionmesh.llm.language_model import train_trigram_model
from mentionmesh.llm.line_dedup import deduplicate_lines
from mentionmesh.llm.packing import pack_pieces
from mentionmesh.llm.quality import evaluate_quality
from mentionmesh.llm.substrings import remove_repeated_passages
from mentionmesh.llm.tables import read_corpus
from mentionmesh.llm.tokens import chunk_documents
from mentionmesh.llm.warc import read_warc, write_warc
from mentionmesh.scratch import frees_scratch, new_scratch_path


@frees_scratch
def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC and read back each page's payload size, digest, record type and revisit target."""
    index = write_warc(
        read_corpus(spark, data_dir, "pages"),
        archive_dir or new_scratch_path(spark, "warc"),
    )
    records = read_warc(index, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@frees_scratch
def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return each piece's position and checksum."""
    pieces = chunk_documents(read_corpus(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


@frees_scratch
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items and list the matching item ids."""
    marked_docs = mark_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return marked_docs.select("doc_id", "contaminated", "matched_tokens", "item_ids")


@frees_scratch
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and ``kept`` flag."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


@frees_scratch
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


@frees_scratch
def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines also in a document with a smaller id; return line counts and the remaining text's SHA-256."""
    deduplicated_docs = deduplicate_lines(read_corpus(spark, data_dir, "documents"))
    return deduplicated_docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


@frees_scratch
def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


@frees_scratch
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus. Null ids are held out."""
    is_training = crc32(col("doc_id").cast("string")) % 10 != 0
    model = train_trigram_model(read_corpus(spark, data_dir, "documents"), is_training)
    return model.score().selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        f"{model.unigrams.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


@frees_scratch
def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return each document's word counts and the remaining text's SHA-256."""
    deduplicated_docs = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents")
    )
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
