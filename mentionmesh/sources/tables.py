"""The input tables, each stored as ``<data_dir>/<name>.parquet`` and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmesh.files import HadoopPath
from mentionmesh.operators.relational import repartition_if_needed

SCHEMAS = {
    "news_archives": "path STRING, modified_at TIMESTAMP, content BINARY",
    "news_lines": "line_id BIGINT, value STRING",
    "news_packets": "packet_id BIGINT, arrived_at TIMESTAMP, value BINARY",
    "article_texts": "doc_id BIGINT, fetched_at TIMESTAMP, text STRING",
    "entities": "name STRING, community STRING, comm2 STRING, fullrun BOOLEAN",
    "relations": "src STRING, dst STRING, weight BIGINT",
    "entity_writes": (
        "write_id BIGINT, written_at TIMESTAMP, writer STRING, "
        "name STRING, community STRING, comm2 STRING, fullrun BOOLEAN"
    ),
    "relation_writes": "batch_no INT, src STRING, dst STRING, weight INT",
    "community_members": "name STRING, community BIGINT",
    "community_labels": "id BIGINT, community STRING",
    "watchlist": "name STRING",
}

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to decode, repartitioning by its first column if needed to use all cores."""
    table = read_table(spark, data_dir, name)
    return repartition_if_needed(table, table.columns[0])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file."""
    if HadoopPath(spark, path).is_file():
        # The file source accepts a single file only as a glob.
        folder, _, name = HadoopPath(spark, path).qualified().rpartition("/")
        path = f"{folder}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(spark))
        .parquet(path)
    )


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that size micro-batches to the cluster and accept files of any age."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "36500d"}
