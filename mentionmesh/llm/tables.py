"""Helpers for reading corpus tables and joining per-text results back to their rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from mentionmesh.operators.relational import repartition_if_needed
from mentionmesh.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``benchmark``, repartitioning by id (the first column) if needed to use all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    return repartition_if_needed(df, df.columns[0])


def text_key(text: Column) -> Column:
    """Return a 128-bit content hash to use as a join key, so duplicate texts are processed only once."""
    return coalesce(
        unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32)), lit(b"")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once per row and add its fields as columns."""
    struct_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(struct_col, struct)
    return struct_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def annotate(
    df: DataFrame,
    key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``annotations`` on ``key`` and add ``build_columns(match)``, where ``match`` is the matching row or null.

    ``annotations`` should be materialized so that adaptive query execution can split partitions
    skewed by heavily duplicated keys. Column names in ``df`` never collide with those in ``annotations``.
    """
    left_key, right_key, match_col = (
        unique_column_name(df, name) for name in ("_key", "_found_key", "_found")
    )
    lookup_df = annotations.select(
        col("key").alias(right_key),
        F.struct(*annotations.drop("key").columns).alias(match_col),
    )
    joined_df = df.withColumn(left_key, key).join(
        lookup_df, col(left_key) == col(right_key), "left"
    )
    return joined_df.withColumns(dict(build_columns(col(match_col)))).drop(
        left_key, right_key, match_col
    )


def sample_rows(
    df: DataFrame, key_columns: list[str], size: int, condition: Column
) -> list[Row]:
    """Collect a deterministic sample of at most ``size`` rows for model fitting."""
    hash_bucket = pmod(xxhash64(*key_columns), lit(max(df.count(), 1)))
    return (
        df.filter((hash_bucket < size) & condition)
        .orderBy(hash_bucket, *df.columns)
        .limit(size)
        .collect()
    )
