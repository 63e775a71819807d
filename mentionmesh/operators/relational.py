"""Relational helpers that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from mentionmesh.scratch import Snapshot, materialize

# Maximum number of key rows to broadcast explicitly; the row count is checked first.
BROADCAST_ROWS = 500_000
# Larger key sets use a Bloom filter. Each key sets one bit in every word of a single filter row.
_FILTER_WORDS, _KEYS_PER_FILTER_ROW = 4, 16


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute one column per named SQL aggregate."""
    if not aggregates:
        return rows.select(*keys).distinct()
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def repartition_if_needed(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by a high-cardinality ``key`` if there are fewer partitions than cores; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def top_rows(
    rows: DataFrame, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1 in ``place``. Only these reach the single-partition window."""
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``place``.

    Spark applies limits up to 1,000 in every task before the shuffle, so a skewed group
    shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def with_group_aggregates(
    rows: DataFrame, group_by: str, **aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row, dropping rows with a null group key. Reads ``rows`` twice.

    A window would process each group in a single task. Instead, the aggregates are combined map-side,
    materialized and joined back, which lets Spark split skewed groups.
    """
    return rows.join(materialize(aggregate(rows, [group_by], **aggregates)), group_by)


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str | Column], column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, using a distributed sort on the unique key ``order_by``.

    The sorted rows are materialized with their position within each partition. Only one summary row
    per partition is collected, to convert those positions into global row numbers.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _at"
        )
    )
    partition_stats = sorted(
        aggregate(sorted_rows, ["_part"], first="min(_at)", size="count(*)").collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, num_rows in partition_stats:
        offsets[partition_id] = start - first_id
        start += num_rows
    offset_expr = f"array({', '.join(f'{value}L' for value in offsets)})[_part]"
    return sorted_rows.withColumn(column, expr(f"_at + {offset_expr}")).drop(
        "_part", "_at"
    )


def prefilter_by_keys(
    table: DataFrame, lookup_keys: DataFrame, count: int
) -> DataFrame:
    """Filter ``table`` by the ``count`` keys in ``lookup_keys`` without shuffling it. May return false positives."""
    return table.join(
        *_build_key_filter(table, lookup_keys, lookup_keys.columns, count), "left_semi"
    )


def matching(table: DataFrame, batch: Snapshot, keys: list[str]) -> DataFrame:
    """Semi-join a large ``table`` with ``batch``. Broadcast a small batch; otherwise prefilter to reduce the shuffle."""
    lookup_keys = batch.rows.select(*keys)
    if batch.count <= BROADCAST_ROWS:
        return table.join(broadcast(lookup_keys), keys, "left_semi")
    return prefilter_by_keys(table, lookup_keys, batch.count).join(
        lookup_keys, keys, "left_semi"
    )


def merge_changes(
    base: DataFrame,
    changes: DataFrame,
    keys: list[str],
    combine: Callable[[DataFrame], DataFrame],
    change_count: int,
) -> DataFrame:
    """Upsert ``changes`` into ``base``, which has unique keys, using ``combine`` to aggregate by ``keys``.

    Unaffected rows of ``base`` skip the shuffle. Only a key filter is broadcast; a false positive
    just sends an extra row through ``combine``.
    """
    key_filter, join_condition = _build_key_filter(base, changes, keys, change_count)
    merged = combine(
        base.join(key_filter, join_condition, "left_semi").unionByName(changes)
    )
    return (
        base.join(key_filter, join_condition, "left_anti")
        .select(*merged.columns)
        .unionByName(merged)
    )


def _build_key_filter(
    table: DataFrame, lookup_keys: DataFrame, keys: list[str], count: int
) -> tuple[DataFrame, Column]:
    """Return a size-bounded broadcast filter of ``lookup_keys`` and the condition for joining it to ``table``.

    Small key sets use a list of hashes, and larger ones a blocked Bloom filter (Putze, Sanders and Singler,
    WEA 2007). Once the filter reaches :data:`BROADCAST_ROWS` rows, more keys raise its false positive rate.
    """
    key_hash = xxhash64(*keys)
    lookup_keys = lookup_keys.select(
        *(col(key).try_cast(table.schema[key].dataType).alias(key) for key in keys)
    )
    if count <= BROADCAST_ROWS:
        return broadcast(
            lookup_keys.select(key_hash.alias("_touched"))
        ), key_hash == col("_touched")
    bucket = pmod(
        xxhash64(key_hash), lit(min(count // _KEYS_PER_FILTER_ROW, BROADCAST_ROWS) or 1)
    )
    bit_positions = (
        shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_FILTER_WORDS)
    )
    masks = {
        f"_word{word}": call_function("shiftleft", expr("1L"), position)
        for word, position in enumerate(bit_positions)
    }
    bloom_filter = lookup_keys.groupBy(bucket.alias("_touched")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    return broadcast(bloom_filter), reduce(
        lambda left, right: left & right, bit_checks, bucket == col("_touched")
    )
