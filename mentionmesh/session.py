"""Spark session setup and performance tuning. None of these settings affect job results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TUNING_CONF = {
    # One person can account for a third of all edges, so splitting the skewed join is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # ID rows are tiny and fan out when joined to edges, so a 1 MB partition is too much work for one core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Allow generated code to be reused across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}

_STARTUP_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, the value from ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("mentionmesh").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_conf(spark)
    return spark


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the tuning defaults and ``settings`` to a session, without overriding existing values."""
    applied_keys = _apply_default_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> list[str]:
    """Apply the tuning defaults and ``settings`` that are not already set on the session, and return their keys."""
    # By default, Spark lists a micro-batch's files using one task per file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    default_conf = {**TUNING_CONF, **listing_conf, **(settings or {})}
    missing_conf = {
        key: value
        for key, value in default_conf.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    return list(missing_conf)
