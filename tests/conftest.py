"""Shared fixtures: a local Spark session and test datasets."""

import os
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from mentionmesh import scratch
from mentionmesh.session import build_session
from mentionmesh.sources.ledger import LogStructuredTable
from tests import awkward
from tests.support import append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use this process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        # Retry failed tasks once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def snapshots(monkeypatch):
    """Record the ``columns``, row ``count``, ``bytes`` and logical ``plan`` of each snapshot written during a test."""
    recorded = []
    original_write = scratch.write_measured

    def write_and_record(df, path, *metric_exprs, **options):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        metrics = original_write(df, path, *metric_exprs, **options)
        size = sum(
            file.stat().st_size for file in Path(urlparse(path).path).glob("*.parquet")
        )
        recorded.append(
            SimpleNamespace(
                columns=df.columns, count=metrics["count"], bytes=size, plan=plan
            )
        )
        return metrics

    monkeypatch.setattr(scratch, "write_measured", write_and_record)
    return recorded


class PowerCut(Exception):
    pass


@pytest.fixture
def with_power_cuts(monkeypatch):
    """Inject a crash after each commit and restart the job until it completes."""
    original_commit = LogStructuredTable._commit

    def commit_and_crash(table, write):
        original_commit(table, write)
        raise PowerCut

    def run_with_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(LogStructuredTable, "_commit", commit_and_crash)
            for _ in range(20):
                try:
                    return job()
                except (PowerCut, StreamingQueryException) as error:
                    assert "PowerCut" in f"{error!r} {error}"
        pytest.fail("The job keeps writing.")

    return run_with_restarts
