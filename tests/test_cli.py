"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from mentionmesh.cli import get_jobs, main
from mentionmesh.sources.tables import table_path
from mentionmesh.stages import STAGES
from tests.support import append_rows, at, make_record, rows


def test_stages_share_one_store(spark, tmp_path):
    data_dir = append_rows(
        tmp_path / "data",
        entities=[("Ann", "circle", None, True)],
        relations=[("Ann", "Bob", 4)],
        news_packets=[(1, at(0), make_record("Ann,0;Bob,1").encode())],
    )
    store = str(tmp_path / "store")
    output = str(tmp_path / "found")
    vertices = table_path(data_dir, "entities")
    edges = table_path(data_dir, "relations")
    main(["stage", "create", store])
    main(["stage", "adopt", store, "--vertices", vertices, "--edges", edges])
    main(
        [
            "stage",
            "stream",
            store,
            "--packets",
            table_path(data_dir, "news_packets"),
            "--strict",
        ]
    )
    main(["stage", "compact", store])
    main(
        [
            "stage",
            "lookup",
            store,
            "--name",
            "Bob",
            "--direction",
            "both",
            "--output",
            output,
        ]
    )
    assert [row[:4] for row in rows(spark.read.parquet(output))] == [
        ("edge", "Ann", "Bob", 5),
        ("edge_count", "", "", 1),
        ("vertex", "Bob", "Bob", None),
        ("vertex_count", "", "", 2),
    ]


@pytest.mark.usefixtures("spark")
def test_job_accepts_parameters_as_cli_options(tmp_path, capsys):
    data_dir = append_rows(tmp_path, relations=[("Ann", "Bob", 4), ("Cy", "Dee", 3)])
    main(["job", "strong_edges", data_dir, "--threshold", "3"])
    stdout = capsys.readouterr().out
    assert "Bob" in stdout and "Dee" not in stdout


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["stage", "backfill", "store"])
    assert "--archives" in capsys.readouterr().err


def test_readme_lists_every_job_and_stage():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in (*get_jobs(), *STAGES) if f"`{name}`" not in readme] == []
