"""Tests that incremental community updates search only for new triangles."""

from itertools import combinations

from mentionmesh.plans import streams
from tests.support import append_rows, at, make_record, rows


def test_existing_triangles_are_not_recomputed(spark, tmp_path, snapshots):
    names = "abcdefgh"
    data_dir = append_rows(
        tmp_path,
        entities=[
            (name, None if name == "a" else "club", None, True) for name in names
        ],
        relations=[(*pair, 2) for pair in combinations(names, 2)],
        news_packets=[(0, at(0), make_record("a,0").encode())],
    )
    result_df = streams.stream_incremental_communities(spark, data_dir)
    assert rows(result_df.select("name", "community")) == [
        (name, "club") for name in names
    ]
    assert [snapshot.count for snapshot in snapshots if "near" in snapshot.columns] == [
        0
    ]
