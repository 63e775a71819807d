"""Tests that key filtering avoids shuffling unchanged rows when the changes are too large to broadcast."""

from pyspark.sql.functions import lit

from mentionmesh.operators import relational
from mentionmesh.scratch import Snapshot
from tests.support import assert_rows


def test_large_merge_skips_most_unchanged_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 100)
    base_df = spark.range(20_000).selectExpr("string(id) AS key", "1L AS n")
    changes_df = spark.range(0, 22_000, 10).selectExpr("string(id) AS key", "1L AS n")

    def sum_by_key(df):
        return relational.aggregate(df, ["key"], n="sum(n)", merged="true")

    unmerged_dfs = (df.withColumn("merged", lit(False)) for df in (base_df, changes_df))
    result_df = relational.merge_changes(*unmerged_dfs, ["key"], sum_by_key, 2200)
    expected = [
        (str(key), n)
        for key in range(22_000)
        if (n := (key < 20_000) + (key % 10 == 0))
    ]
    assert_rows(result_df.drop("merged"), expected)
    assert result_df.filter("merged").count() < 2200 + 0.02 * 20_000


def test_large_key_set_matches_exactly_across_key_types(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 10)
    batch = Snapshot(spark.range(1000).selectExpr("int(nullif(id DIV 2 * 7, 0)) AS id"))
    assert_rows(
        relational.matching(spark.range(5000), batch, ["id"]),
        [(key,) for key in range(7, 3500, 7)],
    )
