"""Tests that reconciliation processes each stored row only once."""

from mentionmesh.plans import storage, storage_sql
from tests.support import assert_matches_sql, assert_rows, rows


def test_old_and_new_weights_use_single_edge_table_scan(
    spark, awkward_dir, tmp_path, capsys
):
    result_df = storage.reconcile_sample_table(
        spark, awkward_dir, work_dir=str(tmp_path)
    )
    result_df.explain("formatted")
    assert capsys.readouterr().out.count("/relations.parquet") == 1
    assert_matches_sql(result_df, awkward_dir, storage_sql.RECONCILE_SAMPLE_TABLE)

    rerun_df = storage.reconcile_sample_table(
        spark, awkward_dir, work_dir=str(tmp_path)
    )
    assert_rows(
        rerun_df, rows(result_df.withColumn("main_weight", result_df["weight"]))
    )
